"""JSON text helpers that stay inside the JVM (no Python UDFs).

``compact_json`` removes white space outside string literals, keeping key order,
numbers and string escapes exactly as written.  ``top_level_field_text`` returns the
raw text of one top-level field of a (compacted) JSON object.  Both are regular
expressions, so they run in whole-stage code generation at scan speed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, escapes included.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# A bare scalar: number, true, false or null.
_SCALAR = r'[^,{}\[\]"]++'
# Nesting that one regular expression covers. Deeper fields take the slower way of ``_deep_field_text``.
_MAX_DEPTH = 6


def _value_pattern(depth: int) -> str:
    if depth == 0:
        return f"(?:{_STRING}|{_SCALAR})"
    inner = _value_pattern(depth - 1)
    obj = r"\{(?:" + _STRING + ":" + inner + ",?)*+\\}"
    arr = r"\[(?:" + inner + r",?)*+\]"
    return f"(?:{_STRING}|{_SCALAR}|{obj}|{arr})"


_VALUE = _value_pattern(_MAX_DEPTH)
_WHITESPACE_OUTSIDE_STRINGS = r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]++'


def compact_json(text: Column) -> Column:
    """Remove JSON white space outside strings; everything else stays as written."""
    return F.regexp_replace(text, _WHITESPACE_OUTSIDE_STRINGS, "$1")


def top_level_field_text(compact_text: Column, field: str) -> Column:
    """Raw JSON text of ``field`` at the top level of a compact JSON object, or null.

    Key/value pairs before the field are skipped whole, so a nested key with the same
    name never matches.  The input must already be valid, compact JSON.
    """
    pattern = "^\\{(?:" + _STRING + ":" + _VALUE + ",)*?\"" + field + "\":(" + _VALUE + ")[,}]"
    # The anchored pattern matches once at most; the list of matches tells a missing field without a second search.
    return F.get(F.regexp_extract_all(compact_text, F.lit(pattern), 1), 0)


# Escapes in the order in which they must be told apart.
_HIDDEN = (("\\\\", "\x01"), ('\\"', "\x02"), ("\\", "\x03"))


def _deep_field_text(compact_text: Column, field: str) -> Column:
    """As :func:`top_level_field_text`, at any depth.

    Spark's own JSON path functions write numbers and escapes anew.  So backslashes become control characters, which can't
    stand in JSON text, and strings and numbers become marked strings.  Afterwards all is turned back.
    """
    hidden = compact_text
    for text, mark in _HIDDEN:
        hidden = F.replace(hidden, F.lit(text), F.lit(mark))
    hidden = F.regexp_replace(hidden, r'"([^"]*+)"', '"\x04$1"')
    hidden = F.regexp_replace(hidden, r'(?<=[:,\[])([-0-9][-+.0-9eE]*+)(?=[,}\]])', '"\x05$1"')
    found = F.get_json_object(hidden, f"$['\x04{field}']")
    for i in range(1, 6):  # objects and lists come with the control characters escaped
        found = F.replace(found, F.lit(f"\\u000{i}"), F.lit(chr(i)))
    found = F.when(found.rlike("^[\x04\x05]"), F.concat(F.lit('"'), found, F.lit('"'))).otherwise(found)  # a lone value
    found = F.replace(F.regexp_replace(found, '"\x05([^"]*+)"', "$1"), F.lit("\x04"), F.lit(""))
    for text, mark in _HIDDEN:
        found = F.replace(found, F.lit(mark), F.lit(text))
    return found


def field_text(compact_text: Column, field: str) -> Column:
    """Raw JSON text of a top-level field, as written, however deep it is nested."""
    return F.coalesce(top_level_field_text(compact_text, field), _deep_field_text(compact_text, field))
