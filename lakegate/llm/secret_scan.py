"""Finds credentials in texts and tells live-looking ones from widely copied examples.

Everything runs as built-in Spark functions.  Patterns find candidates in one pass over the texts.  Their values are
then counted over the corpus by distinct owners: a value that many owners show is an example from a manual, every other
one looks live.  Matches of the fixed patterns are reported either way, looser ones only if live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.session import cut_lineage

#: Kind, pattern, and the least length of the group that holds the secret (0 is the whole match).
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Long mixed strings: letters of both cases and digits, as in generated keys.
LOOSE = ("key", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20)

#: A value that so many owners show is an example. A live key with a few mirrors stays below, however large the corpus is.
EXAMPLE_OWNERS = 5

_SPAN = "struct<kind:string,first:int,last:int,value:string>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of one pattern with their places in code points, from the text between the matches."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out"))

    def step(state: Column, match: Column) -> Column:
        first = state["at"] + F.char_length(match["gap"])
        last = first + F.coalesce(F.char_length(match["all"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), first.alias("first"), last.alias("last"), match["value"].alias("value"))
        good = match["all"].isNotNull() & (F.char_length(match["value"]) >= least)
        return F.struct(last.alias("at"), F.when(good, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda s: s["out"])).otherwise(none)


def find_secrets(docs: DataFrame, text: str = "text", owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Adds ``base``, ``copied`` and ``added``: spans with ``kind``, ``first``, ``last`` (code points, end exclusive), ``value``.

    ``base`` has all matches of the fixed patterns, ``copied`` those of them that are copied examples.  ``added`` has the
    long mixed strings outside ``base``, except copied examples.  These are values that at least ``example_owners`` owners
    show.  In how many texts an owner shows a value does not matter.  Null and empty texts have no spans; null owners count
    as one owner.  Columns of ``docs`` with these names are replaced, ``text`` is left out.
    """
    rest = [c for c in docs.columns if c not in (text, "base", "copied", "added", "__owner")]
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*(_spans(body, *p) for p in PATTERNS))
    row = cut_lineage(docs.select(*rest, F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("__owner"),
                                  base.alias("base"), _spans(body, *LOOSE).alias("loose")))
    free = F.filter("loose", lambda x: ~F.exists("base", lambda y: (x["first"] < y["last"]) & (y["first"] < x["last"])))
    row = row.withColumn("loose", free)
    shown = row.select("__owner", F.explode(F.concat("base", "loose")).alias("span")).select("__owner", F.sha2("span.value", 256).alias("value")).distinct()
    known = shown.groupBy("value").agg(F.count("__owner").alias("owners")).where(F.col("owners") >= example_owners)
    # few values reach so many owners, so one list of them goes to every task and no text has to move
    row = row.withColumn("__examples", known.agg(F.collect_list("value")).scalar())
    known_example = lambda x: F.array_contains("__examples", F.sha2(x["value"], 256))
    return row.select(*rest, "base", F.filter("base", known_example).alias("copied"),
                                                  F.filter("loose", lambda x: ~known_example(x)).alias("added"))


def _written(spans: Column, verdict: Callable[[Column], Column] | None = None) -> Column:
    """``kind:first:last``, with ``:verdict`` if asked for, in order of place, then of kind as listed."""
    kinds = F.array(*(F.lit(p[0]) for p in [*PATTERNS, LOOSE]))
    more = ["verdict"] if verdict else []
    keyed = F.transform(spans, lambda s: F.struct(s["first"], F.array_position(kinds, s["kind"]), s["last"], s["kind"].alias("kind"),
                                                  *(verdict(s).alias(m) for m in more)))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"], *(s[m] for m in more))), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Puts ``mask`` in place of every credential in ``text``. All columns and rows stay; null texts stay null."""
    own = [f"own{i}" for i in range(len(docs.columns))]
    kept = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, own)], "text", "source", F.col("text").alias("__text"))
    found = find_secrets(kept)
    spans = F.sort_array(F.transform(F.concat("base", "added"), lambda s: F.struct(s["first"], s["last"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        ahead = span["first"] >= state["at"]
        part = F.concat(state["out"], F.substring(F.col("__text"), state["at"] + 1, span["first"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["last"]).alias("at"), F.when(ahead, part).otherwise(state["out"]).alias("out"))

    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(F.col("__text"), s["at"] + 1, F.char_length("__text"))))
    text = F.when(F.size(spans) == 0, F.col("__text")).otherwise(whole)
    at = docs.columns.index("text")
    return found.select(*own[:at], text.alias("text"), *own[at + 1:]).toDF(*docs.columns)


def secret_spans(spark, root: str) -> DataFrame:
    """Credentials of every document: counts by kind, the places of all, and which of the fixed patterns' look live."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    verdict = lambda s: F.when(F.array_contains("copied", s), "example").otherwise("live")
    return found.select("doc_id", *(count(p[0]) for p in PATTERNS), F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.concat("base", "added")).alias("spans"), _written(F.col("base"), verdict).alias("base_verdicts"))
