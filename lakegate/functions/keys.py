"""Surrogate and idempotency keys built from column text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(col, null_text: str = "") -> Column:
    c = col if isinstance(col, Column) else F.col(col)
    return F.coalesce(c.cast("string"), F.lit(null_text))


def surrogate_key(cols, sep: str = "|", null_text: str = "") -> Column:
    """Hex MD5 of the columns as text joined by ``sep``; a null becomes ``null_text``."""
    return F.md5(F.concat_ws(sep, *[as_text(c, null_text) for c in cols]))


def sha256_key(parts, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``sep``.

    A null part is written as the text ``null``, as string concatenation on the JVM does,
    so a message without text still gets a stable key.
    """
    cols = [p if isinstance(p, Column) else F.col(p) for p in parts]
    return F.sha2(F.concat_ws(sep, *[F.coalesce(c, F.lit("null")) for c in cols]), 256)
