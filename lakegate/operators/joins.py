"""Join helpers: lookups with a proven size bound, key-set joins and suffixing merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup we broadcast.  Lookup tables such as zones (265 rows) sit far below it.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``dim`` only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the plain frame is
    returned and Spark plans a shuffle (sort-merge) join instead.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left lookup of ``dim`` by key, broadcast when the lookup is proven small."""
    d = bounded_broadcast(dim, max_rows)
    return fact.join(d, fact_key == d[dim_key], how)


def semi_join(df: DataFrame, other: DataFrame, keys) -> DataFrame:
    """Rows whose key tuple appears in ``other``."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys) -> DataFrame:
    """Rows whose key tuple does not appear in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_anti")


def merge_frames(left: DataFrame, right: DataFrame, on, how: str = "inner", suffixes=("_x", "_y"),
                 keep_keys_apart: bool = False) -> DataFrame:
    """pandas-style merge: join on key columns and suffix clashing names.

    With ``keep_keys_apart`` the key columns are kept from both sides, suffixed, which
    is what a full join needs to show which side a row came from.
    """
    on = [on] if isinstance(on, str) else list(on)
    clash = (set(left.columns) & set(right.columns)) - (set() if keep_keys_apart else set(on))
    lren = {c: c + suffixes[0] for c in left.columns if c in clash}
    rren = {c: c + suffixes[1] for c in right.columns if c in clash}
    lhs = left.withColumnsRenamed(lren)
    rhs = right.withColumnsRenamed(rren)
    if keep_keys_apart:
        cond = [lhs[lren.get(k, k)] == rhs[rren.get(k, k)] for k in on]
        return lhs.join(rhs, cond, how)
    return lhs.join(rhs, on, how)
