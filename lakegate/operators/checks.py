"""Data-quality checks.  A check returns its failing rows; no rows means it passes.

Checks are plain filters and aggregates, so they run as one scan (batched checks use a
single aggregate pass over all columns instead of one query per column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractError(ValueError):
    """Raised when a table does not match its declared contract."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, columns) -> DataFrame:
    """Key values (all parts non-null) occurring more than once, with ``n_records``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    all_present = F.lit(True)
    for c in cols:
        all_present = all_present & F.col(c).isNotNull()
    present = df.filter(all_present)
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def check_accepted(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-null values outside ``values`` with their counts (nulls pass)."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationship(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row per child row whose non-null key has no parent (null keys pass)."""
    c = child.select(child_key.alias("from_field")).filter(F.col("from_field").isNotNull())
    p = parent.select(F.col(parent_key).alias("to_field")).filter(F.col("to_field").isNotNull()).distinct()
    return c.join(p, F.col("from_field") == F.col("to_field"), "left_anti")


def check_predicate(df: DataFrame, failing: Column) -> DataFrame:
    return df.filter(failing)


def check_columns(df: DataFrame, not_null=(), unique=()) -> DataFrame:
    """Batched checks: null counts for ``not_null`` columns in one aggregate pass, and for
    ``unique`` columns the number of distinct non-null values that repeat.
    Returns (check_name, column_name, failures) for failures > 0 only."""
    rows = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        rows.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                     F.col(f"`{c}`").cast("bigint").alias("failures")) for c in not_null]))))
    if unique:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in unique])))
        dup = (long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").count()
               .filter(F.col("count") > 1).groupBy("column_name").agg(F.count(F.lit(1)).alias("failures")))
        rows.append(dup.select(F.lit("unique").alias("check_name"), "column_name", "failures"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.filter(F.col("failures") > 0)


def check_report(checks: dict, where: dict | None = None, limit: int | None = None, warn_after: int = 0,
                 error_after: int = 0, store_path: str | None = None) -> DataFrame:
    """Run named checks (name -> failing-rows frame) and report failures, warn and error flags.

    ``where`` filters each check's failing rows before counting, ``limit`` caps them.
    With ``store_path`` the failing rows of each check are stored below it.
    """
    parts = []
    for name, failing in checks.items():
        rows = failing
        if where and name in where:
            rows = rows.filter(where[name])
        if limit is not None:
            rows = rows.limit(limit)
        if store_path:
            rows.write.mode("overwrite").parquet(f"{store_path.rstrip('/')}/{name}")
        parts.append(rows.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"),
                                                                            "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "failures", (F.col("failures") > warn_after).alias("should_warn"),
                      (F.col("failures") > error_after).alias("should_error"))


def check_freshness(df: DataFrame, loaded_at: str, now_ts: Column, warn_seconds: int, error_seconds: int) -> DataFrame:
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = (F.unix_micros(now_ts.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at"))) / 1_000_000
    return newest.select(
        "max_loaded_at", F.floor(age).cast("bigint").alias("age_seconds")
    ).withColumn("status", F.when(F.col("age_seconds") > error_seconds, "error")
                 .when(F.col("age_seconds") > warn_seconds, "warn").otherwise("pass"))


def contract_mismatches(actual: StructType, expected: StructType) -> list:
    """(kind, column, expected_type, actual_type) rows; names compare case-insensitively."""
    act = {f.name.lower(): f for f in actual.fields}
    exp = {f.name.lower(): f for f in expected.fields}
    out = []
    for name, f in exp.items():
        if name not in act:
            out.append(("missing", f.name, f.dataType.simpleString(), None))
        elif act[name].dataType.simpleString() != f.dataType.simpleString():
            out.append(("type", f.name, f.dataType.simpleString(), act[name].dataType.simpleString()))
    for name, f in act.items():
        if name not in exp:
            out.append(("extra", f.name, None, f.dataType.simpleString()))
    return out


def enforce_contract(df: DataFrame, expected: StructType) -> DataFrame:
    """Stop before a write unless names and types match; column order is free."""
    bad = contract_mismatches(df.schema, expected)
    if bad:
        raise ContractError(f"table does not match its contract: {bad}")
    return df


def diff_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Multiset difference both ways on the expected columns, tagged by side."""
    cols = expected.columns
    a = actual.select(*cols)
    e = expected.select(*cols)
    return (a.exceptAll(e).select(F.lit("actual").alias("side"), *cols)
            .unionByName(e.exceptAll(a).select(F.lit("expected").alias("side"), *cols)))
