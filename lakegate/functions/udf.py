"""User-defined functions over table columns.

* SQL scalar functions (``CREATE TEMPORARY FUNCTION ... RETURN``) stay in the optimizer
  and in generated code; they are the first choice.
* Python per-value functions run as Arrow-batched ``pandas_udf``; per-row-batch
  functions as ``mapInPandas``.  Never row-at-a-time Python UDFs.
* Aggregates are composed from built-in partial aggregates, so they combine map-side.
* Per-group Python runs in two phases: partial summaries per Arrow batch before the
  shuffle, then a combine per group over those small partial rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.session import ship_package


def register_sql_function(spark: SparkSession, name: str, args: str, returns: str, body: str) -> None:
    """Register a temporary SQL scalar function, e.g. ``args='a TIMESTAMP_NTZ, b TIMESTAMP_NTZ'``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")


def python_function(fn: Callable[[pd.Series], pd.Series], returns: str):
    """Wrap a vectorised pandas Series function as an Arrow-batched column function."""
    return F.pandas_udf(fn, returns)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a pandas function over each Arrow batch of rows (``mapInPandas``)."""
    ship_package(df.sparkSession)
    def run(batches):
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


# Composed aggregates: each is built from partial-aggregate-safe built-ins.
def geometric_mean(c: str) -> Column:
    return F.exp(F.avg(F.log(F.when(F.col(c) > 0, F.col(c)))))


def value_range(c: str) -> Column:
    return F.max(c) - F.min(c)


def coefficient_of_variation(c: str) -> Column:
    return F.stddev_samp(c) / F.avg(c)


def share_where(predicate: Column) -> Column:
    return F.count_if(predicate) / F.count(F.lit(1))


USER_AGGREGATES = {
    "geometric_mean": geometric_mean,
    "value_range": value_range,
    "coefficient_of_variation": coefficient_of_variation,
}


def apply_groups(df: DataFrame, keys, partial: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str,
                 combine: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a user function over each group in two phases (a map-side combine in pandas).

    ``partial`` summarises the rows of one group found in one Arrow batch; it runs inside
    ``mapInPandas`` before any shuffle, so a group holding a third of the data is spread
    over every task that reads it.  ``combine`` merges the partial rows of a group (one
    per batch at most) into the final row with ``applyInPandas``.
    """
    keys = list(keys)
    ship_package(df.sparkSession)

    def summarise(batches):
        for b in batches:
            if len(b):
                yield b.groupby(keys, dropna=False, sort=False)[list(b.columns)].apply(partial).reset_index(drop=True)

    pieces = df.mapInPandas(summarise, partial_schema)
    return pieces.groupBy(*keys).applyInPandas(combine, schema)
