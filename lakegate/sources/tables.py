"""Landed tables: one Parquet file or folder per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table.  Column pruning and filter push-down reach the scan via Catalyst."""
    return spark.read.parquet(table_path(root, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than task slots over all slots before CPU-heavy work.

    Large inputs already have many more splits than slots and pass through untouched, so
    the extra shuffle only ever happens on small inputs.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
