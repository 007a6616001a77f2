"""Table and file sinks.

Writers take the destination as an argument.  Partitioned writes group rows by the
partition columns with a ``rebalance`` hint: adaptive execution splits a partition value
that holds a large share of the data over several tasks (and merges small ones), so one
busy day never lands in a single task.  Rows are sorted within tasks on the clustering
columns so Parquet row-group statistics can skip.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, cols) -> DataFrame:
    """Group rows by ``cols`` for writing while letting adaptive execution split skewed groups."""
    return df.hint("rebalance", *cols) if cols else df


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Replace or append a stored table at ``path``."""
    df.write.mode(mode).format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, partition_by, cluster_by=(), mode: str = "overwrite",
                      dynamic: bool = False, max_records_per_file: int | None = None, grouped: bool = False) -> None:
    """Write partitioned by ``partition_by`` and sorted by ``cluster_by`` inside each partition.

    ``dynamic=True`` replaces only the partitions present in ``df`` (others stay).  ``grouped`` rows already lie
    together by partition and are not shuffled again.
    """
    out = df if grouped else rebalance(df, partition_by)
    if cluster_by:
        out = out.sortWithinPartitions(*[*partition_by, *cluster_by])
    writer = out.write.mode(mode).partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


@dataclass(frozen=True)
class IntegerRanges:
    """Partitions of equal width over an integer column: ``start`` up to ``end`` in steps of ``interval``.

    Values outside share one partition, nulls have their own.
    """

    column: str
    start: int
    end: int
    interval: int

    def __post_init__(self) -> None:
        if self.interval <= 0 or self.end <= self.start or (self.end - self.start) % self.interval:
            raise ValueError("the interval must divide the span from start to end")

    def folder(self, value: Column) -> Column:
        """The partition of a value: ``null``, ``outside`` or the first value of its range."""
        first = value - F.pmod(value - self.start, F.lit(self.interval))
        inside = (value >= self.start) & (value < self.end)
        return F.when(value.isNull(), "null").when(inside, first.cast("string")).otherwise("outside")

    def write(self, df: DataFrame, path: str) -> None:
        rebalance(df.withColumn("value_range", self.folder(F.col(self.column))), ["value_range"]).write.partitionBy("value_range").parquet(path)

    def read(self, stored: DataFrame, value: int) -> DataFrame:
        """Rows with this value, from the folder of its range alone."""
        folder = "outside" if not self.start <= value < self.end else str(value - (value - self.start) % self.interval)
        return stored.where((F.col("value_range") == folder) & (F.col(self.column) == value))


def write_parquet_files(df: DataFrame, path: str, n_files: int) -> None:
    """Rewrite as ``n_files`` Parquet files of about equal row counts (round-robin)."""
    df.repartition(n_files).write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", null_text: str = "", header: bool = True,
              compression: str | None = None) -> None:
    """Delimited export with a header line and a chosen text for nulls."""
    writer = df.write.mode("overwrite").option("sep", sep).option("nullValue", null_text).option("header", header)
    if compression:
        writer = writer.option("compression", compression)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)


def write_json_lines(df: DataFrame, path: str, partition_by=(), max_bytes_per_file: int | None = None,
                     avg_row_bytes: int = 512) -> None:
    """JSON-lines files, optionally partitioned; file size bounded through a row cap."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if max_bytes_per_file:
        writer = writer.option("maxRecordsPerFile", max(1, max_bytes_per_file // avg_row_bytes))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def publish_messages(messages: DataFrame, path: str) -> None:
    """Append keyed messages (topic, key, value) to a folder per topic.

    The folder layout stands in for a broker; with a Kafka connector on the class path
    the same frame goes to ``df.write.format('kafka')``.
    """
    messages.select("topic", "key", "value").write.mode("append").partitionBy("topic").json(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 10_000,
               properties: dict | None = None) -> None:
    """Batched load into a relational table: replace (or append) with inserts of ``batch_size`` rows.

    Each task inserts its partition in batches, so the load is parallel; ``mode`` decides
    whether the table is replaced first.
    """
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties or {})
