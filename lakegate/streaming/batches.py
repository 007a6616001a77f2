"""Stored results of micro-batches that can be repeated safely.

Spark runs a micro-batch again when a job stopped before it was recorded as done.  Every table here keeps a folder for each
batch, and a repeated batch replaces its own folder, so its rows are stored once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.sources.tables import table_path


def put_batch(rows: DataFrame, path: str, batch_id: int, partition_by=(), fmt: str = "parquet") -> None:
    """Store what one micro-batch adds to the table at ``path``."""
    writer = rows.write.mode("overwrite").format(fmt).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All batches of a table, with ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id bigint").format(fmt).load(path)


def landed_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table read as a stream: first what is there, later the files that arrive.

    The table may be a single file, which Spark's file streams take only as a pattern.
    """
    return spark.readStream.schema(spark.read.parquet(table_path(root, name)).schema).parquet(table_path(root, name)[:-1] + "[t]")


def run_batches(rows: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
                mode: str = "append") -> StreamingQuery:
    """Start ``work(batch, batch_id)`` on each micro-batch.

    ``available_now`` ends the query once all present input is done; otherwise it looks for new input every minute.
    """
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(work)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def append_to_table(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed windows to a stored table, each once."""
    return run_batches(rows, lambda batch, batch_id: put_batch(batch, path, batch_id), checkpoint, available_now)


def keep_latest(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the whole result anew after every micro-batch; the highest ``batch_id`` holds the present one."""
    return run_batches(rows, lambda batch, batch_id: put_batch(batch, path, batch_id), checkpoint, available_now, "complete")


def latest(table: DataFrame) -> DataFrame:
    """The rows that :func:`keep_latest` stored last."""
    return table.where(F.col("batch_id") == table.agg(F.max("batch_id")).scalar()).drop("batch_id")
