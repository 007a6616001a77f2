"""Price changes of a stream of quotes.

What the job remembers is one last price for each symbol, stored with every micro-batch.  The next batch puts those prices
in front of its own quotes and compares neighbours with the batch operator, which splits the quotes of a busy symbol over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.operators.relational import changes_only
from lakegate.plans import gate
from lakegate.session import cut_lineage, work_path
from lakegate.sources.tables import ensure_parallelism
from lakegate.streaming.batches import landed_stream, put_batch, read_batches, run_batches

COLUMNS = "topic string, partition int, offset bigint, symbol string, price double, timestamp bigint"
ORDER = ["fresh", "broker_ts", "partition", "offset"]


def start_price_changes(messages: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Store quotes whose price differs from the symbol's last one under ``folder``/changes."""

    def work(batch: DataFrame, batch_id: int) -> None:
        quotes = gate.typed_records(gate.route_messages(ensure_parallelism(batch)), gate.FINANCE, broker_time=True)
        quotes = quotes.drop("volume", "change_percent", "idempotency_key").withColumn("fresh", F.lit(True))
        if batch_id:
            last = read_batches(batch.sparkSession, f"{folder}/last_prices", "symbol string, price double").where(F.col("batch_id") == batch_id - 1)
            quotes = quotes.unionByName(last.select("symbol", "price", F.lit(False).alias("fresh")), allowMissingColumns=True)
        quotes = cut_lineage(quotes)
        changed = changes_only(quotes, "symbol", "price", ORDER).where("fresh")
        put_batch(changed.drop("fresh", "broker_ts"), f"{folder}/changes", batch_id)
        newest = quotes.groupBy("symbol").agg(F.max_by(F.struct("price"), F.struct(*ORDER)).alias("last"))
        put_batch(newest.select("symbol", "last.price"), f"{folder}/last_prices", batch_id)

    return run_batches(messages, work, f"{folder}/checkpoint", available_now)


def quote_changes_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Price changes over all landed feed messages; with the same ``folder`` a later run continues."""
    folder = folder or work_path(spark, "quote_changes")
    start_price_changes(landed_stream(spark, root, "feed_messages"), folder).awaitTermination()
    return read_batches(spark, f"{folder}/changes", COLUMNS).drop("batch_id")
