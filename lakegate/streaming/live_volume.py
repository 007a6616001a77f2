"""The event volume marts kept up to date by the message stream itself.

After every micro-batch the marts count all events seen so far, by minute and by source.  Counts never wait for a window
to close, so a late event still raises the count of its own minute.  A batch adds its new events to the marts that the
batch before it stored; a batch that runs again after a crash starts from the same ones and replaces its own result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.plans import events, gate
from lakegate.session import cut_lineage, work_path
from lakegate.sources.tables import ensure_parallelism
from lakegate.streaming.batches import landed_stream, latest, put_batch, read_batches, run_batches

KEY = ["record_type", "idempotency_key", "event_day"]
KEY_SCHEMA = "record_type string, idempotency_key string, event_day string"
MART_SCHEMA = "mart string, event_minute_ts timestamp, source_type string, event_count bigint"


def new_events(valid: DataFrame, known: DataFrame | None) -> DataFrame:
    """Valid records that no earlier batch has counted.

    A repeat has the same event time as its first copy, so the counted keys are stored by event day and compared within it.
    """
    dated = valid.withColumn("event_day", F.coalesce(F.to_date("event_time").cast("string"), F.lit("none")))
    return dated if known is None else dated.join(known.select(*KEY), KEY, "left_anti")


def start_live_volume(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep both marts below ``path`` up to date; read them with :func:`read_marts`."""

    def work(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = lambda name, schema: read_batches(spark, f"{path}/{name}", schema).where(F.col("batch_id") < batch_id) if batch_id else None
        valid = gate.deduplicate_valid(gate.route_messages(ensure_parallelism(batch)))
        new = cut_lineage(new_events(valid, earlier("keys", KEY_SCHEMA)))
        put_batch(new.select(*KEY), f"{path}/keys", batch_id, ["event_day"])
        counts = events.volume_by_time(events.unified_from_deduped(new), "minute").select("event_minute_ts", "source_type", "event_count")
        if batch_id:
            before = latest(earlier("marts", MART_SCHEMA)).where("mart = 'minute'")
            counts = counts.unionByName(before.select(*counts.columns))
        # both marts come from the same counts and are stored together, so their totals always agree
        mart = F.explode(F.array(F.lit("minute"), F.lit("source"))).alias("mart")
        both = counts.select(mart, "*").withColumn("event_minute_ts", F.when(F.col("mart") == "minute", F.col("event_minute_ts")))
        put_batch(both.groupBy("mart", "event_minute_ts", "source_type").agg(F.sum("event_count").alias("event_count")), f"{path}/marts", batch_id)

    return run_batches(messages, work, checkpoint, available_now)


def read_marts(spark: SparkSession, path: str) -> DataFrame:
    """Both marts as the last batch left them."""
    return latest(read_batches(spark, f"{path}/marts", MART_SCHEMA))


def live_event_volume(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream all landed feed messages into the volume marts by minute and by source, and read both back."""
    folder = folder or work_path(spark, "live_volume")
    start_live_volume(landed_stream(spark, root, "feed_messages"), f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return read_marts(spark, f"{folder}/out")
