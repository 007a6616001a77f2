"""Event-time windows over the stream of trip messages, appended to stored tables as they close.

Decoding is the batch projection ``decode_trip_messages``.  Windows use a 5-second watermark on the pickup time.  Window
state lives in the checkpoint, and results in tables that keep a folder for each micro-batch, so a restart neither repeats
nor loses a window.  Each job takes a ``folder``; run again with the same one, it continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.plans import trip_stream as ts
from lakegate.session import work_path
from lakegate.sources.tables import read_table
from lakegate.streaming.batches import append_to_table, keep_latest, landed_stream, latest, read_batches

COUNTS = "PULocationID int, window_start timestamp, window_end timestamp, num_trips bigint"
TIPS = "window_start timestamp, window_end timestamp, total_tip double"
SESSIONS = "PULocationID int, session_start timestamp, session_end timestamp, num_trips bigint"


def timed_stream(messages: DataFrame) -> DataFrame:
    """Decoded trips with a pickup time, and the watermark on it."""
    rows = ts.decode_trip_messages(messages).filter(F.col("pickup_ts").isNotNull())
    return rows.withWatermark("pickup_ts", ts.WATERMARK_DELAY)


def _closed_windows(spark: SparkSession, root: str, folder: str | None, name: str, build, schema: str) -> DataFrame:
    folder = folder or work_path(spark, name)
    windows = build(timed_stream(landed_stream(spark, root, "trip_messages")))
    append_to_table(windows, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return read_batches(spark, f"{folder}/table", schema).drop("batch_id")


def pickup_tumbling_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Trips per pickup location in 5-minute windows."""
    return _closed_windows(spark, root, folder, "pickup_counts", ts.tumbling_counts, COUNTS)


def hourly_tip_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Total tips in 1-hour windows over all locations."""
    return _closed_windows(spark, root, folder, "tip_totals", ts.tumbling_tips, TIPS)


def pickup_sessions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Trip sessions per pickup location: trips no more than 5 minutes apart form one."""
    return _closed_windows(spark, root, folder, "pickup_sessions", ts.sessions, SESSIONS)


def long_trip_running_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Trips longer than 5 miles. The total is stored anew after every micro-batch; this returns the last one."""
    folder = folder or work_path(spark, "long_trips")
    trips = ts.decode_trip_messages(landed_stream(spark, root, "trip_messages"))
    total = trips.agg(F.count_if(F.col("trip_distance") > ts.LONG_TRIP_MILES).alias("long_trips"))
    keep_latest(total, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return latest(read_batches(spark, f"{folder}/table", "long_trips bigint"))


def trip_stream_health(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Messages, malformed ones, null pickups, repeats and late drops of the trip stream.

    Late drops are the trips of closed windows that the stored windows of :func:`pickup_tumbling_counts` don't count.
    """
    stored = pickup_tumbling_counts(spark, root, folder).agg(F.sum("num_trips")).scalar()
    raw = read_table(spark, root, "trip_messages")
    decoded = ts.decode_trip_messages(raw, keep_invalid=True)
    timed = decoded.filter("_ok and pickup_ts is not null")
    closed = F.window("pickup_ts", ts.TUMBLE)["end"] <= timed.agg(F.max("pickup_ts") - F.expr(f"INTERVAL {ts.WATERMARK_DELAY}")).scalar()
    per_offset = raw.groupBy("value", "offset").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_offset.groupBy("value").agg(F.sum("_n").alias("_all"), F.min_by("_n", "offset").alias("_first"))
    repeated = per_value.filter(F.col("value").isNotNull()).agg(F.coalesce(F.sum(F.col("_all") - F.col("_first")), F.lit(0)).cast("bigint"))
    return decoded.agg(F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("_ok")).alias("malformed"),
                       F.count_if(F.col("_ok") & F.col("pickup_ts").isNull()).alias("null_pickup")).select(
        "*", repeated.scalar().alias("repeated"),
        (timed.filter(closed).agg(F.count(F.lit(1))).scalar() - F.coalesce(stored, F.lit(0))).alias("late_dropped"))
