"""The green-trip message stream: decoding, windows and reports over the whole stream.

``decode_trip_messages`` is a pure column projection, so the same function serves the
batch reports here and the Structured Streaming jobs in ``lakegate.streaming.trip_windows``,
which store windows as they close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import relational as rel
from lakegate.plans.gate import one_json_value
from lakegate.plans.taxi import safe_int
from lakegate.sources.tables import read_table

WATERMARK_DELAY = "5 seconds"
TUMBLE = "5 minutes"
TIP_WINDOW = "1 hour"
SESSION_GAP = "5 minutes"
SESSION_GAP_SECONDS = 300
LONG_TRIP_MILES = 5.0
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

TRIP_SCHEMA = ("lpep_pickup_datetime string, lpep_dropoff_datetime string, PULocationID int, DOLocationID int, "
               "passenger_count double, trip_distance double, tip_amount double, total_amount double, "
               "_corrupt_record string")
# A bare NaN token standing as a JSON value.
_NAN_VALUE = r"(:\s*)NaN(\s*[,}\]])"


def _valid_object(value: Column) -> Column:
    """The text is one JSON object, with bare NaN accepted as a number."""
    cleaned = F.regexp_replace(value, _NAN_VALUE, "$1null$2")
    return one_json_value(cleaned).isNotNull() & F.ltrim(value).startswith("{")


def decode_trip_messages(messages: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Decode trip JSON messages into typed columns with event times (UTC)."""
    parsed = F.from_json("value", TRIP_SCHEMA, {"allowNonNumericNumbers": "true",
                                                "columnNameOfCorruptRecord": "_corrupt_record"})
    d = messages.select("offset", "timestamp", _valid_object(F.col("value")).alias("_ok"), parsed.alias("t"))
    pc = F.col("t.passenger_count")
    out = d.select(
        "offset", "_ok",
        F.try_to_timestamp(F.col("t.lpep_pickup_datetime"), F.lit(TIME_FORMAT)).alias("pickup_ts"),
        F.try_to_timestamp(F.col("t.lpep_dropoff_datetime"), F.lit(TIME_FORMAT)).alias("dropoff_ts"),
        F.col("t.PULocationID").alias("PULocationID"), F.col("t.DOLocationID").alias("DOLocationID"),
        F.when(F.isnan(pc), F.lit(None)).otherwise(pc).cast("int").alias("passenger_count"),
        F.col("t.trip_distance").alias("trip_distance"), F.col("t.tip_amount").alias("tip_amount"),
        F.col("t.total_amount").alias("total_amount"))
    return out if keep_invalid else out.filter("_ok").drop("_ok")


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return decode_trip_messages(read_table(spark, root, "trip_messages"))


def tumbling_counts(rows: DataFrame, size: str = TUMBLE) -> DataFrame:
    w = F.window("pickup_ts", size)
    return rows.groupBy("PULocationID", w.alias("w")).agg(F.count(F.lit(1)).alias("num_trips")).select(
        "PULocationID", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "num_trips")


def tumbling_tips(rows: DataFrame, size: str = TIP_WINDOW) -> DataFrame:
    w = F.window("pickup_ts", size)
    return rows.groupBy(w.alias("w")).agg(F.sum("tip_amount").alias("total_tip")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_tip")


def sessions(rows: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Gap sessions per pickup location (events exactly one gap apart merge)."""
    s = F.session_window("pickup_ts", gap)
    return rows.groupBy("PULocationID", s.alias("s")).agg(F.count(F.lit(1)).alias("num_trips")).select(
        "PULocationID", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "num_trips")


def sessions_skew_safe(rows: DataFrame) -> DataFrame:
    """Batch sessions equal to ``sessions`` but split hot pickup zones across tasks."""
    s = rel.gap_sessions(rows.select("PULocationID", "pickup_ts", "offset"), "PULocationID", "pickup_ts",
                         SESSION_GAP_SECONDS, "offset")
    return s.select("PULocationID", "session_start", "session_end", F.col("num_events").alias("num_trips"))


def _timed(spark, root):
    return decoded(spark, root).filter(F.col("pickup_ts").isNotNull())


# Registered queries -------------------------------------------------------------

def trip_stream_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trip messages with UTC pickup and dropoff times."""
    return decoded(spark, root)


def busiest_window(spark: SparkSession, root: str) -> DataFrame:
    """The 5-minute window and pickup location with the most trips."""
    counts = tumbling_counts(_timed(spark, root))
    best = counts.agg(F.min(F.struct((-F.col("num_trips")).alias("n"), "window_start", "PULocationID")).alias("b"))
    return best.select(F.col("b.PULocationID").alias("PULocationID"), F.col("b.window_start").alias("window_start"),
                       (-F.col("b.n")).alias("num_trips"))


def longest_session(spark: SparkSession, root: str) -> DataFrame:
    """The trip session with the most trips."""
    s = sessions_skew_safe(_timed(spark, root))
    best = s.agg(F.min(F.struct((-F.col("num_trips")).alias("n"), "session_start", "PULocationID", "session_end"))
                 .alias("b"))
    return best.select(F.col("b.PULocationID").alias("PULocationID"), F.col("b.session_start").alias("session_start"),
                       F.col("b.session_end").alias("session_end"), (-F.col("b.n")).alias("num_trips"))


def best_tip_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hour with the largest total tips."""
    t = tumbling_tips(_timed(spark, root)).filter(F.col("total_tip").isNotNull())
    best = t.agg(F.min(F.struct((-F.col("total_tip")).alias("n"), "window_start")).alias("b"))
    return best.select(F.col("b.window_start").alias("window_start"), (-F.col("b.n")).alias("total_tip"))


def trip_messages_from(green: DataFrame) -> DataFrame:
    """8-field JSON messages for the trip stream, nulls written as null."""
    fmt = TIME_FORMAT
    body = F.struct(
        F.date_format("lpep_pickup_datetime", fmt).alias("lpep_pickup_datetime"),
        F.date_format("lpep_dropoff_datetime", fmt).alias("lpep_dropoff_datetime"),
        safe_int(F.col("PULocationID")).alias("PULocationID"), safe_int(F.col("DOLocationID")).alias("DOLocationID"),
        F.col("passenger_count").alias("passenger_count"), F.col("trip_distance").alias("trip_distance"),
        F.col("tip_amount").alias("tip_amount"), F.col("total_amount").alias("total_amount"))
    return green.select(F.date_format("lpep_pickup_datetime", fmt).alias("lpep_pickup_datetime"),
                        safe_int(F.col("PULocationID")).alias("PULocationID"),
                        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored green trips as JSON messages for the green-trips topic."""
    return trip_messages_from(read_table(spark, root, "green_trips"))
