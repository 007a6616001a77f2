"""From the gate's dead letters back to the gate.

The gate writes control rows and whole letters; the retry job picks due rows, finds their letters by path and sends the
payloads to the retry topics, where the gate reads them again.  ``outage_recovery`` runs that whole way for records that a
warehouse could not take for some hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.plans import gate, replay
from lakegate.session import cut_lineage, work_path
from lakegate.sources import sinks

#: Names of the gate's columns in the retry job's control table.
CONTROL_NAMES = {"dlq_id": "dlqId", "source_topic": "sourceTopic", "record_type": "recordType", "error_stage": "errorStage",
                 "error_type": "errorType", "error_classification": "errorClassification", "status": "status",
                 "retry_count": "retryCount", "max_retries": "maxRetries", "next_retry_at": "nextRetryAt", "failed_at": "failedAt",
                 "last_retried_at": "lastRetriedAt", "payload_path": "payloadGcsPath", "idempotency_key": "idempotencyKey"}
LETTER = "payload_path string, raw_payload string, error_stage string, failed_hour string"


def control_table(rows: DataFrame) -> DataFrame:
    """The gate's retry-control rows as the retry job reads them."""
    return rows.select(*[F.col(ours).alias(theirs) for ours, theirs in CONTROL_NAMES.items()])


def letters_of(spark: SparkSession, lake: str, selected: DataFrame) -> DataFrame:
    """The stored letters that selected control rows point at.

    A path names the letter's folders, so the join is on them too, and Spark reads only folders with a selected letter.
    """
    parts = F.split("payloadGcsPath", "/")
    wanted = selected.select(F.col("payloadGcsPath").alias("path"), F.element_at(parts, -3).alias("stage"), F.element_at(parts, -2).alias("hour")).distinct()
    wanted = wanted.where("path is not null")
    stored = spark.read.schema(LETTER).json(lake)
    same = ((F.concat(F.lit("error_stage="), F.col("error_stage")) == F.col("stage"))
            & (F.concat(F.lit("failed_hour="), F.col("failed_hour")) == F.col("hour")) & (F.col("payload_path") == F.col("path")))
    folders = wanted.select("stage", "hour").distinct().limit(10_001).collect()
    if len(folders) <= 10_000:  # hours times stages: few, unless letters of years are due at once
        names = [f"{r.stage}/{r.hour}" for r in folders]
        stored = stored.where(F.concat(F.lit("error_stage="), "error_stage", F.lit("/failed_hour="), "failed_hour").isin(names))
    return stored.join(wanted, same).select(F.col("payload_path").alias("payloadGcsPath"), F.col("raw_payload").alias("rawPayload"))


def failed_writes(routed: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Valid messages of a time span as letters whose store write failed."""
    fails = (F.col("route") != "dead") & (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    reason = {"error_stage": "SINK", "error_type": "BQ_TEMP_FAILURE", "error_reason": "Store write failed", "route": "dead"}
    return routed.where(fails).withColumns({name: F.lit(value) for name, value in reason.items()})


def replay_due(spark: SparkSession, control: DataFrame, lake: str, now_ms: int, topics: str) -> tuple[DataFrame, DataFrame]:
    """Send every due letter to its retry topic; the messages sent and the control table afterwards."""
    current = cut_lineage(replay.current_control(control))
    selected = replay.select_retryable_from(current, now_ms, limit=None)
    replayed = cut_lineage(replay.replay_from(selected, letters_of(spark, lake, selected)))
    sent = replayed.where("outcome = 'sent'")
    sinks.publish_messages(sent.select("topic", F.lit(None).cast("string").alias("key"), F.col("message").alias("value")), topics)
    return sent, replay.mark_from(current, replayed, now_ms)


def outage_recovery(spark: SparkSession, root: str, outage_start: str = "2025-10-03 00:00:00", outage_end: str = "2025-10-03 06:00:00",
                    now: str = "2025-10-10 00:00:00", folder: str | None = None) -> DataFrame:
    """The event store after an outage and the retry run that followed it.

    Storing fails for valid messages sent from ``outage_start`` up to ``outage_end``.  They and all rejected messages go to
    the error lake; the retry run at ``now`` brings back what can be retried.
    """
    folder = folder or work_path(spark, "outage")
    start, end, clock = (dt.datetime.fromisoformat(x) for x in (outage_start, outage_end, now))
    now_ms = int(clock.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    routed = cut_lineage(gate.route_messages(gate.read_messages(spark, root)))
    failed = failed_writes(routed, start, end)
    letters = cut_lineage(gate.dead_letters(routed.where("route = 'dead'").unionByName(failed), F.unix_millis("timestamp")))
    gate.write_error_lake(letters, f"{folder}/lake", f"{folder}/lake")
    gate.retry_control_rows(letters, f"{folder}/lake").write.parquet(f"{folder}/control/run=0")

    control = control_table(spark.read.parquet(f"{folder}/control/run=0"))
    sent, marked = replay_due(spark, control, f"{folder}/lake", now_ms, f"{folder}/topics")
    marked.write.parquet(f"{folder}/control_after")
    messages = sent.select(F.lit(None).cast("string").alias("key"), F.col("message").alias("value"), "topic", F.lit(0).alias("partition"),
                           F.monotonically_increasing_id().alias("offset"), F.timestamp_millis(F.lit(now_ms)).alias("timestamp"))
    direct = gate.valid_rows(routed.join(failed.select(*gate.MESSAGE_KEY).distinct(), gate.MESSAGE_KEY, "left_anti"))
    again = gate.valid_rows(gate.route_messages(messages))
    events = direct.withColumn("recovered", F.lit(False)).unionByName(again.withColumn("recovered", F.lit(True)))
    return events.groupBy("record_type", "idempotency_key").agg(
        F.min(F.struct("recovered", "timestamp", "entity", "_event_seconds")).alias("first")).select(
        "record_type", "idempotency_key", "first.entity", F.timestamp_seconds("first._event_seconds").alias("event_time"), "first.recovered")
