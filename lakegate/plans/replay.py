"""Dead-letter retry: select due letters, replay their payloads, mark them retried.

The retry-control table may hold a dead letter several times (it is written at least
once); its current state is the row with the highest retry count, then the latest due
time.  Selection is a filter plus a top-100 (``TakeOrderedAndProject``); replay is a
join of at most 100 rows with the error lake, so the lake is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakegate.operators.joins import bounded_broadcast
from lakegate.operators.relational import first_per_key
from lakegate.plans import gate
from lakegate.session import cut_lineage, work_path
from lakegate.sources import sinks
from lakegate.sources.tables import read_table

# Default clock of the registered queries (2025-10-08T00:00:00Z); jobs pass their own.
DEFAULT_NOW_MS = 1759881600000
HOUR_MS = 3600 * 1000
RETRY_BATCH = 100
REPLAYABLE_TYPES = ["aviation", "finance", "geo"]
CONTROL_COLUMNS = ["dlqId", "sourceTopic", "recordType", "errorStage", "errorType", "errorClassification", "status",
                   "retryCount", "maxRetries", "nextRetryAt", "failedAt", "lastRetriedAt", "payloadGcsPath",
                   "idempotencyKey"]


def current_control(control: DataFrame) -> DataFrame:
    """One row per dead letter: highest retryCount, then latest nextRetryAt (grouped max)."""
    c = control.select(*CONTROL_COLUMNS).withColumns({"retryCount": F.col("retryCount").cast("bigint"),
                                                      "maxRetries": F.col("maxRetries").cast("bigint")})
    return first_per_key(c, ["dlqId"], ["retryCount", "nextRetryAt"], descending=("retryCount", "nextRetryAt"))


def due(control: DataFrame, now_ms) -> Column:
    now = now_ms if isinstance(now_ms, Column) else F.lit(now_ms)
    return ((F.col("status") == "RETRYABLE") & (F.col("errorClassification") == "TRANSIENT")
            & (F.col("retryCount") < F.col("maxRetries")) & (F.col("nextRetryAt") <= now))


def select_retryable_from(current: DataFrame, now_ms: int, limit: int | None = RETRY_BATCH) -> DataFrame:
    """Due letters, earliest first; all of them without a ``limit``."""
    picked = current.filter(F.coalesce(due(current, now_ms), F.lit(False)))
    return (picked.orderBy("nextRetryAt", "dlqId").limit(limit) if limit else picked).select(
        "dlqId", "sourceTopic", "recordType", "payloadGcsPath", "retryCount", "maxRetries", "nextRetryAt")


def envelope_text(source_topic: Column, raw_payload: Column) -> Column:
    """``{"sourceTopic": ..., "payload": <raw payload JSON as stored>}`` without re-serialising the payload."""
    head = F.to_json(F.struct(source_topic.alias("sourceTopic")), {"ignoreNullFields": "false"})
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"payload":'), raw_payload, F.lit("}"))


def replay_from(selected: DataFrame, lake: DataFrame) -> DataFrame:
    """Outcome per selected letter: 'sent' with its retry message, 'skipped' or 'missing'."""
    skip = ~F.col("recordType").isin(*REPLAYABLE_TYPES) | F.col("payloadGcsPath").isNull() | (F.col("payloadGcsPath") == "")
    payloads = lake.select(F.col("payloadGcsPath").alias("_path"), F.col("rawPayload").alias("_raw"))
    # The lake keeps only letters that were asked for before anything is grouped, so it is never shuffled for a small
    # selection: Spark sends that to the lake's tasks.
    wanted = selected.select(F.col("payloadGcsPath").alias("_wanted")).distinct()
    hits = payloads.join(bounded_broadcast(wanted), F.col("_path") == F.col("_wanted"), "left_semi").groupBy("_path").agg(F.max("_raw").alias("_raw"))
    found = selected.join(hits, F.col("payloadGcsPath") == F.col("_path"), "left")
    outcome = F.when(skip, F.lit("skipped")).when(F.col("_path").isNull(), F.lit("missing")).otherwise(F.lit("sent"))
    out = found.withColumn("outcome", outcome)
    sent = F.col("outcome") == "sent"
    return out.select(
        "dlqId", "outcome",
        F.when(sent, F.concat(F.lit("retry_"), F.col("recordType"), F.lit("_data"))).alias("topic"),
        F.when(sent, envelope_text(F.col("sourceTopic"), F.col("_raw"))).alias("message"),
        *[c for c in selected.columns if c != "dlqId"])


def mark_from(current: DataFrame, replayed: DataFrame, now_ms: int) -> DataFrame:
    """Count the attempt of every sent letter, stamp it and schedule it an hour later."""
    sent = replayed.filter(F.col("outcome") == "sent").select(F.col("dlqId").alias("_sent"))
    j = current.join(bounded_broadcast(sent), F.col("dlqId") == F.col("_sent"), "left")
    hit = F.col("_sent").isNotNull()
    return j.select(*[
        F.when(hit, F.col("retryCount") + 1).otherwise(F.col("retryCount")).alias("retryCount") if c == "retryCount"
        else F.when(hit, F.lit(now_ms)).otherwise(F.col("lastRetriedAt")).cast("bigint").alias(c) if c == "lastRetriedAt"
        else F.when(hit, F.lit(now_ms + HOUR_MS)).otherwise(F.col("nextRetryAt")).cast("bigint").alias(c)
        if c == "nextRetryAt"
        else F.when(hit, F.lit("RETRIED")).otherwise(F.col("status")).alias(c) if c == "status"
        else F.col(c) for c in CONTROL_COLUMNS])


def _control(spark, root):
    return current_control(read_table(spark, root, "retry_control"))


def _lake(spark, root):
    return read_table(spark, root, "dead_letter_lake")


# Registered queries -------------------------------------------------------------

def select_retryable(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Dead letters due for a retry now, earliest due first, at most 100."""
    return select_retryable_from(_control(spark, root), now_ms)


def replay_dead_letters(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Each selected letter's payload wrapped in a fresh envelope for its retry topic."""
    selected = select_retryable_from(_control(spark, root), now_ms)
    return replay_from(selected, _lake(spark, root)).select("dlqId", "outcome", "topic", "message")


def mark_retried(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Retry control after a replay: sent letters counted, stamped and rescheduled."""
    current = _control(spark, root)
    replayed = replay_from(select_retryable_from(current, now_ms), _lake(spark, root))
    return mark_from(current, replayed, now_ms)


def dlq_retry_cycle(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS, publish_path: str | None = None
                    ) -> DataFrame:
    """Select, replay and mark at one instant; outcome and new control values per selected letter."""
    current = cut_lineage(_control(spark, root))
    replayed = cut_lineage(replay_from(select_retryable_from(current, now_ms), _lake(spark, root)))
    if publish_path:
        sinks.publish_messages(replayed.filter(F.col("outcome") == "sent").select(
            "topic", F.lit(None).cast("string").alias("key"), F.col("message").alias("value")), publish_path)
    marked = mark_from(current, replayed, now_ms)
    return replayed.select("dlqId", "outcome").join(marked, "dlqId").select(
        "dlqId", "outcome", "status", "retryCount", "nextRetryAt", "lastRetriedAt")


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per failure hour, stage, error type and status."""
    rc = read_table(spark, root, "retry_control").distinct()
    hour = F.date_trunc("hour", F.timestamp_millis(F.col("failedAt")))
    return rc.groupBy(hour.alias("failed_hour"), "errorStage", "errorType", "status").agg(
        F.count(F.lit(1)).alias("dead_letters"), F.count_distinct("idempotencyKey").alias("distinct_keys"),
        F.count_if(F.col("status") == "RETRYABLE").alias("retryable"))


def error_lake_retention(spark: SparkSession, root: str, today: str = "2026-01-03", days: int = 90,
                         out_path: str | None = None) -> DataFrame:
    """Keep error-lake rows failed on or after ``today - days`` (null times kept).

    The lake is stored by UTC failure date; the retained table is written as a new
    version that leaves expired day partitions out, and read back with a partition
    filter so expired folders are never read.
    """
    path = out_path or work_path(spark, "error_lake")
    lake = _lake(spark, root).withColumn("failed_date", F.to_date(F.timestamp_millis("failedAt")))
    sinks.write_partitioned(lake, f"{path}/v0", ["failed_date"])
    cutoff = F.date_sub(F.lit(today).cast("date"), days)
    stored = spark.read.parquet(f"{path}/v0")
    kept = stored.filter(F.col("failed_date").isNull() | (F.col("failed_date") >= cutoff))
    sinks.write_partitioned(kept, f"{path}/v1", ["failed_date"])
    return spark.read.parquet(f"{path}/v1").select("dlqId", F.col("failedAt").cast("bigint"), "errorStage")


def replay_to_gate(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Route the replayed messages through the gate again (a stand-in retry topic)."""
    selected = select_retryable_from(_control(spark, root), now_ms)
    sent = replay_from(selected, _lake(spark, root)).filter(F.col("outcome") == "sent")
    # At most RETRY_BATCH rows: numbering them needs no wide window.
    msgs = sent.select(
        "dlqId", F.lit(None).cast("string").alias("key"), F.col("message").alias("value"), "topic",
        F.lit(0).alias("partition"), (F.row_number().over(Window.orderBy("dlqId")) - 1).cast("bigint").alias("offset"),
        F.timestamp_millis(F.lit(now_ms)).alias("timestamp"))
    routed = gate.route_messages(msgs.drop("dlqId"))
    back = routed.join(msgs.select("dlqId", "topic", "partition", "offset"), ["topic", "partition", "offset"])
    return back.select("dlqId", "route", "record_type", "error_reason")
