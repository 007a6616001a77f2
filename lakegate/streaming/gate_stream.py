"""The event quality gate as one restartable Structured Streaming job.

Every micro-batch is parsed once and then written to all outputs: the processed topics (valid records, repeats included),
the dead-letter topic, the error lake, the retry-control table, a typed table for each record type and the JSON-lines
archive.  All of them keep a folder for each batch (``lakegate.streaming.batches``), so a batch that runs again after a
crash replaces what it wrote and doubles nothing.

A valid record is kept if no copy of it was kept within the last two days of broker time.  The kept keys are a table of
their own, split by batch and broker day: a batch reads the days around its own messages, and never its own rows.  So
nothing depends on a watermark, and a record that arrives days late is stored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.plans import events, gate
from lakegate.session import work_path
from lakegate.sources.streams import GATE_TOPIC_PATTERN
from lakegate.sources.tables import ensure_parallelism
from lakegate.streaming.batches import landed_stream, put_batch, read_batches, run_batches

#: A copy this close to a kept one is dropped.
REMEMBER_HOURS = 48
KEY = ["record_type", "idempotency_key"]
KEY_SCHEMA = "record_type string, idempotency_key string, kept_at timestamp, broker_day date"


@dataclass(frozen=True)
class GateOutputs:
    """Where the job stores its results, below one folder."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name not in ("processed", "dead_topic", "error_lake", "retry_control", "kept_keys", "typed", "archive"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / 1_000_000


def _known_keys(spark: SparkSession, path: str, batch_id: int, candidates: DataFrame) -> DataFrame | None:
    """Keys that earlier batches kept in the broker days around the candidates' own."""
    if batch_id == 0:
        return None
    days = candidates.agg(F.min("timestamp").alias("low"), F.max("timestamp").alias("high")).first()
    if days.low is None:
        return None
    reach = F.expr(f"INTERVAL {REMEMBER_HOURS} HOURS")
    near = F.col("broker_day").between(F.to_date(F.lit(days.low) - reach), F.to_date(F.lit(days.high) + reach))
    return read_batches(spark, path, KEY_SCHEMA).where((F.col("batch_id") < batch_id) & near)


def first_copies(valid: DataFrame, known: DataFrame | None) -> DataFrame:
    """The valid records to keep: no copy was kept up to REMEMBER_HOURS before, or after where messages arrive late.

    Only a key's first copy of each hour can be one of them, so a key that repeats without end leaves each task as a
    few rows.  Those are walked in order of broker time.
    """
    order = F.struct("timestamp", "partition", "offset", "topic")
    hourly = valid.groupBy(*KEY, F.date_trunc("hour", "timestamp").alias("hour")).agg(F.min_by(F.struct(*valid.columns), order).alias("copy"))
    by_key = hourly.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(F.col("copy.timestamp").alias("at"), "copy"))).alias("copies"))
    if known is None:
        by_key = by_key.withColumn("kept", F.array().cast("array<timestamp>"))
    else:
        seen = known.groupBy(*KEY).agg(F.collect_list("kept_at").alias("kept"))
        by_key = by_key.join(seen, KEY, "left").withColumn("kept", F.coalesce("kept", F.array().cast("array<timestamp>")))
    close = lambda a, b: F.abs(_seconds(a) - _seconds(b)) <= REMEMBER_HOURS * 3600
    times = F.aggregate(F.transform("copies", lambda c: c["at"]), F.col("kept"),
                        lambda kept, at: F.when(F.exists(kept, lambda k: close(k, at)), kept).otherwise(F.concat(kept, F.array(at))))
    new = by_key.select("copies", F.slice(times, F.size("kept") + 1, F.size(times)).alias("new"))
    chosen = F.filter("copies", lambda c: F.array_contains(F.col("new"), c["at"]))
    # Two hours' first copies never share a time, so a time names one copy.
    return new.select(F.explode(chosen).alias("c")).select("c.copy.*")


def typed_rows(kept: DataFrame, spec: gate.RecordSpec) -> DataFrame:
    """Kept records of one type as a typed table."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in spec.fields)
    rows = kept.where(F.col("record_type") == spec.record_type)
    return rows.select(*gate.MESSAGE_KEY, F.col("timestamp").alias("broker_ts"), "idempotency_key", F.from_json("payload_json", schema).alias("record"))


def start_gate(messages: DataFrame, out: GateOutputs, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the gate on a stream of broker messages."""

    def work(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.select(F.unix_millis("seen_at").alias("ms")).first()
        now = first.ms if first else 0  # a batch without messages still stores its empty results
        routed = gate.route_messages(ensure_parallelism(batch.drop("seen_at"))).persist()
        put_batch(gate.processed_messages(routed), out.processed, batch_id, ["topic"], "json")
        dead = gate.dead_letters(routed, now).persist()
        letter = F.to_json(F.struct(*dead.columns), {"ignoreNullFields": "false"})
        put_batch(dead.select(F.col("dlq_id").alias("key"), letter.alias("value")), out.dead_topic, batch_id, fmt="json")
        put_batch(gate.lake_documents(dead, out.error_lake), out.error_lake, batch_id, gate.LAKE_FOLDERS, "json")
        put_batch(gate.retry_control_rows(dead, out.error_lake), out.retry_control, batch_id)
        valid = gate.valid_rows(routed)
        kept = first_copies(valid, _known_keys(spark, out.kept_keys, batch_id, valid)).persist()
        put_batch(kept.select(*KEY, F.col("timestamp").alias("kept_at"), F.to_date("timestamp").alias("broker_day")), out.kept_keys, batch_id, ["broker_day"])
        for spec in gate.SPECS:
            put_batch(typed_rows(kept, spec).select("*", "record.*").drop("record"), f"{out.typed}/{spec.record_type}", batch_id)
        put_batch(events.archive_lines(kept), out.archive, batch_id, ["source_type"], "text")
        for frame in (kept, dead, routed):
            frame.unpersist()

    # Spark records each batch's time with its offsets, so a repeated batch sees the same one.
    return run_batches(messages.withColumn("seen_at", F.current_timestamp()), work, checkpoint, available_now)


def stored_events(spark: SparkSession, out: GateOutputs) -> DataFrame:
    """The typed tables in the layout of the batch deduplication."""
    found = None
    for spec in gate.SPECS:
        fields = ", ".join(f"`{name}` {kind}" for name, kind in spec.fields)
        # ``timestamp`` is the record's own time; the broker's is ``broker_ts``.
        rows = read_batches(spark, f"{out.typed}/{spec.record_type}",
                            f"topic string, partition int, offset bigint, broker_ts timestamp, idempotency_key string, {fields}")
        record = F.to_json(F.struct(*[name for name, _ in spec.fields]), {"ignoreNullFields": "false"})
        part = rows.select(F.lit(spec.record_type).alias("record_type"), "idempotency_key", *gate.MESSAGE_KEY,
                           F.col(spec.entity_field).alias("entity"), F.timestamp_seconds("timestamp").alias("event_time"), record.alias("payload_json"))
        found = part if found is None else found.unionByName(part)
    return found


def _gate_messages(spark: SparkSession, root: str) -> DataFrame:
    return landed_stream(spark, root, "feed_messages").where(F.col("topic").rlike(f"^{GATE_TOPIC_PATTERN}$"))


def event_gate_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the streaming gate over all landed feed messages and read its typed tables back.

    With the same ``folder`` a later run continues where the last one stopped.
    """
    folder = folder or work_path(spark, "gate_stream")
    out = GateOutputs(f"{folder}/out")
    start_gate(_gate_messages(spark, root), out, f"{folder}/checkpoint").awaitTermination()
    return stored_events(spark, out)


def gate_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Messages per second through the streaming gate with all its outputs, one row for each micro-batch."""
    folder = work_path(spark, "gate_throughput")
    query = start_gate(_gate_messages(spark, root), GateOutputs(f"{folder}/out"), f"{folder}/checkpoint")
    query.awaitTermination()
    slots = spark.sparkContext.defaultParallelism
    rows = [(p.batchId, slots, p.numInputRows, p.batchDuration / 1000, p.numInputRows * 1000 / max(1, p.batchDuration)) for p in query.recentProgress if p.numInputRows]
    return spark.createDataFrame(rows, "batch_id bigint, task_slots int, messages bigint, seconds double, messages_per_second double")
