"""The event quality gate as column expressions over raw broker messages.

Every message is parsed once and gets exactly one route: its record type
(``aviation``, ``finance``, ``geo``) or ``dead``.  The whole gate is a single
map-only projection, so it scales with the number of input splits and needs no
shuffle; only dead letters are numbered per message (a shuffle over dead rows).

Stages, in order:

1. Parse: the value must be one JSON object (duplicate keys count as malformed),
   with a non-blank text ``sourceTopic`` and a non-null ``payload``.
2. Classify: the first record spec whose keys are all present in the payload
   (null values count as present).  The topic plays no part.
3. Validate: the first failing rule of that spec gives the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.json import compact_json, field_text
from lakegate.functions.keys import sha256_key
from lakegate.operators.relational import copy_numbers
from lakegate.sources import sinks
from lakegate.sources.tables import ensure_parallelism, read_table

# Default processing time for dead letters built by the registered queries (epoch ms,
# 2025-10-10T00:00:00Z).  Jobs pass their own ``now``.
DEFAULT_NOW_MS = 1760054400000
# Folder prefix of the error lake named in retry-control rows.
DEFAULT_LAKE_PREFIX = "error-lake/dead_letters"

# Text that is empty after removing characters up to U+0020 counts as blank.
_BLANK = r"^[\x00-\x20]*$"

# Error types retried automatically, and the classifications they map to.
TRANSIENT_ERRORS = ("SINK_TIMEOUT", "BQ_TEMP_FAILURE", "NETWORK_ERROR", "RATE_LIMIT")
MAX_RETRIES = 2
RETRY_DELAY_MS = 15 * 60 * 1000


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(_BLANK)


def _missing(c: Column) -> Column:
    return c.isNull()


def _out_of_range(lo: float, hi: float):
    return lambda c: c.isNotNull() & ((c < lo) | (c > hi))


def _not_positive(c: Column) -> Column:
    return c.isNotNull() & (c <= 0)


def _field(variant: Column, dtype: str) -> Column:
    """A typed field. JSON booleans are no numbers: without the check ``true`` would become 1."""
    value = F.try_variant_get(variant, "$", dtype)
    if dtype == "string":
        return value
    return F.when(F.schema_of_variant(variant) == "BOOLEAN", F.lit(None)).otherwise(value)


def one_json_value(text: Column) -> Column:
    """The only JSON value in a text; null if the text goes on behind it.

    The parser itself stops after the first value, so we let it read a list that ends with the text's hash.  A text can
    close that list early, but it can't hold its own hash.
    """
    mark = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(wrapped, "$[1]", "string") == mark, F.variant_get(wrapped, "$[0]", "variant"))


@dataclass(frozen=True)
class RecordSpec:
    """One record type of the gate: the keys that identify it, its typed fields and rules."""

    record_type: str
    required_keys: tuple
    fields: tuple  # (name, spark type)
    entity_field: str
    rules: tuple  # (reason, field, predicate builder)

    def typed(self, payload: Column) -> Column:
        return F.struct(*[_field(payload[name], dtype).alias(name) for name, dtype in self.fields])

    def reason(self, rec: Column) -> Column:
        return F.coalesce(*[F.when(pred(rec[field]), F.lit(reason)) for reason, field, pred in self.rules])


GEO = RecordSpec(
    "geo",
    ("id", "mag", "place", "timestamp", "lon", "lat", "depth"),
    (("id", "string"), ("mag", "double"), ("place", "string"), ("timestamp", "bigint"),
     ("lon", "double"), ("lat", "double"), ("depth", "double")),
    "id",
    (("Missing or blank id", "id", _blank),
     ("Missing timestamp", "timestamp", _missing),
     ("Missing mag", "mag", _missing),
     ("Missing depth", "depth", _missing),
     ("Missing lat", "lat", _missing),
     ("Missing lon", "lon", _missing),
     ("Latitude out of range", "lat", _out_of_range(-90, 90)),
     ("Longitude out of range", "lon", _out_of_range(-180, 180))),
)

FINANCE = RecordSpec(
    "finance",
    ("symbol", "price", "timestamp"),
    (("symbol", "string"), ("price", "double"), ("volume", "bigint"), ("timestamp", "bigint"),
     ("change_percent", "string")),
    "symbol",
    (("Missing symbol", "symbol", _blank),
     ("Missing price", "price", _missing),
     ("Invalid price", "price", _not_positive),
     ("Missing timestamp", "timestamp", _missing)),
)

AVIATION = RecordSpec(
    "aviation",
    ("icao24", "timestamp"),
    (("icao24", "string"), ("callsign", "string"), ("origin_country", "string"), ("timestamp", "bigint"),
     ("latitude", "double"), ("longitude", "double"), ("velocity", "double")),
    "icao24",
    (("Missing or blank icao24", "icao24", _blank),
     ("Missing timestamp", "timestamp", _missing),
     ("Latitude out of range", "latitude", _out_of_range(-90, 90)),
     ("Longitude out of range", "longitude", _out_of_range(-180, 180))),
)

# Classification order: the first spec whose keys are all present wins.
SPECS = (GEO, FINANCE, AVIATION)
SPEC_BY_TYPE = {s.record_type: s for s in SPECS}

MESSAGE_KEY = ["topic", "partition", "offset"]


def route_messages(raw: DataFrame, specs=SPECS) -> DataFrame:
    """Parse, classify and validate each message; one output row per input row.

    Adds: source_topic, record_type, error_stage, error_type, error_reason, route,
    payload_text (compact payload JSON) and one typed struct column per record type.
    Keeps the message columns key, value, topic, partition, offset, timestamp.
    """
    value = F.col("value")
    variant = one_json_value(value)
    parsed = raw.select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        variant.alias("_v"),
        compact_json(value).alias("_compact"),
    )
    v = F.col("_v")
    topic_v = F.variant_get(v, "$.sourceTopic", "variant")
    payload_v = F.variant_get(v, "$.payload", "variant")
    topic_text = F.try_variant_get(v, "$.sourceTopic", "string")
    is_object = v.isNotNull() & F.col("_compact").startswith("{")
    envelope_ok = (
        is_object
        & (F.schema_of_variant(topic_v) == "STRING")
        & ~_blank(topic_text)
        & payload_v.isNotNull()
        & ~F.is_variant_null(payload_v)
    )
    payload_text = field_text(F.col("_compact"), "payload")
    parsed = parsed.select(
        "*",
        is_object.alias("_is_object"),
        envelope_ok.alias("_envelope_ok"),
        topic_text.alias("_topic_text"),
        F.when(envelope_ok, payload_text).alias("payload_text"),
    )
    parsed = parsed.withColumn("_payload", payload_fields(v, specs))
    payload = F.col("_payload")
    classified = None
    for spec in reversed(specs):
        classified = F.when(payload_has_keys(payload, spec.required_keys), F.lit(spec.record_type)).otherwise(
            classified if classified is not None else F.lit(None).cast("string"))
    parsed = parsed.withColumn("_class", F.when(F.col("_envelope_ok"), classified))
    # Only the matching type's fields are extracted (CASE short-circuits per row).
    parsed = parsed.select(
        "*", *[F.when(F.col("_class") == spec.record_type, spec.typed(payload)).alias(spec.record_type) for spec in specs])
    reason = F.lit(None).cast("string")
    for spec in reversed(specs):
        reason = F.when(F.col("_class") == spec.record_type, spec.reason(F.col(spec.record_type))).otherwise(reason)
    # A column of its own, since the decision asks for it several times.
    parsed = parsed.withColumn("_reason", reason)

    ok = F.col("_envelope_ok")
    cls = F.col("_class")
    reason = F.col("_reason")
    error_stage = (F.when(~ok, F.lit("PARSE")).when(cls.isNull(), F.lit("CLASSIFY"))
                   .when(reason.isNotNull(), F.lit("VALIDATE")))
    decision = F.struct(
        F.when(ok, F.col("_topic_text")).otherwise(F.lit("unknown")).alias("source_topic"),
        F.when(ok & cls.isNotNull(), cls).otherwise(F.lit("unknown")).alias("record_type"),
        error_stage.alias("error_stage"),
        F.when(~ok, F.lit("PARSE_ERROR")).when(cls.isNull(), F.lit("UNKNOWN_TYPE"))
        .when(reason.isNotNull(), F.lit("VALIDATION_ERROR")).alias("error_type"),
        F.when(~ok & ~F.col("_is_object"), F.lit("Malformed JSON"))
        .when(~ok, F.lit("Missing sourceTopic or payload"))
        .when(cls.isNull(), F.lit("Unable to classify message"))
        .otherwise(reason).alias("error_reason"),
        F.when(error_stage.isNull(), cls).otherwise(F.lit("dead")).alias("route"),
    )
    # The decision comes out of a one-element generator.  Filters on the route then stay
    # above it instead of being pushed down and re-evaluating the parse per output.
    return parsed.select(
        "key", "value", "topic", "partition", "offset", "timestamp", "payload_text",
        *[F.when(cls == s.record_type, F.col(s.record_type)).alias(s.record_type) for s in specs],
        F.inline(F.array(decision)),
    )


def payload_fields(variant: Column, specs=SPECS) -> Column:
    """The payload's values under all names that the specs know, in one pass over the payload.

    A missing name gives null, and a JSON null stays a value.
    """
    names = dict.fromkeys(name for spec in specs for name in (*spec.required_keys, *(name for name, _ in spec.fields)))
    return F.try_variant_get(variant, "$.payload", f"struct<{', '.join(f'`{name}` variant' for name in names)}>")


def payload_has_keys(payload: Column, keys) -> Column:
    """Every key is present in the payload object; a JSON null value still counts as present."""
    out = F.lit(True)
    for k in keys:
        out = out & payload[k].isNotNull()
    return out


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw broker messages, spread over at least the cluster's parallelism (parsing is CPU-bound)."""
    return ensure_parallelism(read_table(spark, root, "feed_messages"))


def valid_key(spec: RecordSpec) -> Column:
    """Idempotency key of a valid record: SHA-256 of ``type|type|`` plus the compact payload."""
    return F.sha2(F.concat(F.lit(f"{spec.record_type}|{spec.record_type}|"), F.col("payload_text")), 256)


def typed_records(routed: DataFrame, spec: RecordSpec, broker_time: bool = False) -> DataFrame:
    """Valid records of one type with their typed fields and idempotency key.

    With ``broker_time`` the message's broker timestamp is kept as ``broker_ts``.
    """
    rec = F.col(spec.record_type)
    extra = [F.col("timestamp").alias("broker_ts")] if broker_time else []
    return routed.filter(F.col("route") == spec.record_type).select(
        *MESSAGE_KEY,
        *[rec[name].alias(name) for name, _ in spec.fields],
        valid_key(spec).alias("idempotency_key"),
        *extra,
    )


def dead_letters(routed: DataFrame, now_ms: int | Column = DEFAULT_NOW_MS) -> DataFrame:
    """Dead-letter records for every rejected message (never deduplicated), failed at ``now_ms``.

    ``dlq_id`` is derived from the message position and the copy number among identical
    copies, so it is unique per row and stable across reruns.  Copies are numbered per
    input partition and offset by group counts, so many copies of one message never meet
    in one task.
    """
    dead = routed.filter(F.col("route") == "dead")
    raw_payload = F.when(F.col("error_stage") == "PARSE", F.col("value")).otherwise(F.col("payload_text"))
    classification = (
        F.when(F.col("error_type").isin(*TRANSIENT_ERRORS), F.lit("TRANSIENT"))
        .when(F.col("error_type") == "UNKNOWN_TYPE", F.lit("MANUAL_REVIEW"))
        .otherwise(F.lit("PERMANENT"))
    )
    failed_at = (now_ms if isinstance(now_ms, Column) else F.lit(now_ms)).cast("bigint")
    dead = dead.select("*", raw_payload.alias("raw_payload"), classification.alias("error_classification"), failed_at.alias("failed_at"))
    dead = copy_numbers(dead, MESSAGE_KEY, "value", "_copy")
    return dead.select(
        F.md5(F.concat_ws("|", F.lit("dlq"), "topic", "partition", "offset", "_copy")).alias("dlq_id"),
        *MESSAGE_KEY,
        "source_topic", "record_type", "error_stage", "error_type", "error_reason", "error_classification",
        "raw_payload",
        sha256_key(["source_topic", "record_type", "raw_payload"]).alias("idempotency_key"),
        F.when(F.col("error_classification") == "TRANSIENT", F.lit("RETRYABLE"))
        .when(F.col("error_classification") == "MANUAL_REVIEW", F.lit("MANUAL_REVIEW"))
        .otherwise(F.lit("FAILED_PERMANENT")).alias("status"),
        F.lit(0).cast("int").alias("retry_count"),
        F.lit(MAX_RETRIES).cast("int").alias("max_retries"),
        F.when(F.col("error_classification") == "TRANSIENT", F.col("failed_at") + RETRY_DELAY_MS)
        .cast("bigint").alias("next_retry_at"),
        "failed_at",
        F.lit(None).cast("bigint").alias("last_retried_at"),
    )


def lake_folder(stage: Column, failed_at_ms: Column) -> Column:
    """``error_stage=<stage>/failed_hour=<yyyy-MM-dd--HH>`` for a dead letter."""
    stage_text = F.coalesce(F.lower(stage), F.lit("unknown"))
    hour = F.date_format(F.timestamp_millis(failed_at_ms), "yyyy-MM-dd--HH")
    return F.concat(F.lit("error_stage="), stage_text, F.lit("/failed_hour="), hour)


def payload_path(lake: str = DEFAULT_LAKE_PREFIX) -> Column:
    """Names a dead letter in the error lake by its folders and id. The lake's documents carry it too."""
    return F.concat(F.lit(lake.rstrip("/") + "/"), lake_folder(F.col("error_stage"), F.col("failed_at")), F.lit("/"), F.col("dlq_id"), F.lit(".json"))


def retry_control_rows(dead: DataFrame, lake_prefix: str = DEFAULT_LAKE_PREFIX) -> DataFrame:
    """Control rows for new dead letters: no reason or payload, plus the payload's lake path."""
    return dead.select(
        "dlq_id", "source_topic", "record_type", "error_stage", "error_type", "error_classification", "status",
        "retry_count", "max_retries", "next_retry_at", "failed_at", "last_retried_at",
        payload_path(lake_prefix).alias("payload_path"),
        "idempotency_key",
        F.lit(None).cast("timestamp").alias("failed_at_ts"),
    )


def valid_rows(routed: DataFrame, specs=SPECS) -> DataFrame:
    """All valid records in one projection (no union of per-type scans).

    Columns: record_type, idempotency_key, the message key and broker time, entity,
    ``_event_seconds`` (payload time) and ``payload_json`` (the typed fields as JSON).
    """
    def by_type(build):
        out = F.lit(None)
        for spec in specs:
            out = F.when(F.col("route") == spec.record_type, build(spec)).otherwise(out)
        return out

    valid = routed.filter(F.col("route").isin(*[s.record_type for s in specs]))
    return valid.select(
        F.col("route").alias("record_type"),
        F.sha2(F.concat(F.col("route"), F.lit("|"), F.col("route"), F.lit("|"), F.col("payload_text")), 256)
        .alias("idempotency_key"),
        *MESSAGE_KEY, "timestamp",
        by_type(lambda sp: F.col(sp.record_type)[sp.entity_field]).cast("string").alias("entity"),
        by_type(lambda sp: F.col(sp.record_type)["timestamp"]).cast("bigint").alias("_event_seconds"),
        by_type(lambda sp: F.to_json(F.col(sp.record_type), {"ignoreNullFields": "false"})).cast("string")
        .alias("payload_json"),
    )


def deduplicate_valid(routed: DataFrame, specs=SPECS) -> DataFrame:
    """Valid records of all types, first copy per (record_type, idempotency_key) by broker time.

    A grouped ``min_by`` keeps the earliest copy.  It aggregates map-side before the
    shuffle, so a key repeated millions of times costs one row per task, not one task.
    """
    union = valid_rows(routed, specs)
    order = F.struct("timestamp", "partition", "offset", "topic")
    kept = union.groupBy("record_type", "idempotency_key").agg(
        F.min_by(F.struct("topic", "partition", "offset", "entity", "_event_seconds", "payload_json"), order)
        .alias("k")
    )
    return kept.select(
        "record_type", "idempotency_key",
        F.col("k.topic").alias("topic"), F.col("k.partition").alias("partition"), F.col("k.offset").alias("offset"),
        F.col("k.entity").alias("entity"),
        F.timestamp_seconds(F.col("k._event_seconds")).alias("event_time"),
        F.col("k.payload_json").alias("payload_json"),
    )


def stored_records(deduped: DataFrame, spec: RecordSpec) -> DataFrame:
    """Typed fields of the kept records of one type, decoded from ``payload_json``."""
    schema = ", ".join(f"`{n}` {t}" for n, t in spec.fields)
    return deduped.filter(F.col("record_type") == spec.record_type).select(
        F.from_json("payload_json", schema).alias("r")
    ).select("r.*")


# Registered queries -------------------------------------------------------------

def gate_route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Route every raw feed message to one of aviation, finance, geo or dead."""
    routed = route_messages(read_messages(spark, root))
    return routed.select(*MESSAGE_KEY, "route", "source_topic", "record_type", "error_stage", "error_type",
                         "error_reason")


def gate_aviation_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed aviation records that pass the gate, before deduplication."""
    return typed_records(route_messages(read_messages(spark, root)), AVIATION)


def gate_finance_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed finance quotes that pass the gate, before deduplication."""
    return typed_records(route_messages(read_messages(spark, root)), FINANCE)


def gate_geo_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed earthquake records that pass the gate, before deduplication."""
    return typed_records(route_messages(read_messages(spark, root)), GEO)


def gate_dead_letters(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Dead-letter records with classification, status and retry schedule."""
    return dead_letters(route_messages(read_messages(spark, root)), now_ms)


def gate_retry_control(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Retry-control rows for the new dead letters."""
    return retry_control_rows(dead_letters(route_messages(read_messages(spark, root)), now_ms))


def valid_events_deduped(spark: SparkSession, root: str) -> DataFrame:
    """Valid records of all types, the first copy of each idempotency key kept."""
    return deduplicate_valid(route_messages(read_messages(spark, root)))


def processed_messages(routed: DataFrame, specs=SPECS) -> DataFrame:
    """Valid records as keyed JSON messages for ``processed_<type>_data`` (before deduplication)."""
    v = valid_rows(routed, specs)
    return v.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.concat(F.lit("processed_"), F.col("record_type"), F.lit("_data")).alias("topic"),
        F.col("entity").alias("key"), F.col("payload_json").alias("value"))


LAKE_FOLDERS = ["error_stage", "failed_hour"]


def lake_documents(dead: DataFrame, lake_prefix: str = DEFAULT_LAKE_PREFIX) -> DataFrame:
    """Whole dead letters with their path and the values of their folders; ``stage`` keeps the stage as it was."""
    return dead.withColumn("payload_path", payload_path(lake_prefix)).withColumnRenamed("error_stage", "stage").withColumns({
        "error_stage": F.coalesce(F.lower("stage"), F.lit("unknown")),
        "failed_hour": F.date_format(F.timestamp_millis("failed_at"), "yyyy-MM-dd--HH"),
    })


def write_error_lake(dead: DataFrame, path: str, lake_prefix: str = DEFAULT_LAKE_PREFIX) -> None:
    """Whole dead letters as JSON documents under ``error_stage=<stage>/failed_hour=<hour>``."""
    (sinks.rebalance(lake_documents(dead, lake_prefix), LAKE_FOLDERS).write.mode("append")
     .option("ignoreNullFields", "false").partitionBy(*LAKE_FOLDERS).json(path))


def publish_processed_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid records serialised as keyed JSON messages for the processed topics."""
    return processed_messages(route_messages(read_messages(spark, root)))


def error_lake_write(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS, out_path: str | None = None
                     ) -> DataFrame:
    """Store every dead letter in the error lake; read the lake back with its folder values."""
    from lakegate.session import work_path

    path = out_path or work_path(spark, "error_lake")
    write_error_lake(dead_letters(route_messages(read_messages(spark, root)), now_ms), path)
    back = spark.read.schema("dlq_id string, idempotency_key string, error_stage string, failed_hour string").json(path)
    return back.select("error_stage", "failed_hour", "dlq_id", "idempotency_key")
