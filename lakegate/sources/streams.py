"""Stream sources: broker topics, or folders of landed message files.

Both give a streaming DataFrame with the broker message columns ``key, value, topic,
partition, offset, timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Topics the gate reads: raw feeds and their retry topics.
GATE_TOPIC_PATTERN = "(raw|retry)_.*"
MESSAGE_SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def read_kafka(spark: SparkSession, servers: str, pattern: str = GATE_TOPIC_PATTERN,
               starting: str = "earliest") -> DataFrame:
    """Subscribe to every topic matching ``pattern`` (needs the Kafka connector on the class path)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribePattern", pattern).option("startingOffsets", starting).load())
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition", "offset",
                      "timestamp")


def read_message_files(spark: SparkSession, path: str, pattern: str | None = GATE_TOPIC_PATTERN,
                       files_per_batch: int | None = 1) -> DataFrame:
    """Landed message files (Parquet) as a stream, one file per micro-batch by default."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(path)
    return df.filter(F.col("topic").rlike(f"^{pattern}$")) if pattern else df
