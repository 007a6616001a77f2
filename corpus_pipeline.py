"""From raw documents to token ids: quality, near duplicates, benchmark passages, credentials, encoding.

Each stage takes (spark, docs, root) and returns a DataFrame, which is stored before the next stage reads it.
``root`` is the folder that holds the tables ``labels`` and ``benchmark`` beside ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import bpe, decontamination, jaccard_join, quality_classifier, secret_scan
from lakegate.session import work_path


def _sized(docs: DataFrame) -> DataFrame:
    """``n_chars`` again after texts have changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _sized(decontamination.remove_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with credentials masked."""
    return _sized(secret_scan.mask_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in place of texts."""
    return bpe.encode_texts(docs, bpe.tokenizer_content())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("credentials", mask_credentials),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the stored result of the last."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
