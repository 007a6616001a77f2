"""File sources: headered CSV (plain or gzip), JSON documents, monthly file backfills, seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Monthly file names look like ``<service>_tripdata_<yyyy-MM>.csv.gz``.
FILE_MONTH_PATTERN = r"(\d{4}-\d{2})"
SERVICE_PATTERN = r"^([a-z]+)_tripdata_"


def scan_csv(spark: SparkSession, paths, schema=None, ts_cols=(), ts_format: str = "yyyy-MM-dd HH:mm:ss",
             sep: str = ",", null_text: str | None = None) -> DataFrame:
    """Headered CSV (gzip is detected from the extension); declared schema or one inference pass."""
    reader = spark.read.option("header", True).option("sep", sep)
    if null_text is not None:
        reader = reader.option("nullValue", null_text)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(paths)
    for c in ts_cols:
        df = df.withColumn(c, F.try_to_timestamp(F.col(c).cast("string"), F.lit(ts_format)).cast("timestamp_ntz"))
    return df


def scan_json(spark: SparkSession, paths, record_path: str | None = None, schema=None) -> DataFrame:
    """JSON documents; with ``record_path`` one row per element of that top-level array."""
    reader = spark.read.option("multiLine", True)
    if schema is not None and record_path is None:
        reader = reader.schema(schema)
    df = reader.json(paths)
    if record_path:
        df = df.select(F.explode(F.col(record_path)).alias("_r")).select("_r.*")
    return df


def tag_files(df: DataFrame, filename_col: str = "filename") -> DataFrame:
    """Add ``service_type`` and ``file_month`` parsed from the monthly file name."""
    return df.withColumns({
        "service_type": F.regexp_extract(F.col(filename_col), SERVICE_PATTERN, 1),
        "file_month": F.regexp_extract(F.col(filename_col), FILE_MONTH_PATTERN, 1),
    })


def load_periods(spark: SparkSession, root: str, kind: str, months, schema=None, ts_cols=()) -> DataFrame:
    """Backfill monthly files of one service as one multi-path scan, tagging each row's file."""
    paths = [f"{root.rstrip('/')}/{kind}_tripdata_{m}.csv.gz" for m in months]
    df = scan_csv(spark, paths, schema=schema, ts_cols=ts_cols)
    df = df.withColumn("filename", F.col("_metadata.file_name"))
    return tag_files(df)


def load_seed(spark: SparkSession, path: str, schema) -> DataFrame:
    """A typed lookup from CSV.  Only empty fields are null: text such as ``NA`` stays text."""
    return (spark.read.option("header", True).option("nullValue", None).option("emptyValue", None)
            .schema(schema).csv(path))
