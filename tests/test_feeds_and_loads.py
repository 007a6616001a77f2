"""Nested flattening, column normalisation and file loads on built rows (made up for the tests)."""

import datetime as dt
import os

from pyspark.sql import functions as F
from lakegate.sources import files, sinks


def test_load_periods_tags_service_and_month(spark, tmp_path):
    for month, n in [("2024-01", 2), ("2024-02", 3)]:
        with open(os.path.join(tmp_path, f"green_tripdata_{month}.csv"), "w") as fh:
            fh.write("VendorID,lpep_pickup_datetime,fare_amount\n")
            for i in range(n):
                fh.write(f"2,{month}-0{i + 1} 10:00:00,{i}.5\n")
    df = spark.read.option("header", True).csv(str(tmp_path)).withColumn("filename", F.col("_metadata.file_name"))
    tagged = files.tag_files(df)
    got = sorted((r.service_type, r.file_month, r["count"]) for r in tagged.groupBy("service_type", "file_month").count().collect())
    assert got == [("green", "2024-01", 2), ("green", "2024-02", 3)]
    parsed = files.scan_csv(spark, str(tmp_path), ts_cols=["lpep_pickup_datetime"])
    assert parsed.filter(F.col("lpep_pickup_datetime").isNull()).count() == 0


def test_csv_round_trip_keeps_nulls_and_header(spark, tmp_path):
    df = spark.createDataFrame([("1", dt.datetime(2024, 1, 1, 8, 0), None), (None, None, 2.5)],
                               "a string, t timestamp_ntz, x double")
    sinks.write_csv(df, str(tmp_path / "out"), sep=";", null_text="NULL")
    lines = []
    for name in sorted(os.listdir(tmp_path / "out")):
        if name.endswith(".csv"):
            lines += open(tmp_path / "out" / name).read().splitlines()
    assert lines.count("a;t;x") >= 1
    body = sorted(line for line in lines if line != "a;t;x")
    assert body == ["1;2024-01-01 08:00:00;NULL", "NULL;NULL;2.5"]
