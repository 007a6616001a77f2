"""Jobs built on user functions: SQL scalar functions, pandas functions, composed
aggregates, per-group functions and published views."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions import udf
from lakegate.plans import taxi
from lakegate.session import ship_package, work_path
from lakegate.sources.tables import read_table


def sql_scalar_functions(spark: SparkSession, root: str) -> DataFrame:
    """Trip duration in minutes and fare per mile as reusable SQL functions over yellow trips."""
    udf.register_sql_function(
        spark, "trip_duration_minutes", "pickup TIMESTAMP_NTZ, dropoff TIMESTAMP_NTZ", "BIGINT",
        "timestampdiff(MINUTE, date_trunc('minute', pickup), date_trunc('minute', dropoff))")
    udf.register_sql_function(spark, "fare_per_mile", "fare DOUBLE, miles DOUBLE", "DOUBLE",
                              "CASE WHEN miles > 0 THEN round(fare / miles, 2) END")
    read_table(spark, root, "yellow_trips").createOrReplaceTempView("yellow_trips_src")
    return spark.sql("""
        SELECT filename, tpep_pickup_datetime, tpep_dropoff_datetime,
               trip_duration_minutes(tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
               fare_per_mile(fare_amount, trip_distance) AS fare_per_mile
        FROM yellow_trips_src""")


def _tip_band(tips: pd.Series) -> pd.Series:
    return pd.cut(tips, [-float("inf"), 0, 2, 5, float("inf")], labels=["none", "low", "mid", "high"],
                  right=True).astype("string").where(tips.notna(), None)


def _with_tip_share(batch: pd.DataFrame) -> pd.DataFrame:
    total = batch["total_amount"].where(batch["total_amount"] != 0)
    out = batch[["filename", "tpep_pickup_datetime", "tip_amount", "total_amount"]].copy()
    out["tip_share"] = (batch["tip_amount"] / total).round(4)
    return out


def python_row_functions(spark: SparkSession, root: str) -> DataFrame:
    """A per-value pandas function (tip band) and a per-row-batch function (tip share)."""
    y = read_table(spark, root, "yellow_trips").select("filename", "tpep_pickup_datetime", "tip_amount",
                                                       "total_amount")
    shares = udf.map_batches(y, _with_tip_share, "filename string, tpep_pickup_datetime timestamp_ntz, "
                                                  "tip_amount double, total_amount double, tip_share double")
    band = udf.python_function(_tip_band, "string")
    ship_package(spark)
    return shares.withColumn("tip_band", band(F.col("tip_amount")))


def user_aggregate_functions(spark: SparkSession, root: str) -> DataFrame:
    """Composed aggregates per pickup zone: geometric mean fare, fare range, variation, card share."""
    y = read_table(spark, root, "yellow_trips")
    return y.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        udf.geometric_mean("fare_amount").alias("fare_geometric_mean"),
        udf.value_range("fare_amount").alias("fare_range"),
        udf.coefficient_of_variation("fare_amount").alias("fare_variation"),
        udf.share_where(F.col("payment_type") == 1).alias("card_share"))


def _fare_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    fares = pdf["fare_amount"].dropna()
    return pd.DataFrame({"PULocationID": [pdf["PULocationID"].iloc[0]], "n": [len(pdf)], "n_fare": [len(fares)],
                         "fare_sum": [float(fares.sum())], "fare_min": [fares.min() if len(fares) else None],
                         "fare_max": [fares.max() if len(fares) else None]})


def _fare_combine(pdf: pd.DataFrame) -> pd.DataFrame:
    n_fare = int(pdf["n_fare"].sum())
    total = float(pdf["fare_sum"].sum())
    return pd.DataFrame({"PULocationID": [pdf["PULocationID"].iloc[0]], "trips": [int(pdf["n"].sum())],
                         "fare_total": [round(total, 6)], "fare_mean": [total / n_fare if n_fare else None],
                         "fare_min": [pdf["fare_min"].min()], "fare_max": [pdf["fare_max"].max()]})


def apply_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone fare summaries from a pandas function run over salted sub-groups, then combined."""
    y = read_table(spark, root, "yellow_trips").select("PULocationID", "fare_amount", "tpep_pickup_datetime")
    return udf.apply_groups(
        y, ["PULocationID"], _fare_partial,
        "PULocationID string, n long, n_fare long, fare_sum double, fare_min double, fare_max double",
        _fare_combine,
        "PULocationID string, trips long, fare_total double, fare_mean double, fare_min double, fare_max double")


def publish_views(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Publish daily trips per service as a view and as a stored result; refresh recomputes it."""
    green, yellow = taxi.staged(spark, root)
    daily = green.unionByName(yellow).groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "service_type").agg(
        F.count(F.lit(1)).alias("trips"))
    daily.createOrReplaceTempView("daily_trips_view")
    path = out_path or work_path(spark, "daily_trips")
    materialize(daily, path)
    materialize(daily, path)  # a refresh recomputes and replaces the stored result
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str) -> None:
    """Store a query's result; calling it again is the refresh."""
    df.write.mode("overwrite").parquet(path)
