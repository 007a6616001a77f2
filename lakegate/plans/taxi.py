"""Taxi trip warehouse: staging, union, deduplication, the star schema and its marts.

Layered like a warehouse project: ``stage_*`` casts and renames landed file lines,
``union_trips`` stacks services, ``enrich_trips`` removes repeated trips and adds ids and
payment labels, ``build_trip_fact`` joins the zone dimension twice.  Dimensions are tiny
lookups and are broadcast only after their size is proven; the fact never shuffles for
a join.  Deduplication is a grouped ``min`` of a struct, which combines map-side, so the
hot pickup zone does not become one huge task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakegate.functions.keys import surrogate_key
from lakegate.functions.types import schema
from lakegate.operators import checks, incremental
from lakegate.operators.joins import bounded_broadcast
from lakegate.session import cut_lineage, work_path
from lakegate.sources import sinks
from lakegate.sources.tables import read_table

MONEY = "decimal(38,9)"
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]

STAGED_COLUMNS = [
    ("vendor_id", "int"), ("rate_code_id", "int"), ("pickup_location_id", "int"), ("dropoff_location_id", "int"),
    ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", MONEY), ("trip_type", "int"), ("fare_amount", MONEY),
    ("extra", MONEY), ("mta_tax", MONEY), ("tip_amount", MONEY), ("tolls_amount", MONEY), ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY), ("total_amount", MONEY), ("payment_type", "int"), ("service_type", "string"),
]

# The enforced 27-column contract of the trip fact table.
TRIP_FACT_COLUMNS = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"), ("rate_code_id", "int"),
    ("pickup_location_id", "int"), ("pickup_borough", "string"), ("pickup_zone", "string"),
    ("dropoff_location_id", "int"), ("dropoff_borough", "string"), ("dropoff_zone", "string"),
    ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", MONEY), ("trip_type", "int"), ("trip_duration_minutes", "bigint"),
    ("fare_amount", MONEY), ("extra", MONEY), ("mta_tax", MONEY), ("tip_amount", MONEY), ("tolls_amount", MONEY),
    ("ehail_fee", MONEY), ("improvement_surcharge", MONEY), ("total_amount", MONEY), ("payment_type", "int"),
    ("payment_type_description", "string"),
]
TRIP_FACT_CONTRACT = schema(TRIP_FACT_COLUMNS)
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
# Text standing in for a null key part in trip ids.
NULL_KEY_TEXT = "__null_key_part__"

# Vendor codes and their names.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

_INT_TEXT = r"^[+-]?[0-9]+$"


def strict_int(c: Column, what: str) -> Column:
    """Cast text to int; text that is not a plain integer stops the job."""
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c.rlike(_INT_TEXT), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot cast {what} to int: "), c)).cast("int"))


def safe_int(c: Column) -> Column:
    """Cast to int, null when the text is not a plain integer (surrounding spaces included)."""
    text = c.cast("string")
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def stage_trips_from(raw: DataFrame, service: str) -> DataFrame:
    """Cast and rename one service's landed lines; rows without a vendor are dropped."""
    green = service.lower() == "green"
    prefix = "lpep" if green else "tpep"
    to_int = (lambda c, n: safe_int(c)) if green else strict_int
    money = {c: F.col(c).try_cast(MONEY) for c in MONEY_COLUMNS if c in raw.columns}
    cols = {
        "vendor_id": to_int(F.col("VendorID"), "VendorID"),
        "rate_code_id": to_int(F.col("RatecodeID"), "RatecodeID"),
        "pickup_location_id": to_int(F.col("PULocationID"), "PULocationID"),
        "dropoff_location_id": to_int(F.col("DOLocationID"), "DOLocationID"),
        "pickup_datetime": F.col(f"{prefix}_pickup_datetime").cast("timestamp_ntz"),
        "dropoff_datetime": F.col(f"{prefix}_dropoff_datetime").cast("timestamp_ntz"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": F.col("passenger_count").cast("int"),
        "trip_distance": F.col("trip_distance").try_cast(MONEY),
        "trip_type": safe_int(F.col("trip_type")) if green else F.lit(1),
        "ehail_fee": money["ehail_fee"] if green else F.lit(0).cast(MONEY),
        "payment_type": safe_int(F.col("payment_type")) if green else F.col("payment_type").cast("int"),
        "service_type": F.lit("Green" if green else "Yellow"),
    }
    for c in MONEY_COLUMNS:
        cols.setdefault(c, money.get(c))
    return raw.filter(F.col("VendorID").isNotNull()).select(
        *[cols[n].cast(t).alias(n) for n, t in STAGED_COLUMNS])


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    return green.unionByName(yellow)


def dedupe_first_struct(df: DataFrame, keys, order_cols) -> DataFrame:
    """One row per key: the smallest by ``order_cols`` (nulls last), then the rest ascending.

    A grouped ``min`` over a struct: partial aggregation runs before the shuffle.  The struct that orders the rows
    also holds their values, so each value is sorted and shuffled once.
    """
    order = [*order_cols, *(c for c in df.columns if c not in keys and c not in order_cols)]
    packed = F.struct(*[x for i, c in enumerate(order) for x in (F.col(c).isNull().alias(f"null{i}"), F.col(c).alias(f"value{i}"))])
    kept = df.groupBy(*keys).agg(F.min(packed).alias("m"))
    return kept.select(*keys, *[F.col(f"m.value{i}").alias(c) for i, c in enumerate(order)]).select(*df.columns)


def enrich_trips(unioned: DataFrame, payment_types: DataFrame, by_month: bool = False) -> DataFrame:
    """Deduplicate on the trip key, add the trip id and the payment description.

    ``by_month`` brings the trips of a pickup month together, for tables stored by month.  This happens before ids and
    names are added, while rows are small.
    """
    kept = dedupe_first_struct(unioned, TRIP_KEY, ["dropoff_datetime"])
    if by_month:
        kept = sinks.rebalance(kept.withColumn("_month", F.trunc(F.col("pickup_datetime").cast("date"), "month")), ["_month"])
    pay = bounded_broadcast(payment_types.select(F.col("payment_type").alias("_pt"),
                                                 F.col("description").alias("_desc")))
    pt = F.coalesce(F.col("payment_type"), F.lit(0))
    out = kept.withColumn("payment_type", pt).join(pay, F.col("payment_type") == F.col("_pt"), "left")
    return out.select(
        *[c for c, _ in STAGED_COLUMNS],
        surrogate_key(TRIP_KEY, sep="-", null_text=NULL_KEY_TEXT).alias("trip_id"),
        F.coalesce(F.col("_desc"), F.lit("Unknown")).alias("payment_type_description"),
    )


def dim_zones_from(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("LocationID").cast("int").alias("location_id"), F.col("Borough").alias("borough"),
                        F.col("Zone").alias("zone"), "service_zone")


def minutes_crossed(a: Column, b: Column) -> Column:
    """Minute boundaries crossed from a to b (both truncated first; negative if b < a)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", a), F.date_trunc("minute", b)).cast("bigint")


def join_trip_zones(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Join the zone dimension for pickup and dropoff; unmatched trips stay."""
    dz = dim_zones_from(zones)
    pu = bounded_broadcast(dz.select(F.col("location_id").alias("_pu_id"), F.col("borough").alias("pickup_borough"),
                                     F.col("zone").alias("pickup_zone")))
    do = bounded_broadcast(dz.select(F.col("location_id").alias("_do_id"), F.col("borough").alias("dropoff_borough"),
                                     F.col("zone").alias("dropoff_zone")))
    return (enriched.join(pu, F.col("pickup_location_id") == F.col("_pu_id"), "left")
            .join(do, F.col("dropoff_location_id") == F.col("_do_id"), "left").drop("_pu_id", "_do_id")
            .withColumn("trip_duration_minutes", minutes_crossed(F.col("pickup_datetime"), F.col("dropoff_datetime"))))


def build_trip_fact(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """The trip fact in the column order of its contract; a missing, extra or mistyped column stops the build."""
    fact = checks.enforce_contract(join_trip_zones(enriched, zones), TRIP_FACT_CONTRACT)
    return fact.select(*TRIP_FACT_CONTRACT.fieldNames())


def _raw(spark, root, name, files=None):
    df = read_table(spark, root, name)
    if files is not None:
        df = df.filter(F.col("filename").isin(*files) if isinstance(files, (list, tuple)) else files)
    return df


def staged(spark: SparkSession, root: str, file_filter=None):
    green = stage_trips_from(_raw(spark, root, "green_trips", file_filter), "green")
    yellow = stage_trips_from(_raw(spark, root, "yellow_trips", file_filter), "yellow")
    return green, yellow


def unioned(spark: SparkSession, root: str, file_filter=None) -> DataFrame:
    return union_trips(*staged(spark, root, file_filter))


def enriched(spark: SparkSession, root: str, file_filter=None) -> DataFrame:
    return enrich_trips(unioned(spark, root, file_filter), read_table(spark, root, "payment_types"))


def trip_fact_table(spark: SparkSession, root: str, file_filter=None) -> DataFrame:
    return build_trip_fact(enriched(spark, root, file_filter), read_table(spark, root, "taxi_zones"))


def month_files(month: str) -> Column:
    """Rows landed from the monthly files of ``month`` (``yyyy-MM``), any service."""
    return F.col("filename").contains(f"_{month}.")


def monthly_revenue(fact: DataFrame) -> DataFrame:
    zone = F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone"))
    sums = [F.sum(c).cast(MONEY).alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}")
            for c in MONEY_COLUMNS]
    return fact.groupBy(zone.alias("pickup_zone"),
                        F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("revenue_month"),
                        "service_type").agg(
        *sums,
        F.count("trip_id").alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance"),
    )


def in_period(c: Column, start: str, end: str) -> Column:
    """Half-open ``[start, end)``; never ``between``."""
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


# Registered queries -------------------------------------------------------------

def stage_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips (rename, cast, drop rows without a vendor)."""
    green, yellow = staged(spark, root)
    return green.unionByName(yellow)


def stage_fhv(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Staged for-hire trips of one year with safely parsed text times."""
    raw = read_table(spark, root, "fhv_trips")
    fmt = "yyyy-MM-dd HH:mm:ss"

    def parse(c):
        return F.try_to_timestamp(F.col(c), F.lit(fmt)).cast("timestamp_ntz")

    def rint(c):
        return F.round(F.col(c)).cast("int")

    out = raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num",
        parse("pickup_datetime").alias("pickup_datetime"),
        parse("dropOff_datetime").alias("dropoff_datetime"),
        rint("PUlocationID").alias("pickup_location_id"),
        rint("DOlocationID").alias("dropoff_location_id"),
        rint("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )
    return out.filter(F.year("pickup_datetime") == year)


def trips_unioned(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips in one table."""
    return unioned(spark, root)


def trips_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trips with trip id and payment description."""
    return enriched(spark, root)


def trip_fact(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact table under its 27-column contract."""
    return trip_fact_table(spark, root)


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension from the zone lookup."""
    return dim_zones_from(read_table(spark, root, "taxi_zones"))


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendor dimension from the distinct vendor ids of the trip fact."""
    names = F.create_map(*[x for k, v in VENDOR_NAMES.items() for x in (F.lit(k), F.lit(v))])
    ids = trip_fact(spark, root).select("vendor_id").distinct()
    return ids.select("vendor_id", F.try_element_at(names, F.col("vendor_id")).alias("vendor_name"))


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue by pickup zone and service."""
    return monthly_revenue(trip_fact(spark, root))


def trip_fact_incremental(spark: SparkSession, root: str, first_month: str = "2024-01") -> DataFrame:
    """Refresh a January-only trip fact with newer trips from all files (merge on trip_id)."""
    # Both sides are read several times (key check, bound, anti join): build each once.
    target = cut_lineage(trip_fact_table(spark, root, month_files(first_month)))
    source = cut_lineage(incremental.newer_than_target(trip_fact(spark, root), target, "pickup_datetime"))
    return incremental.upsert(target, source, ["trip_id"])


def daily_trips_report(spark: SparkSession, root: str, start: str = "2024-01-01",
                       end: str = "2024-04-01") -> DataFrame:
    """Trips, total and mean fare per day, taxi type and payment type in ``[start, end)``."""
    fact = trip_fact(spark, root).filter(in_period(F.col("pickup_datetime"), start, end))
    return fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "service_type",
                        "payment_type_description").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("fare_amount").cast(MONEY).alias("total_fare"),
        F.round(F.avg("fare_amount"), 2).cast("decimal(38,2)").alias("avg_fare"),
    )


def trips_interval_refresh(spark: SparkSession, root: str, start: str = "2024-02-10",
                           end: str = "2024-02-20") -> DataFrame:
    """Replace ``[start, end)`` of a January+February staged table with a recomputation."""
    jan_feb = month_files("2024-01") | month_files("2024-02")
    target = unioned(spark, root, jan_feb)
    recomputed = unioned(spark, root).filter(in_period(F.col("pickup_datetime"), start, end))
    out = incremental.replace_interval(target, recomputed, "pickup_datetime", start, end)
    return out.select("service_type", "vendor_id", "pickup_datetime", "pickup_location_id", "total_amount")


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Longest yellow trip in fractional hours."""
    y = read_table(spark, root, "yellow_trips")
    secs = (F.unix_micros(F.col("tpep_dropoff_datetime").cast("timestamp"))
            - F.unix_micros(F.col("tpep_pickup_datetime").cast("timestamp"))) / 1e6
    return y.agg(F.max(secs / 3600.0).alias("max_hours"))


def top_pickup_zones(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-04-01",
                     k: int = 5) -> DataFrame:
    """The k pickup zones with the highest revenue in ``[start, end)``."""
    fact = trip_fact(spark, root).filter(in_period(F.col("pickup_datetime"), start, end))
    groups = fact.groupBy(F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone")).agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("trips"))
    top = groups.orderBy(F.desc_nulls_last("revenue"), F.asc("pickup_zone")).limit(k)
    # k rows at most: numbering them needs no wide window.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue"), F.asc("pickup_zone")))
    return top.select(rank.cast("int").alias("rank"), "pickup_zone", "revenue", "trips")


def largest_tip_dropoff(spark: SparkSession, root: str, zone: str = "Yael North",
                        month: str = "2024-01") -> DataFrame:
    """Dropoff zone of the largest-tip trip picked up in ``zone`` during ``month``."""
    green = read_table(spark, root, "green_trips")
    zones = bounded_broadcast(read_table(spark, root, "taxi_zones").select("LocationID", "Zone"))
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    period = (F.col("lpep_pickup_datetime") >= start) & (F.col("lpep_pickup_datetime") < F.timestamp_add("MONTH", F.lit(1), start))
    pu_ids = zones.filter(F.col("Zone") == zone).select(F.col("LocationID").alias("_pu"))
    trips = green.filter(period).join(F.broadcast(pu_ids), safe_int(F.col("PULocationID")) == F.col("_pu"), "left_semi")
    with_do = trips.join(zones, safe_int(F.col("DOLocationID")) == zones["LocationID"], "left")
    best = with_do.agg(F.min_by(F.struct(F.col("tip_amount"), F.col("Zone")),
                                F.struct(F.col("tip_amount").isNull(), (-F.col("tip_amount")).alias("t"),
                                         F.col("Zone").isNull(), F.col("Zone")))
                       .alias("b"))
    return best.select(F.col("b.tip_amount").alias("tip_amount"), F.col("b.Zone").alias("dropoff_zone"))


def lookup_seed_load(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Zone and payment lookups stored as typed tables; ``N/A``, ``NA`` and ``Unknown`` stay text.

    Both keys are checked unique and not null before the tables are written; the stored
    zone table is returned.
    """
    from lakegate.session import work_path

    path = out_path or work_path(spark, "lookups")
    zones = read_table(spark, root, "taxi_zones").select(
        F.col("LocationID").cast("int").alias("locationid"), F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"), "service_zone")
    payments = read_table(spark, root, "payment_types").select(F.col("payment_type").cast("int"), "description")
    for name, df, key in [("taxi_zone_lookup", zones, "locationid"), ("payment_type_lookup", payments, "payment_type")]:
        bad = checks.check_not_null(df, key).limit(1).count() + checks.check_unique(df, key).limit(1).count()
        if bad:
            raise checks.ContractError(f"{name}: key {key} is null or repeated")
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/taxi_zone_lookup")


def trip_fact_tests(fact: DataFrame, zones: DataFrame, revenue: DataFrame) -> DataFrame:
    """Data tests of the star schema: (model, test_name, column_name, failures)."""
    dz = dim_zones_from(zones)
    rows = [
        ("trip_fact", "not_null", "trip_id", checks.check_not_null(fact, "trip_id")),
        ("trip_fact", "unique", "trip_id", checks.check_unique(fact, "trip_id")),
        ("trip_fact", "relationships", "pickup_location_id",
         checks.check_relationship(fact, F.col("pickup_location_id"), dz, "location_id")),
        ("trip_fact", "relationships", "dropoff_location_id",
         checks.check_relationship(fact, F.col("dropoff_location_id"), dz, "location_id")),
        ("monthly_zone_revenue", "unique_combination", "pickup_zone, revenue_month, service_type",
         checks.check_unique(revenue, ["pickup_zone", "revenue_month", "service_type"])),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(m).alias("model"), F.lit(t).alias("test_name"), F.lit(c).alias("column_name"), "failures")
        for m, t, c, df in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def taxi_marts_build(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build and store the trip fact (contract enforced) and the revenue mart, then test them."""
    from lakegate.session import work_path

    path = out_path or work_path(spark, "taxi_marts")
    zones = read_table(spark, root, "taxi_zones")
    trip_fact_table(spark, root).write.mode("overwrite").parquet(f"{path}/fct_trips")
    fact = spark.read.parquet(f"{path}/fct_trips")
    monthly_revenue(fact).write.mode("overwrite").parquet(f"{path}/fct_monthly_zone_revenue")
    revenue = spark.read.parquet(f"{path}/fct_monthly_zone_revenue")
    return trip_fact_tests(fact, zones, revenue)


def trip_fact_month_read(spark: SparkSession, root: str, month: str = "2024-02", out_path: str | None = None
                         ) -> DataFrame:
    """Store the trip fact by pickup month and read one month back.

    The read filters on the partition column, so only that month's folder is listed and
    scanned; on a table of many months the scan shrinks in proportion.
    """
    from lakegate.session import work_path
    from lakegate.sources import sinks

    path = out_path or work_path(spark, "fct_trips_by_month")
    fact = trip_fact(spark, root).withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
    sinks.write_partitioned(fact, path, ["pickup_month"], cluster_by=["pickup_location_id"])
    back = spark.read.parquet(path).filter(F.col("pickup_month") == month)
    return back.select(*TRIP_FACT_CONTRACT.fieldNames())


def trips_by_zone_range(spark: SparkSession, root: str, start: int = 1, end: int = 271, interval: int = 30, out_path: str | None = None) -> DataFrame:
    """Store all trips in partitions by ranges of pickup location id; trips and amounts of each partition."""
    path = out_path or work_path(spark, "trips_by_zone")
    ranges = sinks.IntegerRanges("pickup_location_id", start, end, interval)
    ranges.write(unioned(spark, root), path)
    kind = F.when(F.col("value_range").isin("null", "outside"), F.col("value_range")).otherwise("range")
    return read_zone_ranges(spark, path).groupBy(kind.alias("partition_kind"), F.expr("try_cast(value_range as int)").alias("range_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(38,9)").alias("total_amount"))


def read_zone_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Trips as :func:`trips_by_zone_range` stores them; ``value_range`` is text, as some folders have no number."""
    kinds = ", ".join(f"{name} {kind}" for name, kind in STAGED_COLUMNS)
    return spark.read.schema(f"{kinds}, value_range string").parquet(path)


def monthly_revenue_refresh(spark: SparkSession, root: str, start: str = "2024-02-01", end: str = "2024-04-01", batch: str = "month",
                            path: str | None = None) -> DataFrame:
    """Rebuild the months in ``[start, end)`` of a stored revenue mart that was built from the January files only.

    Each month replaces its own partition, so other months keep their rows even where later files have more trips for
    them.  The whole mart is returned.
    """
    path = path or work_path(spark, "revenue_by_month")
    mart = monthly_revenue(trip_fact_table(spark, root, month_files("2024-01")))
    sinks.write_partitioned(mart, path, ["revenue_month"])
    # the period reaches the scan through the trip key, so trips of other months are not deduplicated
    fresh = monthly_revenue(trip_fact(spark, root).filter(in_period(F.col("pickup_datetime"), start, end)))
    incremental.rebuild_batches(path, "revenue_month", "month", fresh, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end), batch)
    return spark.read.schema(mart.schema).parquet(path).select(*mart.columns)


def trip_fact_late_merge(spark: SparkSession, root: str, since: str = "2024-01-15 00:00:00", path: str | None = None) -> DataFrame:
    """Merge all trips picked up at or after ``since`` into a stored trip fact that was built from the January files only.

    A load that takes only trips newer than the newest stored one misses those delivered late; this one looks back to
    ``since``.  The fact is stored by pickup month, and only months from ``since`` on are read and written again.
    """
    path = path or work_path(spark, "fct_trips_late")
    payments, zones = read_table(spark, root, "payment_types"), read_table(spark, root, "taxi_zones")
    month = F.date_format("pickup_datetime", "yyyy-MM")
    columns = TRIP_FACT_CONTRACT.fieldNames()

    def fact(trips: DataFrame) -> DataFrame:
        return build_trip_fact(enrich_trips(trips, payments, by_month=True), zones)

    january = fact(unioned(spark, root, month_files("2024-01"))).withColumn("pickup_month", month)
    sinks.write_partitioned(january, path, ["pickup_month"], grouped=True)
    stored = spark.read.schema(T.StructType([*TRIP_FACT_CONTRACT, T.StructField("pickup_month", T.StringType())])).parquet(path)
    recent = F.col("pickup_datetime") >= F.lit(since).cast("timestamp_ntz")
    # the pickup time is part of the trip key, so trips can be left out before they are deduplicated
    late = cut_lineage(fact(unioned(spark, root).filter(recent)))
    # the months are read and replaced in one place
    merged = incremental.upsert(stored.filter(F.col("pickup_month") >= since[:7]).select(*columns), late, ["trip_id"], where=recent, in_place=True)
    incremental.overwrite_partitions_at(merged.withColumn("pickup_month", month), path, ["pickup_month"], grouped=True)
    spark.catalog.refreshByPath(path)
    return spark.read.schema(stored.schema).parquet(path).select(*columns)


def fleet_zone_months(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Trips of yellow, green and for-hire cars by pickup zone and month of a year, with each service's share.

    Trips are counted by location id before the zone names are joined, so the join and the shares see a few rows for
    each zone and month.  Ids without a name count as ``Unknown Zone``; ids that share a name are added up.
    """
    taxi = trip_fact(spark, root).filter(F.year("pickup_datetime") == year).select("pickup_location_id", "pickup_datetime", "service_type")
    hired = stage_fhv(spark, root, year).select("pickup_location_id", "pickup_datetime", F.lit("FHV").alias("service_type"))
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("pickup_month")
    by_id = taxi.unionByName(hired).groupBy("pickup_location_id", month, "service_type").agg(F.count(F.lit(1)).alias("n"))
    zones = bounded_broadcast(dim_zones(spark, root).select("location_id", "zone"))
    named = by_id.join(zones, F.col("pickup_location_id") == F.col("location_id"), "left")
    counted = named.groupBy(F.coalesce("zone", F.lit("Unknown Zone")).alias("pickup_zone"), "pickup_month", "service_type").agg(F.sum("n").alias("trips"))
    all_three = F.sum("trips").over(Window.partitionBy("pickup_zone", "pickup_month"))
    return counted.withColumn("share", F.col("trips") / all_three)
