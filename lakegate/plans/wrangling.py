"""Table wrangling jobs over the landed trips, zones and gate records.

Reshaping, profiling, filling, ranking and set operations, each expressed with
built-in Spark operators.  Order-dependent work uses the skew-safe operators of
``lakegate.operators.relational``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakegate.operators import relational as rel
from lakegate.operators.joins import bounded_broadcast, merge_frames
from lakegate.plans import gate
from lakegate.plans.taxi import in_period, safe_int
from lakegate.session import cut_lineage
from lakegate.sources.tables import read_table

# Keywords counted in earthquake place names.
PLACE_KEYWORDS = ["km", "N of", "S of", "Ka"]
# Service zones that mark airports.
AIRPORT_SERVICE_ZONES = ["Airports", "EWR"]


def _yellow(spark, root):
    return read_table(spark, root, "yellow_trips")


def _green(spark, root):
    return read_table(spark, root, "green_trips")


def _zones(spark, root):
    return read_table(spark, root, "taxi_zones")


def _finance(spark, root):
    return gate.typed_records(gate.route_messages(gate.read_messages(spark, root)), gate.FINANCE, broker_time=True)


def _geo(spark, root):
    return gate.typed_records(gate.route_messages(gate.read_messages(spark, root)), gate.GEO, broker_time=True)


def distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-null pickup locations in the yellow trips."""
    return _yellow(spark, root).agg(F.count_distinct("PULocationID").alias("n"))


def busy_zones_having(spark: SparkSession, root: str, min_trips: int | None = None) -> DataFrame:
    """Fare statistics per pickup zone, groups with more than ``min_trips`` trips.

    By default the threshold is the table's row count / 1600, a scalar subquery that
    Spark computes once (never collected to the driver).
    """
    y = _yellow(spark, root)
    groups = y.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum"), F.avg("fare_amount").alias("fare_avg"),
        F.min("fare_amount").alias("fare_min"), F.max("fare_amount").alias("fare_max"))
    if min_trips is not None:
        return groups.filter(F.col("trips") > min_trips)
    bound = y.agg(F.floor(F.count(F.lit(1)) / 1600).alias("_min")).scalar()
    return groups.filter(F.col("trips") > bound)


def describe_trip_numbers(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of numeric yellow trip columns."""
    return rel.describe_numeric(_yellow(spark, root), ["trip_distance", "fare_amount", "tip_amount", "total_amount"])


def describe_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """count, distinct count, commonest value and its frequency of FHV text columns."""
    return rel.describe_text(read_table(spark, root, "fhv_trips"),
                             ["dispatching_base_num", "Affiliated_base_number", "filename"])


def payment_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of green payment types, nulls as ``missing``, most frequent first."""
    vc = rel.value_counts(_green(spark, root), "payment_type", null_label="missing")
    return vc.orderBy(F.desc("count"), F.asc("payment_type"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null and null counts for every green trip column."""
    return rel.null_profile(_green(spark, root))


def place_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Earthquake records whose place contains each keyword (case-sensitive)."""
    return rel.keyword_counts(_geo(spark, root), "place", PLACE_KEYWORDS)


def zone_names_by_borough(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """First ``limit`` zone names per borough in binary order, and the borough's zone count."""
    z = _zones(spark, root)
    capped = rel.list_agg_capped(z, ["Borough"], "Zone", ", ", limit)
    boroughs = z.groupBy("Borough").agg(F.count("Zone").alias("n_zones"))
    joined = boroughs.join(capped, boroughs["Borough"].eqNullSafe(capped["Borough"]), "left")
    return joined.select(boroughs["Borough"], F.col("_joined").alias("zones"), "n_zones")


def borough_any_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per borough: any airport zone, and any one service zone value."""
    z = _zones(spark, root)
    return z.groupBy("Borough").agg(
        F.coalesce(F.bool_or(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES)), F.lit(False)).alias("has_airport"),
        F.any_value("service_zone", ignoreNulls=True).alias("any_service_zone"))


def trips_pivot_by_month(spark: SparkSession, root: str, months=("2024-01", "2024-02", "2024-03")) -> DataFrame:
    """Trips per pickup borough with one column per month (0 when none)."""
    zones = bounded_broadcast(_zones(spark, root).select("LocationID", F.col("Borough").alias("borough")))
    y = _yellow(spark, root).select(safe_int(F.col("PULocationID")).alias("_pu"),
                                    F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("_m"))
    y = y.filter(F.col("_m").isin(*months))
    joined = y.join(zones, F.col("_pu") == F.col("LocationID"), "left")
    wide = joined.groupBy("borough").pivot("_m", list(months)).agg(F.count(F.lit(1)))
    return wide.select("borough", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("m_" + m.replace("-", "_"))
                                    for m in months])


FEE_COLUMNS = ["extra", "mta_tax", "tolls_amount", "ehail_fee", "improvement_surcharge", "congestion_surcharge"]


def trip_fees_melt(spark: SparkSession, root: str) -> DataFrame:
    """One row per green trip line and fee type, lines numbered by a full sort."""
    g = _green(spark, root)
    first = ["filename", "lpep_pickup_datetime", "VendorID"]
    order = first + [c for c in g.columns if c not in first]
    numbered = rel.number_rows(g, [F.col(c).asc_nulls_first() for c in order])
    return numbered.select("row_no", *FEE_COLUMNS).unpivot(["row_no"], FEE_COLUMNS, "fee", "amount")


def fill_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Forward and backward fill of quote prices per symbol in broker order."""
    # The ordered operator reads its input several times; materialise the gate output once.
    f = cut_lineage(_finance(spark, root).select("topic", "partition", "offset", "symbol", "price", "broker_ts"))
    filled = rel.fill_directional(f, "symbol", "price", ["broker_ts", "partition", "offset"])
    return filled.select("topic", "partition", "offset", "symbol", "price_ffill", "price_bfill")


def quote_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose price differs from the previous quote of the same symbol."""
    f = cut_lineage(_finance(spark, root).select("topic", "partition", "offset", "symbol", "price", "timestamp",
                                                 "broker_ts"))
    kept = rel.changes_only(f, "symbol", "price", ["broker_ts", "partition", "offset"])
    return kept.select("topic", "partition", "offset", "symbol", "price", "timestamp")


def number_quake_rows(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """Consecutive positions of earthquake records by time; rows at position 1 and every ``every``-th."""
    # The range partitioner samples its input before the sort; materialise the gate output once.
    g = cut_lineage(_geo(spark, root).select("id", "timestamp", "topic", "partition", "offset"))
    order = [F.col(c).asc_nulls_first() for c in ["timestamp", "id", "topic", "partition", "offset"]]
    numbered = rel.number_rows(g, order)
    picked = numbered.filter((F.col("row_no") == 1) | (F.col("row_no") % every == 0))
    return picked.select("row_no", "id", "timestamp", "offset")


def best_tip_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """The whole best-tipped yellow trip of each pickup zone."""
    y = _yellow(spark, root)
    best = rel.first_per_key(y, ["PULocationID"], ["tip_amount", "tpep_pickup_datetime", "fare_amount"],
                             descending=("tip_amount",))
    return best.select("PULocationID", "tip_amount", "tpep_pickup_datetime", "fare_amount", "DOLocationID")


def sorted_trip_slice(spark: SparkSession, root: str, offset: int = 10, n: int = 10) -> DataFrame:
    """Green trips sorted on several keys (mixed directions, nulls last), positions offset+1..offset+n."""
    g = _green(spark, root)
    first = [F.col("total_amount").desc_nulls_last(), F.col("lpep_pickup_datetime").asc_nulls_last()]
    rest = [F.col(c).asc_nulls_last() for c in g.columns if c not in ("total_amount", "lpep_pickup_datetime")]
    order = first + rest
    top = g.orderBy(*order).limit(offset + n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.filter(F.col("position") > offset).select("position", "total_amount", "lpep_pickup_datetime",
                                                              "PULocationID")


def zone_set_compare(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones in both yellow and green trips, and those only yellow has."""
    # Few zones stand in many trips, so each task sends a zone once.
    y = _yellow(spark, root).select("PULocationID").distinct()
    g = _green(spark, root).select("PULocationID").distinct()
    both = y.intersect(g).withColumn("side", F.lit("both"))
    only = y.subtract(g).withColumn("side", F.lit("yellow_only"))
    return both.unionByName(only)


def pickup_date_spine(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-04-01"
                      ) -> DataFrame:
    """Trips per day over a complete day range, zero for days without trips."""
    spine = rel.date_spine(spark, start, end)
    counts = _yellow(spark, root).groupBy(F.to_date("tpep_pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"))
    return spine.join(counts, "day", "left").select("day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def fare_mean_centring(spark: SparkSession, root: str) -> DataFrame:
    """Each green fare minus the overall mean fare (a scalar subquery, computed once)."""
    g = _green(spark, root)
    mean = g.agg(F.avg("fare_amount")).scalar()
    return g.select("fare_amount", (F.col("fare_amount") - mean).alias("centred"))


def trips_in_airport_zones(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips picked up in an airport zone (semi join: each trip once)."""
    airports = bounded_broadcast(_zones(spark, root).filter(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES))
                                 .select("LocationID"))
    y = _yellow(spark, root)
    return y.join(airports, safe_int(y["PULocationID"]) == airports["LocationID"], "left_semi").select(
        "filename", "tpep_pickup_datetime", "PULocationID", "total_amount")


def trip_zone_merge(spark: SparkSession, root: str) -> DataFrame:
    """Full join of green pickup counts with the zone lookup, clashing names suffixed."""
    counts = _green(spark, root).groupBy(safe_int(F.col("PULocationID")).alias("LocationID")).agg(
        F.count(F.lit(1)).alias("trips"))
    merged = merge_frames(counts, _zones(spark, root), "LocationID", "full", keep_keys_apart=True)
    return merged.select("LocationID_x", "LocationID_y", "trips", "Zone")


def short_trips_in_period(spark: SparkSession, root: str, start: str = "2024-02-01", end: str = "2024-03-01",
                          limit: float = 1.0) -> DataFrame:
    """Green trips in ``[start, end)`` with distance at most ``limit``."""
    g = _green(spark, root)
    return g.filter(in_period(F.col("lpep_pickup_datetime"), start, end) & (F.col("trip_distance") <= limit)).agg(
        F.count(F.lit(1)).alias("trips"))


def longest_trip_day(spark: SparkSession, root: str) -> DataFrame:
    """Pickup day of the longest green trip (ties by earliest day)."""
    g = _green(spark, root).select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance")
    best = g.filter(F.col("trip_distance").isNotNull()).agg(
        F.min(F.struct((-F.col("trip_distance")).alias("d"), F.col("pickup_date"))).alias("b"))
    return best.select(F.col("b.pickup_date").alias("pickup_date"), (-F.col("b.d")).alias("trip_distance"))


def drop_missing_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green trips without nulls in passenger_count, payment_type and RatecodeID."""
    return _green(spark, root).na.drop(subset=["passenger_count", "payment_type", "RatecodeID"]).select(
        "filename", "lpep_pickup_datetime", "passenger_count", "payment_type")


def fill_replace_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fill nulls with constants and replace whole values in green trips."""
    g = _green(spark, root).na.fill({"passenger_count": 0, "store_and_fwd_flag": "N"})
    g = g.na.replace({"99": "1"}, subset=["RatecodeID"])
    return g.select("passenger_count", "store_and_fwd_flag", "RatecodeID")


def passenger_count_series(spark: SparkSession, root: str) -> DataFrame:
    """Trips per passenger count over the complete series 1..max."""
    y = _yellow(spark, root)
    series = rel.number_series(spark, y.agg(F.max("passenger_count").alias("n")), "n")
    counts = y.groupBy(F.col("passenger_count").cast("bigint").alias("k")).agg(F.count(F.lit(1)).alias("trips"))
    return series.join(counts, "k", "left").select("k", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def zone_text_functions(spark: SparkSession, root: str) -> DataFrame:
    """Text functions over zone names."""
    z = _zones(spark, root)
    zone = F.col("Zone")
    return z.select(
        "LocationID", F.upper(zone).alias("upper_zone"), F.lower(zone).alias("lower_zone"),
        F.concat(F.col("Borough"), F.lit(" / "), zone).alias("label"),
        F.replace(zone, F.lit("/"), F.lit(" & ")).alias("replaced"),
        F.char_length(zone).alias("zone_length"), F.instr(zone, "/").alias("slash_pos"),
        F.right(zone, F.lit(3)).alias("right3"))


def pickup_date_functions(spark: SparkSession, root: str) -> DataFrame:
    """Date truncation, parts, calendar addition, month end and hour boundaries crossed."""
    g = _green(spark, root)
    p = F.col("lpep_pickup_datetime")
    q = F.col("lpep_dropoff_datetime")
    return g.select(
        p, F.date_trunc("month", p).cast("timestamp_ntz").alias("month_start"), F.year(p).alias("year"),
        F.month(p).alias("month"), F.hour(p).alias("hour"), F.to_date(p).alias("pickup_date"),
        F.timestamp_add("MONTH", F.lit(1), p).alias("plus_one_month"), F.last_day(p).alias("month_end"),
        F.timestamp_diff("HOUR", F.date_trunc("hour", p), F.date_trunc("hour", q)).cast("bigint").alias("hours_crossed"))


def dead_letter_path_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts of dead-letter payload paths by position, from either end (null when out of range)."""
    rc = read_table(spark, root, "retry_control")
    parts = F.split(F.col("payloadGcsPath"), "/", -1)
    return rc.select("dlqId", F.try_element_at(parts, F.lit(1)).alias("part_1"),
                     F.try_element_at(parts, F.lit(-1)).alias("part_last"),
                     F.try_element_at(parts, F.lit(-3)).alias("part_stage"),
                     F.try_element_at(parts, F.lit(20)).alias("part_20"))
