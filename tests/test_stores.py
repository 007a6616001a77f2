"""Stored tables: archive files by size, partitions by id range, and letters that come back after an outage."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from lakegate.plans import gate, recovery, taxi
from lakegate.sources.sinks import IntegerRanges


def test_a_zone_filter_reads_one_range(spark, sf001, tmp_path):
    found = {(r.partition_kind, r.range_start): r.trips for r in taxi.trips_by_zone_range(spark, sf001, 10, 250, 40, str(tmp_path / "t")).collect()}
    zones = [r[0] for r in taxi.unioned(spark, sf001).select("pickup_location_id").collect()]
    want = {}
    for z in zones:
        key = ("null", None) if z is None else ("range", z - (z - 10) % 40) if 10 <= z < 250 else ("outside", None)
        want[key] = want.get(key, 0) + 1
    assert found == want
    ranges = IntegerRanges("pickup_location_id", 10, 250, 40)
    read = ranges.read(taxi.read_zone_ranges(spark, str(tmp_path / "t")), 132)
    assert read.count() == zones.count(132)
    filters = read._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1]
    assert "(value_range" in filters.split("]")[0] and "= 130)" in filters.split("]")[0]
    with pytest.raises(ValueError):
        IntegerRanges("x", 0, 10, 3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_event_is_lost_in_an_outage(spark, data_root, scale, tmp_path):
    root, folder = os.path.join(data_root, scale), str(tmp_path)
    found = recovery.outage_recovery(spark, root, folder=folder).cache()
    whole = gate.valid_events_deduped(spark, root)
    columns = ["record_type", "idempotency_key", "entity", "event_time"]
    assert found.select(columns).exceptAll(whole.select(columns)).count() == whole.select(columns).exceptAll(found.select(columns)).count() == 0
    valid = gate.valid_rows(gate.route_messages(gate.read_messages(spark, root)))
    out = (F.col("timestamp") >= "2025-10-03 00:00:00") & (F.col("timestamp") < "2025-10-03 06:00:00")
    lost = valid.groupBy("idempotency_key").agg(F.min(out).alias("all")).where("all").count()
    assert found.where("recovered").count() == lost > 0
    # Letters sent once are not due again.
    sent, _ = recovery.replay_due(spark, spark.read.parquet(f"{folder}/control_after"), f"{folder}/lake", 1760054400000, f"{folder}/again")
    assert sent.count() == 0


def test_late_trips_are_merged_from_a_day_on(spark, sf001, tmp_path):
    since = "pickup_datetime >= '2024-01-15'"
    found = taxi.trip_fact_late_merge(spark, sf001, "2024-01-15 00:00:00", str(tmp_path / "fact"))
    old, new = taxi.trip_fact_table(spark, sf001, taxi.month_files("2024-01")), taxi.trip_fact(spark, sf001)
    rows = lambda df, keep: sorted(map(str, df.where(keep).collect()))
    assert rows(found, since) == rows(new, since) and rows(found, f"not {since}") == rows(old, f"not {since}")


def test_trips_come_together_by_month_before_ids_are_added(spark, sf001):
    trips, payments = taxi.unioned(spark, sf001), spark.read.parquet(f"{sf001}/payment_types.parquet")
    grouped, plain = taxi.enrich_trips(trips, payments, by_month=True), taxi.enrich_trips(trips, payments)
    assert sorted(map(str, grouped.collect())) == sorted(map(str, plain.collect()))
    above, below = grouped._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert "trip_id" in above and "trip_id" not in below


def test_first_trip_of_a_key_has_nulls_last(spark):
    trips = spark.createDataFrame([(1, None, 1, "a"), (1, 5, None, "b"), (1, 5, 7, None), (1, 5, 7, "c"), (None, None, None, None)],
                                  "k int, at int, n int, v string")
    kept = taxi.dedupe_first_struct(trips, ["k"], ["at"])
    assert sorted(map(str, kept.collect())) == ["Row(k=1, at=5, n=7, v='c')", "Row(k=None, at=None, n=None, v=None)"]
