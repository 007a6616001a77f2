"""Checks find planted faults; trip-stream decoding and windows on built messages (made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakegate.operators import checks
from lakegate.plans import taxi, trip_stream
from lakegate.plans.taxi import minutes_crossed


def test_checks_find_planted_faults_and_let_nulls_pass(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 7), (2, None, 3), (None, "b", None), (None, "b", 2)],
                               "k int, s string, code int")
    assert checks.check_not_null(df, "s").count() == 1
    assert [tuple(r) for r in checks.check_unique(df, "k").collect()] == [(1, 2)]
    assert checks.check_unique(df, ["k", "s"]).count() == 1
    assert [tuple(r) for r in checks.check_accepted(df, "code", [1, 2, 3]).collect()] == [(7, 1)]
    parent = spark.createDataFrame([(1,), (None,)], "id int")
    assert [r.from_field for r in checks.check_relationship(df, F.col("k"), parent, "id").collect()] == [2]
    batch = {(r.check_name, r.column_name): r.failures
             for r in checks.check_columns(df, not_null=df.columns, unique=["k", "s"]).collect()}
    assert batch == {("not_null", "k"): 2, ("not_null", "s"): 1, ("not_null", "code"): 1,
                     ("unique", "k"): 1, ("unique", "s"): 2}
    rep = {r.check_name: (r.failures, r.should_warn, r.should_error)
           for r in checks.check_report({"nulls": checks.check_not_null(df, "s"),
                                         "codes": checks.check_accepted(df, "code", [1, 2, 3])},
                                        warn_after=0, error_after=1, limit=5).collect()}
    assert rep == {"nulls": (1, True, False), "codes": (1, True, False)}


def test_contract_mismatches_ignore_order_and_case(spark):
    from lakegate.functions.types import schema
    actual = schema([("B", "int"), ("a", "string"), ("extra", "double")])
    expected = schema([("a", "string"), ("b", "bigint"), ("c", "int")])
    got = sorted(checks.contract_mismatches(actual, expected))
    assert got == [("extra", "extra", None, "double"), ("missing", "c", "int", None), ("type", "b", "bigint", "int")]
    with pytest.raises(checks.ContractError):
        checks.enforce_contract(spark.createDataFrame([], actual), expected)


def test_minute_boundaries_crossed(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 0)),
                                (dt.datetime(2024, 1, 1, 10, 5), dt.datetime(2024, 1, 1, 10, 2, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r.m for r in df.select(minutes_crossed(F.col("a"), F.col("b")).alias("m")).collect()] == [1, -3]


def trip_msgs(spark, values):
    rows = [(None, v, "green-trips", 0, i, dt.datetime(2025, 10, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")


def trip(pickup, pu=1, pc="1.0", dist=1.0):
    return ('{"lpep_pickup_datetime": %s, "lpep_dropoff_datetime": "2025-10-01 11:00:00", "PULocationID": %d, '
            '"DOLocationID": 2, "passenger_count": %s, "trip_distance": %s, "tip_amount": 1.5, "total_amount": 9.0}'
            % (json.dumps(pickup), pu, pc, dist))


def test_decode_accepts_nan_and_rejects_truncated(spark):
    msgs = trip_msgs(spark, [trip("2025-10-01 10:00:00", pc="NaN"), trip("2025-10-01T10:00:00"), '{"lpep_pick',
                             trip(None, pc="2.0"), None])
    d = trip_stream.decode_trip_messages(msgs).orderBy("offset").collect()
    assert [r.offset for r in d] == [0, 1, 3]
    assert d[0].passenger_count is None and d[0].pickup_ts == dt.datetime(2025, 10, 1, 10, 0)
    assert d[1].pickup_ts is None and d[2].passenger_count == 2


def test_sessions_merge_at_exactly_the_gap(spark):
    msgs = trip_msgs(spark, [trip("2025-10-01 10:00:00"), trip("2025-10-01 10:05:00"), trip("2025-10-01 10:10:01")])
    s = trip_stream.sessions(trip_stream.decode_trip_messages(msgs)).orderBy("session_start").collect()
    assert [r.num_trips for r in s] == [2, 1]
    assert s[0].session_end == dt.datetime(2025, 10, 1, 10, 10, 0)


def test_published_messages_decode_back(spark, odd):
    green = taxi.read_table(spark, odd, "green_trips")
    msgs = trip_stream.trip_messages_from(green).select(
        F.lit(None).cast("string").alias("key"), "value", F.lit("green-trips").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    back = trip_stream.decode_trip_messages(msgs)
    assert back.count() == green.count()
    assert back.filter(F.col("pickup_ts").isNull()).count() == green.filter(
        F.col("lpep_pickup_datetime").isNull()).count()


def responses(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, source string, run_id bigint, page int, "
                                       "request_url string, fetched_at timestamp, status_code int, body string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_skew_safe_sessions_equal_session_windows(spark, data_root, scale):
    rows = trip_stream.decoded(spark, f"{data_root}/{scale}").filter(F.col("pickup_ts").isNotNull())
    a = trip_stream.sessions_skew_safe(rows)
    b = trip_stream.sessions(rows)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
