"""Streaming jobs over message files that arrive in turns, with restarts and repeated batches."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lakegate.functions.json import compact_json, field_text
from lakegate.plans import gate, wrangling
from lakegate.streaming import gate_stream, quote_changes, trip_windows

MESSAGE = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
START = dt.datetime(2025, 10, 1, 12)


def quote(hours, offset, price=10.5, symbol="AB", **more):
    """A made-up finance message, so many hours after the start."""
    payload = {"symbol": symbol, "price": price, "timestamp": 1759276800, **more}
    return None, json.dumps({"sourceTopic": "raw_finance_data", "payload": payload}), "raw_finance_data", 0, offset, START + dt.timedelta(hours=hours)


def arrive(spark, root, rows):
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{root}/feed_messages.parquet")


def contents(spark, folder):
    """All rows of all outputs, without the batch numbers."""
    out = gate_stream.GateOutputs(f"{folder}/out")
    found = {name: sorted(map(str, spark.read.format(fmt).load(getattr(out, name)).drop("batch_id").collect()))
             for name, fmt in [("processed", "json"), ("dead_topic", "json"), ("error_lake", "json"), ("retry_control", "parquet"), ("kept_keys", "parquet"), ("archive", "text")]}
    return found | {"events": sorted(map(str, gate_stream.stored_events(spark, out).collect()))}


def test_gate_keeps_late_records_and_survives_a_repeated_batch(spark, tmp_path):
    root, folder = str(tmp_path / "in"), str(tmp_path / "work")
    arrive(spark, root, [quote(0, 1), quote(1, 2), quote(100, 3, symbol="CD"), (None, "{broken", "raw_geo_data", 0, 4, START)])
    first = gate_stream.event_gate_stream(spark, root, folder)
    assert sorted(r.offset for r in first.collect()) == [1, 3]
    # A repeat within a day, one after more than three days, one that was sent days before all else, and a bad one.
    arrive(spark, root, [quote(20, 5), quote(80, 6), quote(-200, 7, symbol="CD"), quote(3, 8, price=-1.0)])
    assert sorted(r.offset for r in gate_stream.event_gate_stream(spark, root, folder).collect()) == [1, 3, 6, 7]
    before = contents(spark, folder)
    assert [len(before[x]) for x in ("processed", "dead_topic", "error_lake", "retry_control", "archive")] == [6, 2, 2, 2, 4]

    forget_last_batch(folder)
    gate_stream.event_gate_stream(spark, root, folder)
    assert contents(spark, folder) == before


def forget_last_batch(folder):
    """As if the job had stopped just before it recorded its last batch as done."""
    commits = f"{folder}/checkpoint/commits"
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for name in (f"{commits}/{last}", f"{commits}/.{last}.crc"):
        if os.path.exists(name):
            os.remove(name)


def trips(spark, root, minutes, first):
    """Made-up trips from zone 7, so many minutes after 10:00."""
    rows = [(None, json.dumps({"lpep_pickup_datetime": f"2025-10-01 {10 + m // 60}:{m % 60:02}:00", "PULocationID": 7, "tip_amount": 1.5, "trip_distance": 6.0}),
             "green-trips", 0, first + i, START) for i, m in enumerate(minutes)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{root}/trip_messages.parquet")


@pytest.mark.parametrize("job, first, both", [
    (trip_windows.pickup_tumbling_counts, {0: 2, 10: 1}, {0: 2, 10: 1, 20: 2, 25: 1}),
    (trip_windows.pickup_sessions, {0: 2, 11: 1}, {0: 2, 11: 1, 20: 3}),
    (trip_windows.hourly_tip_totals, {}, {0: 9.0})])
def test_closed_windows_are_stored_once(spark, tmp_path, job, first, both):
    """The trip at 2 minutes comes after its windows of some minutes have closed."""
    def stored():
        rows = [tuple(r) for r in job(spark, root, folder).collect()]
        assert len(rows) == len(set(rows))
        return {(r[-3].hour - 10) * 60 + r[-3].minute: r[-1] for r in rows}

    root, folder = str(tmp_path / "in"), str(tmp_path / "work")
    trips(spark, root, [0, 3, 11, 20], 0)
    assert stored() == first
    trips(spark, root, [2, 22, 25, 90], 4)
    if job is trip_windows.hourly_tip_totals:
        both = {0: 10.5}  # its hour is still open, so the late trip counts
    assert stored() == both
    forget_last_batch(folder)
    assert stored() == both


def test_long_trips_are_counted_on_and_late_drops_are_reported(spark, tmp_path):
    root, folder = str(tmp_path / "in"), str(tmp_path / "work")
    trips(spark, root, [0, 3, 11, 20], 0)
    assert trip_windows.long_trip_running_count(spark, root, f"{folder}/long").first()[0] == 4
    assert trip_windows.trip_stream_health(spark, root, f"{folder}/health").first().late_dropped == 0
    trips(spark, root, [2, 22, 25, 90], 4)
    assert trip_windows.long_trip_running_count(spark, root, f"{folder}/long").first()[0] == 8
    assert trip_windows.trip_stream_health(spark, root, f"{folder}/health").first().late_dropped == 1


def test_price_changes_go_on_after_a_restart(spark, tmp_path, data_root):
    root, folder = str(tmp_path / "in"), str(tmp_path / "work")
    arrive(spark, root, [quote(0, 1, 5.0), quote(1, 2, 5.0), quote(2, 3, 6.0), quote(0, 4, 1.0, "CD")])
    assert sorted(r.offset for r in quote_changes.quote_changes_stream(spark, root, folder).collect()) == [1, 3, 4]
    arrive(spark, root, [quote(3, 5, 6.0), quote(4, 6, 5.0), quote(5, 7, 1.0, "CD"), quote(5, 8, 1.0, "EF")])
    for _ in range(2):
        assert sorted(r.offset for r in quote_changes.quote_changes_stream(spark, root, folder).collect()) == [1, 3, 4, 6, 8]
        forget_last_batch(folder)
    landed = os.path.join(data_root, "sf0.01")
    stream, batch = quote_changes.quote_changes_stream(spark, landed), wrangling.quote_price_changes(spark, landed)
    assert stream.exceptAll(batch).count() == batch.exceptAll(stream).count() == 0


def test_each_dead_letter_is_found_by_its_path(spark, tmp_path):
    root, folder = str(tmp_path / "in"), str(tmp_path / "work")
    arrive(spark, root, [(None, text, "raw_geo_data", 0, i, START) for i, text in enumerate(["{", None, '{"payload": 1}'])])
    gate_stream.event_gate_stream(spark, root, folder)
    out = gate_stream.GateOutputs(f"{folder}/out")
    control, lake = spark.read.parquet(out.retry_control), spark.read.json(out.error_lake)
    assert control.join(lake, "payload_path").where(control.dlq_id == lake.dlq_id).count() == control.count() == 3


def test_stream_equals_the_batch_gate_within_the_time_that_keys_are_kept(spark, data_root):
    root = os.path.join(data_root, "odd")
    stream = gate_stream.event_gate_stream(spark, root).cache()
    batch = gate.valid_events_deduped(spark, root)
    assert batch.exceptAll(stream).count() == 0
    sent = gate.read_messages(spark, root).select(*gate.MESSAGE_KEY, F.col("timestamp").alias("sent")).distinct()
    times = stream.join(sent, gate.MESSAGE_KEY).groupBy("record_type", "idempotency_key").agg(F.sort_array(F.collect_list("sent")).alias("t")).collect()
    assert all(b - a > dt.timedelta(hours=24) for r in times for a, b in zip(r.t, r.t[1:]))


DEEP = '{"a":{"b":[{"c":[{"d":[{"e":[{"f":{"g":[10.50,-1e5,"10.50","q\\"\\\\u00e9é",null,true]}}]}]}]}]}}'


@pytest.mark.parametrize("payload", [DEEP, '"text \\" \\\\"', '"10.50"', "10.50", "null", "[]", "{}", '{"x":1.0}', '["a",-0.0]', f"[{DEEP},{DEEP}]"])
def test_field_text_stays_as_written(spark, payload):
    text = f'{{"deep": {DEEP}, "payload": {payload}, "z": 1}}'
    found = spark.createDataFrame([(text,)], "t string").select(field_text(compact_json(F.col("t")), "payload")).first()[0]
    assert found == payload or payload == "null" and found is None


@pytest.mark.parametrize("text, alone", [("{}", True), ("{},5]", False), ('{"a":1},11]', False), ("{} {}", False), ("[1],2", False), (' {"a":[1]} ', True)])
def test_one_value_only(spark, text, alone):
    assert spark.createDataFrame([(text,)], "t string").select(gate.one_json_value(F.col("t")).isNotNull()).first()[0] == alone
