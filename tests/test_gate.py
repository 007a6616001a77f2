"""Gate rules on small built messages (all payloads below are made up for the tests)."""

import datetime as dt
import hashlib

import pytest

from lakegate.plans import gate

TS = dt.datetime(2025, 10, 1, 12, 0, 0)


def messages(spark, values):
    rows = [(None, v, "raw_geo_data", 0, i, TS) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")


def route(spark, values):
    out = gate.route_messages(messages(spark, values)).orderBy("offset").collect()
    return [(r.route, r.error_stage, r.error_type, r.error_reason, r.record_type, r.source_topic) for r in out]


GEO = '{"id": "ev1", "mag": 1.5, "place": "5 km N of Town", "timestamp": 1759300000, "lon": 10.0, "lat": %s, "depth": 3.0}'


def env(payload, topic="raw_geo_data"):
    return '{"sourceTopic": "%s", "payload": %s}' % (topic, payload)


def test_parse_errors(spark):
    got = route(spark, ['{"sourceTopic": "raw_geo_data", "payl', None, '{"a": 1, "a": 2}', '[1, 2]',
                        env(GEO % "1.0", topic="  "), '{"sourceTopic": "raw_geo_data", "payload": null}',
                        '{"payload": {"id": "x"}}', '{"sourceTopic": 5, "payload": {"id": "x"}}'])
    reasons = [g[3] for g in got]
    assert reasons == ["Malformed JSON"] * 4 + ["Missing sourceTopic or payload"] * 4
    assert all(g[:3] == ("dead", "PARSE", "PARSE_ERROR") and g[4:] == ("unknown", "unknown") for g in got)


def test_classification_by_key_presence(spark):
    no_depth = '{"id": "ev1", "mag": 1.5, "place": "p", "timestamp": 1, "lon": 1.0, "lat": 1.0}'
    null_depth = '{"id": "ev1", "mag": 1.5, "place": "p", "timestamp": 1, "lon": 1.0, "lat": 1.0, "depth": null}'
    finance_on_geo = '{"symbol": "ABC", "price": 10.5, "volume": 5, "timestamp": 1, "change_percent": "0.42%"}'
    got = route(spark, [env(no_depth), env(null_depth), env(finance_on_geo)])
    assert got[0][:4] == ("dead", "CLASSIFY", "UNKNOWN_TYPE", "Unable to classify message")
    assert got[1][:4] == ("dead", "VALIDATE", "VALIDATION_ERROR", "Missing depth")
    assert got[2][0] == "finance" and got[2][4] == "finance" and got[2][5] == "raw_geo_data"


def test_geo_bounds(spark):
    got = route(spark, [env(GEO % "90"), env(GEO % "90.01"), env(GEO % "-90"), env(GEO % '"north"')])
    assert [g[0] for g in got] == ["geo", "dead", "geo", "dead"]
    assert got[1][3] == "Latitude out of range"
    assert got[3][3] == "Missing lat"


def test_finance_rules_in_order(spark):
    zero_price_no_ts = '{"symbol": "ABC", "price": 0, "timestamp": null}'
    blank_symbol = '{"symbol": " \\t", "price": 3, "timestamp": 1}'
    negative_volume = '{"symbol": "ABC", "price": 3, "timestamp": 1, "volume": -5}'
    text_price = '{"symbol": "ABC", "price": "abc", "timestamp": 1}'
    got = route(spark, [env(zero_price_no_ts), env(blank_symbol), env(negative_volume), env(text_price)])
    assert [g[3] for g in got] == ["Invalid price", "Missing symbol", None, "Missing price"]


def test_aviation_null_coordinates_and_negative_velocity_pass(spark):
    p = '{"icao24": "abc123", "timestamp": 1, "latitude": null, "longitude": null, "velocity": -3.0}'
    blank = '{"icao24": "   ", "timestamp": 1}'
    got = route(spark, [env(p, "raw_aviation_data"), env(blank, "raw_aviation_data")])
    assert got[0][0] == "aviation"
    assert got[1][3] == "Missing or blank icao24"


def test_idempotency_key_spacing_and_key_order(spark):
    a = '{"symbol": "ABC", "price": 10.5, "timestamp": 1}'
    b = '{"symbol":"ABC",   "price":10.5,"timestamp":1}'
    c = '{"price": 10.5, "symbol": "ABC", "timestamp": 1}'
    recs = gate.typed_records(gate.route_messages(messages(spark, [env(a), env(b), env(c)])), gate.FINANCE)
    keys = [r.idempotency_key for r in recs.orderBy("offset").collect()]
    assert keys[0] == keys[1] != keys[2]
    compact = '{"symbol":"ABC","price":10.5,"timestamp":1}'
    assert keys[0] == hashlib.sha256(("finance|finance|" + compact).encode()).hexdigest()


def test_strings_and_escapes_kept_as_written(spark):
    p = '{"id": "ev 1", "mag": 1.0, "place": "C\\u00f4te  d\'Or", "timestamp": 1, "lon": 1.0, "lat": 1.0, "depth": 2.0}'
    recs = gate.typed_records(gate.route_messages(messages(spark, [env(p)])), gate.GEO).collect()
    assert recs[0].place == "Côte  d'Or" and recs[0].id == "ev 1"
    compact = p.replace(": ", ":").replace(", ", ",")
    assert recs[0].idempotency_key == hashlib.sha256(("geo|geo|" + compact).encode()).hexdigest()


def test_dead_letter_classification_and_ids(spark):
    values = ['{"bad', '{"bad', env('{"x": 1}'), env(GEO % "95")]
    rows = [(None, v, "raw_geo_data", 0, 7 if i < 2 else i, TS) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")
    dead = gate.dead_letters(gate.route_messages(msgs), now_ms=1_000).orderBy("offset", "dlq_id").collect()
    assert len(dead) == 4 and len({d.dlq_id for d in dead}) == 4
    by_type = {d.error_type: d for d in dead}
    assert by_type["UNKNOWN_TYPE"].status == "MANUAL_REVIEW"
    assert by_type["VALIDATION_ERROR"].status == "FAILED_PERMANENT"
    assert all(d.next_retry_at is None and d.retry_count == 0 and d.max_retries == 2 for d in dead)
    parse = [d for d in dead if d.error_type == "PARSE_ERROR"][0]
    assert parse.raw_payload == '{"bad'
    expect = hashlib.sha256('unknown|unknown|{"bad'.encode()).hexdigest()
    assert parse.idempotency_key == expect
    again = gate.dead_letters(gate.route_messages(msgs), now_ms=1_000).select("dlq_id").collect()
    assert sorted(r.dlq_id for r in again) == sorted(d.dlq_id for d in dead)


def test_retry_control_paths(spark):
    dead = gate.dead_letters(gate.route_messages(messages(spark, ['{"bad'])), now_ms=1759280000000)
    rc = gate.retry_control_rows(dead, "lake").collect()[0]
    assert rc.payload_path == f"lake/error_stage=parse/failed_hour=2025-10-01--00/{rc.dlq_id}.json"
    assert rc.failed_at_ts is None


def test_every_message_routes_once(spark, sf001):
    raw = gate.read_messages(spark, sf001)
    routed = gate.route_messages(raw)
    counts = {r.route: r["count"] for r in routed.groupBy("route").count().collect()}
    assert sum(counts.values()) == raw.count()
    valid = sum(gate.typed_records(routed, s).count() for s in gate.SPECS)
    assert valid + gate.dead_letters(routed).count() == raw.count()


def test_dedupe_keeps_earliest_copy_and_is_stable(spark):
    p = env('{"symbol": "ABC", "price": 10.5, "timestamp": 1}', "raw_finance_data")
    rows = [(None, p, "raw_finance_data", 1, 9, TS + dt.timedelta(minutes=5)),
            (None, p, "raw_finance_data", 0, 3, TS), (None, p, "raw_finance_data", 2, 1, TS)]
    msgs = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")
    kept = gate.deduplicate_valid(gate.route_messages(msgs)).collect()
    assert len(kept) == 1 and (kept[0].partition, kept[0].offset) == (0, 3)
    assert kept[0].event_time == dt.datetime(1970, 1, 1, 0, 0, 1)


@pytest.mark.parametrize("depth", [2, 5])
def test_nested_payload_text_extracted_exactly(spark, depth):
    inner = "1"
    for i in range(depth):
        inner = '{"k%d": [%s, "}\\"]"]}' % (i, inner)
    p = '{"note": %s}' % inner
    dead = gate.dead_letters(gate.route_messages(messages(spark, [env(p)]))).collect()[0]
    assert dead.raw_payload == p.replace(": ", ":").replace(", ", ",")


def test_only_one_json_object_and_no_booleans_as_numbers(spark):
    """Made-up messages: text behind the object, two objects, a bare list end, and a boolean time."""
    import datetime

    from lakegate.plans.gate import route_messages

    good = '{"sourceTopic": "t", "payload": {"icao24": "a1", "timestamp": 5}}'
    values = [good, good + " text", good + good, good + ",7", good.replace("5", "true"), " " + good + "\n"]
    rows = [("k", v, "raw", 0, i, datetime.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: (r.route, r.error_reason) for r in route_messages(raw).collect()}
    assert got[0][0] == got[5][0] == "aviation"
    assert got[4][1] == "Missing timestamp"
    assert all(got[i][0] not in ("aviation", "finance", "geo") for i in (1, 2, 3, 4))


def test_routing_searches_and_checks_each_message_once(spark):
    raw = spark.createDataFrame([], "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    plan = gate.route_messages(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('"payload":') == 1
    assert plan.count("Missing or blank id") == 1


def test_odd_payloads_keep_their_route(spark):
    # made-up messages
    payloads = {
        '{"symbol":"A","price":true,"timestamp":1}': ("dead", "Missing price"),
        '{"symbol":"A","price":"2.5","timestamp":"7"}': ("finance", None),
        '{"symbol":{"b":1,"a":[2]},"price":1,"timestamp":1}': ("finance", None),
        '{"symbol":null,"price":1,"timestamp":1}': ("dead", "Missing symbol"),
        '{"icao24":"x","timestamp":null}': ("dead", "Missing timestamp"),
        '{"Symbol":"A","price":1,"timestamp":1}': ("dead", "Unable to classify message"),
        '[{"icao24":"x","timestamp":1}]': ("dead", "Unable to classify message"),
        '"icao24"': ("dead", "Unable to classify message"),
        "{}": ("dead", "Unable to classify message"),
        "null": ("dead", "Missing sourceTopic or payload"),
    }
    rows = [(None, f'{{"sourceTopic":"t","payload":{p}}}', "raw_x", 0, i, None) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame([*rows, *rows[:1]], "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    found = gate.route_messages(raw).orderBy("offset").collect()
    assert [(r.route, r.error_reason) for r in found[1:]] == list(payloads.values())
    by_offset = {r.offset: r for r in found}
    assert (by_offset[1].finance.price, by_offset[1].finance.timestamp) == (2.5, 7)
    assert by_offset[2].finance.symbol == '{"a":[2],"b":1}'
    assert by_offset[9].payload_text is None and by_offset[8].payload_text == "{}"
