"""The gate against a plain-Python version of its rules, message by message, on the landed feeds."""

import hashlib
import json
import math

import pytest

from lakegate.plans import gate

REQUIRED = [("geo", ["id", "mag", "place", "timestamp", "lon", "lat", "depth"]),
            ("finance", ["symbol", "price", "timestamp"]), ("aviation", ["icao24", "timestamp"])]


class Bad(ValueError):
    pass


def no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def no_constants(name):
    raise Bad(name)


def compact(text):
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch == '"':
            j = i + 1
            while text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            out.append(text[i:j + 1])
            i = j + 1
        elif ch in " \t\n\r":
            i += 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def payload_text(c):
    dec = json.JSONDecoder()
    i = 1
    while c[i] != "}":
        key, i = dec.raw_decode(c, i)
        start = i + 1
        _, end = dec.raw_decode(c, start)
        if key == "payload":
            return c[start:end]
        i = end + 1 if c[end] == "," else end
    return None


def blank(s):
    return s is None or s.strip("".join(chr(x) for x in range(33))) == ""


def as_double(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    try:
        f = float(v)
        return None if math.isnan(f) or math.isinf(f) else f
    except ValueError:
        return None


def as_long(v):
    if v is None or isinstance(v, (dict, list, bool)):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    try:
        return int(v)
    except ValueError:
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def route(value):
    """(route, reason, record_type, typed fields, compact payload) of one message."""
    try:
        if value is None:
            raise Bad("null")
        doc = json.loads(value, object_pairs_hook=no_dupes, parse_constant=no_constants)
    except (Bad, ValueError):
        return "dead", "Malformed JSON", "unknown", None, None
    if not isinstance(doc, dict):
        return "dead", "Malformed JSON", "unknown", None, None
    topic = doc.get("sourceTopic")
    if not isinstance(topic, str) or blank(topic) or doc.get("payload") is None:
        return "dead", "Missing sourceTopic or payload", "unknown", None, None
    p = doc["payload"]
    text = payload_text(compact(value))
    keys = set(p) if isinstance(p, dict) else set()
    kind = next((k for k, req in REQUIRED if set(req) <= keys), None)
    if kind is None:
        return "dead", "Unable to classify message", "unknown", None, text
    g = p.get
    if kind == "geo":
        f = {"id": as_text(g("id")), "mag": as_double(g("mag")), "place": as_text(g("place")),
             "timestamp": as_long(g("timestamp")), "lon": as_double(g("lon")), "lat": as_double(g("lat")),
             "depth": as_double(g("depth"))}
        rules = [("Missing or blank id", blank(f["id"])), ("Missing timestamp", f["timestamp"] is None),
                 ("Missing mag", f["mag"] is None), ("Missing depth", f["depth"] is None),
                 ("Missing lat", f["lat"] is None), ("Missing lon", f["lon"] is None),
                 ("Latitude out of range", not -90 <= f["lat"] <= 90 if f["lat"] is not None else False),
                 ("Longitude out of range", not -180 <= f["lon"] <= 180 if f["lon"] is not None else False)]
    elif kind == "finance":
        f = {"symbol": as_text(g("symbol")), "price": as_double(g("price")), "volume": as_long(g("volume")),
             "timestamp": as_long(g("timestamp")), "change_percent": as_text(g("change_percent"))}
        rules = [("Missing symbol", blank(f["symbol"])), ("Missing price", f["price"] is None),
                 ("Invalid price", f["price"] is not None and f["price"] <= 0),
                 ("Missing timestamp", f["timestamp"] is None)]
    else:
        f = {"icao24": as_text(g("icao24")), "callsign": as_text(g("callsign")),
             "origin_country": as_text(g("origin_country")), "timestamp": as_long(g("timestamp")),
             "latitude": as_double(g("latitude")), "longitude": as_double(g("longitude")),
             "velocity": as_double(g("velocity"))}
        lat, lon = f["latitude"], f["longitude"]
        rules = [("Missing or blank icao24", blank(f["icao24"])), ("Missing timestamp", f["timestamp"] is None),
                 ("Latitude out of range", lat is not None and not -90 <= lat <= 90),
                 ("Longitude out of range", lon is not None and not -180 <= lon <= 180)]
    reason = next((r for r, failed in rules if failed), None)
    return ("dead" if reason else kind), reason, kind, f, text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gate_equals_plain_python_rules(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    raw = gate.read_messages(spark, root)
    routed = gate.route_messages(raw).collect()
    checked = 0
    for r in routed:
        want_route, want_reason, want_type, fields, text = route(r.value)
        assert (r.route, r.error_reason, r.record_type) == (want_route, want_reason, want_type), r.value
        if want_route != "dead":
            rec = r[want_route].asDict()
            for name, v in fields.items():
                got = rec[name]
                assert got == v or (isinstance(v, float) and got is not None and math.isclose(got, v)), (name, r.value)
            assert r.payload_text == text
            checked += 1
        elif want_reason not in ("Malformed JSON", "Missing sourceTopic or payload"):
            assert r.payload_text == text
    assert checked > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_idempotency_keys_equal_plain_python(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    raw = gate.read_messages(spark, root)
    by_pos = {(m.topic, m.partition, m.offset): route(m.value) for m in raw.collect()}
    routed = gate.route_messages(raw)
    for spec in gate.SPECS:
        for rec in gate.typed_records(routed, spec).collect():
            want = by_pos[(rec.topic, rec.partition, rec.offset)]
            key = hashlib.sha256(f"{spec.record_type}|{spec.record_type}|{want[4]}".encode()).hexdigest()
            assert rec.idempotency_key == key
