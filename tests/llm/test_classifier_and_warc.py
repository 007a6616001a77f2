"""The quality classifier on labels it has not seen, and archives read back, on small invented rows."""

import base64
import gzip
import hashlib
import io
import os
import random

import pytest

from lakegate.llm import quality_classifier as q
from lakegate.llm import warc


def test_held_out_documents_are_told_apart(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    rows = [r for r in q.quality_scores(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    right = [r.predicted == labels[r.doc_id] for r in rows]
    assert len(rows) > 30 and sum(right) / len(right) > 0.95


def test_odd_rows_and_missing_labels(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["la", "lo#", "LI"]) for _ in range(i))) for i in range(30)] + [(None, None), (40, ""), (40, "\n \n"), (41, "x" * 200_000)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    assert q.keep_good(docs, labels.limit(0)).count() == len(rows)  # nothing learned, nothing dropped
    model = q.fit(q.text_features(docs.join(labels, "doc_id")), "quality")
    assert all(0 <= r.score <= 1 for r in q.score(q.text_features(docs), model).collect())
    assert q.text_features(docs.limit(0)).collect() == []


def test_archives_hold_the_pages(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 100_000, "one\r\n\r\ntwo", "<p>é</p>", "one\r\n\r\ntwo"]
    pages = [(i * 3 % 8, f"http://a/{i} b", t, "clash") for i, t in enumerate(html)] + [(None, None, "alone"), (20, "u", "twin"), (20, "u", "twin")]
    pages = [(*p, "clash")[:4] for p in pages]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, first string")
    archives = warc.write_archives(df)
    got = sorted(warc.read_archives(archives).collect(), key=lambda r: (r.page_id is None, r.page_id, r.html))
    largest = {}
    for i, _, t, _ in pages:
        largest[t or ""] = max(-1 if i is None else i, largest.get(t or "", -1))
    want = []
    for i, _, t, _ in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        data, first = (t or "").encode(), largest[t or ""]
        revisit = i is not None and i != first
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
                     first if revisit else None, None if revisit else (t or "")))
    assert [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in got] == want
    with gzip.open(archives.first().path.removeprefix("file:"), "rb") as file:
        assert file.read(8) == b"WARC/1.1"
    assert warc.read_archives(warc.write_archives(df.limit(0))).collect() == []


def test_damage_is_noticed():
    good = warc.record("response", "1", "u", b"payload", warc.digest(b"payload"), None)
    assert [warc.payload(r) for r in warc.read_records(io.BytesIO(good + good))] == [(7, b"payload")] * 2
    bad = warc.record("response", "1", "u", b"payload", warc.digest(b"other"), None)
    for data in (good[:-9], good + b"junk", bad):
        with pytest.raises(ValueError):
            [warc.payload(r) for r in warc.read_records(io.BytesIO(data))]
