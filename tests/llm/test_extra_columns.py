"""Filters of whole documents leave columns alone that bear the names the filters use themselves."""

import pytest

from lakegate.llm import decontamination, quality_classifier, secret_scan

NAMES = ["loose", "base", "added", "copied", "hits", "items", "n_words", "features", "score", "own0", "a b"]


@pytest.mark.parametrize("work", [
    secret_scan.mask_secrets,
    lambda docs: decontamination.remove_benchmark(docs, docs.sparkSession.createDataFrame([("i", "one two three")], "item_id string, text string")),
    lambda docs: quality_classifier.keep_good(docs, docs.sparkSession.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"), least=0.0)])
def test_extra_columns_keep_their_values(spark, work):
    rows = [(i, text, "s", *(f"{n} {i}" for n in NAMES)) for i, text in enumerate(["plain words", None, "", "so one two three and much more text stays here"])]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"`{n}` string" for n in NAMES)]))
    found = work(docs)
    assert found.columns == docs.columns
    assert sorted((r[0], *r[2:]) for r in found.collect()) == [(r[0], *r[2:]) for r in rows]


def test_ownership_tells_examples_from_live_keys(spark):
    """Invented keys: one that a third of the owners show, and a long one that a single owner shows."""
    copied, live = "Zx9Kq2LmNp4RtVw7YbCd", "abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwX1"
    rows = [(i, f"owner {i}", f"use {copied} here" if i % 3 == 0 else "nothing") for i in range(90)] + [(i, "mine", f"is {live} ok") for i in range(90, 95)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {s.value for r in found for s in r.added} == {live}
