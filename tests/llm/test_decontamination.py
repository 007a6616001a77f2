"""Benchmark passages in small invented documents, against a search word by word."""

import random
import re

from lakegate.llm import decontamination as d


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abCdé1") for _ in range(rng.randint(1, 5)))
    items = [(str(i), " ".join(word() for _ in range(rng.randint(1, 30) if i % 4 else rng.randint(3, 9)))) for i in range(20)]
    items += [("20", items[1][1]), ("3", items[2][1]), ("21", None), ("22", "..."), (None, "never seen here")]
    docs = []
    for i in range(80):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 3)):
            parts.append(rng.choice([str.upper, str])(rng.choice(items[:20])[1]).replace(" ", rng.choice([" ", ", ", "\n"])))
        rng.shuffle(parts)
        docs.append((i, " ".join(parts)))
    return items, docs + [docs[0], (None, docs[1][1]), (90, None), (91, ""), (92, "?!")]


def brute(items, text, size=10):
    words, hit, found = words_of(text), set(), set()
    for item, other in items:
        other = words_of(other)
        length = min(size, len(other))
        for k in range(len(other) - length + 1 if other else 0):
            for i in range(len(words) - length + 1):
                if words[i:i + length] == other[k:k + length]:
                    hit |= set(range(i, i + length))
                    found |= {item} - {None}
    return len(words), hit, found


def test_matches_brute_force_in_one_and_in_many_passes(spark, monkeypatch):
    items, rows = made_up(5)
    docs = spark.createDataFrame([(*r, "x", 1.5) for r in rows], "doc_id long, text string, items string, n_words double")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = sorted(((i, *brute(items, t)) for i, t in rows), key=str)
    for most in (10**6, 100):
        monkeypatch.setattr(d, "TABLE_WINDOWS", most)
        got = d.find_benchmark(docs, benchmark).collect()
        seen = [(r.doc_id, r.n_words, {k for a, z in r.hits for k in range(a, z)}, set(r["items"])) for r in got]
        assert sorted(seen, key=lambda r: str((r[0], r[1]))) == sorted(want, key=lambda r: str((r[0], r[1])))


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before it, {passage.upper()}! " + "and after " * 9), (2, passage), (3, "clean text"), (4, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = {r.doc_id: r.text for r in d.remove_benchmark(docs, benchmark).collect()}
    assert got == {1: "Before it, ! " + "and after " * 9, 3: "clean text", 4: None}


def test_passages_of_items_without_an_id_are_hits(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"{passage} " + "and after " * 9), (2, passage), (3, "clean text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage)], "item_id string, text string")
    found = {r.doc_id: ([tuple(h) for h in r.hits], r["items"]) for r in d.find_benchmark(docs, benchmark).collect()}
    assert found == {1: ([(0, 11)], []), 2: ([(0, 11)], []), 3: ([], [])}
    assert {r.doc_id: r.text for r in d.remove_benchmark(docs, benchmark).collect()} == {1: " " + "and after " * 9, 3: "clean text"}


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert d.find_benchmark(docs, none).first().hits == []
    assert d.find_benchmark(none.withColumnRenamed("item_id", "doc_id"), none).collect() == []
