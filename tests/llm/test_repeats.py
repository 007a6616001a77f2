"""Both substring removers against brute force on small invented texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from lakegate.llm.substring_dedup import remove_repeats
from lakegate.llm.suffix_dedup import remove_repeated_bytes, same_prefix, suffix_order


def invented_rows(seed):
    """Made-up texts with copies, near copies, runs, periodic passages, odd white space, nulls and repeated ids."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(20, 90))) for _ in range(6)]
    passages += [" ".join(["la"] * 70), " ".join(["xy", "z"] * 45), " ".join(["la"] * 30 + ["lo"] * 40)]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(rng.randint(0, 4)):
            parts.append(" ".join(word() for _ in range(rng.randint(0, 40))))
            if rng.random() < 0.6:
                chosen = rng.choice(passages).split(" ")
                a = rng.randint(0, 8)
                parts.append(rng.choice([" ", " ", "\n"]).join(chosen[a:len(chosen) - rng.randint(0, 8)]))
        rows.append((rng.randint(0, 10_000), " ".join(parts)))
    rows += [(rng.randint(0, 10_000), rows[k][1]) for k in (1, 1, 5, 9)]
    return rows + [rows[3], (rows[4][0], rows[5][1]), (None, rows[7][1]), (None, None), (7, None), (8, ""), (9, " \n\t ")]


def brute(rows, split, join, size):
    rank = lambda i: float("inf") if i is None else i
    least = {}
    parts = [(rank(i), i, split(t or "")) for i, t in rows]
    for r, _, items in parts:
        for k in range(len(items) - size + 1):
            key = tuple(items[k:k + size])
            least[key] = min(r, least.get(key, r))
    out = []
    for r, i, items in parts:
        gone = [False] * len(items)
        for k in range(len(items) - size + 1):
            if least[tuple(items[k:k + size])] < r:
                gone[k:k + size] = [True] * size
        kept = join([x for x, g in zip(items, gone) if not g])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(items), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words_match_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr("lakegate.llm.blocks.BLOCK_ROWS", 9)
    rows = invented_rows(seed)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, body string")
    want = brute(rows, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), lambda w: " ".join(w).encode(), 50)
    got = remove_repeats(docs).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got], key=str) == sorted([(i, n, g, h) for i, n, g, _, h in want], key=str)
    assert sum(r.n_removed for r in got) > 500
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr("lakegate.llm.blocks.BLOCK_ROWS", 9)
    rows = invented_rows(seed)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, body string")
    want = brute(rows, lambda t: list(t.encode()), bytes, 50)
    got = remove_repeated_bytes(docs).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got], key=str) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == [] and remove_repeated_bytes(docs).collect() == []


def test_suffixes_are_ordered():
    rng = np.random.default_rng(3)
    parts = [rng.integers(1, 4, rng.integers(1, 60)).astype(np.uint8) for _ in range(40)] + [np.full(70, 2, dtype=np.uint8)]
    text = np.concatenate([np.append(p, np.uint8(0)) for p in parts])
    wanted = (text != 0) & (rng.random(len(text)) < 0.7)
    order = suffix_order(text, wanted, 24)
    whole = text.tobytes()
    upto = lambda i: whole[i:i + 24].split(b"\0")[0]
    assert sorted(order) == np.flatnonzero(wanted).tolist()
    assert [upto(i) for i in order] == sorted(upto(i) for i in order)
    same = same_prefix(text, order, 12)
    assert same.tolist() == [whole[i:i + 12] == whole[j:j + 12] for i, j in zip(order[:-1], order[1:])]
