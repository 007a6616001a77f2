"""Vector search against exact comparison with all rows."""

import numpy as np

from lakegate.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, entry string, score string"


def brute(rows, queries, k):
    usable = [(i, np.array(v, dtype=float)) for i, v, *_ in rows if v and None not in v and np.isfinite(np.array(v, dtype=float)).all() and any(v)]
    out = []
    for at, (i, v) in enumerate(usable):
        if i is None or not queries(i):
            continue
        near = sorted((-round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 12), j is None, j)
                      for b, (j, w) in enumerate(usable) if b != at and len(w) == len(v))
        out += [(i, r, j, -s) for r, (s, _, j) in enumerate(near[:k], 1)]
    return sorted(out, key=str)


def test_nearest_vectors_with_copies_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(16).astype("float32").tolist(), "x", None) for i in range(400)]
    rows += [(i, rows[20][1], "x", "y") for i in range(1000, 1040)]  # copies, queries among them
    rows += [(20, rows[20][1], None, None), (40, rows[7][1], None, None)]  # repeated ids
    rows += [(500, None, "", ""), (520, [0.0] * 16, "", ""), (540, [None] + [1.0] * 15, "", ""), (560, [float("nan")] * 16, "", ""),
             (580, [float("inf")] + [1.0] * 15, "", ""), (None, rows[20][1], "", ""), (600, [1.0, 2.0], "", ""), (620, [], "", "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = vector_search.search(table, table.where("vec_id % 20 = 0"), "vec_id", "embedding", 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got = sorted(((a, b, c, round(d, 12)) for a, b, c, d in found.collect()), key=str)
    assert len(got) == len(want := brute(rows, lambda i: i % 20 == 0, 5))
    assert sum((a, b, c) == (x, y, z) and abs(d - w) < 1e-9 for (a, b, c, d), (x, y, z, w) in zip(got, want)) >= 0.98 * len(want)


def test_estimates_stay_within_their_bounds():
    rng = np.random.default_rng(2)
    base, query = rng.standard_normal((4000, 48)), rng.standard_normal(48)
    codes, fit = vector_search.encode(base)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    bits = signs.shape[1]
    guess = signs @ (vector_search.rotation(48) @ (query / np.linalg.norm(query))) / np.sqrt(bits) / fit
    true = base @ query / np.linalg.norm(base, axis=1) / np.linalg.norm(query)
    error = vector_search.SPREAD * np.sqrt(1 - fit ** 2) / fit / np.sqrt(bits - 1)
    assert np.mean(np.abs(guess - true) <= error) > 0.99
    assert abs(np.mean(guess - true)) < 0.01


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_search.search(empty, empty, "vec_id", "embedding").count() == 0
