"""Groups of similar documents against all pairs of small invented texts."""

import random
import re

import numpy as np

from lakegate.llm import jaccard_join
from lakegate.llm.components import connected_components
from lakegate.llm.jaccard_join import keep_one_of_each, occurring, similar_groups


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randint(1, 4)))
    common, rows = [word() for _ in range(40)], []
    for _ in range(8):
        base = [word() for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 14)):
            near = list(base)
            for _ in range(rng.randint(0, 1 + len(near) // 40)):
                near[rng.randrange(len(near))] = word()
            rows.append(" ".join(near + common * rng.randint(0, 1)))
    rows += [rows[0], rows[0].upper(), None, "", " ", "a b", "A  b", "a b c"]
    ids = rng.sample(range(1000), len(rows))
    return [*zip(ids, rows), (ids[3], rows[9]), (None, rows[4]), (None, "only here and now")]


def brute(rows, width, percent):
    sets, rank = [shingle_set(t, width) for _, t in rows], lambda i: float("inf") if i is None else i
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(rank(doc), least.get(find(i), float("inf")))
    return sorted(((d, len(s), None if least[find(i)] == float("inf") else least[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("lakegate.llm.blocks.BLOCK_ROWS", 20)
    monkeypatch.setattr("lakegate.llm.jaccard_join.GROUP_ROWS", 5)
    for seed, width, percent in ((1, 4, 85), (2, 5, 80)):
        rows = made_up(seed)
        docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, root string")
        got = similar_groups(docs, width=width, percent=percent).collect()
        assert sorted(map(tuple, got), key=str) == brute(rows, width, percent)


def test_large_family_with_copies_far_from_the_rest(spark):
    """Invented copies of one text: edits put many out of the original's reach, and some of those link to each other."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(140)]
    rows = []
    for _ in range(60):
        near = list(base)
        for _ in range(rng.randint(1, 8)):
            near[rng.randrange(len(near))] = f"x{rng.randrange(10 ** 6)}"
        rows.append(" ".join(near))
        for _ in range(rng.randint(0, 2)):
            near[rng.randrange(len(near))] = f"x{rng.randrange(10 ** 6)}"
            rows.append(" ".join(near))
    rows = list(enumerate(rows))
    want = brute(rows, 5, 80)
    assert 5 < len({c for _, _, c in want}) < len({t for _, t in rows}) - 20
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == want


def test_search_finds_what_intersections_find():
    rng = np.random.default_rng(2)
    for _ in range(50):
        query = np.unique(rng.integers(0, 60, 40)).astype(np.uint64)
        others = [np.unique(np.concatenate([rng.choice(query, len(query) - k % 9), rng.integers(0, 60, k % 5).astype(np.uint64)])) for k in range(30)] + [query, query[1:]]
        want = [i for i, x in enumerate(others) if 100 * len(np.intersect1d(x, query)) >= 80 * len(np.union1d(x, query))]
        assert occurring(query, others, 80) == want


def test_one_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(5, text, "b"), (3, text.upper(), "a"), (3, text.upper(), "a"), (7, "other words", "a"), (None, None, "z"), (8, "", "z"), (9, "", "z")],
                                 "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0) for r in keep_one_of_each(docs).collect()) == [0, 3, 7, 8, 9]
    assert keep_one_of_each(docs.limit(0)).collect() == []


def test_rows_that_share_an_id_are_removed_by_their_texts(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    near, other = text + " sixteen", "a text that stands nowhere else"
    docs = spark.createDataFrame([(1, text), (4, near), (4, other), (6, near + " x"), (2, "q " + other), (2, "q " + other + " r s t u v w x y z"),
                                  (7, f"k {text.upper()} l"), (8, "m n o p q r"), (8, "M n o p q r")], "doc_id long, text string")
    got = sorted((r.doc_id, r.text.lower()) for r in keep_one_of_each(docs).collect())
    assert got == [(1, text), (2, "q " + other), (2, "q " + other + " r s t u v w x y z"), (4, other), (8, "m n o p q r")]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (90, 100), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 0 for i in range(1, 61)}, 100: 90}


def test_texts_of_one_template_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Invented texts that share two thirds of their words: no two are similar enough, so hardly any may be compared."""
    rng, compared, links = random.Random(8), [], jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    template = [f"w{i}" for i in range(120)]
    for n in (100, 400):
        rows = [(i, " ".join([*template, *(f"x{rng.randrange(10 ** 9)}" for _ in range(36))])) for i in range(n)]
        compared.clear()
        got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(50)).collect()
        assert sorted((r.doc_id, r.component_id) for r in got) == [(i, i) for i in range(n)]
        assert sum(compared) <= n
