"""The manifest against trees built level by level in plain Python."""

import hashlib
import zlib
from itertools import groupby

from lakegate.llm import merkle_manifest


def h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves):
    """The root, and for each leaf its siblings level by level as (before, after)."""
    paths, spots, now = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(now) > 1:
        for i, at in enumerate(spots):
            run = now[at // 8 * 8:at // 8 * 8 + 8]
            paths[i].append((run[:at % 8], run[at % 8 + 1:]))
        now, spots = [h(now[i:i + 8]) for i in range(0, len(now), 8)], [at // 8 for at in spots]
    return now[0], paths


def brute(rows):
    key = lambda r: (r[2] is not None, (r[2] or "").encode())
    rows = sorted(rows, key=lambda r: (key(r), r[0] is not None, r[0] or 0, leaf_of(r)))
    groups = [list(g) for _, g in groupby(rows, key)]
    trees = [tree([leaf_of(r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            now = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                now = (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            folded = leaf_of(now)
            for before, after in path + top:
                folded = h([*before, folded, *after])
            out.append((row[0], leaf_of(row), subroot, root, h([d for b, a in path + top for d in b + a]), folded, folded == root))
    return sorted(out, key=str)


def test_manifest_matches_trees_built_level_by_level(spark, tmp_path):
    sizes = {None: 3, "": 1, "de": 8, "en": 5000, "fr": 513, "Zz": 65, "é": 9}
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 7
            rows.append((i * 31 % 40_009, None if i % 5 == 0 else f"source {i % 3}", lang, i % 90, None if i % 11 == 0 else f"Text No {i} É\n"))
    rows += [rows[40]] * 3 + [(None, None, "en", None, "A"), (None, None, "en", None, "B"), (rows[50][0], "x", "de", 1, "")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr(
        "*", "'x' tree", "1 size").write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle_manifest.document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == brute(rows)


def test_one_row_and_no_rows(spark, tmp_path):
    one = spark.createDataFrame([(3, "s", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    one.write.parquet(f"{tmp_path}/one/documents.parquet")
    row = merkle_manifest.document_manifest(spark, f"{tmp_path}/one").collect()[0]
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == hashlib.sha256(b"").hexdigest() and row.verified
    one.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert merkle_manifest.document_manifest(spark, f"{tmp_path}/none").count() == 0
