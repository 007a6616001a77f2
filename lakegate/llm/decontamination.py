"""Finds benchmark passages in training documents.

The benchmark's word windows are hashed once and sent to every executor as one sorted table.  Each task slides over
its documents' words and looks the windows up, so the documents are never shuffled.  A hit is confirmed word by word.
The table's size is checked first: a benchmark of more windows than ``TABLE_WINDOWS`` is searched in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.blocks import contains
from lakegate.llm.words import Words, separators, small_batches, windows
from lakegate.session import cut_lineage, ship_package

#: Windows sent to the executors at once, at about 100 bytes each.
TABLE_WINDOWS = 2_000_000

_U = np.uint64
_FOUND = "hits array<struct<first:int,last:int>>, items array<string>"


def _item_windows(size: int):
    """Rows of ``length``, ``name``, ``words`` (their names, packed) and ``item`` for each window of each item."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            words = Words(batch.column(1), separators("ascii"), lower=True)
            rows = []
            for item, a, z in zip(items, words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                length = min(size, z - a)
                if length:
                    for k, name in enumerate(windows(words.names[a:z], length).view(np.int64).tolist()):
                        rows.append((length, name, words.names[a + k:a + k + length].tobytes(), item))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=["length", "name", "words", "item"])
    return work


class WindowTable:
    """Windows of one pass: for each length the sorted names, the words behind each, and the items that have it."""

    def __init__(self, rows: list) -> None:
        self.lengths = {}
        for length in sorted({r.length for r in rows}):
            own = sorted((r.name & ((1 << 64) - 1), bytes(r.words), sorted(r.items)) for r in rows if r.length == length)
            self.lengths[length] = (np.array([x[0] for x in own], dtype=_U),
                                    np.frombuffer(b"".join(x[1] for x in own), dtype=_U).reshape(-1, length),
                                    [x[2] for x in own])


def _search(table, with_text: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "__text"):
            text = batch.schema.get_field_index("__text")
            old_hits, old_items = batch.column(text + 1).to_pylist(), batch.column(text + 2).to_pylist()
            words = Words(batch.column(text), separators("ascii"), lower=True)
            hits = [[tuple(h.values()) for h in x or ()] for x in old_hits]
            items = [set(x or ()) for x in old_items]
            for length, (names, behind, owners) in table.value.lengths.items():
                found = windows(words.names, length)
                at = np.flatnonzero(contains(names, found))
                doc = np.searchsorted(words.bounds, at, side="right") - 1
                inside = at + length <= words.bounds[np.minimum(doc + 1, len(words.bounds) - 1)]
                at, doc = at[inside], doc[inside]
                row = np.searchsorted(names, found[at])
                same = (words.names[at[:, None] + np.arange(length)] == behind[row]).all(axis=1) if len(at) else np.zeros(0, dtype=bool)
                for i, d, r in zip((at - words.bounds[doc])[same].tolist(), doc[same].tolist(), row[same].tolist()):
                    hits[d].append((i, i + length))
                    items[d].update(owners[r])
            counts = words.counts
            merged = [[{"first": a, "last": z} for a, z in merge(x)] for x in hits]
            keep = [batch.column(i) for i in range(text)]
            own = [batch.column(text)] if with_text else []
            yield pa.RecordBatch.from_arrays(
                [*keep, pa.array(counts.astype(np.int64)), *own,
                 pa.array(merged, type=pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                 pa.array([sorted(x) for x in items], type=pa.list_(pa.string()))],
                names=[*batch.schema.names[:text], "n_words", *["__text"] * with_text, "hits", "items"])
    return work


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined."""
    out: list[tuple[int, int]] = []
    for a, z in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(z, out[-1][1]))
        else:
            out.append((a, z))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_col: str = "item_id",
                   item_text: str = "text", size: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Adds to each document the word ranges that repeat a benchmark window and the items concerned.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.  A window
    is ``size`` consecutive words of an item, or all words of a shorter one.  Adds ``n_words``, ``hits`` (word ranges,
    end exclusive, not touching each other) and ``items`` (ids as text, sorted).  Null and wordless texts and items
    match nothing.  Passages of items without an id are hits like any others, but add nothing to ``items``.  Columns of ``docs`` with these names are replaced; ``keep``
    lists the columns to return, by default all.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = benchmark.select(F.col(item_col).cast("string"), F.col(item_text))
    found = parts.mapInArrow(_item_windows(size), "length int, name long, words binary, item string")
    known = cut_lineage(found.groupBy("length", "name", "words").agg(F.collect_set("item").alias("items")))
    passes = max(1, -(-known.count() // TABLE_WINDOWS))
    plain = [c for c in keep or docs.columns if c not in ("n_words", "hits", "items", "__text")]
    out = docs.select(*plain, F.col(text).alias("__text"), F.lit(None).cast("array<struct<first:int,last:int>>").alias("hits"),
                      F.lit(None).cast("array<string>").alias("items"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*plain).schema)
    for turn in range(passes):
        own = known.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == turn).collect()
        table = spark.sparkContext.broadcast(WindowTable(own))
        more = turn + 1 < passes
        out = out.mapInArrow(_search(table, more), f"{kinds}, n_words long, {'__text string, ' * more}{_FOUND}")
        if more:
            out = cut_lineage(out.drop("n_words"))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        text, hits = batch.schema.get_field_index("text"), batch.column(batch.num_columns - 1).to_pylist()
        words, new = Words(batch.column(text), separators("ascii"), lower=True), []
        for i, (old, ranges) in enumerate(zip(batch.column(text).to_pylist(), hits)):
            if not ranges:
                new.append(old)
                continue
            at, kept = int(words.text_at[i]), []
            for r in ranges:
                a, z = words.bounds[i] + r["first"], words.bounds[i] + r["last"] - 1
                kept.append(words.raw[at:words.starts[a]].tobytes())
                at = int(words.ends[z])
            new.append((b"".join(kept) + words.raw[at:words.text_at[i + 1]].tobytes()).decode())
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        columns[text] = pa.array(new, type=pa.string())
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, drop_share: float = 0.5, size: int = 10) -> DataFrame:
    """Cuts benchmark passages out of ``text`` and drops documents that mostly consist of them.

    A document goes if at least ``drop_share`` of its words are hit.  What stands around a passage stays as it is.  All
    other columns stay, whatever their names.
    """
    own = docs.select(*[F.col(f"`{c}`").alias("text" if c == "text" else f"own{i}") for i, c in enumerate(docs.columns)])
    found = find_benchmark(own, benchmark, size=size)
    hit = F.aggregate("hits", F.lit(0), lambda n, r: n + r["last"] - r["first"])
    kept = found.where((F.size("hits") == 0) | (hit < drop_share * F.col("n_words"))).select(*own.columns, F.col("hits").alias("__hits"))
    return kept.mapInArrow(_cut, own.schema).toDF(*docs.columns)


def benchmark_overlap(spark, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words of them, and of which items."""
    found = find_benchmark(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"),
                           keep=["doc_id"])
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
