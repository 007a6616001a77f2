"""Rounds of messages between blocks of documents and ranges of names.

Finding text that several documents share takes two kinds of places: *blocks*, which hold the texts, and
*ranges*, where equal names from all blocks meet.  A block sends each range one packed array of the distinct
names it holds, so a passage that a million documents share is sent once for each block, not once for each
document.  Answers travel back the same way.  Both kinds have a bounded size, and their number follows the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text and rows that one block holds on average.
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 20_000
#: Null ids count as larger than every other id.
LAST_ID = np.iinfo(np.int64).max

MESSAGE = "place long, origin long, kind int, body binary"
_ARROW = pa.schema([("place", pa.int64()), ("origin", pa.int64()), ("kind", pa.int32()), ("body", pa.binary())])
COPIES, NAMES, RECORDS = 0, 1, 2


def block_count(docs: DataFrame, text: str) -> int:
    """So many blocks that each holds about BLOCK_BYTES of text and at most about BLOCK_ROWS rows."""
    size = docs.agg(F.sum(F.octet_length(text)).alias("b"), F.count(F.lit(1)).alias("n")).first()
    return max(1, -(-(size.b or 0) // BLOCK_BYTES), -(-size.n // BLOCK_ROWS))


def into_blocks(docs: DataFrame, id_col: str, text: str, blocks: int) -> DataFrame:
    """Columns ``place`` (the block), ``doc``, ``row`` (a name for id and text together) and ``text``."""
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST_ID)))
    return docs.select(F.pmod(F.xxhash64(doc), F.lit(blocks)).alias("place"), doc.alias("doc"),
                       F.xxhash64(doc, F.col(text)).alias("row"), F.col(text).alias("text"))


def later_copies(texts: DataFrame) -> DataFrame:
    """Messages naming, for each block, the rows whose whole text a smaller id also has."""
    keyed = texts.select("place", "doc", "row", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")).where("digest is not null")
    first = keyed.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    late = keyed.join(first, "digest").where("doc > first")
    packed = late.groupBy("place").agg(F.array_join(F.collect_list(F.lpad(F.hex("row"), 16, "0")), "").alias("rows"))
    return packed.select(F.col("place").alias("place"), F.lit(-1).cast("long").alias("origin"), F.lit(COPIES).alias("kind"), F.unhex("rows").alias("body"))


def are_copies(texts: pa.Table, notes: pa.Table) -> np.ndarray:
    """Which rows of a block :func:`later_copies` named."""
    return contains(np.sort(np.frombuffer(bodies(notes, COPIES), dtype=">i8").astype(np.int64)), texts["row"].to_numpy())


def bodies(notes: pa.Table, kind: int) -> bytes:
    found = notes.filter(pc.equal(notes["kind"], kind))["body"]
    return b"".join(x.as_py() for x in found)


def ask(texts: DataFrame, notes: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Runs ``work`` on each block's texts and the messages sent to it."""
    return texts.groupBy("place").cogroup(notes.groupBy("place")).applyInArrow(work, schema)


def meet(sent: DataFrame, work: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Runs ``work`` on all messages that one range of names got."""
    return sent.groupBy("place").applyInArrow(work, MESSAGE)


def messages(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    return pa.table([pa.array(column, type=field.type) for column, field in zip(zip(*rows), _ARROW)] if rows else
                    [pa.array([], type=field.type) for field in _ARROW], schema=_ARROW)


def spread(names: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """For names in ascending order: the ranges that get some, and where each one's part begins (one more than those)."""
    place = ((names >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(place)) + 1
    starts = np.concatenate([[0], cuts, [len(names)]]) if len(names) else np.zeros(1, dtype=np.int64)
    return place[starts[:-1]].astype(np.int64), starts


def send_records(records: np.ndarray, origin: int, kind: int, ranges: int) -> pa.Table:
    """Packs records, sorted by their field ``name``, for the ranges that the names fall in."""
    to, cut = spread(records["name"], ranges)
    return messages([(int(p), origin, kind, records[a:b].tobytes()) for p, a, b in zip(to, cut[:-1], cut[1:])])


NAMED = np.dtype([("name", "<u8"), ("doc", "<i8")])


def earlier_elsewhere(ranges_mail: pa.Table) -> pa.Table:
    """Tells each block which of its names start in a smaller document of another block.

    Every block sent each name once, with the smallest of its documents that has it.
    """
    rows, origins, at = [], [], []
    for origin, body in zip(ranges_mail["origin"].to_pylist(), ranges_mail["body"]):
        rows.append(np.frombuffer(body.as_buffer(), dtype=NAMED))
        origins.append(origin)
        at.append(len(rows[-1]))
    all_rows, origin = np.concatenate(rows), np.repeat(np.array(origins), at)
    order = np.lexsort((all_rows["doc"], all_rows["name"]))
    name, doc, origin = all_rows["name"][order], all_rows["doc"][order], origin[order]
    fresh = np.concatenate([[True], name[1:] != name[:-1]])
    least = doc[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    late = doc > least
    return by_origin(name[late], origin[late])


def by_origin(values: np.ndarray, origin: np.ndarray, kind: int = NAMES) -> pa.Table:
    """Sends each value back to the block it came from."""
    order = np.argsort(origin, kind="stable")
    values, origin = values[order], origin[order]
    cut = np.concatenate([[0], np.flatnonzero(np.diff(origin)) + 1, [len(origin)]]) if len(origin) else np.zeros(1, dtype=int)
    return messages([(int(origin[a]), -1, kind, values[a:b].tobytes()) for a, b in zip(cut[:-1], cut[1:])])


def shared_names(ranges_mail: pa.Table) -> pa.Table:
    """Tells each block which of its names several documents have.

    Names come with the lowest bit set where the block itself has two documents with the name.
    """
    parts = [np.frombuffer(body.as_buffer(), dtype=np.uint64) for body in ranges_mail["body"]]
    origin = np.repeat(np.array(ranges_mail["origin"].to_pylist()), [len(x) for x in parts])
    marked = np.concatenate(parts)
    order = np.argsort(marked, kind="stable")
    marked, origin = marked[order], origin[order]
    name = marked & ~np.uint64(1)
    fresh = np.concatenate([[True], name[1:] != name[:-1]])
    group = np.cumsum(fresh) - 1
    starts = np.flatnonzero(fresh)
    many = (np.diff(np.append(starts, len(name))) > 1) | (np.maximum.reduceat(marked, starts) & np.uint64(1)).astype(bool)
    keep = many[group]
    return by_origin(name[keep], origin[keep])


def distinct_names(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Ascending distinct names, the lowest bit telling whether more than one document has the name."""
    names = names & ~np.uint64(1)
    order = np.argsort(names, kind="stable")
    names, docs = names[order], docs[order]
    if not len(names):
        return names
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    many = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    return names[starts] | many.astype(np.uint64)


def contains(table: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which names a sorted table has."""
    if not len(table) or not len(names):
        return np.zeros(len(names), dtype=bool)
    at = np.searchsorted(table, names)
    at[at == len(table)] = 0
    return table[at] == names


def text_batches(texts: pa.Table, notes: pa.Table, limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Ids, whether they are later copies, and texts of a block, about ``limit`` bytes of whole texts at a time."""
    copies = are_copies(texts, notes)
    docs = texts["doc"].to_numpy()
    column = texts["text"].combine_chunks() if texts["text"].num_chunks != 1 else texts["text"].chunk(0)
    sizes = np.cumsum(np.nan_to_num(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(float)))
    at = 0
    while at < len(docs):
        base = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, base + limit, side="right")))
        yield docs[at:end], copies[at:end], column.slice(at, end - at)
        at = end


def first_texts(texts: pa.Table, notes: pa.Table) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts of a block without later copies, in batches."""
    for ids, copy, column in text_batches(texts, notes):
        yield ids[~copy], column.filter(pa.array(~copy))


def sort_rows(parts: list[np.ndarray]) -> np.ndarray:
    """Records in order of name, one for each name, with its smallest document."""
    rows = np.concatenate(parts) if parts else np.zeros(0, dtype=NAMED)
    rows = rows[np.lexsort((rows["doc"], rows["name"]))]
    return rows[np.concatenate([[True], rows["name"][1:] != rows["name"][:-1]])] if len(rows) else rows
