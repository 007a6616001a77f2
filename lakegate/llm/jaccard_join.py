"""Groups of documents whose word shingles overlap, found by T-occurrence search.

Two sets with a Jaccard similarity of at least t share a shingle among the first (1 - t) * size + 1 of each, in any
fixed order.  We order shingles by how often the corpus has them, so texts that only share a template meet nowhere.  Documents that meet are compared in two
rounds: first each with the smallest document on the same list, which joins most groups at once, then the pairs that
still belong to different groups.  A comparison takes one document as the query and searches inverted lists of the
others: short lists are merged with a heap, long ones are probed by binary search for what the merge left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm import blocks as b
from lakegate.llm.components import connected_components
from lakegate.llm.words import Words, mix, separators, text_slices, windows
from lakegate.session import cut_lineage, ship_package

#: Shingles are counted in 2 ** so many slots. Two in one slot count as one, which costs work but changes no result.
SLOT_BITS = 22
_BLOCK_SLOTS = 1 << 14
#: Documents searched by one query in one task.
GROUP_ROWS = 1000

_U = np.uint64
#: Bits of the filter that tells tasks which texts a comparison needs, a prime, so that ids in steps spread over it.
#: A full filter lets more texts through, no less.
_FILTER_BITS = 16_777_213


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles: their names, the text of each (ascending), and how many each text has.

    A text with fewer words than ``width`` has one shingle of all of them; without words it has none.
    """
    words = Words(column, separators("space"), lower=True)
    text = np.repeat(np.arange(len(column)), words.counts)
    names = windows(words.names, width)
    inside = text[:len(names)] == text[width - 1:] if len(names) else np.zeros(0, dtype=bool)
    names, owner = [names[inside]], [text[:len(inside)][inside]]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        part = words.names[words.bounds[i]:words.bounds[i + 1]]
        names.append(windows(part, len(part)))
        owner.append(np.array([i]))
    name, owner = np.concatenate(names), np.concatenate(owner)
    order = np.lexsort((name, owner))
    name, owner = name[order], owner[order]
    fresh = np.concatenate([[True], (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])])[:len(name)]
    return name[fresh], owner[fresh], np.bincount(owner[fresh], minlength=len(column))


def _slots(names: np.ndarray) -> np.ndarray:
    return (names >> _U(64 - SLOT_BITS)).astype(np.int64)


def _counted(width: int):
    """How many texts of a task have a shingle in each slot, in blocks of slots."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, dtype=np.uint32)
        for batch in batches:
            for a, size in text_slices(batch.column(0)):
                np.add.at(counts, _slots(shingles(batch.column(0).slice(a, size), width)[0]), 1)
        parts = np.minimum(counts, 65535).astype(np.uint16).reshape(-1, _BLOCK_SLOTS)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], names=["block", "counts"])
    return work


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the blocks of all tasks as they come in; each slot leaves as the number of its count's binary digits."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total = sums.setdefault(block, np.zeros(_BLOCK_SLOTS, dtype=np.int64))
            total += np.frombuffer(counts.as_buffer(), dtype=np.uint16)
    digits = [np.frexp(total.astype(np.float64))[1].astype(np.uint8).tobytes() for total in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(digits, pa.binary())], names=["block", "counts"])


def frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """For each slot, the binary digits of the number of texts with such a shingle: 4 MB, however large the corpus is."""
    schema = "block long, counts binary"
    blocks = texts.mapInArrow(_counted(width), schema).repartition("block").mapInArrow(_added, schema)
    found = np.zeros((1 << SLOT_BITS) // _BLOCK_SLOTS * _BLOCK_SLOTS, dtype=np.uint8)
    for block, counts in blocks.collect():
        found[block * _BLOCK_SLOTS:(block + 1) * _BLOCK_SLOTS] = np.frombuffer(counts, dtype=np.uint8)
    return found


def _node_names(name: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A name for each set, equal for equal sets."""
    ends = np.cumsum(sizes)
    sums = np.concatenate([np.zeros(1, dtype=_U), np.cumsum(mix(name + _U(0x5851F42D4C957F2D)))])
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(_U)).view(np.int64)


class _Prefixes:
    """Of each text: size and name of its shingle set, and the shingles that a similar text must share one of."""

    def __init__(self, column: pa.Array, width: int, percent: int, often: np.ndarray) -> None:
        name, text, self.sizes = shingles(column, width)
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.nodes = _node_names(name, self.sizes)
        order = np.lexsort((mix(name), often[_slots(name)], text))
        place = np.arange(len(name)) - starts[text]
        first = place < (self.sizes - -(-percent * self.sizes // 100) + 1)[text]
        self.names, self.text, self.places = name[order][first], text[first], place[first]


def _first_shingles(width: int, percent: int, often):
    """Document, set size, node and packed first shingles of each text, then the columns that follow the text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, size in text_slices(batch.column(1)):
                column = batch.column(1).slice(a, size)
                found = _Prefixes(column, width, percent, often.value)
                cuts = np.searchsorted(found.text, np.arange(len(column) + 1))
                names = pa.array([found.names[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
                more = [batch.column(i).slice(a, size) for i in range(2, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, size), pa.array(found.sizes.astype(np.int64)), pa.array(found.nodes), names, *more],
                                                 names=["doc", "size", "node", "names", *batch.schema.names[2:]])
    return work


def _unpacked(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of all rows, one after another, and how many each row has."""
    packed = [x.as_py() for x in sets["names"]]
    return np.frombuffer(b"".join(packed), dtype=_U), np.array([len(x) // 8 for x in packed], dtype=np.int64)


def _names_sent(ranges: int):
    """Sends each first shingle of a block once to the range it falls in."""
    def work(sets: pa.Table) -> pa.Table:
        names, counts = _unpacked(sets)
        if not len(names):
            return b.messages([])
        marked = b.distinct_names(names, np.repeat(sets["node"].to_numpy(), counts))
        to, cut = b.spread(marked, ranges)
        origin = sets["place"][0].as_py()
        return b.messages([(int(p), origin, b.NAMES, marked[i:j].tobytes()) for p, i, j in zip(to, cut[:-1], cut[1:])])
    return work


def _shared(sets: pa.Table, notes: pa.Table) -> pa.Table:
    """A row for each first shingle that another set has among its own, with its place in the order."""
    names, counts = _unpacked(sets)
    row = np.repeat(np.arange(len(counts)), counts)
    keep = b.contains(np.sort(np.frombuffer(b.bodies(notes, b.NAMES), dtype=_U)), names & ~_U(1))
    at = (np.arange(len(names)) - np.repeat(np.cumsum(counts) - counts, counts))[keep]
    row = row[keep]
    return pa.table({"node": sets["node"].to_numpy()[row], "size": sets["size"].to_numpy()[row], "token": names[keep].view(np.int64), "at": at.astype(np.int32)})


def _whole_sets(width: int, wanted):
    """Node and shingles of each text whose document the filter lets through."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(_FILTER_BITS // 64 + 1, dtype=_U)
        for word, value in wanted.value:
            bits[word] = value & ((1 << 64) - 1)
        for batch in batches:
            place = np.mod(batch.column(0).to_numpy(), _FILTER_BITS)
            found = np.flatnonzero((bits[place >> 6] >> (place & 63).astype(_U)) & _U(1))
            texts = batch.column(1).take(pa.array(found))
            for a, size in text_slices(texts):
                name, _, sizes = shingles(texts.slice(a, size), width)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([pa.array(_node_names(name, sizes)), pa.array(
                    [name[i:j].tobytes() for i, j in zip(ends - sizes, ends)], pa.binary())], names=["node", "names"])
    return work


def occurring(query: np.ndarray, others: list[np.ndarray], percent: int) -> list[int]:
    """Which sets reach the similarity with ``query``, by T-occurrence search. All sets are sorted."""
    least = [-(-percent * (len(query) + len(x)) // (100 + percent)) for x in others]
    names, owner = np.concatenate(others), np.repeat(np.arange(len(others)), list(map(len, others)))
    known = b.contains(query, names)
    names, owner = names[known], owner[known]
    order = np.lexsort((owner, names))
    lists = np.split(owner[order], np.flatnonzero(np.diff(names[order])) + 1) if len(names) else []
    lists.sort(key=len)
    need = min(least)
    longest = len(lists[-1]) if lists else 0
    # more long lists mean fewer merged entries but more probing; longest lists of one entry need none
    probed = min(len(lists), int(need / (0.0085 * np.log2(longest) + 1)) if longest > 1 else 0, need - 1)
    short, long = lists[:len(lists) - probed], lists[len(lists) - probed:]
    found = []
    for i, group in groupby(heapq.merge(*(x.tolist() for x in short))):
        count = sum(1 for _ in group)
        if count < least[i] - probed:
            continue
        for k, entries in enumerate(long):
            if count >= least[i] or count + len(long) - k < least[i]:
                break
            at = np.searchsorted(entries, i)
            count += at < len(entries) and entries[at] == i
        if count >= least[i]:
            found.append(i)
    return found


def _search(percent: int):
    """Links between the row that ``asks`` and the others of its group."""
    def work(sets: pa.Table) -> pa.Table:
        asks = sets["asks"].to_numpy()
        names = [np.frombuffer(x.as_buffer(), dtype=_U) for x in sets["names"]]
        others, nodes, links = [x for x, q in zip(names, asks) if not q], sets["node"].to_numpy()[~asks], []
        if others and asks.any():
            links = [nodes[i] for i in occurring(names[int(np.argmax(asks))], others, percent)]
        return pa.table({"a": pa.array([sets["query"][0].as_py()] * len(links), pa.int64()), "b": pa.array(links, pa.int64())})
    return work


def _links(pairs: DataFrame, texts: DataFrame, homes: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose whole sets are similar enough. ``homes`` has one document for each node."""
    pairs = cut_lineage(pairs)
    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(homes, "node")
    place = F.pmod("doc", F.lit(_FILTER_BITS).cast("long"))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = used.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    wanted = pairs.sparkSession.sparkContext.broadcast([tuple(r) for r in words.collect()])  # at most _FILTER_BITS / 64 rows
    sets = texts.mapInArrow(_whole_sets(width, wanted), "node long, names binary").dropDuplicates(["node"])
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    dealt = pairs.join(parts, "a").select(F.col("a").alias("query"), F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), F.col("b").alias("node"), F.lit(False).alias("asks"))
    queries = parts.select(F.col("a").alias("query"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("a").alias("node"), F.lit(True).alias("asks"))
    # whole sets are large, so they move only twice: to their node's pairs, and from there to the searches
    return dealt.union(queries).join(sets, "node").groupBy("query", "part").applyInArrow(_search(percent), "a long, b long")


def _likely(pairs: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Pairs that can still be similar, from their sizes and the number of first shingles in ``met`` that both have.

    One of the two has all its first shingles compared with the other's, so beyond them it must make up for all misses.
    """
    left, right = met.select(F.col("node").alias("a"), "token", F.col("size").alias("m")), met.select(F.col("node").alias("b"), "token", F.col("size").alias("k"))
    counted = pairs.join(left, "a").join(right, ["b", "token"]).groupBy("a", "b").agg(F.count("*").alias("n"), F.first("m").alias("m"), F.first("k").alias("k"))
    rest = F.ceil(F.greatest("m", "k") * percent / 100) - 1
    return counted.where((F.col("n") + rest) * (100 + percent) >= percent * (F.col("m") + F.col("k"))).select("a", "b")


def _row_name(id_col: str, text: str) -> Column:
    """A name for id and text together, so that rows that repeat an id can be told apart."""
    return F.xxhash64(F.coalesce(F.col(id_col).cast("long"), F.lit(int(b.LAST_ID))), F.col(text))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                   with_rows: bool = False) -> DataFrame:
    """The group of each document: all that links of at least ``percent`` Jaccard similarity connect.

    A document's set has its distinct runs of ``width`` words, with A-Z as a-z; with fewer words it has the whole
    sequence.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the group, one row for each
    input row.  Null, empty and wordless texts link with nothing.  A null id counts as larger than every other and
    stays null.  Rows that repeat an id are compared like any others.  Other columns are ignored.  ``with_rows`` adds
    ``row``, a name for id and text together, and ``first_row``, that of one row with the smallest id in the group.
    """
    spark = docs.sparkSession
    ship_package(spark)
    often = spark.sparkContext.broadcast(frequencies(docs.select(text), width))
    ranges = b.block_count(docs, text)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(b.LAST_ID))).alias("doc"), F.col(text).alias("text"))
    row = ["row"] if with_rows else []
    named = texts.withColumns({r: _row_name("doc", "text") for r in row})
    sets = cut_lineage(named.mapInArrow(_first_shingles(width, percent, often), "doc long, size long, node long, names binary" + ", row long" * with_rows))
    nodes = sets.select("doc", "size", "node", *row)
    homes = nodes.where("size > 0").groupBy("node").agg(F.min("doc").alias("doc"))
    placed = sets.where("size > 0").select("node", "size", "names").dropDuplicates(["node"]).withColumn("place", F.pmod(F.xxhash64("node"), F.lit(ranges)))
    shared = b.meet(placed.groupBy("place").applyInArrow(_names_sent(ranges), b.MESSAGE), b.shared_names)
    met = cut_lineage(b.ask(placed, shared, _shared, "node long, size long, token long, at int"))
    # what two texts have from a shingle on must be enough; for the first that a similar pair shares it is
    reach = lambda x, y: F.least(F.col(f"{x}size") - F.col(f"{x}at"), F.col(f"{y}size") - F.col(f"{y}at")) * (100 + percent) >= percent * (
        F.col(f"{x}size") + F.col(f"{y}size"))
    close = lambda x, y: F.lit(100) * F.least(x, y) >= F.lit(percent) * F.greatest(x, y)
    # edits put rare shingles first, so the text where a shared one comes earliest is the least edited copy
    hub = met.groupBy("token").agg(F.min(F.struct("at", "node", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1").select("token", "hub")
    near = met.join(hub, "token").where((F.col("node") != F.col("hub.node")) & close(F.col("size"), F.col("hub.size")) & reach("", "hub."))
    hubs = near.select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct()
    first = cut_lineage(_links(_likely(hubs, met, percent), texts, homes, width, percent))

    groups = connected_components(first)
    placed = met.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("token").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.min(F.struct("at", "node", "root")).alias("hub")).where("r < s")
    open_ = cut_lineage(placed.join(mixed.select("token", F.col("hub.root").alias("main")), "token"))
    # of two texts in different groups, at least one is outside the main group of their list
    x, y = open_.where("root != main").alias("x"), open_.alias("y")
    pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.root") != F.col("y.root"))
                   & ((F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
                   & close(F.col("x.size"), F.col("y.size")) & reach("x.", "y.")).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    second = cut_lineage(_links(_likely(pairs, open_, percent), texts, homes, width, percent))

    groups = connected_components(first.union(second))
    rooted = nodes.join(groups, "node", "left").select("doc", "size", *row, F.when(F.col("size") > 0, F.coalesce("root", "node")).alias("root"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc").alias("least"), *(F.min_by(r, F.struct("doc", r)).alias("first_row") for r in row))
    real = lambda c: F.when(F.col(c) != int(b.LAST_ID), F.col(c))
    return rooted.join(least, "root", "left").withColumn("least", F.coalesce("least", "doc")).select(
        real("doc").alias("doc_id"), F.col("size").alias("n_shingles"), real("least").alias("component_id"),
        *row, *(F.coalesce("first_row", r).alias("first_row") for r in row))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document with the smallest ``doc_id`` of each group; of equal rows one stays. Rows with a null id stay.

    Rows are removed by id and text together, so another text with the same id stays.
    """
    groups = similar_groups(docs, width=width, percent=percent, with_rows=True)
    gone = groups.where("doc_id is not null and row != first_row").select("doc_id", F.col("row").alias("__row")).distinct()
    # the keys of the join are among those of the last step, so texts move once for both
    kept = docs.withColumn("__row", _row_name("doc_id", "text")).join(gone, ["doc_id", "__row"], "left_anti")
    return kept.dropDuplicates(["doc_id", "__row", "text"]).select(*docs.columns)


def near_duplicates(spark, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a similarity of at least 0.85."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), width=4, percent=85)
