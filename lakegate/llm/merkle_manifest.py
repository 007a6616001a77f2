"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs to it.

The digests of a tree's nodes depend on their children, the proofs on their parents.  Both are worked out by
time-forward processing: nodes are visited in the order of their labels, and what a node has to tell a later one waits in
a priority queue under the later one's label.  Spark's sort is the part of that queue that lies outside memory.  A
forward sweep carries digests up to the roots, and a sweep in reverse order carries proofs down to the leaves.

Each sweep handles subtrees of RUN ** LEVELS leaves.  Their roots are the leaves of the next sweep, so a tree of any size
takes a few sweeps, and a task holds one path of the tree at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.joins import bounded_broadcast
from lakegate.operators.relational import number_rows
from lakegate.session import cut_lineage, ship_package, work_path

#: Consecutive nodes that share a parent.
RUN = 8
#: Levels of a tree that one sweep works out.
LEVELS = 3
SPAN = RUN ** LEVELS

NODE = "tree long, size long, part long, end long, level int, root boolean, body binary"
BATCH = 5000


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of the values in order: ``-`` for null, else byte count, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent_digest(children: list[bytes]) -> bytes:
    return hashlib.sha256("".join(c.hex() for c in children).encode()).digest()


def levels_of(size: int) -> int:
    """Levels above the leaves that a sweep adds to a tree of so many leaves."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // RUN), levels + 1
    return levels


def _end(place: int, level: int, size: int) -> int:
    """The last leaf below the parent of what stands at leaf ``place``, where the parent is on ``level``."""
    width = RUN ** level
    return min(size, (place // width + 1) * width) - 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_NODE = pa.schema([("tree", pa.int64()), ("size", pa.int64()), ("part", pa.int64()), ("end", pa.int64()), ("level", pa.int32()),
                   ("root", pa.bool_()), ("body", pa.binary())])


def rise(leaves: Iterator[tuple]) -> Iterator[tuple]:
    """Forward sweep over leaves (tree, size, place, digest) in order: nodes with their children's digests, and roots.

    A digest waits in the queue under its parent's label: tree, last leaf below, level.  When the sweep has reached that
    leaf, all children are there.
    """
    queue: list[tuple] = []
    for tree, size, place, digest in leaves:
        part, top = place // SPAN, levels_of(size)
        if top == 0:
            yield tree, size, part, place, 0, True, digest
            continue
        heappush(queue, (tree, _end(place, 1, size), 1, place, digest))
        while queue and queue[0][:2] <= (tree, place):
            label, children = queue[0][:3], []
            while queue and queue[0][:3] == label:
                children.append(heappop(queue)[4])
            _, end, level = label
            yield tree, size, part, end, level, False, b"".join(children)
            digest = parent_digest(children)
            if level == top:
                yield tree, size, part, end, level, True, digest
            else:
                heappush(queue, (tree, _end(end, level + 1, size), level + 1, end, digest))


#: A proof is a row of steps from the leaf up: siblings before, siblings after, their digests.
def step(children: list[bytes], at: int) -> bytes:
    return bytes((at, len(children) - at - 1)) + b"".join(children[:at] + children[at + 1:])


def fold(digest: bytes, proof: bytes) -> bytes:
    """The root that a leaf's digest and a proof lead to."""
    at = 0
    while at < len(proof):
        before, after = proof[at], proof[at + 1]
        others = [proof[i:i + 32] for i in range(at + 2, at + 2 + 32 * (before + after), 32)]
        digest = parent_digest([*others[:before], digest, *others[before:]])
        at += 2 + 32 * (before + after)
    return digest


def siblings(proof: bytes) -> bytes:
    """The digests of a proof, one after another."""
    at, out = 0, []
    while at < len(proof):
        end = at + 2 + 32 * (proof[at] + proof[at + 1])
        out.append(proof[at + 2:end])
        at = end
    return b"".join(out)


def fall(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Reverse sweep over (tree, size, end, level, kind, body, row): each leaf's tree, row, body and proof.

    A subtree's own proof comes first and goes to its root.  Each node then takes its proof from the queue and leaves one
    for each child, under the child's label.  All labels ahead of a node's have been served by then, so the head of the
    queue is for this node.
    """
    queue: list[tuple] = []
    top = b""
    for tree, size, end, level, kind, body, row in rows:
        if kind == "proof":
            top = body
            continue
        proof = heappop(queue)[3] if queue else top
        if kind == "leaf":
            yield tree, row, body, proof
            continue
        children = [body[i:i + 32] for i in range(0, len(body), 32)]
        width = RUN ** (level - 1)
        first = end // (width * RUN) * RUN
        for at in range(len(children)):
            last = min(size, (first + at + 1) * width) - 1
            heappush(queue, (-tree, -last, 1 - level, step(children, at) + proof))


def _up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _tables(rise(_rows(batches)), _NODE)


_PROOF = pa.schema([("tree", pa.int64()), ("row", pa.int64()), ("body", pa.binary()), ("proof", pa.binary())])


def _down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _tables(fall(_rows(batches)), _PROOF)


_SEAL = pa.schema([("tree", pa.int64()), ("row", pa.int64()), ("leaf", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string())])


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As :func:`_down`, with proofs used and dropped on the spot; a leaf's body is its digest and the one presented now."""
    yield from _tables(((tree, row, body[:32].hex(), hashlib.sha256(siblings(proof).hex().encode()).hexdigest(), fold(body[32:], proof).hex())
                        for tree, row, body, proof in fall(_rows(batches))), _SEAL)


def grow(leaves: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """The nodes of many trees, sweep by sweep, and each tree's root (``tree``, ``digest``).

    ``leaves`` has ``tree``, ``size`` (leaves of that tree), ``place`` (from 0), ``digest`` (binary), ``row`` and ``body``,
    which come back with the leaf's proof.  It must be stored, as it is read again.
    """
    spark = leaves.sparkSession
    size = leaves.agg(F.max("size")).first()[0] or 0
    sweeps, now = [], leaves
    while True:
        path = work_path(spark, "merkle_nodes")
        dealt = now.select("tree", "size", "place", "digest", _part("place")).repartition("tree", "part").sortWithinPartitions("tree", "place")
        dealt.drop("part").mapInArrow(_up, NODE).write.parquet(path)
        nodes = spark.read.parquet(path)
        sweeps.append((now, nodes))
        roots = nodes.where("root")
        if size <= SPAN:
            return sweeps, roots.select("tree", F.col("body").alias("digest"))
        size = -(-size // SPAN)
        now = roots.select("tree", F.ceil(F.col("size") / SPAN).cast("long").alias("size"), F.col("part").alias("place"),
                           F.col("body").alias("digest"), F.col("part").alias("row"), F.lit(None).cast("binary").alias("body"))


def prove(sweeps: list[tuple[DataFrame, DataFrame]], given: DataFrame, last=_down, schema: str = "tree long, row long, body binary, proof binary") -> DataFrame:
    """Proofs of all leaves, from ``given``, which holds those of the trees' roots (``tree``, ``part`` 0 and ``proof``)."""
    for k in reversed(range(len(sweeps))):
        now, nodes = sweeps[k]
        inner = nodes.where("not root").selectExpr("tree", "size", "part", "end", "level", "'node' kind", "body", "cast(null as long) row")
        leaves = now.select("tree", "size", _part("place"), F.col("place").alias("end"), F.lit(0).alias("level"), F.lit("leaf").alias("kind"), "body", "row")
        proofs = given.selectExpr("tree", "0L size", "part", f"{2 ** 62} end", "0 level", "'proof' kind", "proof body", "cast(null as long) row")
        dealt = inner.unionByName(leaves).unionByName(proofs).repartition("tree", "part")
        dealt = dealt.sortWithinPartitions(*[F.desc(c) for c in ("tree", "part", "end", "level")]).drop("part")
        if k == 0:
            return dealt.mapInArrow(last, schema)
        given = dealt.mapInArrow(_down, "tree long, row long, body binary, proof binary").select("tree", F.col("row").alias("part"), "proof")


def _part(place: str) -> Column:
    return F.shiftright(place, SPAN.bit_length() - 1).alias("part")


def verify_rows(rows: DataFrame) -> DataFrame:
    """Builds a manifest and checks each row's present digest against it.

    ``rows`` has ``row_id`` (long), ``branch`` (text), ``leaf`` and ``claimed``, two digests in hex: of the row as signed and
    as it is now.  Each branch is a tree of its own, with its rows in the order of ``row_id``; the branches' roots in order
    of their names, null first, are the leaves of the manifest's tree.  Rows that share an id stand in the order of their
    digests, rows without an id come first.

    Returns ``row_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``, whether the
    present digest leads to the root.  Without rows the result is empty.
    """
    spark = rows.sparkSession
    ship_package(spark)
    # Copies of one row tie on all else, so their place in storage lets them spread over tasks.
    stored = cut_lineage(rows.select("row_id", "branch", "leaf", "claimed", F.monotonically_increasing_id().alias("spot")))
    numbered = number_rows(stored, ["branch", "row_id", "leaf", "spot"])
    trees = cut_lineage(numbered.groupBy("branch").agg(F.min("row_no").alias("tree"), F.count(F.lit(1)).alias("size")).withColumnRenamed("branch", "name"))
    path = work_path(spark, "merkle_leaves")
    numbered.join(bounded_broadcast(trees), F.col("branch").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("row_no") - F.col("tree")).alias("place"), F.unhex("leaf").alias("digest"), F.col("row_id").alias("row"),
        F.unhex(F.concat("leaf", "claimed")).alias("body")).write.parquet(path)
    sweeps, branches = grow(spark.read.parquet(path))

    # Trees are named by their first row's number, so they are in the order of their branches' names.
    tops = number_rows(branches, ["tree"])
    upper, roots = grow(tops.select(F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"), (F.col("row_no") - 1).alias("place"), "digest",
                                    F.col("tree").alias("row"), F.lit(None).cast("binary").alias("body")))
    from_root = prove(upper, roots.selectExpr("tree", "0L part", "X'' proof"))
    found = prove(sweeps, from_root.selectExpr("row tree", "0L part", "proof"), _check,
                  "tree long, row long, leaf string, proof_sha256 string, folded_root string")
    subroots = branches.select(F.col("tree").alias("of"), F.lower(F.hex("digest")).alias("subroot"))
    root = roots.first()
    return found.join(bounded_broadcast(subroots), F.col("tree") == F.col("of")).withColumn("root", F.lit(root and root.digest.hex())).select(
        F.col("row").alias("row_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Signs ``documents`` by language, then checks a state in which a third of the texts were put into lower case."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    digest = lambda text: row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = docs.select(F.col("doc_id").cast("long").alias("row_id"), F.col("lang").alias("branch"), digest(F.col("text")).alias("leaf"),
                       F.when(changed, digest(F.translate("text", capitals, capitals.lower()))).alias("now"))
    return verify_rows(rows.withColumn("claimed", F.coalesce("now", "leaf"))).withColumnRenamed("row_id", "doc_id")
