"""Nearest vectors by cosine, found through randomly rotated one-bit codes.

Each vector's direction is rotated at random into more dimensions, and only the signs are kept, as packed bits, with
one correction scalar.  Signs and scalar give an unbiased estimate of the cosine with any query and a bound on its
error.  A vector is compared exactly only if the estimate, at its bound, could still be among the nearest.

Equal vectors are searched once: a group of copies is one entry of the index, so thousands of copies cost no more than
one.  Queries and entries meet in a grid of blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.session import ship_package, work_path

#: Bits of a code, at least. More bits make narrower bounds.
CODE_BITS = 256
#: An estimate is off by more than so many standard deviations in about one of 700 cases.
SPREAD = 3.0
#: Entries and queries of one cell of the grid, at most on average; entries that are estimated at once. While an index is
#: small, its cells grow with the root of its size, so that there are both enough cells and few partial results.
ENTRY_ROWS, QUERY_ROWS, STEP_ROWS = 1 << 17, 1 << 15, 1 << 13
SEED = 20_011


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """Orthonormal columns that turn ``dims`` numbers into at least CODE_BITS ones, the same in every task."""
    bits = 64 * -(-max(CODE_BITS, dims) // 64)
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, dims)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated directions, and each direction's inner product with its signs' own direction."""
    turned = (vectors / np.linalg.norm(vectors, axis=1)[:, None]) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def _matrix(column: pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy().reshape(len(flat), -1).astype(kind)


def _usable(vector: Column) -> Column:
    """Whether all components are finite and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(batch)
        codes, fit = [None] * len(table), np.zeros(len(table))
        dims = table["dims"].to_numpy()
        for d in np.unique(dims):
            at = np.flatnonzero(dims == d)
            packed, fit[at] = encode(_matrix(table["vector"].take(pa.array(at))))
            for i, row in zip(at, packed):
                codes[i] = row.tobytes()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(fit)],
                                         names=[*batch.schema.names, "code", "fit"])


def build_index(rows: DataFrame, id_col: str, vector_col: str, nearest: int) -> DataFrame:
    """One entry for each different usable vector, with its code and its smallest ids, ``nearest`` and one more.

    Columns ``entry``, ``vector``, ``dims``, ``ids``, ``code`` and ``fit``.  The index is stored, and every vector is in it
    but those that are null or zero or have a component that is null or not finite.
    """
    spark = rows.sparkSession
    ship_package(spark)
    clean = usable_rows(rows, id_col, vector_col)
    nth = F.row_number().over(Window.partitionBy("vector").orderBy(F.col("id").asc_nulls_last()))
    few = clean.withColumn("nth", nth).where(F.col("nth") <= nearest + 1)
    entries = few.groupBy("vector").agg(F.sort_array(F.collect_list(F.struct(F.col("id").isNull().alias("none"), "id"))).alias("ids"))
    entries = entries.select(F.monotonically_increasing_id().alias("entry"), "vector", F.size("vector").alias("dims"),
                             F.transform("ids", lambda x: x["id"]).alias("ids"))
    path = work_path(spark, "vector_index")
    entries.mapInArrow(_codes, "entry long, vector array<double>, dims int, ids array<long>, code binary, fit double").write.parquet(path)
    return spark.read.parquet(path)


def usable_rows(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows that can be compared by cosine."""
    clean = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return clean.where(_usable(F.col("vector")))


def _best(scores: np.ndarray, firsts: np.ndarray, keep: int) -> np.ndarray:
    """Places of the largest scores, ties to the smaller first id."""
    return np.lexsort((firsts, -scores))[:keep]


def search_cell(queries: pa.Table, entries: pa.Table, keep: int) -> pa.Table:
    """For each query of a cell its ``keep`` nearest entries of the cell, as exact cosines."""
    asked, names = _matrix(queries["vector"]), queries["entry"].to_numpy()
    asked = asked / np.linalg.norm(asked, axis=1)[:, None]
    turned = (asked @ rotation(asked.shape[1]).T).astype(np.float32)
    bits = turned.shape[1]
    scores = np.full((len(asked), keep), -np.inf)
    found, firsts = np.zeros((len(asked), keep), dtype=np.int64), np.full((len(asked), keep), np.iinfo(np.int64).max)
    for start in range(0, len(entries), STEP_ROWS):
        part = entries.slice(start, STEP_ROWS)
        vectors, fit, name = _matrix(part["vector"]), part["fit"].to_numpy(), part["entry"].to_numpy()
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        first = part["first"].to_numpy()
        code = np.frombuffer(b"".join(part["code"].to_pylist()), dtype=np.uint8).reshape(len(part), -1)
        signs = np.unpackbits(code, axis=1).astype(np.float32) * 2 - 1
        scale = (1 / (fit * np.sqrt(bits))).astype(np.float32)
        error = SPREAD * np.sqrt(np.maximum(1 - fit * fit, 0)) / fit / np.sqrt(bits - 1)
        for low in range(0, len(asked), 256):
            most = (turned[low:low + 256] @ signs.T) * scale + error.astype(np.float32)
            for q, bound in enumerate(most, low):
                if scores[q, -1] == -np.inf and len(bound) > keep:  # exact cosines of the most promising ones set the bar
                    seeds = np.argpartition(-bound, keep)[:keep]
                    bar = max((vectors[seeds] @ asked[q]).min(), scores[q, -1])
                else:
                    bar = scores[q, -1]
                hits = np.flatnonzero(bound >= bar - 1e-6)
                if len(hits):
                    exact = np.concatenate([scores[q], vectors[hits] @ asked[q]])
                    ids, low_ids = np.concatenate([found[q], name[hits]]), np.concatenate([firsts[q], first[hits]])
                    top = _best(exact, low_ids, keep)
                    scores[q], found[q], firsts[q] = exact[top], ids[top], low_ids[top]
    real = np.isfinite(scores)
    return pa.table({"query": np.repeat(names, real.sum(axis=1)), "entry": found[real], "score": scores[real], "first": firsts[real]})


def nearest_entries(index: DataFrame, queries: DataFrame, keep: int) -> DataFrame:
    """Columns ``query``, ``entry`` and ``score``: the ``keep`` nearest index entries of each entry in ``queries``.

    Entries that tie are taken in the order of their smallest ids.
    """
    n, q = index.count(), queries.count()
    down, across = max(1, -(-q // QUERY_ROWS)), max(1, -(-n // min(ENTRY_ROWS, 1 + 16 * isqrt(n))))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    spot = lambda count: F.pmod(F.xxhash64("entry"), F.lit(count)).cast("int")
    first = F.coalesce(F.element_at("ids", 1), F.lit(int(np.iinfo(np.int64).max)))
    right = index.select("entry", "vector", "dims", "code", "fit", first.alias("first"), spot(across).alias("x"), each(down).alias("y"))
    left = queries.select(*[F.col(c).alias(c) for c in ("entry", "vector", "dims")], spot(down).alias("y"), each(across).alias("x"))

    def cell(asked: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(asked) or not len(entries):
            return pa.table({c: pa.array([], pa.float64() if c == "score" else pa.int64()) for c in ("query", "entry", "score", "first")})
        return search_cell(asked, entries, keep)

    met = left.groupBy("x", "y", "dims").cogroup(right.groupBy("x", "y", "dims")).applyInArrow(cell, "query long, entry long, score double, first long")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first"))
    return met.withColumn("nth", nth).where(F.col("nth") <= keep).select("query", "entry", "score")


def search(rows: DataFrame, queries: DataFrame, id_col: str, vector_col: str, nearest: int = 5) -> DataFrame:
    """The ``nearest`` other rows by cosine for each row of ``queries``, which must be rows of ``rows``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine in double precision.  Ties go to the
    smaller id.  Of rows that share an id each is a query and a neighbour of its own.  Rows without an id are found, after
    others that tie with them.  Vectors that are null, zero or not finite throughout take no part; vectors of different
    length are not compared.  Without rows the result is empty.  Other columns are ignored.
    """
    index = build_index(rows, id_col, vector_col, nearest)
    asked = usable_rows(queries, id_col, vector_col).join(index.select("vector", "entry"), "vector").select("id", "entry")
    near = nearest_entries(index, index.join(asked.select("entry").distinct(), "entry", "left_semi"), nearest + 1)
    lists = near.join(index.select("entry", "ids"), "entry").groupBy("query").agg(F.collect_list(F.struct("entry", "score", "ids")).alias("near"))
    # One of the ids in the query's own group of copies is the query itself.
    others = F.flatten(F.transform("near", lambda g: F.transform(
        F.filter(g["ids"], lambda x, i: (g["entry"] != F.col("entry")) | (i + 1 != F.coalesce(F.array_position(g["ids"], F.col("id")), F.lit(0)))),
        lambda x: F.struct((-g["score"]).alias("far"), x.isNull().alias("none"), x.alias("id")))))
    top = F.slice(F.sort_array(others), 1, nearest)
    return (asked.join(lists, asked["entry"] == lists["query"]).select(F.col("id").alias("query_id"), F.posexplode(top).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.far")).alias("score")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth row of ``embeddings``."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return search(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding")
