"""A quality classifier: regularised quadratic discriminant analysis over text statistics.

Each class gets a mean and a covariance matrix shrunk towards the pooled one and its diagonal.  A text's score
compares the log densities of the classes.  Cholesky factors of the covariances are computed once, so a score needs
one triangular product for each class.  Sums over the labelled texts are all that training takes from the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.words import Words, separators, text_bytes, text_slices, windows
from lakegate.session import cut_lineage, ship_package


def _flags(wanted: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[list(wanted.encode())] = 1
    return table


_CLASSES = {"upper": _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digit": _flags("0123456789"), "symbol": _flags("#*$%&|<>{}[]=\\^~"),
            "stop": _flags(".,;:"), "loud": _flags("!?"), "line": _flags("\n")}
FEATURES = ["words", "length", "length_spread", *_CLASSES, "short", "distinct", "doubled", "repeated"]


def features(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text. Texts without words get zeros."""
    words = Words(column, separators("space"))
    raw, text_at = text_bytes(column)
    count = words.counts.astype(float)
    some = np.maximum(count, 1)
    total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x, dtype=float)])[words.bounds])
    size = np.log2(words.ends - words.starts + 1.0)
    mean = total(size) / some
    spread = np.sqrt(np.maximum(total(size**2) / some - mean**2, 0))
    out = [np.log1p(count), mean, spread]
    for table in _CLASSES.values():
        out.append(np.sqrt(np.diff(np.concatenate([[0], np.cumsum(table[raw], dtype=np.int64)])[text_at]) / some))
    text = np.repeat(np.arange(len(count)), words.counts)

    def distinct(names: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((names, owner))
        fresh = np.concatenate([[True], (names[order][1:] != names[order][:-1]) | (owner[order][1:] != owner[order][:-1])])[:len(order)]
        return np.bincount(owner[order][fresh], minlength=len(count))

    pairs = np.zeros(len(text), dtype=bool)
    pairs[1:] = (words.names[1:] == words.names[:-1]) & (text[1:] == text[:-1])
    triples = windows(words.names, 3)
    inside = text[:len(triples)] == text[2:] if len(triples) else np.zeros(0, dtype=bool)
    out += [total(size <= 2) / some, np.log(np.maximum(distinct(words.names, text), 1)) / np.log(np.maximum(count, 2)), np.sqrt(total(pairs) / some),
            np.sqrt(1 - distinct(triples[inside], text[:len(triples)][inside]) / np.maximum(count - 2, 1)) * (count > 2)]
    return np.where(count[:, None] > 0, np.stack(out, axis=1), 0.0)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, size in text_slices(batch.column(batch.num_columns - 1)):
            part = batch.slice(a, size)
            found = features(part.column(part.num_columns - 1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*part.schema.names[:-1], "features"])


def text_features(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (by default all but ``text``) and ``features``, an array of doubles."""
    ship_package(docs.sparkSession)
    plain = [c for c in keep or docs.columns if c != "features" and (keep or c != text)]
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*plain).schema)
    return docs.select(*plain, F.col(text).alias("__text")).mapInArrow(_measure, f"{kinds}features array<double>")


@dataclass
class Discriminant:
    """For classes 0 and 1: log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offset: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        density = [self.offset[c] - 0.5 * np.square((rows - self.means[c]) @ self.factors[c].T).sum(axis=1) for c in (0, 1)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, label: str = "label", shrink: float = 0.1, floor: float = 1e-3) -> Discriminant | None:
    """Fits on all rows with ``features`` and a label of 0 or 1; None unless both labels have rows.

    ``shrink`` is the share of each covariance taken from the pooled one; ``floor`` is added to all variances.
    """
    size = len(FEATURES)
    cells = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), F.concat(F.array(F.lit(1.0)), "features").alias("x"))
    products = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}_{j}") for i in range(size + 1) for j in range(i, size + 1)]
    sums = {r.label: r for r in cells.groupBy("label").agg(*products).collect()}
    if set(sums) != {0, 1}:
        return None
    counts, means, spreads = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for c, row in sums.items():
        moments = np.zeros((size + 1, size + 1))
        for i in range(size + 1):
            for j in range(i, size + 1):
                moments[i, j] = moments[j, i] = row[f"s{i}_{j}"]
        counts[c] = moments[0, 0]
        means[c] = moments[0, 1:] / counts[c]
        spreads[c] = moments[1:, 1:] / counts[c] - np.outer(means[c], means[c])
    pooled = np.tensordot(counts / counts.sum(), spreads, axes=1)
    offset, factors = np.zeros(2), np.zeros_like(spreads)
    for c in (0, 1):
        part = shrink + (1 - shrink) * size / (size + counts[c])  # few rows: trust the pooled matrix more
        lower = np.linalg.cholesky((1 - part) * spreads[c] + part * pooled + floor * np.eye(size))
        factors[c] = np.linalg.inv(lower)
        offset[c] = np.log(counts[c] / counts.sum()) - np.log(np.diag(lower)).sum()
    return Discriminant(offset, means, factors)


def _apply(model: Discriminant | None):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(batch.num_columns - 1).flatten()).reshape(-1, len(FEATURES))
            scores = model.score(rows) if model else np.ones(len(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])
    return work


def score(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """Replaces ``features`` by ``score``, the probability of label 1. Without a model every text scores 1."""
    plain = [c for c in measured.columns if c not in ("features", "score")]
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in measured.select(*plain).schema)
    return measured.select(*plain, "features").mapInArrow(_apply(model), f"{kinds}score double")


def _in_training() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0, F.lit(True))


def quality_scores(spark, root: str) -> DataFrame:
    """Scores every document; a fifth of the documents is held out from training."""
    measured = cut_lineage(text_features(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"]))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.where(_in_training()).join(labels, "doc_id"))
    return score(measured, model).select("doc_id", (~_in_training()).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _sift(model: Discriminant | None, text_at: int, least: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, size in text_slices(batch.column(text_at)):
                part = batch.slice(a, size)
                scores = model.score(features(part.column(text_at))) if model else np.ones(part.num_rows)
                yield part.filter(pa.array(scores >= least))
    return work


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Documents that score at least ``least``, with a model fitted on the labels ``doc_id`` and ``quality``.

    The texts are measured twice, for the fit and for the scores, so they never move between machines.  All columns stay
    as they are, whatever their names.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    model = fit(text_features(docs, keep=["doc_id"]).join(known, "doc_id"))
    return docs.mapInArrow(_sift(model, docs.columns.index("text"), least), docs.schema)
