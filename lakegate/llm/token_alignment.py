"""Aligns the tokens of two tokenizers over the same texts and counts which ids stand for each other.

Where tokens of both end at the same byte, they close a group.  Most groups hold one token of each side, and then the two
lists of ends agree at a constant shift of their indices.  Probes of doubling length find how far they agree, so such a
stretch costs a few comparisons.  A group that is not one to one is resolved by walking both lists to their next common
end, and the shift changes by what it holds.

Both tokenizers begin a new token at a blank that follows a visible character.  Words between such places are aligned once
for each worker and looked up afterwards.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.byte_level import ByteLevelEncoder
from lakegate.llm.pieces import split_pieces, text_parts
from lakegate.session import ship_package, work_path

#: Words that a worker remembers before it starts afresh, and text of one part.  They bound a task's memory.
KNOWN_WORDS, PART_BYTES = 300_000, 8 << 20


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Index pairs (one past) where two ascending lists of ends, with the same last end, hold the same end."""
    cuts: list[tuple[int, int]] = []
    i = j = 0
    while i < len(a):
        length, start, shift = 1, i, j - i
        while a[i:i + length] == b[i + shift:i + shift + length] and i + length <= len(a):
            i += length
            length *= 2
        while length > 1:  # the last probe held the end of the stretch
            length //= 2
            if i + length <= len(a) and a[i:i + length] == b[i + shift:i + shift + length]:
                i += length
        cuts += [(k, k + shift) for k in range(start + 1, i + 1)]
        j = i + shift
        if i == len(a):
            break
        i, j = i + 1, j + 1
        while a[i - 1] != b[j - 1]:
            if a[i - 1] < b[j - 1]:
                i += 1
            else:
                j += 1
        cuts.append((i, j))
    return cuts


def overlaps(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Indices of all pairs of tokens whose byte ranges overlap, from their ends."""
    found, i, j = [], 0, 0
    while i < len(a):  # the token that ends first has no further partner
        found.append((i, j))
        i, j = i + (a[i] <= b[j]), j + (b[j] <= a[i])
    return found


class PieceModel:
    """A SentencePiece model with the bytes of its pieces."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.bytes = [bytes([int(m[1], 16)]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.blank = self.model.piece_to_id("▁")
        #: Whether no piece reaches over a blank that follows a visible character.
        self.ends_at_blanks = not any(re.search("[^▁]▁", p) for p in pieces)

    def ids(self, words: list[str]) -> list[list[int]]:
        """Ids of words that begin with a blank; the model itself puts one before each text."""
        found = self.model.encode([w[1:] for w in words], num_threads=1)
        return [ids if len(w) > 1 else [self.blank] for w, ids in zip(words, found)]


class Aligner:
    """Alignments of words, by place in the order of first sight."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self.first, self.second = ByteLevelEncoder(tokenizer_json, specials_are_text=True), PieceModel(piece_model)
        self._sizes = {i: len(b) for i, b in self.first.token_bytes().items()}
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.texts: list[str] = []
        #: For each word: tokens of both sides, groups and links; -1 tokens if a side's bytes are not those of the word.
        self.counts = np.zeros((0, 4), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def words(self, text: str) -> list[str]:
        """Parts of a blank and the text, each with a blank in front, that no token of either side leaves."""
        return split_pieces(" " + text) if self.second.ends_at_blanks else [" " + text]

    def _align(self, word: str, left: list[int], right: list[int], links: list[int]) -> tuple[str, tuple[int, int, int, int]]:
        pieces = [self.second.bytes[i] for i in right]
        if b"".join(pieces) != word.encode():
            return "", (-1, 0, 0, 0)
        a, b = list(accumulate([self._sizes[i] for i in left])), list(accumulate(map(len, pieces)))
        if a == b:
            links += [x << 32 | y for x, y in zip(left, right)]
            return ";".join([f"{x}|{y}" for x, y in zip(left, right)]), (len(a), len(a), len(a), len(a))
        groups, i, j = [], 0, 0
        cuts = common_ends(a, b)
        for k, m in cuts:
            groups.append(f"{left[i]}|{right[j]}" if k - i == m - j == 1 else f"{','.join(map(str, left[i:k]))}|{','.join(map(str, right[j:m]))}")
            i, j = k, m
        pairs = overlaps(a, b)
        links += [left[i] << 32 | right[j] for i, j in pairs]
        return ";".join(groups), (len(a), len(b), len(cuts), len(pairs))

    def places(self, words: list[str]) -> np.ndarray:
        """The place of each word; new words are aligned first."""
        new = list({w for w in words if w not in self.place})
        if new:
            links: list[int] = []
            found = [self._align(w, self.first.ids(w), right, links) for w, right in zip(new, self.second.ids(new))]
            self.place.update(zip(new, range(len(self.texts), len(self.texts) + len(new))))
            self.texts += [text for text, _ in found]
            self.counts = np.concatenate([self.counts, np.array([c for _, c in found], dtype=np.int64)])
            self.links = np.concatenate([self.links, np.array(links, dtype=np.int64)])
        return np.fromiter(map(self.place.__getitem__, words), dtype=np.int64, count=len(words))


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
#: A part's documents, and one row with its different words (links of each) and its different links (how often).
_PART = pa.schema([("part", pa.string()), ("doc", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string()),
                   ("words", pa.binary()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
PART = ("part string, doc long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, words binary, links binary, "
        "pairs array<long>, times array<long>")


def _pack(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.astype("<u4").tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = 4 * int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], decompressed_size=size, codec="zstd", asbytes=True), dtype="<u4")


def _part_rows(aligner: Aligner, docs: list, counts: list[np.ndarray], digests: list[str], words: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of one part. Its words get numbers by falling frequency, as small numbers take less room."""
    name, flat = uuid.uuid4().hex, np.concatenate(words)
    different, inverse, often = np.unique(flat, return_inverse=True, return_counts=True)
    order = np.argsort(-often, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    different, often = different[order], often[order]
    sizes = aligner.counts[different, 3]
    begin = np.cumsum(aligner.counts[:, 3]) - aligner.counts[:, 3]
    at = np.repeat(begin[different] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    pairs, links = np.unique(aligner.links[at], return_inverse=True)
    times = np.bincount(links, weights=np.repeat(often, sizes), minlength=len(pairs)).astype(np.int64)
    cuts = np.cumsum([len(w) for w in words])[:-1]
    table, blank = np.concatenate(counts), [None] * len(docs)
    columns = [[name] * (len(docs) + 1), [*docs, None], *[[*table[:, k].tolist(), None] for k in range(4)], [*digests, None],
               [_pack(x) for x in [*np.split(number[inverse], cuts), sizes]], [*blank, _pack(links)], [*blank, pairs], [*blank, times]]
    return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, _PART)], schema=_PART)


def _align_texts(tokenizer_json: str, piece_model: bytes):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, piece_model)
        docs, counts, digests, words, size = [], [], [], [], 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for a, z, texts in text_parts(batch.column(1)):
                cut = [aligner.words(t) if t else [] for t in texts]
                places = aligner.places([w for ws in cut for w in ws])
                for own in np.split(places, np.cumsum([len(ws) for ws in cut])[:-1]):
                    found = aligner.counts[own]
                    if len(own) and found[:, 0].min() >= 0:
                        digests.append(hashlib.sha256(";".join([aligner.texts[i] for i in own.tolist()]).encode()).hexdigest())
                    else:
                        own, found = own[:0], found[:0]
                        digests.append("")
                    words.append(own)
                    counts.append(found.sum(axis=0, keepdims=True))
                docs += names[a:z]
                size += sum(map(len, filter(None, texts)))
                if size >= PART_BYTES or len(aligner.texts) >= KNOWN_WORDS:
                    yield _part_rows(aligner, docs, counts, digests, words)
                    docs, counts, digests, words, size = [], [], [], [], 0
                if len(aligner.texts) >= KNOWN_WORDS:
                    aligner.clear()
        if docs:
            yield _part_rows(aligner, docs, counts, digests, words)
    return work


_ADDED = ["n_best", "count_sum"]


def _sum_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Adds to a part's documents what the whole collection says about their links."""
    table, docs = rows.filter(rows["pairs"].is_valid()).to_pylist()[0], rows.filter(rows["pairs"].is_null())
    words = [_unpack(x) for x in docs["words"].to_pylist()]
    sums = np.zeros((len(docs), 2), dtype=np.int64)
    if len(answers):
        order = np.argsort(answers["pair"].to_numpy())  # a part's links stand in the same order
        worth = np.stack([answers[c].to_numpy()[order] for c in ("best", "total")], axis=1)
        sizes = _unpack(table["words"]).astype(np.int64)
        by_word = np.add.reduceat(worth[_unpack(table["links"])], np.cumsum(sizes) - sizes)
        for k, own in enumerate(words):
            sums[k] = by_word[own].sum(axis=0)
    for k, name in enumerate(_ADDED):
        docs = docs.append_column(name, pa.array(sums[:, k]))
    return docs.select(["doc", *COUNTS, *_ADDED, "groups_sha256"]).rename_columns(["doc_id", *COUNTS, *_ADDED, "groups_sha256"])


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Aligns all texts; returns a row for each document, and how often ids stand for each other.

    A document's row has ``doc_id``, tokens of both sides (``n_a``, ``n_b``), ``n_groups``, ``n_links`` (pairs of tokens that
    overlap), ``n_best`` (links whose pair of ids is the most frequent one of its second id), ``count_sum`` (the frequencies
    of its links' pairs) and ``groups_sha256`` over the groups' ids.  Null and empty texts, and those that a model changes,
    have zeros and an empty digest.  Rows that share an id each have their own result.

    The second table has ``a``, ``b``, ``total`` and ``best`` (1 where no other first id goes with ``b`` more often).  Special
    tokens count as plain text.  An empty table gives two empty ones.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "aligned_texts")
    docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(_align_texts(tokenizer_json, piece_model), PART).write.parquet(path)
    parts = spark.read.parquet(path)
    links = parts.where("pairs is not null").select("part", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("part", F.col("x.pairs").alias("pair"), "x.times")
    totals = links.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    work = work_path(spark, "aligned_pairs")
    totals.join(most, "b").select("pair", "b", "total", (F.col("total") == F.col("most")).cast("long").alias("best")).write.parquet(work)
    pairs = spark.read.parquet(work)
    answers = links.select(F.col("part").alias("of"), F.col("pair").alias("link")).join(pairs, F.col("link") == F.col("pair")).select("of", "pair", "total", "best")
    schema = f"doc_id long, {', '.join(f'{c} long' for c in [*COUNTS, *_ADDED])}, groups_sha256 string"
    done = parts.groupBy("part").cogroup(answers.groupBy("of")).applyInArrow(_sum_up, schema)
    return done, pairs.select(F.shiftright("pair", 32).alias("a"), "b", "total", "best")


def aligned_documents(spark: SparkSession, root: str, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in ``documents``.

    ``tokenizer`` and ``pieces`` are files, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return align(spark.read.parquet(f"{root}/documents.parquet"), content, file.read())[0]
