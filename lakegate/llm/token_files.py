"""Token ids of a text collection in files of fixed-width packed numbers.

A file holds the ids of a run of documents.  Each id takes as many bits as the largest id of the vocabulary needs.
Ids are packed in groups of 64, so a group fills whole 8-byte words, and in blocks of 64 groups with a table of block
positions, so any id can be read without what stands before it.

Layout, little-endian: 8 bytes ``IDPACK01``; bits, ids, documents, blocks (8 bytes each); block positions from the
file's start (8 bytes each, one more than blocks); document ids (8 bytes each); 1 byte a document telling whether its
id is null; first id of each document (8 bytes each, one more than documents); the blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.llm.byte_level import byte_level_encoder
from lakegate.llm.pieces import flat, text_parts
from lakegate.llm.store import new_file, open_random
from lakegate.session import ship_package, work_path

MAGIC = b"IDPACK01"
GROUP, BLOCK = 64, 4096
#: A task begins a new file after so many ids.
FILE_IDS = 1 << 24

_U = np.uint64


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Packs ids, filled up to whole groups with 0, into 8-byte words."""
    groups = -(-len(ids) // GROUP)
    table = np.zeros(groups * GROUP, dtype=_U)
    table[:len(ids)] = ids
    table = table.reshape(groups, GROUP)
    words = np.zeros((groups, bits), dtype=_U)
    for k in range(GROUP):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= table[:, k] << _U(shift)
        if shift + bits > 64:
            words[:, word + 1] |= table[:, k] >> _U(64 - shift)
    return words.ravel()


def unpack(words: np.ndarray, bits: int) -> np.ndarray:
    """The ids of whole groups."""
    words = words.reshape(-1, bits)
    table, mask = np.empty((len(words), GROUP), dtype=np.uint32), _U((1 << bits) - 1)
    for k in range(GROUP):
        word, shift = divmod(k * bits, 64)
        value = words[:, word] >> _U(shift)
        if shift + bits > 64:
            value |= words[:, word + 1] << _U(64 - shift)
        table[:, k] = value & mask
    return table.ravel()


def file_bytes(ids: np.ndarray, docs: list[int | None], sizes: np.ndarray, bits: int) -> Iterator[bytes]:
    """The parts of one file."""
    words = pack(ids, bits)
    blocks = -(-len(ids) // BLOCK)
    head = len(MAGIC) + 8 * (4 + blocks + 1 + len(docs) + len(docs) + 1) + len(docs)
    places = head + np.minimum(np.arange(blocks + 1, dtype="<i8") * (BLOCK // GROUP) * bits, len(words)) * 8
    yield MAGIC + np.array([bits, len(ids), len(docs), blocks], dtype="<i8").tobytes() + places.astype("<i8").tobytes()
    yield np.array([d or 0 for d in docs], dtype="<i8").tobytes() + bytes(d is None for d in docs)
    yield np.concatenate([[0], np.cumsum(sizes)]).astype("<i8").tobytes()
    yield words.astype("<u8").tobytes()


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str) -> None:
        self._file = open_random(path)
        if self._file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"not a token file: {path}")
        at = len(MAGIC)
        self.bits, self.size, docs, blocks = map(int, self._numbers(at, 4))
        at += 32
        self._places = self._numbers(at, blocks + 1)
        at += 8 * (blocks + 1)
        nulls = self._file.read_at(docs, at + 8 * docs)
        self.docs = [None if gone else int(d) for d, gone in zip(self._numbers(at, docs), nulls)]
        self.starts = self._numbers(at + 9 * docs, docs + 1)

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, at), dtype="<i8")

    def ids(self, begin: int, end: int) -> np.ndarray:
        """Ids from position ``begin`` to ``end``, reading only the blocks that hold them."""
        if end <= begin:
            return np.zeros(0, dtype=np.uint32)
        first, last = begin // BLOCK, -(-end // BLOCK)
        a, z = int(self._places[first]), int(self._places[last])
        found = unpack(np.frombuffer(self._file.read_at(z - a, a), dtype="<u8").astype(_U), self.bits)
        return found[begin - first * BLOCK:end - first * BLOCK]

    def close(self) -> None:
        self._file.close()


def _write(tokenizer_json: str, end_id: int | None, folder: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_json)
        bits = max(1, max(encoder.largest_id, end_id or 0).bit_length())
        ids, sizes, docs, nth = [], [], [], 0
        place = TaskContext.get().partitionId()

        def finish() -> pa.RecordBatch:
            out, path = new_file(folder, ".ids")
            with out:
                whole, size = np.concatenate(ids), np.concatenate(sizes)
                for part in file_bytes(whole, docs, size, bits):
                    out.write(part)
            return pa.RecordBatch.from_pylist([{"place": place, "nth": nth, "path": path, "n_ids": len(whole), "n_docs": len(docs)}])

        for batch in batches:
            names = batch.column(0).to_pylist()
            for a, z, texts in text_parts(batch.column(1)):
                tail = [] if end_id is None else [end_id]
                found, size = flat([encoder.ids(text or "") + tail for text in texts])
                ids.append(found)
                sizes.append(size)
                docs += names[a:z]
                if sum(map(len, ids)) >= FILE_IDS:
                    yield finish()
                    ids, sizes, docs, nth = [], [], [], nth + 1
        if docs:
            yield finish()
    return work


def write_token_files(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text: str = "text",
                      end_id: int | None = None, folder: str | None = None) -> DataFrame:
    """Encodes texts and stores their ids in ascending order of ``id_col``, null ids first.

    ``tokenizer_json`` is the content of a tokenizer file; ``end_id`` follows each document.  Returns the list of
    files with ``path``, ``start`` (ids in all files before), ``n_ids`` and ``n_docs``.  The list is stored too, and
    only files on it count, so lost and repeated tasks do no harm.  Null and empty texts have only the end id.
    Documents that share an id keep any order among them.  An empty table gives no files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or work_path(spark, "token_files")
    ordered = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text).alias("text")).repartitionByRange("doc").sortWithinPartitions("doc")
    files = ordered.mapInArrow(_write(tokenizer_json, end_id, f"{folder}/ids"), "place long, nth long, path string, n_ids long, n_docs long")
    files.write.parquet(f"{folder}/files")
    before = Window.orderBy("place", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids", "n_docs")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["path"])
            step = 0
            while step < len(file.docs):  # about a million ids at a time
                end = max(step + 1, int(np.searchsorted(file.starts, file.starts[step] + (1 << 20), side="right")) - 1)
                ids = file.ids(int(file.starts[step]), int(file.starts[end]))
                edges = (file.starts[step:end + 1] - file.starts[step]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.docs[step:end], type=pa.int64()),
                    pa.array(row["start"] + file.starts[step:end]),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32)))], names=["doc_id", "start", "ids"])
                step = end
            file.close()


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of files listed by :func:`write_token_files`: ``doc_id``, ``start`` and ``ids``."""
    ship_package(files.sparkSession)
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path").mapInArrow(_read, "doc_id long, start long, ids array<int>")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        edges = ids.offsets.to_numpy()
        flat = ids.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(flat[a:z]) for a, z in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(edges).astype(np.int64)),
                                          pa.array(sums, type=pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(spark, root: str, tokenizer: str | None = None) -> DataFrame:
    """Stores the token ids of all documents, each ended by id 2, and returns what the files hold as sums.

    ``tokenizer`` is a tokenizer file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), content, end_id=2)
    return read_token_files(files).mapInArrow(_sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
