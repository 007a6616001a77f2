"""Removal of word passages that an earlier document already has, found by recompression.

Recompression shortens a word sequence in rounds.  The first round joins each run of one word; every further
round splits the symbols into left and right ones by their names and joins each left symbol with a right symbol
that follows.  A name is a hash of what was joined, so all tasks give equal passages equal symbols inside.  Only
symbols near a passage's ends depend on what stands around it; we keep for each symbol the words that decide it.
A passage of ``size`` words can repeat only if every symbol decided within it occurs in several documents.  This
leaves few passages, which are then compared by name, each against the smallest document that has it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm import blocks as b
from lakegate.llm.words import Words, mix, separators, windows
from lakegate.session import ship_package

#: Rounds of joining pairs; a symbol then covers about eight words.
PAIR_ROUNDS = 7

_U = np.uint64
_OUT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def recompress(names: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a word sequence with the word range that decides each one. Name 0 is a border that joins nothing."""
    fresh = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    ends = np.append(fresh[1:], len(names))
    count = (ends - fresh).astype(_U)
    run = (count > 1) & (names[fresh] != 0)
    symbol = np.where(run, mix(names[fresh] + count * _U(0xA24BAED4963EE407)), names[fresh])
    low, high = fresh - 1, ends + 1
    for turn in range(1, rounds + 1):
        left = (mix(symbol + _U(turn)) & _U(1)).astype(bool)
        border = symbol == 0
        joined = left[:-1] & ~left[1:] & ~border[:-1] & ~border[1:]
        first = np.append(joined, False)
        second = np.concatenate([[False], joined])
        alone = ~first & ~second
        before, after = np.concatenate([[low[0]], low[:-1]]), np.append(high[1:], high[-1])
        low = np.where(alone & (~left | border), before, low)
        high = np.where(alone & (left | border), after, high)
        high = np.where(first, np.append(high[1:], 0), high)
        pair = mix(symbol * _U(0x9FB21C651E98DF25) + np.append(symbol[1:], _U(0)) + _U(turn))
        symbol = np.where(first, pair, symbol)
        symbol, low, high = symbol[~second], low[~second], high[~second]
    return symbol, low, high


def _inspect(texts: pa.Array, size: int):
    """Words, their symbols, and for each window of ``size`` words the symbols decided within it."""
    words = Words(texts, separators("space"))
    counts = words.counts
    names = np.zeros(len(words.names) + len(counts) + 1, dtype=_U)  # a border before each text and at the end
    shift = np.repeat(np.arange(1, len(counts) + 1), counts)
    names[np.arange(len(words.names)) + shift] = words.names | _U(1)
    symbol, low, high = recompress(names)
    total = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), total)
    nth = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
    start = nth + words.bounds[:-1][text]
    begin = start + text + 1
    first, last = np.searchsorted(low, begin), np.searchsorted(high, begin + size, side="right")
    return words, symbol, low, first, last, text, start


def _window_names(words: Words, start: np.ndarray, size: int) -> np.ndarray:
    return windows(words.names, size)[start] if len(start) else np.zeros(0, dtype=_U)


def _named_symbols(size: int, ranges: int):
    def work(texts: pa.Table, notes: pa.Table) -> pa.Table:
        names, docs = [], []
        for ids, column in b.first_texts(texts, notes):
            words, symbol, low, first, last, text, start = _inspect(column, size)
            bare = last <= first  # nothing is decided within these windows: they go by their own names
            names.append(_window_names(words, start[bare], size))
            docs.append(ids[text[bare]])
            used = np.zeros(len(symbol) + 1, dtype=np.int64)
            np.add.at(used, first[~bare], 1)
            np.add.at(used, last[~bare], -1)
            used = np.flatnonzero(np.cumsum(used)[:-1] > 0)
            owner = np.searchsorted(words.bounds[:-1] + np.arange(len(ids)), low[used] + 1, side="right") - 1
            names.append(symbol[used])
            docs.append(ids[owner])
        if not names:
            return b.messages([])
        found = b.distinct_names(np.concatenate(names), np.concatenate(docs))
        to, cut = b.spread(found, ranges)
        origin = texts["place"][0].as_py()
        return b.messages([(int(p), origin, b.NAMES, found[i:j].tobytes()) for p, i, j in zip(to, cut[:-1], cut[1:])])
    return work


def _candidates(column: pa.Array, shared: np.ndarray, size: int):
    """Windows all of whose decided symbols are shared, with their names."""
    words, symbol, _, first, last, text, start = _inspect(column, size)
    own = np.concatenate([[0], np.cumsum(~b.contains(shared, symbol & ~_U(1)))])
    bare = last <= first
    open_ = bare | (own[np.maximum(last, first)] == own[first])
    text, start, bare = text[open_], start[open_], bare[open_]
    name = _window_names(words, start, size)
    keep = ~bare | b.contains(shared, name & ~_U(1))
    return words, text[keep], start[keep], name[keep]


def _named_windows(size: int, ranges: int):
    def work(texts: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(texts):
            return b.messages([])
        shared = np.sort(np.frombuffer(b.bodies(notes, b.NAMES), dtype=_U))
        rows = []
        for ids, column in b.first_texts(texts, notes):
            _, text, _, name = _candidates(column, shared, size)
            part = np.zeros(len(name), dtype=b.NAMED)
            part["name"], part["doc"] = name, ids[text]
            rows.append(b.sort_rows([part]))
        return b.send_records(b.sort_rows(rows), texts["place"][0].as_py(), b.RECORDS, ranges)
    return work


def _kept(size: int, with_text: bool):
    def work(texts: pa.Table, notes: pa.Table) -> pa.Table:
        shared = np.sort(np.frombuffer(b.bodies(notes, b.NAMES), dtype=_U))
        elsewhere = np.sort(np.frombuffer(b.bodies(notes, b.RECORDS), dtype=_U))
        batches, rows = [], []
        for ids, copy, column in b.text_batches(texts, notes):
            found = _candidates(column, shared, size)
            part = np.zeros(len(found[3]), dtype=b.NAMED)
            part["name"], part["doc"] = found[3], ids[found[1]]
            rows.append(b.sort_rows([part[~copy[found[1]]]]))
            batches.append((ids, copy, column))
        least = b.sort_rows(rows)
        out: list[tuple] = []
        for ids, copy, column in batches:
            words, text, start, name = _candidates(column, shared, size)
            at = np.minimum(np.searchsorted(least["name"], name), max(len(least) - 1, 0))
            late = (ids[text] > least["doc"][at]) if len(least) else np.zeros(0, dtype=bool)
            late |= b.contains(elsewhere, name)
            edge = np.zeros(len(words.names) + 1, dtype=np.int32)
            np.add.at(edge, start[late & ~copy[text]], 1)
            np.add.at(edge, start[late & ~copy[text]] + size, -1)
            gone = np.cumsum(edge)[:-1] > 0
            for i, doc in enumerate(ids.tolist()):
                a, z = words.bounds[i], words.bounds[i + 1]
                lost = np.full(z - a, z - a >= size) if copy[i] else gone[a:z]
                kept = _join(words.raw, words.starts[a:z][~lost], words.ends[a:z][~lost])
                out.append((None if doc == b.LAST_ID else doc, int(z - a), int(lost.sum()),
                            kept.decode() if with_text else None, hashlib.sha256(kept).hexdigest()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"]
        return pa.table([pa.array(c, type=k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names=names)
    return work


def _join(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Words joined by one space."""
    if not len(starts):
        return b""
    base, size = starts[0], ends[-1] - starts[0]
    edge = np.zeros(size + 2, dtype=np.int8)
    edge[starts - base] += 1
    edge[ends - base + 1] -= 1  # a word and the byte behind it
    text = np.append(raw[base:base + size], np.uint8(0x20))
    text[ends - base] = 0x20
    return text[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes()[:-1]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 50, with_text: bool = True) -> DataFrame:
    """Removes every word covered by ``size`` consecutive words that also start in a document with a smaller id.

    Windows are judged on the texts as given, not on what is left.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by one space; null without ``with_text``) and its
    ``kept_sha256``.  A null text has no words.  A null id counts as larger than every other.  Rows that repeat an
    id are one document as far as repeats go.  Other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    places = b.block_count(docs, text)
    texts = b.into_blocks(docs, id_col, text, places)
    copies = b.later_copies(texts)
    symbols = b.ask(texts, copies, _named_symbols(size, places), b.MESSAGE)
    shared = b.meet(symbols, b.shared_names)
    records = b.ask(texts, copies.union(shared), _named_windows(size, places), b.MESSAGE)
    elsewhere = b.meet(records, b.earlier_elsewhere).withColumn("kind", F.lit(b.RECORDS))
    return b.ask(texts, copies.union(shared).union(elsewhere), _kept(size, with_text), _OUT)


def repeated_passages(spark, root: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier document has, as counts and a digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeats(docs, with_text=False).drop("kept_text")
