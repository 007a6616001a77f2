"""Removal of byte strings that an earlier document already has, found with suffix arrays.

One suffix array over a whole corpus would send every suffix through the network.  Only strings that occur in
several documents matter, so we first pick anchors: for each string of ``size`` bytes, the 16 bytes within it whose
hash is smallest.  Equal strings have the same anchor.  Text around anchors that several documents share goes to the
range of names that the anchor falls in, and there a suffix array tells which strings repeat.

The suffix arrays are built in two stages: suffixes smaller than their successor are sorted directly, and one scan
over the buckets of first bytes derives the order of all others.  Neighbours whose common prefix has ``size`` bytes
are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakegate.llm import blocks as b
from lakegate.llm.words import BYTE_CODES, PIECE_BYTES, mix, powers, text_bytes
from lakegate.session import ship_package

#: Bytes of an anchor.
ANCHOR = 16

_U = np.uint64
_OUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
_PIECE = np.dtype([("name", "<u8"), ("doc", "<i8"), ("windows", "<u2")])
_VERDICT = np.dtype([("name", "<u8"), ("gone", "<u8")])


def _big_endian(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them. ``text`` has room behind."""
    return np.lib.stride_tricks.sliding_window_view(text, 8)[at].view(">u8").ravel().astype(_U)


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the wanted suffixes in the order of their first ``depth`` bytes at least.

    ``text`` may end parts with byte 0, which occurs nowhere else and where comparisons stop.
    """
    size = len(text)
    if not size:
        return np.zeros(0, dtype=np.int64)
    last = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # ends of runs of one byte
    following = np.append(text[1:], np.uint8(0))[last]
    rises = (following > text[last]) | (text[last] == 0)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], last])))
    # a suffix that is not smaller than its successor needs that successor
    stops = np.flatnonzero(smaller)
    end = np.searchsorted(stops, np.flatnonzero(wanted))
    reach = np.zeros(size + 1, dtype=np.int32)
    np.add.at(reach, np.flatnonzero(wanted), 1)
    np.add.at(reach, stops[end] + 1, -1)
    used = np.cumsum(reach[:-1]) > 0

    direct = np.flatnonzero(smaller & used)
    room = np.append(text, np.zeros(depth + 16, dtype=np.uint8))
    direct = direct[np.lexsort([_big_endian(room, direct + k) for k in range((depth - 1) // 8 * 8, -1, -8)])]
    byte = text[direct]
    begin = np.searchsorted(byte, np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for c in range(256):
        found = induced[c]
        turn = np.concatenate(found) if found else direct[:0]
        found = [turn]
        while len(turn):  # runs of this byte come from the bucket itself
            turn = turn[turn > 0] - 1
            turn = turn[(text[turn] == c) & used[turn]]
            found.append(turn)
        bucket = np.concatenate([*found, direct[begin[c]:begin[c + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > c) & used[before]]
        if len(before):
            kind = text[before]
            ranked = np.argsort(kind, kind="stable")
            cut = np.flatnonzero(np.diff(kind[ranked])) + 1
            for part in np.split(before[ranked], cut):
                induced[text[part[0]]].append(part)
    result = np.concatenate(order)
    return result[wanted[result]]


def same_prefix(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix but the first shares ``size`` bytes with the one before it in ``order``."""
    room = np.append(text, np.zeros(size + 8, dtype=np.uint8))
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for k in [*range(0, size - 8, 8), size - 8]:
        part = _big_endian(room, order + k)
        same &= part[1:] == part[:-1]
    return same


class _Anchors:
    """Anchors of a batch of texts: those windows from ``low`` to ``high`` (exclusive) whose anchor is ``name``."""

    def __init__(self, column: pa.Array, size: int) -> None:
        self.raw, self.text_at = text_bytes(column)
        names, contexts, lows, highs = [], [], [], []
        span, total = size - ANCHOR + 1, len(self.raw)
        for a in range(0, max(total - size + 1, 0), PIECE_BYTES):
            piece = self.raw[a:a + PIECE_BYTES + size - 1]
            coded = BYTE_CODES[piece]
            sums = np.concatenate([np.zeros(1, dtype=_U), np.cumsum(coded * powers(len(piece)))])
            inverse = powers(len(piece) + 1, inverse=True)
            gram = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(sums) - ANCHOR])
            least = (gram & ~_U(0x3FFFFF)) | np.arange(len(gram), dtype=_U)
            width = 1
            while width * 2 <= span:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if span > width:
                least = np.minimum(least[:width - span], least[span - width:])
            at = (least & _U(0x3FFFFF)).astype(np.int64)
            text = np.searchsorted(self.text_at, np.arange(a, a + len(at)), side="right")
            whole = self.text_at[np.minimum(text, len(self.text_at) - 1)] - size >= np.arange(a, a + len(at))
            fresh = np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])])
            low = np.flatnonzero(fresh)
            high = np.append(low[1:], len(at))
            low, high = low[whole[low]], high[whole[low]]
            names.append(mix(gram[at[low]]))  # the smallest hashes crowd together: deal them out again
            contexts.append(mix((sums[high + size - 1] - sums[low]) * inverse[low] + (high - low).astype(_U)))
            lows.append(low + a)
            highs.append(high + a)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
        self.names, self.contexts = join(names, _U), join(contexts, _U)
        self.low, self.high = join(lows, np.int64), join(highs, np.int64)
        self.text = np.searchsorted(self.text_at, self.low, side="right") - 1

    def only(self, keep: np.ndarray) -> None:
        for name in ("names", "contexts", "low", "high", "text"):
            setattr(self, name, getattr(self, name)[keep])


def _anchor_names(size: int, ranges: int):
    def work(texts: pa.Table, notes: pa.Table) -> pa.Table:
        names, docs = [], []
        for ids, column in b.first_texts(texts, notes):
            found = _Anchors(column, size)
            names.append(found.names)
            docs.append(ids[found.text])
        if not names:
            return b.messages([])
        found = b.distinct_names(np.concatenate(names), np.concatenate(docs))
        to, cut = b.spread(found, ranges)
        origin = texts["place"][0].as_py()
        return b.messages([(int(p), origin, b.NAMES, found[i:j].tobytes()) for p, i, j in zip(to, cut[:-1], cut[1:])])
    return work


def _slices(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many ranges, one after another."""
    total = np.cumsum(sizes)
    step = np.ones(total[-1] if len(total) else 0, dtype=np.int64)
    if len(total):
        step[0] = starts[0]
        step[total[:-1]] = starts[1:] - starts[:-1] - sizes[:-1] + 1
    return raw[np.cumsum(step)]


def _pieces(size: int, ranges: int):
    def work(texts: pa.Table, notes: pa.Table) -> pa.Table:
        shared = np.sort(np.frombuffer(b.bodies(notes, b.NAMES), dtype=_U))
        rows, names, raws = [], [], []
        for ids, column in b.first_texts(texts, notes) if len(shared) else ():
            found = _Anchors(column, size)
            found.only(b.contains(shared, found.names & ~_U(1)))
            order = np.lexsort((ids[found.text], found.contexts))
            found.only(order[np.concatenate([[True], np.diff(found.contexts[order]) != 0])] if len(order) else order)
            part = np.zeros(len(found.low), dtype=_PIECE)
            part["name"], part["doc"], part["windows"] = found.contexts, ids[found.text], found.high - found.low
            rows.append(part)
            names.append(found.names)
            raws.append(_slices(found.raw, found.low, found.high - found.low + size - 1))
        if not rows:
            return b.messages([])
        row, name, raw = np.concatenate(rows), np.concatenate(names), np.concatenate(raws)
        sizes = row["windows"].astype(np.int64) + size - 1
        starts = np.cumsum(sizes) - sizes
        order = np.lexsort((row["doc"], row["name"]))
        order = order[np.concatenate([[True], np.diff(row["name"][order]) != 0])] if len(order) else order
        order = order[np.argsort(name[order], kind="stable")]
        to, cut = b.spread(name[order], ranges)
        origin, out = texts["place"][0].as_py(), []
        for place, i, j in zip(to, cut[:-1], cut[1:]):
            own = order[i:j]
            head = np.array([len(own)], dtype="<i8").tobytes()
            out.append((int(place), origin, b.RECORDS, head + row[own].tobytes() + _slices(raw, starts[own], sizes[own]).tobytes()))
        return b.messages(out)
    return work


def _judge(size: int):
    """For each block's piece: which of its windows also start in a smaller document, as bits."""
    def work(mail: pa.Table) -> pa.Table:
        rows, raws, origins = [], [], []
        for origin, body in zip(mail["origin"].to_pylist(), mail["body"]):
            body = body.as_buffer()
            count = int(np.frombuffer(body, dtype="<i8", count=1)[0])
            rows.append(np.frombuffer(body, dtype=_PIECE, count=count, offset=8))
            raws.append(np.frombuffer(body, dtype=np.uint8, offset=8 + count * _PIECE.itemsize))
            origins.append(np.full(count, origin))
        row, raw, origin = np.concatenate(rows), np.concatenate(raws), np.concatenate(origins)
        sizes = row["windows"].astype(np.int64) + size - 1
        starts = np.cumsum(sizes) - sizes
        order = np.lexsort((row["doc"], row["name"]))
        fresh = np.concatenate([[True], np.diff(row["name"][order]) != 0])
        one, group = order[fresh], np.cumsum(fresh) - 1
        # one text of the different pieces, each ending with a 0; no byte of UTF-8 is 255, so adding 1 frees the 0
        length = sizes[one] + 1
        begin = np.cumsum(length) - length
        text = np.zeros(length.sum(), dtype=np.uint8)
        body = np.ones(len(text), dtype=bool)
        body[begin + length - 1] = False
        text[body] = _slices(raw, starts[one], sizes[one]) + np.uint8(1)
        piece = np.repeat(np.arange(len(one)), length)
        nth = np.arange(len(text)) - begin[piece]
        sorted_ = suffix_order(text, nth < row["windows"][one].astype(np.int64)[piece], size)
        heads = np.flatnonzero(np.concatenate([[True], ~same_prefix(text, sorted_, size)]))
        doc = row["doc"][one][piece[sorted_]]
        least = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.append(heads, len(doc))))
        gone = sorted_[least < doc]
        bits = np.zeros(len(one), dtype=_U)
        np.bitwise_or.at(bits, piece[gone], _U(1) << nth[gone].astype(_U))
        out = np.zeros(len(order), dtype=_VERDICT)
        out["name"] = row["name"][order]
        out["gone"] = np.where(row["doc"][order] > row["doc"][one][group], ~_U(0), bits[group])
        keep = out["gone"] != 0
        return b.by_origin(out[keep], origin[order][keep], b.RECORDS)
    return work


def _kept(size: int, with_text: bool):
    def work(texts: pa.Table, notes: pa.Table) -> pa.Table:
        shared = np.sort(np.frombuffer(b.bodies(notes, b.NAMES), dtype=_U))
        verdict = np.frombuffer(b.bodies(notes, b.RECORDS), dtype=_VERDICT)
        verdict = verdict[np.argsort(verdict["name"], kind="stable")]
        batches, rows = [], []
        for ids, copy, column in b.text_batches(texts, notes):  # the smallest document of the block with each piece
            spots = None
            if len(shared):
                spots = _Anchors(column, size)
                spots.only(b.contains(shared, spots.names & ~_U(1)) & ~copy[spots.text])
                part = np.zeros(len(spots.low), dtype=b.NAMED)
                part["name"], part["doc"] = spots.contexts, ids[spots.text]
                rows.append(b.sort_rows([part]))
                spots.raw = spots.text_at = None
            batches.append((ids, copy, column, spots))
        least = b.sort_rows(rows)
        out: list[tuple] = []
        for ids, copy, column, spots in batches:
            raw, text_at = text_bytes(column)
            edge = np.zeros(len(raw) + 1, dtype=np.int32)
            if spots is not None and len(spots.low):
                late = ids[spots.text] > least["doc"][np.searchsorted(least["name"], spots.contexts)]
                gone = np.where(late, ~_U(0), _U(0))
                told = b.contains(verdict["name"], spots.contexts)
                gone[told] |= verdict["gone"][np.searchsorted(verdict["name"], spots.contexts[told])]
                hit = np.flatnonzero(gone)
                count = (spots.high - spots.low)[hit]
                which = np.repeat(hit, count)
                nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                begin = (spots.low[which] + nth)[(gone[which] >> nth.astype(_U)) & _U(1) == 1]
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + size, -1)
            lost = np.cumsum(edge)[:-1] > 0
            for i, doc in enumerate(ids.tolist()):
                a, z = text_at[i], text_at[i + 1]
                own = np.full(z - a, z - a >= size) if copy[i] else lost[a:z]
                kept = raw[a:z][~own].tobytes()
                spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(bool(len(own)) and bool(own[0]))
                out.append((None if doc == b.LAST_ID else doc, int(z - a), int(own.sum()), spans,
                            kept if with_text else None, hashlib.sha256(kept).hexdigest()))
        kinds = [pa.int64()] * 4 + [pa.binary(), pa.string()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        return pa.table([pa.array(c, type=k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names=names)
    return work


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 50,
                          with_text: bool = True) -> DataFrame:
    """Removes every byte covered by a string of ``size`` bytes that also starts in a document with a smaller id.

    ``size`` is 24 to 79.  Texts are judged as given, as UTF-8, and matches never cross documents.  Returns one row
    per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the bytes
    left, in order; null without ``with_text``) and its ``kept_sha256``.  A null text is empty.  A null id counts as
    larger than every other.  Rows that repeat an id are one document as far as repeats go.  Other columns are
    ignored; an empty table gives no rows.
    """
    if not 24 <= size <= ANCHOR + 63:
        raise ValueError(f"size must be 24 to {ANCHOR + 63}, not {size}")
    ship_package(docs.sparkSession)
    places = b.block_count(docs, text)
    texts = b.into_blocks(docs, id_col, text, places)
    copies = b.later_copies(texts)
    shared = b.meet(b.ask(texts, copies, _anchor_names(size, places), b.MESSAGE), b.shared_names)
    pieces = b.ask(texts, copies.union(shared), _pieces(size, places), b.MESSAGE)
    verdicts = b.meet(pieces, _judge(size))
    return b.ask(texts, copies.union(shared).union(verdicts), _kept(size, with_text), _OUT)


def repeated_bytes(spark, root: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document has, as counts and a digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeated_bytes(docs, with_text=False).drop("kept")
