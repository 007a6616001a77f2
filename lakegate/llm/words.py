"""Vectorised word and byte access to Arrow text columns, for functions that run inside Spark tasks.

A word is a maximal run of bytes outside a separator set.  Words are compared by 64-bit names: equal
words have equal names everywhere, so names computed in different tasks can be joined and grouped.
Two different words share a name with probability 2**-64 per pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is worked through in pieces of about this many bytes, so memory does not follow text length.
PIECE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base & _MASK, dtype=_U)
    steps[0] = 1
    return np.cumprod(steps, dtype=_U)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_POWER_CACHE: dict[int, np.ndarray] = {}


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """The first powers of the hash base (or of its inverse modulo 2**64), kept between calls."""
    key = int(inverse)
    if key not in _POWER_CACHE or len(_POWER_CACHE[key]) < size:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        _POWER_CACHE[key] = _powers(base, max(size, PIECE_BYTES + (1 << 16)))
    return _POWER_CACHE[key][:size]


def separators(kind: str) -> np.ndarray:
    """A table of 256 flags. ``space``: blank, tab to carriage return; ``ascii``: all ASCII but letters and digits."""
    table = np.zeros(256, dtype=bool)
    if kind == "space":
        table[[0x20, *range(0x09, 0x0E)]] = True
    elif kind == "ascii":
        table[:0x80] = True
        table[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
    else:
        raise ValueError(f"unknown separator set: {kind}")
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_slices(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts that hold about ``limit`` bytes of whole texts, and 1,000 rows at most."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(column):
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit, side="right"))
        end = min(max(end, at + 1), at + 1000)
        yield at, end - at
        at = end
    release_memory()


def small_batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that :func:`text_slices` cuts by the column ``text``."""
    for batch in batches:
        for at, size in text_slices(batch.column(batch.schema.get_field_index(text))):
            yield batch.slice(at, size)


def release_memory() -> None:
    """Gives back what Arrow and the C library keep for reuse. Idle worker processes can wait beside the busy ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without copying, and where each text begins (one more than rows). Null is empty."""
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _pieces(raw: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end right after a separator or at the end."""
    at, size = 0, len(raw)
    while at < size:
        end = min(at + PIECE_BYTES, size)
        while end < size:
            found = np.flatnonzero(gaps[raw[end:end + 4096]])
            if len(found):
                end += int(found[0]) + 1
                break
            end = min(end + 4096, size)
        yield at, end
        at = end


class Words:
    """The words of a text column: 64-bit ``names``, byte ranges ``starts`` to ``ends``, and ``bounds``.

    Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``; byte positions count from ``raw``'s start.
    """

    def __init__(self, column: pa.Array, gaps: np.ndarray, lower: bool = False) -> None:
        self.raw, self.text_at = text_bytes(column)
        names, starts, ends = [], [], []
        table = BYTE_CODES[LOWER] if lower else BYTE_CODES
        for a, b in _pieces(self.raw, gaps):
            piece = self.raw[a:b]
            inside = ~gaps[piece]
            fresh = np.empty(len(piece), dtype=bool)
            fresh[0] = True
            np.logical_not(inside[:-1], out=fresh[1:])
            over = np.empty(len(piece), dtype=bool)
            over[-1] = True
            np.logical_not(inside[1:], out=over[:-1])
            edges = self.text_at[np.searchsorted(self.text_at, a):np.searchsorted(self.text_at, b)] - a
            fresh[edges] = True
            over[edges[edges > 0] - 1] = True
            first = np.flatnonzero(fresh & inside)
            last = np.flatnonzero(over & inside) + 1
            sums = np.empty(len(piece) + 1, dtype=_U)
            sums[0] = 0
            np.cumsum(table[piece] * powers(len(piece)), out=sums[1:])
            names.append(mix((sums[last] - sums[first]) * powers(len(piece) + 1, inverse=True)[first]))
            starts.append(first + a)
            ends.append(last + a)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
        self.names, self.starts, self.ends = join(names, _U), join(starts, np.int64), join(ends, np.int64)
        self.bounds = np.searchsorted(self.starts, self.text_at)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def windows(names: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for each run of ``size`` names (``len(names) - size + 1`` of them)."""
    if len(names) < size:
        return np.zeros(0, dtype=_U)
    total = len(names) - size + 1
    bits, built, out, done = size, names, None, 0
    width, base = 1, _BASE
    while bits:  # join runs of 1, 2, 4, ... names that make up the size
        if bits & 1:
            part = built[done:done + total]
            out = part.copy() if out is None else out * _U(pow(base, 1, 1 << 64)) + part
            done += width
        bits >>= 1
        if bits:
            built = mix(built[:-width] * _U(_BASE) + built[width:]) if len(built) > width else built[:0]
            width *= 2
            base = (base * 0xD1342543DE82EF95 + 2) & _MASK | 1
    return mix(out)
