"""Encoding of whole texts through a cache of their blank-separated pieces, for functions inside Spark tasks.

Most pieces of a text occur again and again.  We encode each once per worker and then put a text's ids together by
array operations.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

#: Pieces that a worker remembers before it starts afresh; this bounds its memory.
CACHE_PIECES = 500_000

_SPACE_BEFORE_BLANK = re.compile(r"\s ")
_BREAK = re.compile(r"(?<=[^\s\x1c-\x1f])(?= )")


def split_pieces(text: str) -> list[str]:
    """Parts that join to ``text``; each but the first begins with a blank that follows a visible character.

    Splitters that let a word take the blank before it always start a new word there.
    """
    if _SPACE_BEFORE_BLANK.search(text):
        return _BREAK.split(text)
    first, *rest = text.split(" ")
    if not first and rest:  # the text begins with a blank
        return [" " + x for x in rest]
    return [first, *[" " + x for x in rest]]


#: Byte-level vocabularies write each byte as one visible character: printable ones of Latin-1 stand for themselves,
#: the others follow from U+0100 on.
_SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: chr(b) for b in _SHOWN} | {b: chr(0x100 + k) for k, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and their lengths."""
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    return np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(sizes.sum())), sizes


class PieceCache:
    """Ids of pieces, kept as one long array. ``encode`` gives new pieces' ids, one after another, and their counts."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = CACHE_PIECES) -> None:
        self.encode, self._limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 16, dtype=np.int64)
        self._used = 0

    def _add(self, pieces: list[str]) -> None:
        found, sizes = self.encode(pieces)
        known, total = len(self._place), len(found)
        while self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while known + len(pieces) + 1 > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[self._used:self._used + total] = found
        self._ends[known + 1:known + 1 + len(pieces)] = self._used + np.cumsum(sizes)
        self._used += total
        self._place.update(zip(pieces, range(known, known + len(pieces))))

    def ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces, one after another, and how many each piece has."""
        new = list({p for p in pieces if p not in self._place})
        if new:
            if len(self._place) + len(new) > self._limit:
                self.clear()
                new = list(set(pieces))
            self._add(new)
        place = np.fromiter(map(self._place.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        begin = self._ends[place]
        sizes = self._ends[place + 1] - begin
        total = int(sizes.sum())
        shift = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        return self._ids[np.arange(total) + shift], sizes

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, one after another, and how many each text has. Null is empty."""
        pieces, firsts = [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            firsts[i] = len(pieces)
            pieces += split_pieces(text or "")
        if not pieces:
            return np.zeros(0, dtype=np.uint32), firsts
        ids, sizes = self.ids(pieces)
        return ids, np.add.reduceat(sizes, firsts)


def text_parts(column, limit: int = 1 << 20):
    """Row ranges and texts of an Arrow column, about ``limit`` bytes of whole texts at a time."""
    at, size, texts = 0, 0, []
    for i, text in enumerate(column):
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= limit:
            yield at, i + 1, texts
            at, size, texts = i + 1, 0, []
    if texts:
        yield at, at + len(texts), texts
