"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

What follows a text can change the tokens at its end only as far as merges compete for symbols.  From the merge list
we compute how far that can reach at most.  Tokens further back are final and leave the buffer, so an endless word
takes constant memory.  The decoder turns ids into text as they come and keeps at most one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.pieces import BYTE_LETTERS, PieceCache, text_parts
from lakegate.llm.words import release_memory
from lakegate.session import ship_package


def sufficient_lookahead(merges: list[tuple[str, str]], symbols: Iterable[str], end: str) -> int:
    """So many bytes before the end of what is known can change at most when more text comes.

    ``reach`` holds, for a symbol at the left edge of what may still change, how far that edge can lie from the end.
    Merges act in their order.  One that takes such a symbol as its right part moves the edge left by its left part.
    """
    size = lambda s: len(s.removesuffix(end)) if end else len(s)
    reach = dict.fromkeys(symbols, 1)
    for left, right in merges:
        far = reach.get(right, 0)
        moved = far + size(left) if far else 0
        reach[left + right] = max(reach.get(left + right, 0), moved, reach.get(left, 0))
        reach[left] = max(reach.get(left, 0), moved)
    return max(reach.values(), default=1)


class WordTransducer:
    """Encodes words with a merge list, many at a time."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = "") -> None:
        self.end, self._base = end, max(vocabulary.values()) + 1
        key = np.array([vocabulary[a] * self._base + vocabulary[b] for a, b in merges], dtype=np.int64)
        self._pairs, self._ranks = np.unique(key, return_index=True)  # of a repeated rule the first counts
        self._merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self._none = len(merges)
        self._inner, self._final = (np.array([vocabulary[BYTE_LETTERS[b] + x] for b in range(256)]) for x in ("", end))
        self.sizes = np.zeros(self._base, dtype=np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token.removesuffix(end)) if end else len(token)
        self.lookahead = sufficient_lookahead(merges, [c + x for c in BYTE_LETTERS.values() for x in {"", end}], end)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._base + right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._ranks[at], self._none)

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Applies the merge list to sequences that follow one another; returns them and their new sizes.

        Each turn applies to every sequence the first rule that fits it, from left to right.
        """
        if not len(symbols) or not self._none:
            return symbols, sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), self._none)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lengths = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            open_ = best < self._none
            if not open_.all():
                done.append((owner[~open_], symbols[~open_]))
                owner, symbols, rank, best = owner[open_], symbols[open_], rank[open_], best[open_]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            run = np.concatenate([[True], np.diff(hit) > 1])  # in a run of equal symbols every second pair merges
            hit = hit[(hit - np.maximum.accumulate(np.where(run, hit, 0))) % 2 == 0]
            symbols[hit] = self._merged[rank[hit]]
            rank[hit] = rank[hit + 1]
            stay = np.ones(len(symbols), dtype=bool)
            stay[hit + 1] = False
            at = hit - np.arange(len(hit))
            owner, symbols, rank = owner[stay], symbols[stay], rank[stay]
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near + 1 < len(owner)]
            near = near[owner[near] == owner[near + 1]]
            rank[near] = self._rank(symbols[near], symbols[near + 1])
            rank[at[at + 1 == len(owner)]] = self._none
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def stream(self, word: bytes) -> Iterator[np.ndarray]:
        """Ids of one word, in parts, each as soon as it is final. Only a window of the word is merged at a time."""
        size = room = 2 * self.lookahead + 64
        at = 0
        while len(word) - at > size:
            tokens, _ = self._merge(self._inner[np.frombuffer(word, dtype=np.uint8, count=size, offset=at)], np.array([size]))
            ends = np.cumsum(self.sizes[tokens])
            sure = int(np.searchsorted(ends, size - self.lookahead, side="right"))
            if not sure:  # no token is final yet: look further
                size *= 2
                continue
            yield tokens[:sure]
            at, size = at + int(ends[sure - 1]), room
        rest = np.frombuffer(word, dtype=np.uint8, offset=at)
        yield self._merge(np.append(self._inner[rest[:-1]], self._final[rest[-1:]]), np.array([len(rest)]))[0]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, one after another, and how many each has."""
        coded = [w.encode() for w in words]
        long = {i: np.concatenate([*self.stream(w)]) for i, w in enumerate(coded) if len(w) > 2 * self.lookahead + 64}
        for i in long:
            coded[i] = b""
        lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        letters = np.frombuffer(b"".join(coded), dtype=np.uint8)
        symbols, last = self._inner[letters], np.cumsum(lengths)[lengths > 0] - 1
        symbols[last] = self._final[letters[last]]
        ids, sizes = self._merge(symbols, lengths)
        if long:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i, found in long.items():
                parts[i], sizes[i] = found, len(found)
            ids = np.concatenate(parts)
        return ids.astype(np.uint32), sizes


#: Unicode grows, and Python and the tokenizers library can know different versions of it. They agree on Latin letters and
#: common punctuation; texts with other characters are normalised and split by the library.
_RARE = re.compile("[^\\x00-\u024f\u2010-\u2027\u2030-\u203a\u20ac]")


class TextCoder:
    """Encodes and decodes as a tokenizer file says that lower-cases, splits by a pattern and has word ends."""

    def __init__(self, tokenizer_json: str) -> None:
        import regex
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        parts = json.loads(tokenizer_json)
        model, kinds = parts["model"], [n["type"] for n in parts["normalizer"]["normalizers"]]
        split = parts["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or parts["decoder"]:
            raise ValueError("this kind of tokenizer file is not known here")
        self.words = WordTransducer(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self._apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._split = regex.compile(split["pattern"]["Regex"])
        self._library = Tokenizer.from_str(tokenizer_json).normalizer
        self._library_split = Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])
        self.tokens = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self._known = PieceCache(self._encode_words, limit=200_000)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and of special tokens, which stand for themselves."""
        ids, sizes = self.words.encode(["" if w in self.special else w for w in words])
        marks = [i for i, w in enumerate(words) if w in self.special]
        if marks:
            ids = np.insert(ids, np.cumsum(sizes)[marks], [self.special[words[i]] for i in marks])
            sizes[marks] = 1
        return ids, sizes

    def _words(self, text: str) -> list[str]:
        if self._apart and "<" in text:
            return [w for part in self._apart.split(text) for w in ([part] if part in self.special else self._plain_words(part))]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if not text.isascii():
            if _RARE.search(text):
                return [w for w, _ in self._library_split.pre_tokenize_str(self._library.normalize_str(text))]
            text = unicodedata.normalize("NFC", text)
        return self._split.findall(text.lower())

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, one after another, and how many each has."""
        found = [self._words(t) for t in texts]
        ids, sizes = self._known.ids([w for words in found for w in words])
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, found)])]
        return ids, np.diff(ends)

    def forget(self) -> None:
        """Drops the ids of words seen so far."""
        self._known.clear()
        release_memory()

    def encode(self, text: str) -> list[int]:
        return self([text])[0].tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by blanks: the file names no decoder, so word ends and byte letters stay."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def decode_text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text piece by piece: bytes become characters as soon as they are complete."""
        letters = {c: b for b, c in BYTE_LETTERS.items()}
        state, end = codecs.getincrementaldecoder("utf-8")("replace"), self.words.end
        for i in ids:
            token = self.tokens[i]
            if i in self.special.values():
                yield state.decode(b"", True) + token
                state.reset()
                continue
            word = token.removesuffix(end)
            yield state.decode(bytes(letters[c] for c in word)) + (" " if word != token else "")
        yield state.decode(b"", True)


@lru_cache(maxsize=1)
def _coder(tokenizer_json: str) -> TextCoder:
    """The coder that a worker process keeps from task to task."""
    return TextCoder(tokenizer_json)


def _encode(tokenizer_json: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer_json)
        for batch in batches:
            last = batch.num_columns - 1
            for a, z, texts in text_parts(batch.column(last)):
                ids, sizes = coder([t or "" for t in texts])
                edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(a, z - a) for i in range(last)), lists],
                                                 names=[*batch.schema.names[:last], "ids"])
        coder.forget()  # worker processes live on, and later tasks need the memory
    return work


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Replaces the column ``text`` by ``ids``, an array of token ids. Null and empty texts have none.

    All other columns stay; one named ``ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    plain = [c for c in docs.columns if c not in (text, "ids")]
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*plain).schema)
    return docs.select(*plain, F.col(text).alias("__text")).mapInArrow(_encode(tokenizer_json), f"{kinds}ids array<int>")


def _digests(tokenizer_json: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer_json)
        for batch in batches:
            rows = []
            for ids in batch.column(1):
                own = ids.values.to_numpy(zero_copy_only=False)
                rows.append((len(own), hashlib.sha256(own.astype("<u4")).hexdigest(), hashlib.sha256(coder.decode(own.tolist()).encode()).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns[0], type=pa.int64()), pa.array(columns[1], type=pa.string()),
                                              pa.array(columns[2], type=pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return work


def tokenizer_content(tokenizer: str | None = None) -> str:
    """The content of a tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(spark, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes every document, decodes the ids, and returns the sums of both."""
    content = tokenizer_content(tokenizer)
    ids = encode_texts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), content)
    return ids.mapInArrow(_digests(content), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
