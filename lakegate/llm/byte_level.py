"""Whole texts to token ids by a byte-level vocabulary, inside Spark tasks."""

from __future__ import annotations

import json
import os
from functools import lru_cache

from lakegate.llm.pieces import BYTE_LETTERS

#: How byte-level tokenizers with ``use_regex`` cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BYTES = {letter: byte for byte, letter in BYTE_LETTERS.items()}


class ByteLevelEncoder:
    """Gives the ids that the tokenizers library gives for a tokenizer file.

    A plain byte-level vocabulary whose ids follow its merges also works as a list of ranks, and tiktoken encodes by ranks
    several times as fast.  Other tokenizers, and texts with added tokens in them, go to the tokenizers library itself.
    """

    def __init__(self, tokenizer_json: str, specials_are_text: bool = False) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = specials_are_text
        self.largest_id = max(self._library.get_vocab(with_added_tokens=True).values())
        parts = json.loads(tokenizer_json)
        added = parts.get("added_tokens") or []
        self._added = [t["content"] for t in added if not (specials_are_text and t["special"])]
        self._ranks = self._as_ranks(parts, {t["content"] for t in added})

    @staticmethod
    def _as_ranks(parts: dict, added: set[str]):
        import tiktoken

        model, before = parts["model"], parts.get("pre_tokenizer") or {}
        plain = parts.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        if not plain or model.get("type", "BPE") != "BPE" or any(model.get(x) for x in options):
            return None
        vocabulary = model["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        letters = [vocabulary.get(x, -1) for x in _BYTES]
        if merged != sorted(set(merged)) or not merged or min(letters) < 0 or max(letters) > merged[0]:
            return None
        ranks = {bytes(_BYTES[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if self._ranks is None or any(x in text for x in self._added):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._ranks.encode_ordinary(text)

    def token_bytes(self) -> dict[int, bytes]:
        """What each id stands for."""
        return {i: bytes(_BYTES[c] for c in token) for token, i in self._library.get_vocab(with_added_tokens=False).items() if all(c in _BYTES for c in token)}


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_json: str, specials_are_text: bool = False) -> ByteLevelEncoder:
    """The encoder that a worker process keeps from task to task."""
    return ByteLevelEncoder(tokenizer_json, specials_are_text)
