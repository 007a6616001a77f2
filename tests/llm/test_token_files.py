"""Stored token ids against the tokenizer itself."""

import os

import numpy as np
import pytest

from lakegate.llm import token_files as t
from lakegate.llm.pieces import split_pieces

#: Made-up texts with every kind of white space and with the text of a special token.
TEXTS = ["", " ", "a  b", "one two", " x", "a\n b", "a \n  b\n\n c ", "\t  b　 c  ", "x<|endoftext|> y <|endoftext|>", "it's  we'll 12 345!? ...", "é́ ü\x1c b\x1c  c",
         None, "word " * 3000, "a" * 5000, "  lead", "trail  ", "\r\n a", "a\x85 b"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packing_is_exact(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000)
    assert (t.unpack(t.pack(ids, bits), bits)[:1000] == ids).all()


def test_pieces_join_to_the_text():
    assert all("".join(split_pieces(x or "")) == (x or "") for x in TEXTS)


def test_files_hold_what_the_tokenizer_gives(spark, tokenizer_json, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = [(i * 7 % 23 if i else None, x, i, "clash") for i, x in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string")
    files = t.write_token_files(docs, tokenizer_json, end_id=2)
    got = sorted(t.read_token_files(files).collect(), key=lambda r: r.start)
    rows.sort(key=lambda r: -1 if r[0] is None else r[0])
    at = 0
    for row, (doc, text, *_) in zip(got, rows, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.ids) == (doc, at, want)
        at += len(want)
    path = files.first().path
    part = t.TokenFile(path)
    assert part.ids(3, 5).tolist() == part.ids(0, part.size)[3:5].tolist()


def test_empty_table(spark, tokenizer_json):
    files = t.write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json)
    assert t.read_token_files(files).collect() == []
