"""The streaming encoder and the decoder against the tokenizers library."""

import os
import random

import numpy as np
import pytest

from lakegate.llm.bpe import TextCoder, encode_texts, tokenizer_content

#: Made-up texts: long words, marks, cases, digits, special tokens, odd white space.
TEXTS = ["", " ", "Hello, World's 123 it'LL", "a<|endoftext|>b <|startoftext|> <|end", "É É ÉTÉ ñandú ΟΔΟΣ İstanbul ß", "x" * 3000, "日本語 テスト 🎉🎉",
         "the\n\nquick\tbrown　fox  ", "!!!??? ... $$$", "in" * 900 + "g", None, "don't we're I'm", "ab\x1ccd\x85ef", "&&&### |"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_same_ids_and_text_as_the_library(spark, library):
    rng = random.Random(4)
    texts = TEXTS + [" ".join("".join(rng.choice("aeinrstABéüñ.,'1") for _ in range(rng.randint(1, 14))) for _ in range(200)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coder = TextCoder(tokenizer_content())
    for row in encode_texts(docs, tokenizer_content()).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want, texts[row.doc_id]
        assert coder.decode(row.ids) == library.decode(want, skip_special_tokens=False)


def test_every_character_is_encoded_as_the_library_does(library):
    coder = TextCoder(tokenizer_content())
    texts = [f"a{chr(c)}a {chr(c)}1{chr(c)}.{chr(c)} {chr(c)}{chr(c)}" for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(texts), 20_000):
        part = texts[i:i + 20_000]
        ids, sizes = coder(part)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [e.ids for e in library.encode_batch_fast(part, add_special_tokens=False)]


def test_long_words_stream_with_the_computed_lookahead(library):
    coder, rng = TextCoder(tokenizer_content()), random.Random(5)
    assert coder.words.lookahead < 400
    for _ in range(5):
        word = "".join(rng.choice("aeinrsthgl") for _ in range(4000))
        assert coder.encode(word) == library.encode(word, add_special_tokens=False).ids


def test_text_comes_back_readable():
    coder = TextCoder(tokenizer_content())
    assert "".join(coder.decode_text(coder.encode("héllo 日本語 🎉<|endoftext|>x"))) == "héllo 日本語 🎉 <|endoftext|>x "


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), tokenizer_content()).collect() == []
