"""Alignment against the tokenizers on whole texts, with groups and links found by comparing all bytes."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakegate.llm import token_alignment
from lakegate.llm.byte_level import ByteLevelEncoder
from lakegate.llm.pieces import BYTE_LETTERS

#: Made-up texts with odd white space, other scripts, and characters and strings that a model treats specially.
TEXTS = [None, "", " ", "a", "a  b ", " lead and trail  ", "Tokenizers disagree: unbelievable, 1234567!", "x▁y is changed", "<s> </s> <|endoftext|> <unk> <0x41>",
         "tab\tline\n\n end\r\n", "héllo wörld ﬁ 日本語 текст 🙂🙂", "it's we'll don't", "a" * 3000, "word " * 500, "nul\x00 \x1c x", "é 　 b c"]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute(rows, models):
    first, second = Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    first.encode_special_tokens = True
    letters = {v: k for k, v in BYTE_LETTERS.items()}
    out, all_links = [], []
    for doc, text in rows:
        left = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        right = second.encode(text) if text else []
        a = [bytes(letters[c] for c in first.id_to_token(i)) for i in left]
        b = []
        for piece in map(second.id_to_piece, right):
            b.append(bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode())
        if not text or not b"".join(a) == b"".join(b) == (" " + text).encode():
            left, right, a, b = [], [], [], []
        owner_a = [k for k, x in enumerate(a) for _ in x]
        owner_b = [k for k, x in enumerate(b) for _ in x]
        links = [(left[x], right[y]) for x, y in dict.fromkeys(zip(owner_a, owner_b))]
        cuts = [0] + [k for k in range(1, len(owner_a) + 1) if k == len(owner_a) or owner_a[k] != owner_a[k - 1] and owner_b[k] != owner_b[k - 1]]
        ids = lambda names, owner, x, y: ",".join(str(names[k]) for k in dict.fromkeys(owner[x:y]))
        groups = [f"{ids(left, owner_a, x, y)}|{ids(right, owner_b, x, y)}" for x, y in zip(cuts, cuts[1:])]
        all_links.append(links)
        out.append([doc, len(left), len(right), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    count = Counter(x for links in all_links for x in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return [(*row[:5], sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), row[5]) for row, links in zip(out, all_links)]


def test_alignment_matches_whole_texts(spark, models, tmp_path, monkeypatch):
    rng = random.Random(5)
    alphabet = "aäbc  ..,'\n1é9The ß-"
    rows = list(enumerate(TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)])) + [(3, "again"), (None, "no id")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, pairs string")
    table.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.aligned_documents(spark, str(tmp_path), *models)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute(rows, models), key=str)


def test_common_ends_of_random_lists():
    rng = random.Random(1)
    for _ in range(500):
        end = rng.randrange(1, 60)
        a, b = (sorted(rng.sample(range(1, end + 1), rng.randrange(0, end + 1)) + [end]) for _ in range(2))
        a, b = sorted(set(a)), sorted(set(b))
        assert token_alignment.common_ends(a, b) == [(a.index(x) + 1, b.index(x) + 1) for x in a if x in b]


def test_ids_equal_those_of_the_tokenizers_library_for_all_characters(models):
    with open(models[0], encoding="utf-8") as file:
        content = file.read()
    encoder, library = ByteLevelEncoder(content), Tokenizer.from_str(content)
    texts = [f"a{chr(c)}a {chr(c)}1{chr(c)}.{chr(c)} {chr(c)}{chr(c)} " for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(texts), 20_000):
        part = texts[i:i + 20_000]
        assert [encoder.ids(x) for x in part] == [e.ids for e in library.encode_batch_fast(part, add_special_tokens=False)]


def test_an_empty_table_gives_no_rows(spark, models, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.aligned_documents(spark, str(tmp_path), *models).count() == 0
