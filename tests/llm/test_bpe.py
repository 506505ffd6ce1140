"""Encoding against the tokenizers library, long texts and joins included."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from pricelens.llm import bpe


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(bpe.default_tokenizer())


def odd_texts() -> list[str | None]:
    chance = random.Random(5)
    letters = "".join(chance.choice("abcdeéß漢字") for _ in range(3000))
    return [
        None, "", " ", "\n\n  x", "it's  we'll 12 345!!", "a" * 2500, " " * 1700 + "b", letters,
        "<|endoftext|>", "one<|endoftext|> two " * 40, "\x1c\x1d  x 　", "🙂" * 700,
        "word " * 900, "!?" * 900, letters + " " + letters, "".join(map(chr, range(1, 0x3000))),
    ]


def test_ids_and_text_equal_the_tokenizers_library(spark, reference):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    # 64-character pieces make most of these texts long ones.
    tokens = bpe.decode_tokens(bpe.encode_texts(docs, bpe.default_tokenizer(), piece_chars=64), bpe.default_tokenizer())
    rows = {r["doc_id"]: r for r in tokens.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = reference.encode(text or "", add_special_tokens=False).ids
        assert list(rows[i]["ids"]) == expected, repr(text)[:60]
        assert rows[i]["decoded"] == reference.decode(expected, skip_special_tokens=False)


def test_repeated_rows_and_null_ids_stay(spark, reference):
    docs = spark.createDataFrame([(None, "ab " * 90), (None, "ab " * 90), (1, "c")], "doc_id long, text string")
    rows = bpe.encode_texts(docs, bpe.default_tokenizer(), piece_chars=50).collect()
    n = len(reference.encode("ab " * 90).ids)
    assert sorted((r["doc_id"] or 0, len(r["ids"])) for r in rows) == [(0, n), (0, n), (1, 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(docs, bpe.default_tokenizer()).count() == 0


def test_joined_parts_equal_the_whole():
    own = bpe.codec(bpe.default_tokenizer())
    chance = random.Random(11)
    for _ in range(300):
        whole = "".join(chance.choice("etaoinshrdlu" if chance.random() < 0.9 else "THE") for _ in range(200)).encode()
        size = chance.randint(1, 90)
        parts = [own.encode_part(whole[i : i + size]) for i in range(0, len(whole), size)]
        assert own.join_all(parts) == own.encode_part(whole)
