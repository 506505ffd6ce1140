"""Token counts against a unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from pricelens.llm import token_counts
from pricelens.sources.tables import read_table


@pytest.fixture(scope="module")
def tokenizer():
    usual = token_counts.pieces(token_counts.default_vocabulary())
    least = min(s for _, s in usual)
    vocabulary = [("<unk>", least), *[(f"<0x{b:02X}>", least) for b in range(256)], *usual]
    out = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    out.pre_tokenizer = pre_tokenizers.Metaspace(replacement=token_counts.SPACE, prepend_scheme="always", split=False)
    return out


def test_counts_equal_the_tokenizer(spark, sf0001, tokenizer):
    chance = random.Random(8)
    texts = [r["text"] for r in read_table(spark, sf0001, "documents").collect()]
    texts += ["", " ", "  a", "a  b ", "漢字🙂 x", "\n\t x\n", "▁a▁", "the " * 3000, "if x:\n        return  y\n    z" + " " * 40, "q" * 5000, None]
    texts += ["".join(chance.choice("abet \né漢") for _ in range(40)) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    counted = {r["doc_id"]: r["n_tokens"] for r in token_counts.with_token_counts(docs, token_counts.default_vocabulary()).collect()}
    for i, text in enumerate(texts):
        assert counted[i] == len(tokenizer.encode(text or "").ids), repr(text)[:80]


def test_ties_keep_the_longest_last_piece():
    own = token_counts.Counter([("▁", 0.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("aba", -3.0), ("ba", -2.0)])
    assert own.count_text("ab") == 2
    assert own.count_text("aba") == 2
