"""Suffix arrays against sorting; removed bytes against a set of all earlier strings."""

from __future__ import annotations

import random

import pytest

from pricelens.llm import repeats
from pricelens.llm.suffixes import suffix_array
from pricelens.sources.tables import read_table


def test_suffix_array_equals_sorted_suffixes():
    chance = random.Random(2)
    for _ in range(3000):
        text = bytes(chance.choice(b"abcd"[: chance.randint(1, 4)]) for _ in range(chance.randint(0, 60))) + b"\0"
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array(b"") == []


def brute_force(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(1 for at, g in enumerate(gone) if g and not (at and gone[at - 1]))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def composed():
    """Invented texts with shared passages, small edits, periodic stretches and control characters."""
    chance = random.Random(6)
    word = lambda: "".join(chance.choice("abcdeé") for _ in range(chance.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (15, 20, 30, 60, 200)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "x\0\1y" * 60, "é" * 120]
    for _ in range(60):
        parts = []
        for _ in range(chance.randint(1, 5)):
            passage = list(chance.choice(passages)) if chance.random() < 0.6 else list(" ".join(word() for _ in range(20)))
            if chance.random() < 0.4:
                passage[chance.randrange(len(passage))] = "Z"
            parts.append("".join(passage[chance.randint(0, 20) :]))
        texts.append(" ".join(parts))
    chance.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("cells, size", [(1_500_000, 4_000_000), (20, 3_000)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, cells, size):
    monkeypatch.setattr(repeats, "PART_CELLS", cells)
    monkeypatch.setattr(repeats, "PART_BYTES", size)
    rows = composed()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, first int").repartition(5)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert found == brute_force(rows)


def test_real_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    expected = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
