"""Phrases against plain counts of every phrase in memory."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pricelens.llm import collocations
from pricelens.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, longest, least, top, covered=50):
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            own.update(words[i : i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j]
            for p, a in frequent.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= covered * own[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def composed():
    """Invented texts with set phrases, odd separators, null and repeated rows and an empty language."""
    chance = random.Random(3)
    words = ["a", "B", "c'd", "é", "漢", "\0", "x-y", "zz", "Q"]
    phrases = ["new york city", "New  York", "ad hoc", "a\tB c'd é", "x-y zz Q"]
    rows = [(None, "en"), ("", None), ("one two", "xx"), ("a" * 500 + " b", "en")]
    for _ in range(300):
        parts = [chance.choice(phrases) if chance.random() < 0.3 else chance.choice(words) for _ in range(chance.randint(1, 40))]
        text = "".join(p + chance.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x1c"]) for p in parts)
        rows += [(text, chance.choice(["en", "de", None, "und"]))] * chance.choice([1, 1, 1, 4])
    return rows


@pytest.mark.parametrize("longest, least, top, shards", [(3, 10, 2000, 2), (3, 5, 7, 4), (2, 10, 50, 1), (5, 6, 2000, 3)])
def test_equals_counts_of_every_phrase(spark, longest, least, top, shards):
    rows = composed()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, key int, n int").repartition(5)
    found = collocations.collocations(docs, longest, least, top, shards=shards).collect()
    assert sorted(map(tuple, found)) == plain(rows, longest, least, top) != []


def test_shared_slots_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLOTS", 8)
    monkeypatch.setattr(collocations, "NAMING_SLOTS", 8)
    monkeypatch.setattr(collocations, "GATHERED", 50)
    rows = composed()
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == plain(rows, 3, 10, 2000)


def test_real_documents(spark, sf001):
    rows = [(r["text"], r["lang"]) for r in read_table(spark, sf001, "documents").collect()]
    assert sorted(map(tuple, collocations.document_collocations(spark, sf001).collect())) == plain(rows, 3, 10, 2000)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
