"""Weights, scores and draws against a plain count over whole texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from pricelens.llm import target_sampling
from pricelens.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(target_sampling.UPPER, target_sampling.LOWER)


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, longest, buckets):
    def counts(texts):
        found = Counter(crc32(f.encode()) % buckets for text in texts for f in features(text, longest))
        return found, sum(found.values()) + buckets

    (s, s_all), (t, t_all) = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(buckets)]
    rows, able = {}, []
    for i, text in docs:
        own = features(text, longest)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in own) // len(own) if own else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(own), weight, score, None]
        if len(features(text, 1)) >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * 10 // 100], 1):
        rows[i][3] = rank
    return rows


def composed():
    """Invented texts with shared lines, short lines, odd white space and characters."""
    chance = random.Random(4)
    word = lambda: "".join(chance.choice("abCdé7ß'漢") for _ in range(chance.randint(1, 3)))
    lines = [" ".join(word() for _ in range(chance.randint(0, 7))) for _ in range(60)] + ["", " ", "one", "two three"]
    texts = [None, "", "\n\n", "A", "\0\x7f{}~", "x\r\ny", "a-b_c\tD"]
    texts += ["\n".join(chance.choices(lines, k=chance.randint(1, 14))) for _ in range(150)]
    return [(i * 7, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (1, 30), (2, 1000), (3, 1000)])
def test_equals_counts_over_whole_texts(spark, longest, buckets):
    docs = composed()
    target = [text for _, text in docs[::9]]
    got = target_sampling.resample(
        spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, words int, line int").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"),
        longest,
        buckets,
    )
    assert {r["doc_id"]: list(r)[1:] for r in got.collect()} == plain(docs, target, longest, buckets)


def test_real_documents(spark, sf0001):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, sf0001, "documents").collect()]
    target = [r["text"] for r in read_table(spark, sf0001, "benchmark").collect()]
    got = {r["doc_id"]: list(r)[1:] for r in target_sampling.documents_like_benchmark(spark, sf0001).collect()}
    assert got == plain(docs, target, 1, 10_000)


def test_shared_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (5, None)], "doc_id long, text string")
    empty = docs.limit(0)
    got = {r["doc_id"]: r["n_features"] for r in target_sampling.resample(docs, empty).collect()}
    assert got == {None: 3, 5: 0}
    assert target_sampling.resample(empty, docs).count() == 0
