"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import neighbours
from pricelens.sources.tables import read_table


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=float)
    out = {}
    for i, v in queries:
        distance = np.sqrt(((vectors - np.array(v, dtype=float)) ** 2).sum(axis=1))
        out[i] = [(int(ids[j]), distance[j]) for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
    return out


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_recall_on_real_vectors(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect() if r["embedding"] is not None]
    exact = brute_force(rows, [r for r in rows if r[0] % 20 == 0], 10)
    got = found(neighbours.nearest(table, F.col("vec_id") % 20 == 0))
    assert set(got) == set(exact)
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in exact[q]}) / len(exact[q]) for q in exact])
    assert recall >= 0.95


@pytest.mark.parametrize("block", [16_384, 50])
def test_copies_ties_and_unusable_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 3)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(0, 200)] + [(i, [float(i), 1.0, 0.0]) for i in range(200, 260)]
    bad = [(300, None), (301, [0.0, 0.0, 0.0]), (302, [1.0, None, 2.0]), (303, [float("nan"), 1.0, 1.0]), (304, [float("inf"), 1.0, 1.0]), (310, [1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + bad], "vec_id long, embedding array<float>, rank int")
    got = found(neighbours.nearest(table, F.col("vec_id") % 10 == 0, 5))
    assert got == {q: [(i, pytest.approx(d)) for i, d in x] for q, x in brute_force(rows, [r for r in rows if r[0] % 10 == 0], 5).items()}


def test_empty_table(spark):
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
