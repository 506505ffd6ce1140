"""Near copies against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from pricelens.llm import near_copies


def shingles(text: str) -> frozenset:
    words = [w for w in (re.sub(r"[\W_]", "", w) for w in (text or "").lower().split()) if w]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows: list[tuple[int, str]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    texts = dict(rows)
    links = {i: set() for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            near = len(a & b) >= 0.8 * len(a | b) if a and b else not a and not b and (texts[i] or "") == (texts[j] or "")
            if i != j and near:
                links[i].add(j)
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(links[i]))
    return out


def edited_texts(seed: int) -> list[tuple[int, str]]:
    """Invented texts, each with copies in which some words are changed, and a shared passage."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(6))
    passage = [word() for _ in range(30)]
    texts = [None, "", "", "?!", "one two", "One, two!", "one"]
    for group in range(25):
        base = [word() for _ in range(chance.randint(5, 150))] + passage * (group % 2)
        for _ in range(chance.choice([1, 1, 2, 5, 9])):
            copy = list(base)
            for _ in range(chance.randint(0, 3)):
                copy[chance.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, block", [(1, 512), (2, 3)])
def test_classes_and_links_equal_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rows = edited_texts(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, class_id int")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies.near_copies(docs).collect()}
    assert found == brute_force(rows)


def test_large_buckets_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET", 1)
    rows = edited_texts(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies.near_copies(docs).collect()}
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_text_of_each_class_stays(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET", 1)
    rows = edited_texts(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies.keep_one_of_each(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({low for low, _ in brute_force(rows).values()})
