"""Counts and base score against plain Python; held-out perplexity; probabilities sum to 1."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pricelens.llm import language_model as lm
from pricelens.llm.words import slices
from pricelens.sources.tables import read_table


def plain_tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lowered), None]


@pytest.mark.parametrize("part_words", [1_500_000, 2_000])
def test_scores_of_real_and_odd_texts(spark, sf0001, monkeypatch, part_words):
    monkeypatch.setattr(lm, "PART_WORDS", part_words)
    rows = [(r["doc_id"], r["text"], r["lang"], r["doc_id"] % 5 == 1) for r in read_table(spark, sf0001, "documents").collect()]
    rows += [(10_001, None, None, False), (10_002, "", "en", True), (10_003, "ÉTÉ A b\t\nTHE", "xx", True), (10_004, "new " * 50, "en", True)]
    scored = {r["id"]: r for r in lm.score_texts(spark.createDataFrame(rows, "id long, text string, lang string, held_out boolean")).collect()}
    count = collections.Counter(t for _, text, _, out in rows if not out for t in plain_tokens(text))
    total, kinds = sum(count.values()), len(count)
    assert len(scored) == len(rows)
    for i, text, _, _ in rows:
        expected = plain_tokens(text)
        assert scored[i]["n_tokens"] == len(expected) and scored[i]["train_tokens"] == total
        assert scored[i]["n_known"] == sum(count[t] > 0 for t in expected)
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in expected)
        assert scored[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert scored[i]["score"] < 0
    held_out = [scored[i] for i, _, _, out in rows if out]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_probabilities_of_all_words_sum_to_one():
    """Two languages, six known words and the event of a new one."""
    counts = np.array([[5, 3, 1, 0, 1, 0], [0, 40, 0, 2, 1, 1]])
    words = [np.arange(6), np.arange(6)]
    start = lm.Totals({"a": 10.0, "b": 44.0}, {"a": 4.0, "b": 4.0}, 0)
    frame = pd_frame(words, counts)
    seated = lm.seat_words(frame, start)
    sums = seated[seated["block"].isna()]
    totals = lm.Totals(start.customers, dict(zip(sums["lang"], sums["tables"], strict=True)), float(sums["new"].sum()))
    assert totals.words == 6
    for i, language in enumerate("ab"):
        own = seated[seated["block"] == i].copy()
        new = own.assign(known=[np.append(own["known"].iloc[0], 0)], local=[np.append(own["local"].iloc[0], 0)], root=[np.append(own["root"].iloc[0], 0)])
        one_word = {"lang": language, "ids": np.arange(7), "lengths": np.ones(7, np.int64), "places": np.arange(7)}
        assert (10 ** lm.read_block(one_word, new, totals)["score"]).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("read", [[6], [6, 7, 8, 6], [0, 6, 1, 7, 0, 8, 9, 10, 11]])
def test_probabilities_sum_to_one_after_new_words(read):
    """Places 0 to 5 are known words, from 6 on new ones; all new words together are one event."""
    known = np.array([5, 3, 1, 2, 1, 1, *[0] * 7])
    totals = lm.Totals({"a": 13.0}, {"a": 6.0}, 6.0, 13)
    seated = pd.DataFrame({"part": [0], "known": [known], "local": [np.where(known, known - 0.7, 0)], "root": [np.where(known, 0.5, 0)]})
    texts = [read, *([*read, word] for word in range(7)), [*read, 12]]
    block = {"lang": "a", "ids": np.arange(9), "lengths": np.array([len(t) for t in texts]), "places": np.concatenate(texts)}
    score = lm.read_block(block, seated, totals)["score"].to_numpy()
    assert (10 ** (score[1:8] - score[0])).sum() == pytest.approx(1)
    assert score[8] == pytest.approx(score[7])  # whichever new word comes next


def test_word_order_counts(spark):
    """The learned order is likelier than another one, also after one word and after two."""
    learned = ["red fish swim past old boats", "old fish eat red weed", "past red boats swim fish"]
    asked = ["red fish swim past old boats", "boats old past swim fish red", "fish eat red weed", "boats eat red weed"]
    rows = [(i, t, "en", i >= 60) for i, t in enumerate(learned * 20 + asked)]
    scored = {r["id"]: r for r in lm.score_texts(spark.createDataFrame(rows, "id long, text string, lang string, held_out boolean")).collect()}
    ordered, turned = scored[60], scored[61]
    assert ordered["base_score"] == pytest.approx(turned["base_score"])
    assert ordered["score"] > turned["score"] + 1


def as_block(number, texts, learned):
    hashes, lengths = lm.tokens(next(slices(pa.array(texts))))
    words, places = np.unique(hashes, return_inverse=True)
    learned = np.arange(len(texts)) < learned
    counts = np.bincount(places, np.repeat(learned, lengths), len(words)).astype(int)
    return pd.Series({"block": number, "lang": "en", "lengths": lengths, "learned": learned, "words": words.view(np.int64), "counts": counts, "places": places})


def test_restaurants_of_contexts_leave_the_rest_to_their_parents():
    """After "b a", the shares of all next words and the parent's share sum to 1, over two blocks and three parts."""
    learned = ["b a c", "b a b a a", "c b a", "a b a c a c"]
    blocks = [as_block(0, [*learned, *(f"b a {w}".strip() for w in ("a", "b", "c", ""))], 4), as_block(1, learned * 3, 12)]
    seated, answers = [None, None], []
    for level in (2, 1, 0):
        asked = pd.concat([lm.ask(b, s, level, 3) for b, s in zip(blocks, seated, strict=True)])
        if level:
            answers.append(pd.concat([lm.seat_sequences(level, frame) for _, frame in asked.groupby("part")]))
            seated = [answers[-1][answers[-1]["block"] == i] for i in (0, 1)]
    assert asked["customers"].map(sum).sum() == answers[-1]["passed"].sum()
    for level in (1, 2):
        own, left = list(lm.after_contexts(blocks[0], asked[asked["block"] == 0].assign(**totals_of(asked)), pd.concat(answers)[lambda f: f["block"] == 0]))[level - 1]
        at = np.cumsum(blocks[0]["lengths"])[3:7] + 2
        assert own[at].sum() + left[at[0]] == pytest.approx(1)
        assert (left[at] == left[at[0]]).all() and left[at[0]] < 1


def totals_of(asked):
    """Customers and tables after each word, summed over blocks, for the rows of block 0."""
    rows = asked.explode(["words", "inside", "laid"]).groupby("words")[["inside", "laid"]].sum()
    own = asked[asked["block"] == 0]
    return {c: [rows.loc[w, c].to_numpy(dtype=float) for w in own["words"]] for c in ("inside", "laid")}


def pd_frame(words, counts):
    return pd.DataFrame({"block": [0, 1], "lang": ["a", "b"], "part": 0, "words": words, "counts": list(counts), "customers": list(counts), "inside": list(0 * counts), "laid": list(0 * counts)})


def test_tables_follow_the_seating_rule():
    chance = np.random.default_rng(1)
    tables = lm.seat(np.full(20_000, 40), np.full(20_000, 2.0), 0.5, chance)
    slow = []
    for _ in range(4_000):
        t = 1
        for seated in range(1, 40):
            t += chance.random() < 2.0 / (2.0 + seated - 0.5 * t)
        slow.append(t)
    assert tables.mean() == pytest.approx(np.mean(slow), rel=0.03)


@pytest.mark.parametrize("column", lm.SENT)
def test_arrays_come_back_from_few_bytes(column):
    chance = np.random.default_rng(3)
    values = np.sort(chance.integers(0, 1 << 64, 20_000, np.uint64)) if column == "words" else chance.geometric(0.8, 20_000)
    values = values.view(np.int64).astype(lm.SENT[column])
    for part in (values, values[:1], values[:0]):
        back = lm.unsqueezed(column, lm.squeezed(column, part))
        assert back.dtype == part.dtype and (back == part).all() and len(back) == len(part)
    size = len(lm.squeezed(column, values)) / len(values)
    assert size < (7 if column == "words" else 1)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "id long, text string, lang string, held_out boolean")).count() == 0
