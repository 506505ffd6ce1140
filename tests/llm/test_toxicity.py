"""The grammar, learned stems and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm import toxicity


def test_grammar_reads_clauses():
    count = lambda text: dict(zip(toxicity.MATCHES, toxicity.Matcher(toxicity.INSULTS).counts(text), strict=True))
    assert count("You are an idiot.")["A"] == 1
    assert count("What a clown")["I"] == 1
    assert count("He is not an idiot")["n"] == 1
    assert count("She said that he is a moron")["r"] == 1
    assert count("She said it. That idiot")["I"] == 1  # another clause
    assert count("I will kill you")["T"] == 1
    assert sum(count("You said no to them").values()) == 0
    assert sum(count("").values()) == 0


def test_learns_stems_in_other_languages(spark):
    """Made-up words; toxic texts hold a word that starts with 'zorbl'."""
    chance = random.Random(4)
    word = lambda: "".join(chance.choice("abcdefghij") for _ in range(chance.randint(3, 9)))
    rows = []
    for i in range(800):
        toxic = int(i % 5 == 0)
        words = [word() for _ in range(30)] + ["zorbl" + word()] * toxic
        chance.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_from_labels(table.drop("toxic"), table.drop("text"))
    scored = table.where(toxicity.held_out()).select("toxic", toxicity.toxicity(F.col("text"), lexicon).alias("score")).toPandas()
    assert (scored["toxic"] == (scored["score"] >= toxicity.THRESHOLD)).all()


def test_null_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (2, "", 2.0), (None, "you idiot", 2.0)], "doc_id long, text string, score double")
    lexicon = toxicity.learn_from_labels(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), lexicon)).collect()]
    assert scores[0] == scores[1] < 0.3 < scores[2]


def test_weights_follow_labels():
    counts = np.zeros((200, len(toxicity.MATCHES)))
    counts[:100, 4] = 1  # negated insults that are toxic all the same
    weights = toxicity.fit_weights(counts, np.repeat([1, 0], 100))
    assert weights[0] + weights[5] > 0
