"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols (insult, threat, target, negation, reported speech or
other). Three transducers rewrite the symbols of a clause: one marks insults and
threats that are aimed at somebody, one those that are negated, one those that
only repeat what somebody said. Composed, they are a single machine that reads
a clause once and counts what it matched; a text's score is the logistic
function of the weighted counts. A clause without an insult or threat is never
scored, so isolated pronouns or negations do not count.

Known insults start the lexicon. Labelled texts add word stems that occur in
toxic texts only, in whatever language, and move the weights of the matches.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import ship_package
from pricelens.sources.tables import read_table

INSULTS = ("idiot", "moron", "stupid", "scum", "trash", "loser", "clown", "pathetic", "worthless", "disgusting")
THREATS = ("kill you", "hurt you", "hunt you", "stab you", "shoot you", "strangle you", "beat you up", "burn you")
TARGETS = frozenset("you your yourself u he she they him her them du dich dir ihr euch tu toi vous tú usted eres".split())
NEGATIONS = frozenset("not never no isn't aren't don't won't nicht kein keine nie ne pas jamais nunca jamás".split())
REPORTS = frozenset("said says say quoted called calls wrote writes alleged sagte schrieb dit disait dijo escribió".split())

#: Symbols of a clause's words.
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITYNR."
#: What the composed machine counts: plain and aimed insults and threats, negated ones, reported ones.
MATCHES = "IATMnr"
#: Weights before any label is seen: the bias, then one for each of MATCHES.
START_WEIGHTS = (-4.0, 5.0, 6.0, 5.0, 6.0, 2.0, 1.0)

#: At most so many labelled texts, the first by a hash of their id, teach the lexicon and the weights.
FIT_ROWS = 20_000
THRESHOLD = 0.3
#: Lengths of learned stems, and how many toxic texts a stem needs for each clean one.
STEM_CHARS = (4, 5, 6)
MOSTLY = 6

#: A machine's arcs: (state, symbol) to (next state, symbol written).
Machine = dict[tuple[int, str], tuple[int, str]]


def aimed() -> Machine:
    """Insults and threats after a word for a person become aimed ones."""
    arcs = {(s, x): (s, x) for s in (0, 1) for x in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER)}
    return arcs | {(0, TARGET): (1, OTHER), (1, INSULT): (1, "A"), (1, THREAT): (1, "M")}


def negated(reach: int = 3) -> Machine:
    """Insults and threats at most ``reach`` words after a negation become negated ones."""
    arcs = {(s, x): (max(0, s - 1), x) for s in range(reach + 1) for x in "IATMYR."}
    arcs |= {(s, NEGATION): (reach, OTHER) for s in range(reach + 1)}
    return arcs | {(s, x): (0, "n") for s in range(1, reach + 1) for x in "IATM"}


def reported() -> Machine:
    """What follows a verb of speaking in the same clause is reported, not meant."""
    arcs = {(s, x): (s, x) for s in (0, 1) for x in "IATMnYR."}
    return arcs | {(0, REPORT): (1, OTHER)} | {(1, x): (1, "r") for x in "IATMn"}


def compose(first: Machine, second: Machine) -> Machine:
    """One machine that writes what ``second`` makes of what ``first`` writes."""
    states = list(product(sorted({s for s, _ in first}), sorted({s for s, _ in second})))
    number = {pair: i for i, pair in enumerate(states)}
    arcs = {}
    for (a, symbol), (a_next, written) in first.items():
        for b in {s for s, _ in second}:
            b_next, out = second[b, written]
            arcs[number[a, b], symbol] = (number[a_next, b_next], out)
    return arcs


GRAMMAR = compose(compose(aimed(), negated()), reported())

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")


@dataclass(frozen=True)
class Lexicon:
    """Insult stems (matched at the start of a word) and the weights of matches."""

    stems: tuple[str, ...] = INSULTS
    weights: tuple[float, ...] = START_WEIGHTS


def clauses(text: str, hits: list[tuple[int, int, str]]) -> Iterator[list[tuple[int, int, str]]]:
    """Group hits (start, end, symbol) that lie in the same clause."""
    group: list[tuple[int, int, str]] = []
    for hit in hits:
        if group and CLAUSE_END.search(text, group[-1][1], hit[0]):
            yield group
            group = []
        group.append(hit)
    if group:
        yield group


def symbol(word: str) -> str:
    if word in TARGETS:
        return TARGET
    if word in NEGATIONS:
        return NEGATION
    return REPORT if word in REPORTS else OTHER


class Matcher:
    """Counts the grammar's matches in a text."""

    def __init__(self, stems: tuple[str, ...]):
        either = lambda words: "|".join(map(re.escape, sorted(words, key=len, reverse=True)))
        self.hit = re.compile(rf"\b(?:(?P<threat>{either(THREATS)})\b|(?:{either(stems)})[^\W_]*)")

    def counts(self, text: str) -> list[int]:
        """How often each of MATCHES occurs."""
        text = text.lower()
        hits = [(m.start(), m.end(), THREAT if m["threat"] else INSULT) for m in self.hit.finditer(text)]
        found = dict.fromkeys(MATCHES, 0)
        for group in clauses(text, hits):
            before = max([text.rfind(end, 0, group[0][0]) for end in ".!?;:\n"])
            state, at = 0, before + 1
            for start, end, kind in group:
                between = [symbol(w) for w in WORD.findall(text, at, start)]
                for read in (*between, kind):
                    state, out = GRAMMAR[state, read]
                    if out in found:
                        found[out] += 1
                at = end
        return list(found.values())


def features(counts: np.ndarray) -> np.ndarray:
    """A constant and the damped counts, one row per text."""
    counts = np.asarray(counts, dtype=float).reshape(-1, len(MATCHES))
    return np.hstack([np.ones((len(counts), 1)), np.minimum(1.0, counts) + 0.25 * np.log1p(np.maximum(0, counts - 1))])


def fit_weights(counts: np.ndarray, toxic: np.ndarray, strength: float = 0.5) -> tuple[float, ...]:
    """Logistic weights by Newton steps, held to the starting weights by a normal prior."""
    start = np.array(START_WEIGHTS)
    x, w = features(counts), start.copy()
    loss = lambda w: np.logaddexp(0, np.where(toxic == 1, -1, 1) * (x @ w)).sum() + strength / 2 * ((w - start) ** 2).sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - strength * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)), slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
    return tuple(map(float, w))


def choose_stems(found: list[tuple[str, list[int], int]], base_rate: float) -> list[str]:
    """Stems that mark toxic texts, from (stem, toxic texts, number of clean texts).

    Greedy cover: the stem that explains most toxic texts comes first, and a later
    one must explain texts that no earlier one does. So the other words of a text
    with many copies are not taken for insults. A stem counts only if chance would
    hardly make one of so many stems occur so often in toxic texts alone.
    """
    needed = math.log(max(2, len(found))) + 3
    surprise = lambda toxic, clean: toxic * math.log(toxic / (toxic + clean) / base_rate) + (
        clean * math.log(clean / (toxic + clean) / (1 - base_rate)) if clean else 0
    )
    chosen, covered = [], set()
    # Of equally frequent stems the longer is the safer one.
    for stem, texts, clean in sorted(found, key=lambda x: (-len(x[1]), -len(x[0]), x[0])):
        new = len(set(texts) - covered)
        if new and surprise(new, clean) >= needed:
            chosen.append(stem)
            covered.update(texts)
    return chosen


def starts(words: Column, size: int) -> Column:
    """The first ``size`` characters of every word that has so many."""
    return F.transform(F.filter(words, lambda w: F.length(w) >= size), lambda w: F.substring(w, 1, size))


def learn(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Lexicon:
    """Lexicon and weights from texts with labels (columns id, text, toxic).

    Stems are counted by Spark; only stems that occur in three or more toxic
    texts, and the match counts of at most ``fit_rows`` texts, come to the driver.
    """
    ship_package(labelled.sparkSession)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    hashes = F.transform(F.filter(words, lambda w: F.length(w) >= 8), lambda w: F.xxhash64(w))
    sample = (
        labelled.select("id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
        # Near copies nearly always agree in the extreme hashes of their long words: they teach once.
        .withColumn("low", F.coalesce(F.array_min(hashes), F.xxhash64("text")))
        .withColumn("high", F.coalesce(F.array_max(hashes), F.xxhash64("text")))
        .dropDuplicates(["low", "high", "toxic"])
    )
    stem = F.explode(F.array_distinct(F.concat(*[starts(words, n) for n in STEM_CHARS])))
    rows = (
        sample.select("id", "toxic", stem.alias("stem"))
        .groupBy("stem")
        .agg(F.collect_set(F.when(F.col("toxic") == 1, F.col("id"))).alias("texts"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where((F.size("texts") >= 3) & (F.col("clean") * MOSTLY <= F.size("texts")))
        .collect()
    )
    shares = sample.agg(F.avg("toxic")).first()[0]
    if not shares or shares == 1:
        return Lexicon()
    learned = choose_stems([(r["stem"], r["texts"], r["clean"]) for r in rows], shares)
    stems = tuple(dict.fromkeys([*INSULTS, *learned]))

    @F.pandas_udf("array<int>")
    def matched(texts: pd.Series) -> pd.Series:
        own = Matcher(stems)
        return pd.Series([own.counts(t) for t in texts], dtype=object)

    seen = sample.select("toxic", matched("text").alias("counts")).limit(fit_rows).toPandas()
    return Lexicon(stems, fit_weights(np.array(seen["counts"].tolist()), seen["toxic"].to_numpy()))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text, from 0 to 1; null and empty texts get the score of no match."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, weights = Matcher(lexicon.stems), np.array(lexicon.weights)
        for texts in batches:
            counts = np.array([own.counts(t or "") for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(features(counts) @ weights, -30, 30))))

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training: one in four ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_labels(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Lexicon:
    """Learn from the labelled documents that are not held out, ``fit_rows`` at most."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select(F.col("doc_id").alias("id"), "toxic")
        .orderBy(F.xxhash64("id"), "id")
        .limit(fit_rows)
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    # The chosen rows are an id and a label each: a few hundred kB at the stated bound.
    return learn(texts.join(F.broadcast(chosen), "id").persist(), fit_rows)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a score of 0.3 or more predicts a toxic one."""
    docs = read_table(spark, folder, "documents")
    lexicon = learn_from_labels(docs, read_table(spark, folder, "labels"))
    return docs.select(
        "doc_id", held_out().alias("held_out"), toxicity(F.col("text"), lexicon).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the grammar does not reject, with all their columns."""
    lexicon = learn_from_labels(docs, read_table(spark, folder, "labels"))
    ship_package(spark)
    return docs.where(toxicity(F.col("text"), lexicon) < THRESHOLD)
