"""Gradient-boosted decision trees for small feature tables, with a calibrated threshold."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A full binary tree by level: feature and cut of each inner node, value of each leaf."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), np.int64)
        for _ in range(int(np.log2(len(self.values)))):
            at = 2 * at + 1 + (x[np.arange(len(x)), self.features[at]] > self.cuts[at])
        return self.values[at - len(self.features)]


def grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, bins: int = 32) -> Tree:
    """The tree whose Newton steps lower the loss most, split by split."""
    inner = 2**depth - 1
    features, cuts = np.zeros(inner, np.int64), np.full(inner, np.inf)
    at = np.zeros(len(x), np.int64)
    for node in range(inner):
        here = np.flatnonzero(at == node)
        best = 1e-6
        g, h = gradient[here], weight[here]
        whole = g.sum() ** 2 / (h.sum() + 1)
        for feature in range(x.shape[1]) if len(here) >= 20 else ():
            values = x[here, feature]
            for cut in np.unique(np.quantile(values, np.linspace(0, 1, bins)))[:-1]:
                left = values <= cut
                gl, hl = g[left].sum(), h[left].sum()
                gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - whole
                if gain > best:
                    best, features[node], cuts[node] = gain, feature, cut
        at[here] = 2 * node + 1 + (x[here, features[node]] > cuts[node])
    leaves = at - inner
    size = inner + 1
    return Tree(features, cuts, np.bincount(leaves, gradient, size) / (np.bincount(leaves, weight, size) + 1))


@dataclass(frozen=True)
class Boosted:
    """Trees whose sum is the log-odds, and the probability from which a candidate counts."""

    trees: tuple[Tree, ...]
    rate: float
    threshold: float = 0.5

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-sum(self.rate * tree.predict(x) for tree in self.trees)))


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> Boosted:
    """Fit trees one after the other to what the earlier ones leave unexplained."""
    score, trees = np.zeros(len(x)), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        trees.append(grow(x, y - p, p * (1 - p), depth))
        score += rate * trees[-1].predict(x)
    return Boosted(tuple(trees), rate)


def calibrated(model: Boosted, x: np.ndarray, y: np.ndarray, precision: float) -> Boosted:
    """The model with the lowest threshold that keeps ``precision`` on rows it was not fitted to."""
    p = model.probability(x)
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last = p[order][np.append(p[order][1:] < p[order][:-1], True) & (right >= precision)]
    return Boosted(model.trees, model.rate, float(last[-1]) if len(last) else 1.0)
