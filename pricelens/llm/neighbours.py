"""Nearest vectors by stable projections and a chi-square stopping test.

Vectors are projected to a few dimensions by random normal weights, so that for
two vectors at distance d the squared projected distance over d^2 follows a
chi-square distribution. A kd-tree over the projections hands out its leaves from
near to far. Every vector of a leaf is compared exactly; the search stops when a
vector nearer than the k-th best would, with the stated probability, have come up
already. There is no cap on candidates: a query that stays in doubt sees all leaves.

Rows are dealt into blocks of bounded size, each with a tree of its own, and
queries visit every block in groups. Equal vectors of a block are one entry of its
tree with the ids that can still be reported, so a vector with many copies costs
no more than another.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.session import ship_package
from pricelens.sources.tables import read_table

PROJECTED = 8  # an even number, for which the chi-square distribution has a closed form
CERTAINTY = 0.995
LEAF = 64
BLOCK_ROWS = 16_384
QUERY_ROWS = 8_192


def chi_square(x: np.ndarray, freedom: int = PROJECTED) -> np.ndarray:
    """Chi-square distribution function for an even number of degrees of freedom."""
    half = np.minimum(np.asarray(x, dtype=float) / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def weights(dimensions: int) -> np.ndarray:
    """The projection, the same in every task."""
    return np.random.default_rng(dimensions).standard_normal((dimensions, PROJECTED))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each kd-tree leaf: halves at the median of the widest dimension."""
    out, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            out.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        order = np.argpartition(points[rows, widest], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return out


class Tree:
    """The vectors of one block, with the ids of equal ones."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        start = np.flatnonzero(new)
        # A query may be one of the copies, so one more id than asked for can matter.
        self.ids = [ids[a : min(b, a + k + 1)] for a, b in zip(start, np.append(start[1:], len(ids)), strict=True)]
        self.vectors, self.k = vectors[new], k
        self.weights = weights(vectors.shape[1])
        points = self.vectors @ self.weights
        self.leaves = leaves(points)
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def search(self, query_id: int, query: np.ndarray) -> list[tuple[float, int]]:
        """The k nearest entries found, as (distance, id), without the query's own row."""
        at = query @ self.weights
        # A little slack, as a sum may round otherwise for one vector than for many.
        gap = np.maximum(0, np.maximum(self.low - at, at - self.high) - 1e-9 * (1 + np.abs(at)))
        bound = (gap**2).sum(axis=1)
        best: list[tuple[float, int]] = []
        for leaf in np.argsort(bound, kind="stable"):
            if len(best) == self.k and bound[leaf] > 0:
                worst = best[-1][0] ** 2
                if worst == 0 or chi_square(bound[leaf] / worst) >= CERTAINTY:
                    break
            rows = self.leaves[leaf]
            distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            near = np.flatnonzero(distance <= best[-1][0]) if len(best) == self.k else np.arange(len(rows))
            found = [(float(distance[i]), int(x)) for i in near for x in self.ids[rows[i]] if x != query_id]
            best = sorted(best + found)[: self.k]
        return best


def usable(vector: Column) -> Column:
    """Not null or zero, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of each query by Euclidean distance.

    ``vectors``: vec_id, embedding. Vectors that are null, zero or hold null or
    non-finite components take no part; vectors of another length are never compared.
    Ties go to the smaller id. Other columns are not looked at.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")
    ).where(usable(F.col("vector")) & F.col("id").isNotNull())
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, groups = max(1, math.ceil(total / BLOCK_ROWS)), max(1, math.ceil(asked / QUERY_ROWS))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    kept = rows.select("id", "vector", size, own(blocks).alias("block"), each(groups).alias("query_group"))
    queries = rows.where("is_query").select("id", "vector", size, own(groups).alias("query_group"), each(blocks).alias("block"))

    def search(kept: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if kept.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = Tree(kept["id"].to_numpy(), np.stack(kept["vector"]), k)
        found = [(q, x, d) for q, v in zip(queries["id"], queries["vector"], strict=True) for d, x in tree.search(q, v)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["size", "block", "query_group"]
    found = kept.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every vector whose id is divisible by 100."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
