"""Studies behind the estimates, against plain pandas and NumPy over the same rows."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelens.operators import demand_breaks, panel, replay, suggestions
from pricelens.plans import estimation
from pricelens.settings import DEFAULT_SETTINGS
from pricelens.sources import tables

CLEANED = "product string, price double, demand double, seen_at timestamp"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def cleaned_rows(spark, folder) -> pd.DataFrame:
    """Rows of the products that qualify."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    rows = cleaned.selectExpr(
        "*", "unix_micros(seen_at) AS micros", "unix_micros(ingested_at) AS arrived"
    ).drop("seen_at", "ingested_at").toPandas()
    rows["x"], rows["y"] = np.log(rows["price"]), np.log(rows["demand"])
    at = pd.to_datetime(rows.micros, unit="us")
    rows["month"], rows["day"] = at.dt.year * 12 + at.dt.month - 1, at.dt.date
    groups = rows.groupby("product").price
    return rows[(groups.transform("size") >= 12) & (groups.transform("nunique") >= 3)]


def by_product(df) -> dict:
    return {r["product"]: r for r in df.collect()}


def slope(x, y) -> float:
    dx = x - np.mean(x)
    return float((dx * y).sum() / (dx * dx).sum())


def history(days) -> pd.DataFrame:
    """One product's days from lists of (log price, log demand)."""
    rows = []
    for i, points in enumerate(days):
        x, y = (np.array(v) for v in zip(*points, strict=True))
        dx, dy = x - x.mean(), y - y.mean()
        rows.append((i, len(x), x.mean(), y.mean(), (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum(), sorted(set(x))[:3]))
    return pd.DataFrame(rows, columns=["day", "n", "x", "y", "sxx", "syy", "sxy", "prices"])


def residual(points) -> float:
    x, y = (np.array(v) for v in zip(*points, strict=True))
    return float(((y - y.mean() - slope(x, y) * (x - x.mean())) ** 2).sum())


def test_breaks_equal_every_possible_cut():
    chance = random.Random(8)
    broken = 0
    for _ in range(60):
        turn = chance.randint(3, 8)
        days = [
            [(x, (1 if d < turn else 4) - (0.5 if d < turn else 3) * x + chance.gauss(0, 0.4))
             for x in chance.choices([0.1, 0.4, 0.9, 1.3], k=chance.randint(1, 9))]
            for d in range(11)
        ]
        everything = [p for d in days for p in d]
        unit = 3 * residual(everything) / (len(everything) - 2) * math.log(len(everything))
        best = None
        for size in range(5):
            for inner in itertools.combinations(range(1, len(days)), size):
                cut = [0, *inner, len(days)]
                periods = [[p for d in days[a:b] for p in d] for a, b in zip(cut, cut[1:])]
                if any(len(p) < 12 or len({x for x, _ in p}) < 3 for p in periods):
                    continue
                cost = sum(map(residual, periods)) + unit * len(periods)
                if best is None or cost < best[0] - 1e-9:
                    best = (cost, cut)
        found = demand_breaks.best_cut(history(days), DEFAULT_SETTINGS)
        assert found == (best[1] if best else [])
        broken += len(found) > 2
    assert broken > 10


def least_loss_direction(x, y, limit, b) -> float:
    """Derivative of Huber's loss by the slope at ``b``, with the best level for it."""
    low, high = (y - b * x).min(), (y - b * x).max()
    for _ in range(200):
        a = (low + high) / 2
        low, high = (a, high) if np.clip(y - a - b * x, -limit, limit).sum() > 0 else (low, a)
    return float(-(np.clip(y - a - b * x, -limit, limit) * x).sum())


def test_replay_shuffles_by_product_only_and_sums_up_large_products_first(spark, folder, monkeypatch):
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    asked = estimation.price_change_log(spark, folder).select("product", replay.month_of(F.col("changed_at")).alias("run"))
    asked = spark.createDataFrame(asked.collect(), asked.schema)
    whole = replay.monthly_statistics(cleaned, asked)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert keys and all(re.fullmatch(r"product#\d+", k) for k in keys)
    expected = {(r["product"], r["run"]): r for r in whole.collect()}
    monkeypatch.setattr(replay, "GROUP_ROWS", 40)
    got = replay.monthly_statistics(cleaned, asked).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        other = expected[r["product"], r["run"]]
        assert (r["n"], r["distinct_prices"]) == (other["n"], other["distinct_prices"])
        assert (r["sxx"], r["syy"], r["sxy"]) == pytest.approx((other["sxx"], other["syy"], other["sxy"]), abs=1e-9)


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, cb in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (ca != cb))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_stored_name(spark):
    """Made-up names, short and long, with up to four random edits."""
    chance = random.Random(12)
    letters = "abcé 漢12"
    stored = {"a", "ab", "1", "Tablet 10 é", "tablet 10 É", "Tablet  10 é"}
    while len(stored) < 150:
        stored.add("".join(chance.choices(letters, k=chance.randint(1, 14))).strip() or "x")
    asked = set()
    for name in sorted(stored) * 3:
        text = list(name)
        for _ in range(chance.randint(0, 4)):
            at = chance.randrange(len(text) + 1)
            text[at : at + chance.randint(0, 1)] = chance.choice([[], [chance.choice(letters)]])
        asked.add("".join(text))
    requests = spark.createDataFrame(list(enumerate(sorted(asked))), "request_id long, product string")
    estimates = spark.createDataFrame([(n,) for n in stored], "product string")
    got = {r["product"]: (r["suggestion"], r["edits"]) for r in suggestions.request_product_suggestions(requests, estimates).collect()}
    normal = lambda name: " ".join(name.lower().split())
    assert set(got) == asked - stored
    for name, found in got.items():
        near = [
            (edits_between(normal(name), normal(other)), other)
            for other in stored
            if [c for c in name if c in "0123456789"] == [c for c in other if c in "0123456789"]
        ]
        best = min((x for x in near if x[0] <= 2), default=(None, None))
        assert found == best[::-1], name
