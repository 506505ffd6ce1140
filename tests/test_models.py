"""Approximate aggregates, pooling and cross-price slopes against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from pricelens.operators import approx, fit, panel, pooling
from pricelens.sources import tables


def test_approx_distinct_prices_within_bound(spark, sf001):
    cleaned = panel.clean_observations(tables.observations(spark, sf001))
    exact = {r["product"]: (r["distinct_prices"], r["rows"])
             for r in panel.qualification_report(cleaned).collect()}
    got = approx.approx_distinct_price_points(cleaned).collect()
    assert len(got) == len(exact)
    for r in got:
        d, rows = exact[r["product"]]
        assert abs(r["approx_prices"] - d) <= max(1, 0.05 * d)
        assert r["rows"] == rows and r["approx_prices"] >= 1


def _position_ok(values, value, q, tol):
    ordered = sorted(values)
    m = len(ordered)
    target = math.ceil(q * m)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(p - target) <= tol for p in positions)


def test_approx_quantiles_and_median(spark, sf001):
    stored = tables.stored_estimates(spark, sf001)
    groups: dict[str, list[float]] = {}
    for r in stored.where("reliable").collect():
        groups.setdefault(r["category"], []).append(r["elasticity"])
    rows = approx.approx_elasticity_quantiles(stored).collect()
    assert len(rows) == 5 * len(groups)
    for r in rows:
        vals = groups[r["category"]]
        assert r["products"] == len(vals)
        assert _position_ok(vals, r["value"], r["q"], 0.01 * len(vals))
    med = approx.approx_median_reliable_elasticity(stored).first()
    allv = [v for vs in groups.values() for v in vs]
    assert med["reliable_products"] == len(allv)
    assert _position_ok(allv, med["approx_median"], 0.5, max(1, 0.01 * len(allv)))
    empty = approx.approx_median_reliable_elasticity(stored.where("false")).first()
    assert (empty["reliable_products"], empty["approx_median"]) == (0, None)


def _dl_pool(b, v):
    w = 1 / v
    mu_fe = (w * b).sum() / w.sum()
    q = (w * (b - mu_fe) ** 2).sum()
    c = w.sum() - (w**2).sum() / w.sum()
    tau2 = max(0.0, (q - (len(b) - 1)) / c)
    ws = 1 / (v + tau2)
    mu = (ws * b).sum() / ws.sum()
    shrink = v / (v + tau2)
    return shrink * mu + (1 - shrink) * b


def test_partial_pooling_matches_brute_force(spark, sf001):
    cleaned = panel.clean_observations(tables.observations(spark, sf001))
    slopes = fit.slope_table(cleaned).collect()
    pooled = {r["product"]: r for r in pooling.pool_by_category(fit.slope_table(cleaned)).collect()}
    by_cat: dict[str, list] = {}
    for r in slopes:
        if not r["flat"] and r["se"] > 0:
            by_cat.setdefault(r["category"], []).append(r)
    checked = 0
    for cat, rs in by_cat.items():
        if len(rs) < 2:
            continue
        b = np.array([r["beta"] for r in rs])
        v = np.array([r["se"] ** 2 for r in rs])
        want = _dl_pool(b, v)
        for r, w in zip(rs, want):
            assert pooled[r["product"]]["pooled_elasticity"] == pytest.approx(w, abs=1e-4)
            checked += 1
    assert checked > 100
    for r in slopes:
        if r["flat"]:
            assert pooled[r["product"]]["pooled_elasticity"] == 0.0
