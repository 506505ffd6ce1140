"""Slopes, intervals, fit scores and flags on panels with known answers."""

from __future__ import annotations

import pytest

from pricelens.operators import catalogue, fit, panel
from tests.panels import known_panel

# product: elasticity, ci95_low, ci95_high, r2, avg_demand, well_fit, elastic, reliable
EXPECTED = {
    "steep": (-2.0, -2.0, -2.0, 1.0, 21.25, True, True, True),
    "gentle": (-0.5, -0.5, -0.5, 1.0, 20.24, True, False, True),
    "noisy": (-0.6735, -0.8089, -0.5381, 0.9048, 6.0, True, False, True),
    "weak": (-0.0332, -0.449, 0.3827, 0.0024, 5.17, False, False, False),
    "rising": (2.0, 2.0, 2.0, 1.0, 21.25, True, True, False),
    "extreme": (-12.0, -12.0, -12.0, 1.0, 17184064512.25, True, True, False),
    "shallow": (-0.01, -0.01, -0.01, 1.0, 96.72, True, False, False),
    "flat": (0.0, 0.0, 0.0, 0.0, 7.0, False, False, False),
}


def estimates(spark, partitions=1):
    return fit.estimate_products(panel.clean_observations(known_panel(spark, partitions)))


@pytest.mark.parametrize("partitions", [1, 5])
def test_known_slopes(spark, partitions):
    rows = {r["product"]: r for r in estimates(spark, partitions).collect()}
    assert set(rows) == set(EXPECTED)
    for product, exp in EXPECTED.items():
        r = rows[product]
        got = (
            r["elasticity"],
            r["ci95_low"],
            r["ci95_high"],
            r["r2"],
            r["avg_demand"],
            r["well_fit"],
            r["elastic"],
            r["reliable"],
        )
        assert got[:4] == pytest.approx(exp[:4], abs=1e-9), product
        assert got[4] == pytest.approx(exp[4], rel=1e-12), product
        assert got[5:] == exp[5:], product
        assert r["n"] == 12
        assert r["avg_price"] == 37.5
        assert r["category"] == "c"


def test_known_summary_and_rankings(spark):
    est = estimates(spark, 3)
    s = catalogue.catalogue_summary(est).first()
    assert tuple(s) == (8, 6, 3, 75.0, -0.6735, 33.3)
    assert [r["product"] for r in catalogue.most_elastic(est).orderBy("rank").collect()] == [
        "steep",
        "noisy",
        "gentle",
    ]
    assert [r["product"] for r in catalogue.least_elastic(est).orderBy("rank").collect()] == [
        "steep",
        "noisy",
        "gentle",
    ]


def test_empty_summary_defaults(spark):
    est = estimates(spark).where("false")
    assert tuple(catalogue.catalogue_summary(est).first()) == (0, 0, 0, 0.0, None, 0.0)
    assert catalogue.most_elastic(est).count() == 0


def test_rescaling_price_and_demand_keeps_slopes(spark):
    from pyspark.sql import functions as F

    base = known_panel(spark)
    scaled = base.withColumn("price", (F.col("price").cast("double") * 3.7).cast("string")).withColumn(
        "demand", (F.col("demand").cast("double") * 0.25).cast("string")
    )
    a = {r["product"]: r["elasticity"] for r in fit.estimate_products(panel.clean_observations(base)).collect()}
    b = {r["product"]: r["elasticity"] for r in fit.estimate_products(panel.clean_observations(scaled)).collect()}
    assert a == pytest.approx(b, abs=1e-4)


def test_constant_log_demand_scores_zero(spark):
    import math

    from tests.panels import RAW_SCHEMA, raw_rows

    low, high = 1e15, 1e15 + 0.125
    assert low != high and math.log(low) == math.log(high)
    prices = [1.0, 2.0, 3.0] * 4
    rows = raw_rows({"same_log": [low, high] * 6}, prices=prices)
    est = fit.estimate_products(panel.clean_observations(spark.createDataFrame(rows, RAW_SCHEMA))).first()
    assert (est["elasticity"], est["r2"], est["ci95_low"], est["ci95_high"]) == (0.0, 0.0, 0.0, 0.0)
    assert not est["well_fit"] and not est["reliable"]
