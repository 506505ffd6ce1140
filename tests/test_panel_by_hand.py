"""Counts, profiles and constant prices of a panel small enough to work out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pricelens.operators import fit, panel
from tests.panels import RAW_SCHEMA


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up rows: ``a`` qualifies, ``b`` has one price, ``c`` too few rows, and some rows are invalid."""
    at = dt.datetime(2024, 1, 1)
    prices = {"a": ["1", "2", "4"] * 4, "b": ["5.0", " 5 "] * 6 + ["+5.00"], "c": ["1", "2", "3"], "d": ["7"]}
    rows = [(p, price, str(10 + i)) for p, own in prices.items() for i, price in enumerate(own)]
    rows += [("a", "NA", "3"), ("a", "2", "0"), (None, "1", "1"), ("e", "$3", "2"), ("c", "-1", "5")]
    return spark.createDataFrame(
        [(i, p, "x", price, demand, "m", at, at) for i, (p, price, demand) in enumerate(rows)], RAW_SCHEMA
    ).repartition(3)


def test_census(raw):
    assert panel.panel_counts(raw).first().asDict() == {
        "loaded_rows": 34, "loaded_columns": 8, "cleaned_rows": 29, "cleaned_products": 4,
        "qualifying_rows": 12, "qualifying_products": 1,
    }


def test_profile(raw):
    got = {r["product"]: tuple(r)[1:] for r in panel.product_profile(panel.clean_observations(raw)).collect()}
    assert got == {
        "a": (12, 3, 1.0, 4.0, 2.33, 15.5),
        "b": (13, 1, 5.0, 5.0, 5.0, 16.0),
        "c": (3, 3, 1.0, 3.0, 2.0, 11.0),
        "d": (1, 1, 7.0, 7.0, 7.0, 10.0),
    }


def test_one_price_gives_no_estimate(raw):
    cleaned = panel.clean_observations(raw)
    assert [tuple(r) for r in panel.constant_price_products(cleaned).collect()] == [("b", 13, 5.0)]
    loose = fit.EstimationSettings(min_observations=2, min_price_points=1)
    assert {r["product"] for r in fit.estimate_products(cleaned, loose).collect()} == {"a", "c"}
