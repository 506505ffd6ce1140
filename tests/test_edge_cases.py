"""Parsing, cleaning, qualification and category edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.functions.numeric import parse_decimal, round_half_even
from pricelens.operators import panel
from tests.panels import RAW_SCHEMA

VALID = {
    "12.5": 12.5,
    "  12.5 ": 12.5,
    "\t19.99\t": 19.99,
    "1e3": 1000.0,
    "+3": 3.0,
    "1.9990e+01": 19.99,
    "12.0": 12.0,
    "5.": 5.0,
    "-2": -2.0,
    "0": 0.0,
}
INVALID = [
    "abc", "$5", "1,200", "1_000", "5d", "5f", "0x1p3", "NaN", "nan", "", "inf", "-inf",
    "Infinity", "NA", "N/A", "null", "None", "#N/A", "<NA>", "12 views", "call for price",
    "1e999", "--", "TBD",
]


def test_parse_decimal(spark):
    texts = list(VALID) + INVALID + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_decimal(F.col("t")).alias("v")).collect()}
    for text, value in VALID.items():
        assert got[text] == value, text
    for text in INVALID:
        assert got[text] is None, text
    assert got[None] is None


def test_round_half_even(spark):
    cases = [(0.125, 2, 0.12), (0.135, 2, 0.14), (2.5, 0, 2.0), (3.5, 0, 4.0), (-0.00004, 4, 0.0),
             (-1.23455, 4, -1.2346), (12.344999999999, 2, 12.34)]
    df = spark.createDataFrame([(x, d) for x, d, _ in cases], "x double, d int")
    for (x, d, want) in cases:
        got = df.where(F.col("x") == x).select(round_half_even(F.col("x"), d).alias("r")).first()["r"]
        assert got == want, (x, d, got)
    neg_zero = spark.range(1).select(round_half_even(F.lit(-0.00001), 2).alias("r")).first()["r"]
    assert str(neg_zero) == "0.0"


def _obs(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, p, c, pr, d, "m", t, t) for i, (p, c, pr, d) in enumerate(rows)], RAW_SCHEMA
    )


def test_cleaning_and_reasons(spark):
    # Made-up rows covering every rejection reason, in precedence order.
    rows = [
        (None, "c", "abc", "0"),
        ("p", "c", "abc", "0"),
        ("p", "c", "5", "x"),
        ("p", "c", "-1", "0"),
        ("p", "c", "5", "0"),
        ("p", None, "5", "2"),
        ("p", "", "5", "2"),
        ("p", "c", "inf", "2"),
    ]
    obs = _obs(spark, rows)
    cleaned = panel.clean_observations(obs).collect()
    assert len(cleaned) == 2
    assert all(r["category"] is None for r in cleaned)
    reasons = [r["reason"] for r in panel.quarantine_invalid_rows(obs).orderBy("record_id").collect()]
    assert reasons == [
        "missing_product",
        "invalid_price",
        "invalid_demand",
        "nonpositive_price",
        "nonpositive_demand",
        "invalid_price",
    ]


@pytest.mark.parametrize(
    "prices, demands, qualifies",
    [
        ([1, 2, 3] * 4, [1] * 12, True),
        ([1, 2, 3] * 4 + [1], [1] * 11 + ["x", 1], True),
        ([1, 2, 3] * 3 + [1, 2], [1] * 11, False),
        ([1, 2] * 6, [1] * 12, False),
        ([1, 2, 3] * 4, [1] * 11 + ["bad"], False),
    ],
)
def test_qualification_boundary(spark, prices, demands, qualifies):
    rows = [("p", "c", str(p), str(d)) for p, d in zip(prices, demands)]
    cleaned = panel.clean_observations(_obs(spark, rows))
    report = panel.qualification_report(cleaned).first()
    assert report["qualifies"] is qualifies
    assert panel.qualify_products(cleaned).count() == (report["rows"] if qualifies else 0)


def test_modal_category_ties_and_nulls(spark):
    rows = [("p", c, "1", "1") for c in ["b", "a", "b", "a", None, None, None]]
    rows += [("q", None, "1", "1"), ("r", "", "1", "1"), ("s", "B", "1", "1"), ("s", "b", "1", "1")]
    got = {r["product"]: (r["category"], r["rows_with_category"])
           for r in panel.modal_category(panel.clean_observations(_obs(spark, rows))).collect()}
    assert got == {"p": ("a", 4), "q": ("", 0), "r": ("", 0), "s": ("B", 2)}


def test_product_names_compare_exactly(spark):
    rows = [(name, "c", str(p), "1") for name in ["Tv", "tv", " Tv"] for p in [1, 2, 3, 4] * 3]
    counts = panel.qualification_report(panel.clean_observations(_obs(spark, rows)))
    assert sorted(r["product"] for r in counts.collect()) == [" Tv", "Tv", "tv"]


def test_panel_counts_empty(spark):
    empty = _obs(spark, []).where("false")
    assert tuple(panel.panel_counts(empty).first()) == (0, 8, 0, 0, 0, 0)


def test_parse_matches_plain_decimal_pattern(spark):
    """The cast-based parse accepts exactly the plain-decimal pattern (on generated text)."""
    import random
    import re

    from pricelens.functions.numeric import PLAIN_DECIMAL

    rng = random.Random(11)
    alphabet = "0123456789+-.eE xdfINa_,$"
    texts = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(4000)}
    texts |= {"1e", "+-1", ".", "-.5", "5.e3", "1e+", "e5", "1.2.3", "0x1p3", "1e400", "-1e400"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_decimal(F.col("t")).alias("v")).collect()}
    pattern = re.compile(PLAIN_DECIMAL)
    for text, value in got.items():
        s = text.strip(" \t\n\r\f\v")
        if pattern.match(s) and abs(float(s)) != float("inf"):
            assert value == float(s), text
        else:
            assert value is None, text
