"""Scenario arithmetic, curves and step reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pricelens.operators import scenarios

# elasticity, avg_price, price_change, new_price, demand_change_pct, revenue_change_pct
TABLE = [
    (-2.0, 100.0, -0.5, 50.0, 300.0, 100.0),
    (-2.0, 100.0, -0.1, 90.0, 23.5, 11.1),
    (-2.0, 100.0, 0.0, 100.0, 0.0, 0.0),
    (-2.0, 100.0, 0.2, 120.0, -30.6, -16.7),
    (-1.0, 100.0, -0.1, 90.0, 11.1, 0.0),
    (-0.5, 100.0, -0.1, 90.0, 5.4, -5.1),
    (-0.5, 100.0, 0.2, 120.0, -8.7, 9.5),
    (-2.0, 100.0, -1.0, 0.0, 99999999999900.0, 99999900.0),
    (-2.0, 100.0, -1.5, 0.0, 99999999999900.0, 99999900.0),
]


def _estimates(spark, rows):
    return spark.createDataFrame(
        rows,
        "product string, elasticity double, ci95_low double, ci95_high double, r2 double, n bigint, "
        "avg_price double, avg_demand double, category string, well_fit boolean, elastic boolean, "
        "reliable boolean",
    )


def test_curve_grid_and_steps(spark):
    est = _estimates(
        spark,
        [
            ("a", -2.0, -2.5, -1.5, 0.5, 20, 10.0, 5.0, "c", True, True, True),
            ("b", -1.0, -1.2, -0.8, 0.5, 20, 10.0, 5.0, "c", True, False, True),
            ("u", 2.0, 1.0, 3.0, 0.5, 20, 10.0, 5.0, "c", True, True, False),
        ],
    )
    curve = scenarios.revenue_curve(est)
    assert curve.count() == 120
    points = [r["price_change"] for r in curve.where("product = 'a'").orderBy("i").collect()]
    assert points[0] == -0.5 and points[-1] == 0.2 and 0.0 not in points
    assert points[1] == pytest.approx(-0.5 + 0.7 / 59, abs=1e-15)
    report = scenarios.scenario_report(est)
    assert report.count() == 30
    assert sorted({r["direction"] for r in report.where("step_pct = 0").collect()}) == ["increase"]
    best = {r["product"]: (r["best_step_pct"], r["revenue_change_pct"]) for r in scenarios.best_price_step(est).collect()}
    assert best["b"] == (0, 0.0)
    assert best["a"] == (-50, 100.0)


def test_blanket_vs_targeted_and_first(spark):
    est = _estimates(
        spark,
        [
            ("b", -2.0, -2.5, -1.5, 0.5, 20, 10.0, 5.0, "c", True, True, True),
            ("a", -0.5, -0.6, -0.4, 0.5, 20, 20.0, 5.0, "c", True, False, True),
        ],
    )
    row = scenarios.blanket_vs_targeted(est).first()
    assert row["products"] == 2 and row["elastic_products"] == 1
    assert row["baseline_revenue"] == pytest.approx(150.0)
    assert row["blanket_revenue"] == pytest.approx(50 * 0.9**-1 + 100 * 0.9**0.5)
    assert row["targeted_revenue"] == pytest.approx(50 * 0.9**-1 + 100)
    first = scenarios.first_reliable_discount(est).first()
    assert first["product"] == "a" and first["demand_change_pct"] > 0
    empty = scenarios.blanket_vs_targeted(est.where("false")).first()
    assert (empty["blanket_change_pct"], empty["targeted_change_pct"]) == (0.0, 0.0)


def test_strict_scoring_fails_on_unknown_product(spark):
    from pricelens.operators import requests

    est = _estimates(spark, [("a", -2.0, -2.5, -1.5, 0.5, 20, 10.0, 5.0, "c", True, True, True)])
    reqs = spark.createDataFrame(
        [(1, "a", -0.1), (2, "A", -0.1)], "request_id bigint, product string, price_change double"
    )
    assert requests.score_requests(reqs, est).count() == 1
    with pytest.raises(Exception, match="No estimate for product: A"):
        requests.score_requests(reqs, est, strict=True).collect()
    only_known = reqs.where("product = 'a'")
    assert requests.score_requests(only_known, est, strict=True).count() == 1


def test_rankings_on_empty_and_single_inputs(spark):
    from pricelens.operators import catalogue

    one = _estimates(spark, [("a", -2.0, -2.5, -1.5, 0.5, 20, 10.0, 5.0, "c", True, True, True)])
    none = one.where("false")
    assert scenarios.discount_winners(none).count() == 0
    assert catalogue.list_products(none).count() == 0
    assert [tuple(r) for r in catalogue.list_products(one).collect()] == [("a", 1)]
    assert scenarios.discount_winners(one).first()["rank"] == 1
    assert scenarios.first_reliable_discount(none).count() == 0


def test_positions_follow_the_sort_order(spark):
    from pricelens.operators import catalogue

    rows = [(f"p{i:03d}", float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "product string, v double").repartition(7)
    ranked = catalogue.positions(df, [F.col("v").desc(), F.col("product").asc()], "pos").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(((r["product"], r["v"], r["pos"]) for r in ranked), key=lambda r: r[2])
    assert [g[:2] for g in got] == want
    assert [g[2] for g in got] == list(range(1, 201))


def test_run_comparison_statuses(spark):
    from pricelens.operators import catalogue

    def est(rows):
        return _estimates(
            spark, [(p, e, e - 1, e + 1, 0.5, 20, 10.0, 5.0, "c", True, False, r) for p, e, r in rows]
        )

    old = est([("kept", -1.0, True), ("lost", -2.0, True), ("gained", -0.5, False), ("gone", -1.0, True)])
    new = est([("kept", -1.23456, True), ("lost", -2.0, False), ("gained", -0.6, True), ("fresh", -3.0, True)])
    got = {r["product"]: (r["status"], r["change"]) for r in catalogue.compare_runs(old, new).collect()}
    assert got == {
        "kept": ("same_reliability", -0.2346),
        "lost": ("lost_reliable", 0.0),
        "gained": ("gained_reliable", -0.1),
        "gone": ("dropped", None),
        "fresh": ("new", None),
    }


def test_request_products_match_exactly(spark):
    from pricelens.operators import requests

    est = _estimates(spark, [("Tv 55", -2.0, -2.5, -1.5, 0.5, 20, 10.0, 5.0, "c", True, True, True)])
    # Made-up requests: exact name, case and white-space variants, a null
    # product, a null change and a repeated request.
    reqs = spark.createDataFrame(
        [
            (1, "Tv 55", -0.1),
            (2, "tv 55", -0.1),
            (3, " Tv 55", 0.05),
            (4, None, -0.1),
            (5, "Tv 55", None),
            (6, "tv 55", 0.2),
            (1, "Tv 55", -0.1),
        ],
        "request_id bigint, product string, price_change double",
    )
    assert [r["request_id"] for r in requests.score_requests(reqs, est).collect()] == [1]
    assert sorted(r["request_id"] for r in requests.lookup_estimates(reqs, est).collect()) == [1, 5]
    unknown = {r["product"]: r["requests"] for r in requests.unknown_request_products(reqs, est).collect()}
    assert unknown == {"tv 55": 2, " Tv 55": 1}
    reasons = {r["request_id"]: r["reason"] for r in requests.request_rejections(reqs, est).collect()}
    assert reasons == {2: "unknown_product", 3: "unknown_product", 4: "null_product", 5: "null_price_change", 6: "unknown_product"}
