"""Invariants every run must satisfy, checked on a real panel."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.plans import estimation, panel, serving
from pricelens.settings import DEFAULT_SETTINGS as S


def test_every_kept_product_has_enough_rows_and_prices(spark, sf001):
    rows = panel.qualify_products(spark, sf001)
    per_product = rows.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("price").alias("prices")
    )
    bad = per_product.where((F.col("n") < S.min_observations) | (F.col("prices") < S.min_price_points))
    assert per_product.count() > 0 and bad.count() == 0


def test_reliable_estimates_are_bounded_and_well_fit(spark, sf001):
    for est in (estimation.fresh_estimates(spark, sf001), serving.read_stored_estimates(spark, sf001)):
        reliable = est.where("reliable")
        assert reliable.count() > 0
        bad = reliable.where(
            ~F.col("elasticity").between(S.reliable_low, S.reliable_high)
            | (F.col("r2") < S.min_r2)
            | ~F.col("well_fit")
        )
        assert bad.count() == 0


def test_discount_raises_demand_for_first_reliable_product(spark, sf001):
    row = serving.first_reliable_discount(spark, sf001).first()
    assert row is not None
    assert row["demand_change_pct"] > 0
    assert row["revenue_change_pct"] is not None


def test_summary_has_reliable_products_and_negative_median(spark, sf001):
    for summary in (
        estimation.catalogue_summary(spark, sf001),
        serving.summarize_stored_estimates(spark, sf001),
    ):
        row = summary.first()
        assert row["reliable_products"] >= 1
        assert row["median_reliable_elasticity"] < 0
