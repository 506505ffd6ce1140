"""Laws between jobs, checked on a real panel with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.plans import estimation, panel, serving
from pricelens.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_scored_and_rejected_requests_partition_the_requests(spark, folder):
    scored = serving.score_price_changes(spark, folder).select("request_id")
    rejected = serving.request_rejections(spark, folder).select("request_id")
    distinct = tables.price_requests(spark, folder).select("request_id").distinct()
    assert scored.count() + rejected.count() == distinct.count()
    assert scored.join(rejected, "request_id").count() == 0


def test_kept_and_quarantined_rows_add_up(spark, folder):
    total = tables.observations(spark, folder).count()
    kept = panel.clean_observations(spark, folder).count()
    rejected = panel.quarantine_invalid_rows(spark, folder).count()
    assert kept + rejected == total


def test_duplicate_copies_reconcile(spark, folder):
    obs = tables.observations(spark, folder)
    dups = panel.duplicate_observations(spark, folder)
    copies = dups.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    assert copies - dups.count() == obs.count() - obs.select("record_id").distinct().count()


def test_category_products_sum_to_total(spark, folder):
    total = estimation.catalogue_summary(spark, folder).first()["total_products"]
    per_category = estimation.category_elasticity_summary(spark, folder)
    assert per_category.agg(F.sum("products")).first()[0] == total


def test_upsert_has_one_row_per_product_of_either_side(spark, folder):
    merged = estimation.upsert_estimates(spark, folder)
    fresh = estimation.fresh_estimates(spark, folder).select("product")
    stored = tables.stored_estimates(spark, folder).select("product")
    assert merged.count() == fresh.union(stored).distinct().count()
    assert merged.select("product").distinct().count() == merged.count()


def test_price_point_shares_sum_to_one(spark, folder):
    sums = panel.price_point_profile(spark, folder).groupBy("product").agg(
        F.sum("share").alias("s")
    )
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
