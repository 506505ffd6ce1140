"""Estimation jobs over the observation panel of a folder.

``estimate_catalogue`` is the whole batch job: clean, qualify, fit, flag,
then store estimates, summary and model card as one run. The other jobs
reuse the same plan fragment (``fresh_estimates``) and add a view on top.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import (
    backtest,
    catalogue,
    cross_price,
    fit,
    observations,
    panel,
    periods,
    pooling,
    price_changes,
    requests,
    scenarios,
    seasons,
)
from pricelens.operators.fit import ESTIMATE_COLUMNS
from pricelens.plans.locations import estimate_store, new_run_folder
from pricelens.settings import DEFAULT_SETTINGS, STRICT_SETTINGS, EstimationSettings
from pricelens.sources import landed, storage, tables

# Observations seen from here on test the estimates made from earlier ones.
BACKTEST_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def fresh_estimates(
    spark: SparkSession, folder: str, settings: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Lazy estimates of every qualifying product of the folder's panel."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return fit.estimate_products(cleaned, settings)


def run_estimation(
    spark: SparkSession,
    folder: str,
    settings: EstimationSettings = DEFAULT_SETTINGS,
    created_at: str | None = None,
) -> storage.EstimateStore:
    """Estimate the folder's panel and store the run with a fingerprint of its rows; return the store."""
    store = estimate_store(spark, folder)
    store.commit_estimates(
        fresh_estimates(spark, folder, settings),
        created_at=created_at,
        data_sha256=landed.combined_fingerprint(landed.row_digests(tables.observations(spark, folder))),
    )
    return store


def estimate_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Whole batch job; returns the stored estimates of the new run."""
    store = run_estimation(spark, folder)
    return store.estimates().select(*ESTIMATE_COLUMNS)


def estimate_with_custom_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimation with 30 rows, 4 prices, R-squared 0.10, slopes in [-5, -0.1], 90% interval."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    stats = fit.fit_statistics(cleaned)
    est = fit.estimates_from_statistics(stats, STRICT_SETTINGS, ("ci_low", "ci_high"))
    return est.select(
        "product",
        "elasticity",
        "r2",
        "n",
        "avg_price",
        "avg_demand",
        "category",
        "well_fit",
        "elastic",
        "reliable",
        "ci_low",
        "ci_high",
    )


def elasticity_sufficient_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Additive per-product sums of the qualifying products."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return fit.sufficient_statistics(cleaned, DEFAULT_SETTINGS)


def catalogue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of a fresh estimation run."""
    return catalogue.catalogue_summary(fresh_estimates(spark, folder))


def category_elasticity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary figures per category of a fresh run."""
    return catalogue.category_summary(fresh_estimates(spark, folder))


def estimate_run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh run against the stored run, product by product."""
    return catalogue.compare_runs(
        tables.stored_estimates(spark, folder), fresh_estimates(spark, folder)
    )


def upsert_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a fresh run into the stored estimates and store the merged table.

    The merged table is written as a new run of the merged store and becomes
    current only when complete, so a rerun after a stop gives the same table.
    """
    merged = storage.upsert(tables.stored_estimates(spark, folder), fresh_estimates(spark, folder))
    store = estimate_store(spark, folder, "merged_estimates")
    path = store.begin_run()
    merged.write.mode("errorifexists").parquet(f"{path}/estimates")
    store.publish(path)
    return spark.read.parquet(f"{store.current_run()}/estimates")


def discount_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Reliable products of a fresh run ranked by the revenue change of a 10% discount."""
    return scenarios.discount_winners(fresh_estimates(spark, folder), -0.10)


def price_increase_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Reliable, inelastic products of a fresh run under a 10% price rise."""
    return scenarios.price_increase_candidates(fresh_estimates(spark, folder), 0.10)


def score_requests_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the panel and score every price request against that fresh run.

    Requests without a fresh estimate are written beside the scored table.
    """
    out = new_run_folder(spark, folder, "end_to_end_scoring")
    # The fit runs once: its result is written, then read by both outputs.
    fresh_estimates(spark, folder).write.mode("errorifexists").parquet(f"{out}/estimates")
    fresh = spark.read.parquet(f"{out}/estimates")
    reqs = tables.price_requests(spark, folder)
    requests.request_rejections(reqs, fresh).write.mode("errorifexists").parquet(f"{out}/unscored")
    return requests.score_requests(reqs, fresh)


def partial_pooling_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Product slopes shrunk toward their category mean by a hierarchical model."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return pooling.pool_by_category(fit.slope_table(cleaned, DEFAULT_SETTINGS), DEFAULT_SETTINGS)


def cross_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Own and cross-price slopes against each product's category substitutes."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return cross_price.cross_price_elasticity(cleaned, DEFAULT_SETTINGS)


def elasticity_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and UTC quarter seen: the estimate and its change from the previous quarter."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return periods.estimate_by_quarter(cleaned, DEFAULT_SETTINGS)


def elasticity_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and merchant: the estimate of that seller's observations."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return periods.estimate_by_merchant(cleaned, DEFAULT_SETTINGS)


def elasticity_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per product fitted on earlier observations, how well its curve predicts the later ones."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return backtest.elasticity_backtest(cleaned, BACKTEST_CUTOFF, DEFAULT_SETTINGS)


def season_adjusted_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the estimate with and without control for the calendar month."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return seasons.season_adjusted_elasticity(cleaned, DEFAULT_SETTINGS)


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change a seller made to a product, with demand before and after."""
    return price_changes.price_change_log(panel.clean_observations(tables.observations(spark, folder)))


def product_name_variants_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates after merging names that differ only in case or white space."""
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    return observations.merge_name_variants(cleaned, DEFAULT_SETTINGS)
