"""Jobs that serve a stored estimates table: rankings, listings, scenarios, request scoring.

The stored estimates are the folder's ``stored_estimates`` table, the result
of an earlier run. Jobs that must not run without one read it through
``storage.read_estimates_table``, which fails with a clear message when the
table is missing or empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import approx, catalogue, requests, scenarios
from pricelens.plans.locations import new_run_folder
from pricelens.sources import storage, tables


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return storage.read_estimates_table(spark, tables.table_path(folder, tables.STORED_ESTIMATES))


def read_stored_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row unchanged; fails clearly when none has been stored."""
    return _stored(spark, folder)


def summarize_stored_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row catalogue summary recomputed from the stored table."""
    return catalogue.catalogue_summary(tables.stored_estimates(spark, folder))


def most_elastic(spark: SparkSession, folder: str) -> DataFrame:
    """The five reliable stored products with the lowest slope."""
    return catalogue.most_elastic(tables.stored_estimates(spark, folder), 5)


def least_elastic(spark: SparkSession, folder: str) -> DataFrame:
    """The five reliable stored products with the slope nearest zero."""
    return catalogue.least_elastic(tables.stored_estimates(spark, folder), 5)


def list_products(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted names of reliable stored products with their position."""
    return catalogue.list_products(tables.stored_estimates(spark, folder), reliable_only=True)


def reliable_interval_spans_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Reliable stored products whose interval includes zero."""
    return catalogue.interval_spans_zero(tables.stored_estimates(spark, folder))


def model_card(spark: SparkSession, folder: str) -> DataFrame:
    """The run record of the stored estimates, written as JSON and read back."""
    card = storage.model_card(
        tables.stored_estimates(spark, folder),
        created_at="2026-07-01T00:00:00+00:00",
        dataset=storage.DEFAULT_DATASET,
        data_sha256=storage.UNKNOWN_DIGEST,
    )
    return storage.write_model_card(card, f"{new_run_folder(spark, folder, 'model_card')}/card")


def score_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request against the stored estimates; write scored and unscored tables."""
    stored = _stored(spark, folder)
    reqs = tables.price_requests(spark, folder)
    out = new_run_folder(spark, folder, "request_scoring")
    requests.request_rejections(reqs, stored).write.mode("errorifexists").parquet(f"{out}/unscored")
    requests.score_requests(reqs, stored).write.mode("errorifexists").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def lookup_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The stored estimate record of each request whose product is known."""
    stored = _stored(spark, folder)
    reqs = tables.price_requests(spark, folder)
    out = new_run_folder(spark, folder, "request_lookup")
    requests.request_rejections(reqs, stored).where("reason != 'null_price_change'").write.mode(
        "errorifexists"
    ).parquet(f"{out}/unmatched")
    return requests.lookup_estimates(reqs, stored)


def unknown_request_products(spark: SparkSession, folder: str) -> DataFrame:
    """Request product names without a stored estimate, with their request counts."""
    return requests.unknown_request_products(
        tables.price_requests(spark, folder), tables.stored_estimates(spark, folder)
    )


def request_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot be scored, with the reason."""
    return requests.request_rejections(
        tables.price_requests(spark, folder), tables.stored_estimates(spark, folder)
    )


def revenue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """60-point revenue curve of every reliable stored product."""
    return scenarios.revenue_curve(tables.stored_estimates(spark, folder))


def scenario_report(spark: SparkSession, folder: str) -> DataFrame:
    """The simulator's figures for every reliable stored product and step."""
    return scenarios.scenario_report(tables.stored_estimates(spark, folder))


def best_price_step(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue-maximising price step of every reliable stored product."""
    return scenarios.best_price_step(tables.stored_estimates(spark, folder))


def category_discount_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: revenue gain if every reliable stored product moved to its best step."""
    return scenarios.category_discount_opportunity(tables.stored_estimates(spark, folder))


def blanket_vs_targeted_discount(spark: SparkSession, folder: str) -> DataFrame:
    """A 10% discount on all reliable stored products against elastic ones only."""
    return scenarios.blanket_vs_targeted(tables.stored_estimates(spark, folder), -0.10)


def first_reliable_discount(spark: SparkSession, folder: str) -> DataFrame:
    """The first reliable stored product by name under a 10% discount."""
    return scenarios.first_reliable_discount(tables.stored_estimates(spark, folder), -0.10)


def approx_elasticity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate slope quantiles of reliable stored products per category."""
    return approx.approx_elasticity_quantiles(tables.stored_estimates(spark, folder))


def approx_median_reliable_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median slope of reliable stored products."""
    return approx.approx_median_reliable_elasticity(tables.stored_estimates(spark, folder))
