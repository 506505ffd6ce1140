"""Jobs over the raw observation panel of a folder: cleaning, qualification and profiles.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame, except where the job stores a table (the quarantine), in
which case it returns the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import approx, fit, observations, panel
from pricelens.plans.locations import new_run_folder
from pricelens.settings import DEFAULT_SETTINGS
from pricelens.sources import tables


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_observations(tables.observations(spark, folder))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows with a product and a positive, finite price and demand."""
    return _cleaned(spark, folder)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation with price and demand parsed to doubles (null when not a number)."""
    return panel.coerce_numeric(tables.observations(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows with their first failing reason, written to a quarantine table.

    Each run writes its own quarantine table; it is returned as stored.
    """
    rejected = panel.quarantine_invalid_rows(tables.observations(spark, folder))
    path = f"{new_run_folder(spark, folder, 'quarantine')}/invalid_rows"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def qualify_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row of the products with at least 12 rows and 3 distinct prices."""
    return panel.qualify_products(_cleaned(spark, folder), DEFAULT_SETTINGS)


def qualification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: cleaned rows, distinct prices, whether and why it qualifies."""
    return panel.qualification_report(_cleaned(spark, folder), DEFAULT_SETTINGS)


def panel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-row census of loaded, cleaned and qualifying rows and products."""
    return panel.panel_counts(tables.observations(spark, folder), DEFAULT_SETTINGS)


def product_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: rows, distinct prices, price range and mean price and demand."""
    return panel.product_profile(_cleaned(spark, folder))


def modal_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: most frequent category among cleaned rows."""
    return panel.modal_category(_cleaned(spark, folder))


def constant_price_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose cleaned rows all share one price."""
    return panel.constant_price_products(_cleaned(spark, folder))


def flat_demand_products(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying products whose demand never varies."""
    return fit.flat_demand_from_cleaned(_cleaned(spark, folder), DEFAULT_SETTINGS)


def price_point_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and price: rows, mean demand and share of the product's rows."""
    return panel.price_point_profile(_cleaned(spark, folder))


def duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once."""
    return observations.duplicate_observations(tables.observations(spark, folder))


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product names that differ only in case or white space."""
    return observations.product_name_variants(tables.observations(spark, folder))


def late_observation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day seen: records, late records, share late and longest delay."""
    return observations.late_observation_report(tables.observations(spark, folder))


def approx_distinct_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: sketch estimate of distinct prices and exact row count."""
    return approx.approx_distinct_price_points(_cleaned(spark, folder))
