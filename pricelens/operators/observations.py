"""Data-quality reports over raw observation rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import parse_decimal, round_half_even
from pricelens.operators.fit import ESTIMATE_COLUMNS, estimate_products
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """record_ids delivered on more than one row, with the number of copies."""
    return (
        observations.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("product").alias("product"))
        .where(F.col("copies") > 1)
        .select("record_id", "product", "copies")
    )


def normal_name(product: Column) -> Column:
    """A name's normal form: no-break spaces to spaces, white space trimmed and
    collapsed to single spaces, then lower case."""
    spaced = F.regexp_replace(product, "\u00a0", " ")
    trimmed = F.regexp_replace(spaced, r"(?U)^\s+|\s+$", "")
    collapsed = F.regexp_replace(trimmed, r"(?U)\s+", " ")
    return F.lower(collapsed)


def product_name_variants(observations: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct product names.

    Rows are counted per exact name first (a map-side combinable aggregate),
    so the second aggregate sees one row per distinct name.
    """
    names = (
        observations.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        names.groupBy(normal_name(F.col("product")).alias("normal_name"))
        .agg(
            F.sort_array(F.collect_list("product")).alias("names"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
        .where(F.size("names") >= 2)
    )


def merge_name_variants(cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimates after merging names that differ only in case or white space.

    Beside each estimate stand the names merged into it, and how many of them
    have an estimate, and a reliable one, on their own.
    """
    merged = cleaned.withColumn("product", normal_name(F.col("product")))
    alone = estimate_products(cleaned, settings).select("product", "reliable")
    names = (
        cleaned.select("product").distinct()
        .join(alone, "product", "left")
        .groupBy(normal_name(F.col("product")).alias("normal_name"))
        .agg(
            F.sort_array(F.collect_list("product")).alias("names"),
            F.count("reliable").alias("estimated_alone"),
            F.count_if("reliable").alias("reliable_alone"),
        )
    )
    estimates = estimate_products(merged, settings).withColumnRenamed("product", "normal_name")
    return estimates.join(names, "normal_name").select(
        "normal_name", "names", *ESTIMATE_COLUMNS[1:], "estimated_alone", "reliable_alone"
    )


def late_observation_report(observations: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC day seen: records, records more than a day late, share late, longest delay.

    Each record_id counts once. Days and delays are computed from epoch
    microseconds, so the result does not depend on the session time zone.
    """
    records = observations.select("record_id", "seen_at", "ingested_at").dropDuplicates(
        ["record_id"]
    )
    seen = F.unix_micros(F.col("seen_at"))
    delay = F.unix_micros(F.col("ingested_at")) - seen
    day = F.date_from_unix_date(F.floor(seen / F.lit(_MICROS_PER_DAY)).cast("int"))
    late = delay > F.lit(int(late_after_hours * _MICROS_PER_HOUR))
    per_day = records.groupBy(day.alias("seen_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.max(delay).alias("_max_delay"),
    )
    return per_day.select(
        "seen_date",
        "records",
        "late_records",
        round_half_even(F.col("late_records") * 100.0 / F.col("records"), 1).alias("pct_late"),
        (F.col("_max_delay") / F.lit(_MICROS_PER_HOUR)).alias("max_delay_hours"),
    )


def panel_census(observations: DataFrame) -> DataFrame:
    """Per non-null product: raw rows, valid rows, distinct valid prices.

    One aggregate over the raw rows: validity is an expression, so raw and
    cleaned counts come from the same scan and the same shuffle.
    """
    price = parse_decimal(F.col("price"))
    demand = parse_decimal(F.col("demand"))
    valid = (price > 0) & (demand > 0)
    return (
        observations.where(F.col("product").isNotNull())
        .select("product", F.when(valid, price).alias("valid_price"))
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count("valid_price").alias("valid_rows"),
            F.count_distinct("valid_price").alias("distinct_prices"),
        )
    )
