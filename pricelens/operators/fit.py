"""Per-product log-log demand fit.

For each product, with x = ln(price) and y = ln(demand), the elasticity is
the least-squares slope of y on x:

    elasticity = Sxy / Sxx
    r2         = min(1, Sxy^2 / (Sxx * Syy))
    se         = sqrt((1 - r2) * Syy / Sxx / (n - 2))
    interval   = elasticity -/+ t * se

where Sxx, Syy and Sxy are the centred sums of squares and cross products.
A product whose demand never varies gets slope, R-squared and interval 0.

The numeric part of the fit is one ``groupBy(product).agg(...)``. Spark's
``regr_sxx``, ``regr_syy`` and ``regr_sxy`` keep running means and centred
co-moments in their buffers and merge them pairwise, so partial aggregation
is both map-side and numerically stable, and the single ``count_distinct``
turns the plan into a two-level aggregate (on product and price, then on
product) that spreads a hot product over many tasks. The modal category is
a second, (product, category) count aggregate joined on product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import round_half_even, safe_divide
from pricelens.operators.panel import modal_category
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings

ESTIMATE_COLUMNS = (
    "product",
    "elasticity",
    "ci95_low",
    "ci95_high",
    "r2",
    "n",
    "avg_price",
    "avg_demand",
    "category",
    "well_fit",
    "elastic",
    "reliable",
)

SUFFICIENT_STATISTIC_COLUMNS = (
    "product",
    "n",
    "sum_x",
    "sum_y",
    "sum_xx",
    "sum_yy",
    "sum_xy",
    "sum_price",
    "sum_demand",
    "min_demand",
    "max_demand",
)


def fit_statistics(cleaned: DataFrame, keys: tuple[str, ...] = ("product",)) -> DataFrame:
    """Per product: counts, centred sums of the logs, plain means and the modal category.

    ``cleaned`` holds positive prices and demands (see ``clean_observations``);
    ``keys`` are the group columns (a product, or a product and a period).
    The numeric part is one hash aggregate; the modal category comes from a
    (keys, category) count aggregate, left-joined on the keys (every group of
    the numeric part has a category row). Keeping ``mode`` out of the numeric
    aggregate keeps it a ``HashAggregate``: ``mode`` would make it an
    ``ObjectHashAggregate`` that sorts its input once a task holds more than
    a few hundred groups, which measured slower than the second pruned scan.
    A job that never reads the category (summaries, scenarios) gets the
    category branch removed by the optimizer, since the left join's right
    side is unique on the keys.
    """
    x = F.log(F.col("price"))
    y = F.log(F.col("demand"))
    numeric = cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("price").alias("distinct_prices"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.avg(x).alias("mean_log_price"),
        F.avg(y).alias("mean_log_demand"),
        F.avg("price").alias("mean_price"),
        F.avg("demand").alias("mean_demand"),
        F.min("demand").alias("min_demand"),
        F.max("demand").alias("max_demand"),
    )
    modal = modal_category(cleaned, keys).select(*keys, F.col("category").alias("modal_category"))
    return numeric.join(modal, list(keys), "left")


def qualifies(settings: EstimationSettings) -> Column:
    """Enough cleaned rows and distinct prices to fit a slope."""
    return (F.col("n") >= settings.min_observations) & (
        F.col("distinct_prices") >= settings.min_price_points
    )


def varied_price() -> Column:
    """More than one price; the spread alone can be above 0 for a single one, by rounding."""
    return (F.col("distinct_prices") > 1) & (F.col("sxx") > 0)


def slope_columns(settings: EstimationSettings) -> list[Column]:
    """Unrounded slope, R-squared and interval bounds from n, sxx, syy and sxy.

    Expects a ``flat`` boolean column (demand never varies). Every division
    is guarded, so a degenerate group gives null instead of failing the job
    under ANSI mode.
    """
    flat = F.col("flat")
    beta = F.when(flat, F.lit(0.0)).otherwise(safe_divide(F.col("sxy"), F.col("sxx")))
    # A vanishing denominator (log demand constant to double precision even
    # though demand is not) gives a fit score of 0, not a missing one.
    r2 = F.when(flat, F.lit(0.0)).otherwise(
        F.least(
            F.lit(1.0),
            F.coalesce(
                safe_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")),
                F.lit(0.0),
            ),
        )
    )
    se = F.when(flat | (F.col("n") == 2), F.lit(0.0)).otherwise(
        F.sqrt(
            safe_divide(
                (F.lit(1.0) - F.col("r2_raw")) * F.col("syy"),
                F.col("sxx") * (F.col("n") - 2),
            )
        )
    )
    t = F.lit(float(settings.critical_value))
    return [
        beta.alias("beta"),
        r2.alias("r2_raw"),
        se.alias("se"),
        t.alias("t"),
    ]


def estimates_from_statistics(
    stats: DataFrame,
    settings: EstimationSettings = DEFAULT_SETTINGS,
    interval_names: tuple[str, str] = ("ci95_low", "ci95_high"),
    keys: tuple[str, ...] = ("product",),
) -> DataFrame:
    """Estimates of the qualifying products from ``fit_statistics`` output.

    Flags use the unrounded slope and R-squared; the published values are
    rounded afterwards (4 decimals for slope, bounds and R-squared, 2 for
    means), halves to even. ``keys`` come first in the result; besides the group
    columns they may name other columns of ``stats`` or the unrounded ``beta``.
    """
    low_name, high_name = interval_names
    qualified = stats.where(qualifies(settings) & varied_price()).withColumn(
        "flat", F.col("min_demand") == F.col("max_demand")
    )
    cols = slope_columns(settings)
    with_beta = qualified.select("*", cols[0], cols[1])
    with_se = with_beta.select("*", cols[2], cols[3])
    beta = F.col("beta")
    r2 = F.col("r2_raw")
    well_fit = r2 >= settings.min_r2
    return with_se.select(
        *keys,
        round_half_even(beta, 4).alias("elasticity"),
        round_half_even(beta - F.col("t") * F.col("se"), 4).alias(low_name),
        round_half_even(beta + F.col("t") * F.col("se"), 4).alias(high_name),
        round_half_even(r2, 4).alias("r2"),
        F.col("n").cast("bigint").alias("n"),
        round_half_even(F.col("mean_price"), 2).alias("avg_price"),
        round_half_even(F.col("mean_demand"), 2).alias("avg_demand"),
        F.coalesce(F.col("modal_category"), F.lit("")).alias("category"),
        well_fit.alias("well_fit"),
        (F.abs(beta) > settings.elastic_threshold).alias("elastic"),
        (well_fit & beta.between(settings.reliable_low, settings.reliable_high)).alias(
            "reliable"
        ),
    )


def estimate_products(
    cleaned: DataFrame,
    settings: EstimationSettings = DEFAULT_SETTINGS,
    keys: tuple[str, ...] = ("product",),
) -> DataFrame:
    """One estimate per qualifying product of a cleaned panel.

    Qualification is folded into the fit: the row and price counts are part
    of the same aggregate and filter its output, so the panel is grouped once
    and never joined back to its qualifying keys.
    """
    return estimates_from_statistics(fit_statistics(cleaned, keys), settings, keys=keys)


def sufficient_statistics(
    cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Additive per-product sums of the qualifying products.

    n and the plain sums of x, y, x^2, y^2, x*y, price and demand merge by
    addition over any split of the rows, and min/max demand by min/max, so
    partial runs over separate batches can be combined.
    """
    x = F.log(F.col("price"))
    y = F.log(F.col("demand"))
    sums = cleaned.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("price").alias("distinct_prices"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        F.sum(x * x).alias("sum_xx"),
        F.sum(y * y).alias("sum_yy"),
        F.sum(x * y).alias("sum_xy"),
        F.sum("price").alias("sum_price"),
        F.sum("demand").alias("sum_demand"),
        F.min("demand").alias("min_demand"),
        F.max("demand").alias("max_demand"),
    )
    return sums.where(qualifies(settings)).select(
        "product",
        F.col("n").cast("bigint").alias("n"),
        *SUFFICIENT_STATISTIC_COLUMNS[2:],
    )


def flat_demand_products(qualifying_rows: DataFrame) -> DataFrame:
    """Qualifying products whose demand never varies (compared as parsed doubles)."""
    return (
        qualifying_rows.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("demand").alias("demand"),
            F.max("demand").alias("max_demand"),
            F.count_distinct("price").alias("distinct_prices"),
        )
        .where(F.col("demand") == F.col("max_demand"))
        .select("product", "n", "demand", "distinct_prices")
    )


def flat_demand_from_cleaned(
    cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flat-demand qualifying products straight from cleaned rows, without a join.

    Qualification depends only on the product's own rows, so the same
    aggregate decides both qualification and flatness.
    """
    return (
        cleaned.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("demand").alias("demand"),
            F.max("demand").alias("max_demand"),
            F.count_distinct("price").alias("distinct_prices"),
        )
        .where(
            (F.col("n") >= settings.min_observations)
            & (F.col("distinct_prices") >= settings.min_price_points)
            & (F.col("demand") == F.col("max_demand"))
        )
        .select("product", "n", "demand", "distinct_prices")
    )


def slope_table(cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Unrounded slope, standard error and R-squared of every qualifying product.

    Used by models that build on the per-product fits (pooling); same
    aggregate and formulas as ``estimate_products``.
    """
    stats = fit_statistics(cleaned)
    qualified = stats.where(qualifies(settings) & varied_price()).withColumn(
        "flat", F.col("min_demand") == F.col("max_demand")
    )
    cols = slope_columns(settings)
    with_beta = qualified.select("*", cols[0], cols[1])
    with_se = with_beta.select("*", cols[2])
    return with_se.select(
        "product",
        F.coalesce(F.col("modal_category"), F.lit("")).alias("category"),
        F.col("n").cast("bigint").alias("n"),
        "flat",
        "beta",
        "se",
        F.col("r2_raw").alias("r2"),
    )
