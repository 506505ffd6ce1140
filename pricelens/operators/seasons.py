"""Elasticity with seasonality controlled for.

Log price and log demand are taken relative to their means in the product's
calendar month, which removes whatever a season does to both. The centred sums
of each (product, month) add up to those of the whole regression, so the fit is
one aggregate per product and month and a small one per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import round_half_even, safe_divide
from pricelens.operators.fit import estimate_products
from pricelens.operators.periods import utc_date
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings


def season_adjusted_elasticity(cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per qualifying product, the plain estimate beside the one within calendar months.

    The adjusted values are null where the price never varies within a month
    or too few rows are left, and 0 where only demand never does.
    """
    x, y = F.log("price"), F.log("demand")
    seasons = cleaned.groupBy("product", F.month(utc_date(F.col("seen_at"))).alias("season")).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        (F.min("price") < F.max("price")).alias("price_varies"),
        (F.min("demand") < F.max("demand")).alias("demand_varies"),
    )
    sums = seasons.groupBy("product").agg(
        F.count(F.lit(1)).alias("seasons"),
        (F.sum("n") - F.count(F.lit(1)) - 1).alias("freedom"),
        *[F.sum(c).alias(c) for c in ("sxx", "syy", "sxy")],
        F.max("price_varies").alias("price_varies"),
        F.max("demand_varies").alias("demand_varies"),
    )
    fitted = F.col("price_varies") & (F.col("freedom") >= 1)

    def value(column):
        return F.when(fitted, F.when(F.col("demand_varies"), column).otherwise(0.0))

    slopes = (
        sums.withColumn("slope", value(safe_divide(F.col("sxy"), F.col("sxx"))))
        .withColumn(
            "fit",
            value(
                F.least(
                    F.lit(1.0),
                    F.coalesce(safe_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")), F.lit(0.0)),
                )
            ),
        )
        .withColumn(
            "margin",
            value(
                F.sqrt(safe_divide((1 - F.col("fit")) * F.col("syy"), F.col("sxx") * F.col("freedom")))
                * settings.critical_value
            ),
        )
    )
    raw = estimate_products(cleaned, settings).select(
        "product", "n", F.col("elasticity").alias("raw_elasticity"), F.col("reliable").alias("raw_reliable")
    )
    slope, fit = F.col("slope"), F.col("fit")
    reliable = (fit >= settings.min_r2) & slope.between(settings.reliable_low, settings.reliable_high)
    return raw.join(slopes, "product").select(
        "product",
        "n",
        "seasons",
        "raw_elasticity",
        "raw_reliable",
        round_half_even(slope, 4).alias("elasticity"),
        round_half_even(slope - F.col("margin"), 4).alias("ci95_low"),
        round_half_even(slope + F.col("margin"), 4).alias("ci95_high"),
        round_half_even(fit, 4).alias("r2"),
        F.coalesce(reliable, F.lit(False)).alias("reliable"),
    )
