"""Elasticities from the part of each price that other sellers' prices explain.

A seller who cuts prices when demand is weak makes demand look insensitive to
price. What the other sellers of a product charge in the same month moves with its
costs but not with that seller's demand, so their mean log price serves as an
instrument: the slope is estimated from that part of the price only (two-stage
least squares with one instrument).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import round_half_even, safe_divide
from pricelens.operators.fit import estimate_products
from pricelens.operators.periods import utc_date
from pricelens.session import stored
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings

# First-stage F value from which an instrument counts as strong.
STRONG_F = 10.0

# Instruments that differ by less only differ by the rounding of their sums.
SAME_INSTRUMENT = 1e-11


def other_sellers_prices(rows: DataFrame) -> DataFrame:
    """``z`` per product, month and merchant: the mean log price of the other merchants' rows.

    Expects ``x``, the log price. Merchants alone in a month have no row.
    """
    month = ["product", "month"]
    own = rows.groupBy(*month, "merchant").agg(F.sum("x").alias("own"), F.count("x").alias("own_rows"))
    everyone = own.groupBy(*month).agg(F.sum("own").alias("total"), F.sum("own_rows").alias("rows"))
    others = F.col("rows") - F.col("own_rows")
    return (
        own.join(everyone, month)
        .where(others > 0)
        .select(*month, "merchant", ((F.col("total") - F.col("own")) / others).alias("z"))
    )


def instrumented_elasticity(
    cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS, strong_f: float = STRONG_F
) -> DataFrame:
    """Per product, its two-stage estimate beside the plain one.

    Rows without a merchant or without other merchants in their month are left out;
    products need the settings' rows and prices among the others. Without any
    variation in the instrument, slope and interval are null. A price that the
    instrument explains fully has an infinite F value.
    """
    rows = cleaned.where(F.col("merchant").isNotNull()).select(
        "product",
        "merchant",
        F.trunc(utc_date(F.col("seen_at")), "month").alias("month"),
        "price",
        F.log("price").alias("x"),
        F.log("demand").alias("y"),
    )
    # Written and read back, so that a hot seller's rows are split over tasks.
    instruments = stored(other_sellers_prices(rows))
    sums = (
        rows.join(instruments, ["product", "month", "merchant"])
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("price").alias("distinct_prices"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_sxx("y", "z").alias("szz"),
            F.regr_sxy("y", "z").alias("szy"),
            F.regr_sxy("x", "z").alias("szx"),
            (F.max("z") - F.min("z") > SAME_INSTRUMENT).alias("varies"),
        )
        .where((F.col("n") >= settings.min_observations) & (F.col("distinct_prices") >= settings.min_price_points))
    )
    explained = F.when(
        F.col("varies"), safe_divide(F.col("szx") * F.col("szx"), F.col("szz") * F.col("sxx"))
    )
    slope = F.when(F.col("varies"), safe_divide(F.col("szy"), F.col("szx")))
    fitted = sums.withColumns({"q": F.coalesce(explained, F.lit(0.0)), "slope": slope}).withColumns(
        {
            "f": F.when(F.col("q") < 1, (F.col("n") - 2) * F.col("q") / (1 - F.col("q"))).otherwise(F.lit(float("inf"))),
            "squares": F.greatest(
                F.lit(0.0), F.expr("syy - 2 * slope * sxy + slope * slope * sxx")
            ),
        }
    )
    margin = settings.critical_value * safe_divide(
        F.sqrt(F.col("squares") / (F.col("n") - 2) * F.col("szz")), F.abs("szx")
    )
    strong = F.col("f") >= strong_f
    in_range = F.coalesce(F.col("slope").between(settings.reliable_low, settings.reliable_high), F.lit(False))
    plain = estimate_products(cleaned, settings).select(
        "product", F.col("elasticity").alias("raw_elasticity"), F.col("reliable").alias("raw_reliable")
    )
    return fitted.join(plain, "product", "left").select(
        "product",
        "n",
        "raw_elasticity",
        "raw_reliable",
        round_half_even(F.col("f"), 4).alias("first_stage_f"),
        strong.alias("strong"),
        round_half_even(F.col("slope"), 4).alias("elasticity"),
        # With no slope, greatest() above ignores it, so the bounds take their null from the slope.
        round_half_even(F.col("slope") - margin, 4).alias("ci95_low"),
        round_half_even(F.col("slope") + margin, 4).alias("ci95_high"),
        (strong & in_range).alias("reliable"),
    )
