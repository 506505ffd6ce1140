"""Partial pooling of product elasticities toward their category.

A two-level normal model: each product's least-squares slope b_i has
sampling variance v_i = se_i^2 around its true slope, and true slopes within
a category vary around a category mean mu with variance tau^2. The
between-product variance is estimated per category by the method of moments
(DerSimonian and Laird):

    w_i = 1 / v_i,  mu_fe = sum w_i b_i / sum w_i
    Q   = sum w_i (b_i - mu_fe)^2
    tau^2 = max(0, (Q - (k - 1)) / (sum w_i - sum w_i^2 / sum w_i))

and the pooled slope shrinks each product toward the precision-weighted
category mean mu = sum b_i / (v_i + tau^2) / sum 1 / (v_i + tau^2):

    B_i = v_i / (v_i + tau^2)             (weight on the category)
    pooled_i = B_i * mu + (1 - B_i) * b_i

Thin, noisy products (large v_i) move most. Products without a usable
variance (flat demand, an exact fit) or alone in their category keep their
own slope. Everything is three small aggregates over the per-product table
and joins back on category; nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import round_half_even
from pricelens.session import ensure_checkpoint_dir
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings

POOLED_COLUMNS = (
    "product",
    "category",
    "n",
    "elasticity",
    "se",
    "category_products",
    "category_mean",
    "between_variance",
    "shrinkage",
    "pooled_elasticity",
    "pooled_se",
    "pooled_reliable",
)


def pool_by_category(slopes: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pooled slopes of every product in ``slope_table`` output.

    The per-product table feeds three aggregates and three joins; it is
    checkpointed once (in the session's shared checkpoint folder) so the fit
    behind it runs once, not once per branch.
    """
    ensure_checkpoint_dir(slopes.sparkSession)
    slopes = slopes.checkpoint(eager=True)
    # A fit that is exact up to rounding has no usable variance, and products
    # without a category have nothing in common to be pulled toward.
    usable = (
        ~F.col("flat") & (F.col("se") > 0) & (F.col("r2") < 1 - 1e-12) & (F.col("category") != "")
    )
    units = slopes.withColumn("v", F.when(usable, F.col("se") * F.col("se")))
    w = F.lit(1.0) / F.col("v")

    first = units.where(F.col("v").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(w).alias("sw"),
        F.sum(w * w).alias("sw2"),
        (F.sum(w * F.col("beta")) / F.sum(w)).alias("mu_fe"),
    )
    with_fe = units.join(first, "category", "left")
    heterogeneity = (
        with_fe.where(F.col("v").isNotNull())
        .groupBy("category")
        .agg(F.sum(w * F.pow(F.col("beta") - F.col("mu_fe"), 2)).alias("q"))
    )
    tau2 = (
        first.join(heterogeneity, "category")
        .select(
            "category",
            "k",
            F.when(
                (F.col("k") >= 2) & (F.col("sw") - F.col("sw2") / F.col("sw") > 0),
                F.greatest(
                    F.lit(0.0),
                    (F.col("q") - (F.col("k") - 1)) / (F.col("sw") - F.col("sw2") / F.col("sw")),
                ),
            ).alias("tau2"),
        )
    )
    with_tau = units.join(tau2, "category", "left")
    w_star = F.lit(1.0) / (F.col("v") + F.col("tau2"))
    means = (
        with_tau.where(F.col("v").isNotNull() & F.col("tau2").isNotNull())
        .groupBy("category")
        .agg(
            (F.sum(w_star * F.col("beta")) / F.sum(w_star)).alias("mu"),
            F.sum(w_star).alias("sw_star"),
        )
    )
    joined = with_tau.join(means, "category", "left")
    pooled_ok = F.col("v").isNotNull() & F.col("mu").isNotNull()
    shrink = F.when(pooled_ok, F.col("v") / (F.col("v") + F.col("tau2"))).otherwise(F.lit(0.0))
    pooled = F.when(
        pooled_ok, shrink * F.col("mu") + (F.lit(1.0) - shrink) * F.col("beta")
    ).otherwise(F.col("beta"))
    pooled_se = F.when(
        pooled_ok & (F.col("tau2") > 0),
        F.sqrt(F.lit(1.0) / (F.lit(1.0) / F.col("v") + F.lit(1.0) / F.col("tau2"))),
    ).when(pooled_ok, F.sqrt(F.lit(1.0) / F.col("sw_star"))).otherwise(F.col("se"))
    return joined.select(
        "product",
        "category",
        "n",
        round_half_even(F.col("beta"), 4).alias("elasticity"),
        round_half_even(F.col("se"), 4).alias("se"),
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("category_products"),
        round_half_even(F.col("mu"), 4).alias("category_mean"),
        F.col("tau2").alias("between_variance"),
        round_half_even(shrink, 4).alias("shrinkage"),
        round_half_even(pooled, 4).alias("pooled_elasticity"),
        round_half_even(pooled_se, 4).alias("pooled_se"),
        pooled.between(settings.reliable_low, settings.reliable_high).alias("pooled_reliable"),
    )
