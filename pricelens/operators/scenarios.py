"""Price scenarios over whole estimate tables.

Every scenario is a per-row expression on an estimate row. Grids of price
changes (the 60-point revenue curve, the 15 simulator steps) are generated
inside the row with ``sequence`` and ``explode`` or evaluated with array
functions, so no join against a grid table and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import round_half_even
from pricelens.functions.scenario import (
    CURVE_POINTS,
    STEP_PCT,
    STEP_START_PCT,
    STEP_STOP_PCT,
    classification,
    curve_price_change,
    price_ratio,
    revenue_change_pct,
    scenario_columns,
)
from pricelens.operators.catalogue import positions

SCORE_COLUMNS = (
    "elasticity",
    "classification",
    "new_price",
    "demand_change_pct",
    "revenue_change_pct",
)


def score_at(estimates: DataFrame, price_change: float) -> DataFrame:
    """Each estimate scored at one fixed price change."""
    return estimates.select(
        "*",
        *scenario_columns(F.lit(float(price_change)), F.col("elasticity"), F.col("avg_price")),
    )


def discount_winners(estimates: DataFrame, price_change: float = -0.10) -> DataFrame:
    """Reliable products ranked by the revenue change of a discount.

    rank is the 1-based position by revenue change descending, then product
    ascending, computed by a distributed sort rather than a one-task window.
    """
    scored = score_at(estimates.where(F.col("reliable")), price_change).select(
        "product", "elasticity", "avg_price", "new_price", "demand_change_pct", "revenue_change_pct"
    )
    ranked = positions(
        scored, [F.col("revenue_change_pct").desc(), F.col("product").asc()], "rank"
    )
    return ranked.select(
        "rank",
        "product",
        "elasticity",
        "avg_price",
        "new_price",
        "demand_change_pct",
        "revenue_change_pct",
    )


def price_increase_candidates(estimates: DataFrame, price_change: float = 0.10) -> DataFrame:
    """Reliable, inelastic products and what a price rise does to them."""
    candidates = estimates.where(F.col("reliable") & ~F.col("elastic"))
    return score_at(candidates, price_change).select(
        "product", "elasticity", "avg_price", "new_price", "demand_change_pct", "revenue_change_pct"
    )


def revenue_curve(estimates: DataFrame) -> DataFrame:
    """Revenue change at 60 evenly spaced price changes for every reliable product."""
    points = estimates.where(F.col("reliable")).select(
        "product",
        "elasticity",
        F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1))).alias("i"),
    )
    change = curve_price_change(F.col("i"))
    return points.select(
        "product",
        F.col("i").cast("int").alias("i"),
        change.alias("price_change"),
        revenue_change_pct(price_ratio(change), F.col("elasticity")).alias("revenue_change_pct"),
    )


def _steps() -> Column:
    return F.sequence(F.lit(STEP_START_PCT), F.lit(STEP_STOP_PCT), F.lit(STEP_PCT))


def scenario_report(estimates: DataFrame) -> DataFrame:
    """The simulator's figures for every reliable product and each 5-point step."""
    rows = estimates.where(F.col("reliable")).select(
        "*", F.explode(_steps()).alias("step_pct")
    )
    change = F.col("step_pct") / F.lit(100.0)
    return rows.select(
        "product",
        F.col("step_pct").cast("int").alias("step_pct"),
        change.alias("price_change"),
        F.when(F.col("step_pct") < 0, F.lit("discount")).otherwise(F.lit("increase")).alias(
            "direction"
        ),
        "elasticity",
        classification(F.col("elastic")).alias("classification"),
        "r2",
        "avg_price",
        "ci95_low",
        "ci95_high",
        *scenario_columns(change, F.col("elasticity"), F.col("avg_price")),
    )


def best_step(elasticity: Column) -> Column:
    """Struct (rev, near_zero, low, step) of the step with the highest rounded revenue change.

    All 15 steps are evaluated inside the row as an array and the best one
    taken with ``array_max`` over (revenue, -|step|, -step): ties go to the
    step nearest 0, then to the lower step. No explode, no shuffle.
    """

    def outcome(step: Column) -> Column:
        rev = revenue_change_pct(price_ratio(step / F.lit(100.0)), elasticity)
        return F.struct(
            rev.alias("rev"), (-F.abs(step)).alias("near_zero"), (-step).alias("low"), step.alias("step")
        )

    return F.array_max(F.transform(_steps(), outcome))


def best_price_step(estimates: DataFrame) -> DataFrame:
    """Per reliable product, the step with the highest rounded revenue change."""
    best = best_step(F.col("elasticity"))
    return estimates.where(F.col("reliable")).select(
        "product",
        "elasticity",
        best.getField("step").cast("int").alias("best_step_pct"),
        best.getField("rev").alias("revenue_change_pct"),
    )


def category_discount_opportunity(estimates: DataFrame) -> DataFrame:
    """Per category: baseline revenue of reliable products and revenue at each one's best step.

    Baseline revenue is avg_price * avg_demand; at a product's best step
    (as in ``best_price_step``) it becomes baseline * ratio^(1 + e),
    unrounded. Counts say how many products the best step discounts, raises
    or holds. One aggregate per category after a per-row evaluation.
    """
    best = best_step(F.col("elasticity"))
    step = best.getField("step")
    baseline = F.col("avg_price") * F.col("avg_demand")
    at_best = baseline * F.pow(
        price_ratio(step / F.lit(100.0)), F.col("elasticity") + F.lit(1.0)
    )
    per_product = estimates.where(F.col("reliable")).select(
        "category", step.alias("step"), baseline.alias("baseline"), at_best.alias("at_best")
    )
    totals = per_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("step") < 0).alias("discounted"),
        F.count_if(F.col("step") > 0).alias("raised"),
        F.count_if(F.col("step") == 0).alias("held"),
        F.sum("baseline").alias("baseline_revenue"),
        F.sum("at_best").alias("best_step_revenue"),
    )
    gain = F.when(
        F.col("baseline_revenue") != 0,
        round_half_even((F.col("best_step_revenue") / F.col("baseline_revenue") - 1.0) * 100.0, 1),
    ).otherwise(F.lit(0.0))
    return totals.select("*", gain.alias("gain_pct"))


def blanket_vs_targeted(estimates: DataFrame, price_change: float = -0.10) -> DataFrame:
    """Baseline-weighted revenue of a discount on all reliable products against elastic ones only."""
    reliable = estimates.where(F.col("reliable"))
    baseline = F.col("avg_price") * F.col("avg_demand")
    cut = baseline * F.pow(F.lit(1.0 + price_change), F.col("elasticity") + 1.0)
    totals = reliable.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("elastic")).alias("elastic_products"),
        F.coalesce(F.sum(baseline), F.lit(0.0)).alias("baseline_revenue"),
        F.coalesce(F.sum(cut), F.lit(0.0)).alias("blanket_revenue"),
        F.coalesce(F.sum(F.when(F.col("elastic"), cut).otherwise(baseline)), F.lit(0.0)).alias(
            "targeted_revenue"
        ),
    )

    def change(col: str) -> Column:
        return F.when(
            F.col("baseline_revenue") != 0,
            round_half_even(
                (F.col(col) / F.col("baseline_revenue") - 1.0) * 100.0, 1
            ),
        ).otherwise(F.lit(0.0))

    return totals.select(
        "products",
        "elastic_products",
        "baseline_revenue",
        "blanket_revenue",
        "targeted_revenue",
        change("blanket_revenue").alias("blanket_change_pct"),
        change("targeted_revenue").alias("targeted_change_pct"),
    )


def first_reliable_discount(estimates: DataFrame, price_change: float = -0.10) -> DataFrame:
    """The first reliable product by name and the effect of a discount on it."""
    first = estimates.where(F.col("reliable")).orderBy("product").limit(1)
    return first.select(
        "product",
        "elasticity",
        classification(F.col("elastic")).alias("classification"),
        *scenario_columns(F.lit(float(price_change)), F.col("elasticity"), F.col("avg_price")),
    )
