"""Approximate aggregates for screening and distribution views at scale.

They trade a small error for bounded aggregation buffers: a HyperLogLog sketch
per product, which stays tiny while the prices are few, instead of a set of them, and a quantile summary per
group instead of a sort of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantiles reported per category.
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)

# Base-2 logarithm of the sketch's largest number of buckets: 14 gives a standard
# error of 0.8%, which keeps every product well inside 5% of its exact count.
SKETCH_BITS = 14

# Accuracy of the quantile summaries: rank error at most m / accuracy, far
# inside 1% of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_price_points(cleaned: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Per product: estimated number of distinct prices and exact row count."""
    sketch = F.hll_sketch_agg(F.xxhash64("price"), sketch_bits)
    return cleaned.groupBy("product").agg(
        F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint").alias("approx_prices"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_elasticity_quantiles(
    estimates: DataFrame, quantiles: tuple[float, ...] = QUANTILES
) -> DataFrame:
    """Approximate slope quantiles of reliable products per exact category."""
    per_group = (
        estimates.where(F.col("reliable"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.percentile_approx("elasticity", list(quantiles), QUANTILE_ACCURACY).alias("_values"),
        )
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))
    return per_group.select(
        "category", "products", F.inline(zipped)
    ).select("category", "q", "products", "value")


def approx_median_reliable_elasticity(estimates: DataFrame) -> DataFrame:
    """Reliable product count and an approximate median slope (null when none)."""
    reliable = F.col("reliable")
    return estimates.agg(
        F.count_if(reliable).alias("reliable_products"),
        F.percentile_approx(F.when(reliable, F.col("elasticity")), 0.5, QUANTILE_ACCURACY).alias(
            "approx_median"
        ),
    )
