"""Catalogue-level views over an estimates table.

Summaries are global or per-category aggregates; rankings are top-k sorts
that Spark runs as ``TakeOrderedAndProject`` (each task keeps only k rows);
the listing is a global sort with a row position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.functions.numeric import round_half_even
from pricelens.session import ensure_checkpoint_dir

SUMMARY_COLUMNS = (
    "total_products",
    "well_fit_products",
    "reliable_products",
    "pct_negative_sign",
    "median_reliable_elasticity",
    "pct_elastic_among_reliable",
)

RANKING_COLUMNS = (
    "rank",
    "product",
    "elasticity",
    "ci95_low",
    "ci95_high",
    "r2",
    "n",
    "avg_price",
    "avg_demand",
    "category",
)


def _share_pct(flag: Column) -> Column:
    """100 x share of rows where ``flag`` is true (nulls ignored), 1 decimal, 0.0 on none."""
    return F.coalesce(round_half_even(F.avg(flag.cast("double")) * 100.0, 1), F.lit(0.0))


def _summary_aggregates(count_name: str) -> list[Column]:
    reliable = F.col("reliable")
    return [
        F.count(F.lit(1)).alias(count_name),
        F.count_if(F.col("well_fit")).alias("well_fit_products"),
        F.count_if(reliable).alias("reliable_products"),
        _share_pct(F.col("elasticity") < 0).alias("pct_negative_sign"),
        round_half_even(F.median(F.when(reliable, F.col("elasticity"))), 4).alias(
            "median_reliable_elasticity"
        ),
        _share_pct(F.when(reliable, F.col("elastic"))).alias("pct_elastic_among_reliable"),
    ]


def catalogue_summary(estimates: DataFrame) -> DataFrame:
    """One-row summary: counts, negative-slope share, median reliable slope, elastic share.

    Uses the stored (rounded) slopes and the flags as they are. An empty
    input gives 0, 0, 0, 0.0, null, 0.0. The exact median is a global
    aggregate over reliable slopes only.
    """
    return estimates.agg(*_summary_aggregates("total_products")).select(
        *[F.col(c) for c in SUMMARY_COLUMNS[:3]],
        "pct_negative_sign",
        "median_reliable_elasticity",
        "pct_elastic_among_reliable",
    )


def category_summary(estimates: DataFrame) -> DataFrame:
    """The summary figures per exact category value (the empty string is a group)."""
    return estimates.groupBy("category").agg(*_summary_aggregates("products"))


def ranked_reliable(estimates: DataFrame, k: int, ascending_from_bottom: bool) -> DataFrame:
    """k reliable rows (all columns) from the low or high end of the slope order, ranked ascending."""
    reliable = estimates.where(F.col("reliable"))
    if ascending_from_bottom:
        top = reliable.orderBy(F.col("elasticity").asc(), F.col("product").asc()).limit(k)
        order = [F.col("elasticity").asc(), F.col("product").asc()]
    else:
        top = reliable.orderBy(F.col("elasticity").desc(), F.col("product").desc()).limit(k)
        order = [F.col("elasticity").asc(), F.col("product").asc()]
    # k rows at most: the window below runs over a single tiny partition.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked


def most_elastic(estimates: DataFrame, k: int = 5) -> DataFrame:
    """The k reliable products with the lowest slope, ascending, ranked 1..k."""
    return ranked_reliable(estimates, k, True).select(*RANKING_COLUMNS)


def least_elastic(estimates: DataFrame, k: int = 5) -> DataFrame:
    """The k reliable products nearest zero, listed ascending, ranked 1..k."""
    return ranked_reliable(estimates, k, False).select(*RANKING_COLUMNS)


def list_products(estimates: DataFrame, reliable_only: bool = True) -> DataFrame:
    """Sorted product names with their 1-based position.

    The position comes from a distributed sort (see ``positions``), never
    from a window over one task.
    """
    rows = estimates.where(F.col("reliable")) if reliable_only else estimates
    return positions(rows.select("product"), "product", "position")


# Rows that one task sorts.
SORTED_ROWS = 1_000_000


def positions(df: DataFrame, order: str | Column | list[Column], name: str) -> DataFrame:
    """``df`` with ``name`` = 1-based position in the sort ``order``.

    ``order`` is a column name (ascending) or sort expressions such as
    ``[F.col("x").desc(), F.col("y").asc()]``; it should be a total order.

    A global ``row_number`` would pull every row into one task. Instead the
    rows are range partitioned and sorted within partitions, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low 33 bits) and checkpointed so the tags are fixed. The
    rows per partition form a tiny table, whose running sum gives each
    partition's offset; it is broadcast (one row per partition) and added.
    Large tables get more partitions than usual, so that none has many more
    than ``SORTED_ROWS`` rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort = list(order) if isinstance(order, (list, tuple)) else [order]
    # The input is usually an aggregate (estimates): pin it once, so that the
    # range partitioner's sampling pass and the sort read it instead of
    # recomputing it.
    pinned = df.checkpoint(eager=True)
    parts = pinned.count() // SORTED_ROWS
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = pinned.repartitionByRange(parts, *sort) if parts > usual else pinned.repartitionByRange(*sort)
    tagged = (
        ranged
        .sortWithinPartitions(*sort)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_id"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part")) - F.col("_cnt")).alias("_offset"),
    )
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_id", "_offset")
    )


def interval_spans_zero(estimates: DataFrame) -> DataFrame:
    """Reliable products whose interval still includes zero."""
    return estimates.where(
        F.col("reliable") & (F.col("ci95_low") <= 0) & (F.col("ci95_high") >= 0)
    ).select("product", "elasticity", "ci95_low", "ci95_high", "r2", "n")


def compare_runs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Product-by-product comparison of two estimation runs.

    A full outer join on product; status says whether the product is new,
    dropped, or changed reliability.
    """
    o = old.select(
        "product",
        F.col("elasticity").alias("old_elasticity"),
        F.col("reliable").alias("old_reliable"),
        F.lit(True).alias("_in_old"),
    )
    n = new.select(
        "product",
        F.col("elasticity").alias("new_elasticity"),
        F.col("reliable").alias("new_reliable"),
        F.lit(True).alias("_in_new"),
    )
    joined = o.join(n, "product", "full_outer")
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_new").isNull(), F.lit("dropped"))
        .when(~F.col("old_reliable") & F.col("new_reliable"), F.lit("gained_reliable"))
        .when(F.col("old_reliable") & ~F.col("new_reliable"), F.lit("lost_reliable"))
        .otherwise(F.lit("same_reliability"))
    )
    return joined.select(
        "product",
        "old_elasticity",
        "new_elasticity",
        round_half_even(F.col("new_elasticity") - F.col("old_elasticity"), 4).alias("change"),
        "old_reliable",
        "new_reliable",
        status.alias("status"),
    )
