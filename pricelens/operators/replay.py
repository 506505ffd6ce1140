"""Observed price changes against the estimate that was valid when they happened.

A run is made at midnight UTC on the first of every month from all rows that had arrived by
then. No run is fitted on its own: the sums that a fit needs are kept per product and
month of arrival, and a running total over the months gives every run's figures.

Rows are shuffled by product once, for the sums and for their totals. Only products with
very many rows are summed up where the rows lie, so that no task gets all rows of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.functions.scenario import demand_change_pct
from pricelens.operators.fit import estimates_from_statistics
from pricelens.operators.periods import utc_date
from pricelens.operators.price_changes import price_change_log
from pricelens.session import stored
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings

_SECONDS_PER_DAY = 86_400

# Rows are counted in so many groups of products; those of larger groups are summed up before they are shuffled.
GROUPS = 1 << 16
GROUP_ROWS = 1_000_000


def month_of(ts: Column) -> Column:
    """First day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def monthly_sums(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per product and first run that has them: sums over the rows, and how many prices are new."""
    x, y = F.log("price"), F.log("demand")
    sums = rows.groupBy("product", "run").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("x"),
        F.avg(y).alias("y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.min("demand").alias("low"),
        F.max("demand").alias("high"),
    )
    # A price counts in the first run that has it. All rows have a demand; asking for it lets both tables read one shuffle.
    prices = rows.groupBy("product", "price").agg(F.expr("min(run) FILTER (WHERE demand > 0)").alias("run"))
    return sums, prices.groupBy("product", "run").agg(F.count(F.lit(1)).alias("new_prices"))


def monthly_statistics(cleaned: DataFrame, asked: DataFrame) -> DataFrame:
    """What ``estimates_from_statistics`` needs, per distinct row of ``asked`` (product, run) from all rows before that run."""
    rows = cleaned.select(
        "product", F.add_months(month_of(F.col("ingested_at")), 1).alias("run"), "price", "demand"
    )
    tasks = int(cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_product(table: DataFrame) -> DataFrame:
        return table.repartition(tasks, "product")

    rows = rows.withColumn("group", F.pmod(F.xxhash64("product"), F.lit(GROUPS)))
    large = stored(rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > GROUP_ROWS))
    large = F.broadcast(large.select("group"))
    tables = [*monthly_sums(by_product(rows.join(large, "group", "left_anti").drop("group")))]
    if not large.isEmpty():
        tables += [by_product(t) for t in monthly_sums(rows.join(large, "group", "left_semi"))]
    together = by_product(asked.select("product", "run")).distinct().withColumn("asked", F.lit(True))
    for table in tables:
        together = together.unionByName(table, allowMissingColumns=True)
    # Rows of the same month are peers, so each sees the whole month.
    until = Window.partitionBy("product").orderBy("run").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Sums are taken around the first month's means, which later rows never change.
    dx = F.col("x") - F.first("x", True).over(until)
    dy = F.col("y") - F.first("y", True).over(until)
    n = F.col("n")

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value).over(until), F.lit(0))

    parts = together.withColumns({"dx": dx, "dy": dy}).withColumns(
        {
            "sx": n * F.col("dx"),
            "sy": n * F.col("dy"),
            "sxx": F.col("sxx") + n * F.col("dx") * F.col("dx"),
            "syy": F.col("syy") + n * F.col("dy") * F.col("dy"),
            "sxy": F.col("sxy") + n * F.col("dx") * F.col("dy"),
        }
    )
    totals = parts.select(
        "product",
        "run",
        "asked",
        total("n").alias("n"),
        total("new_prices").alias("distinct_prices"),
        *[total(c).alias(c) for c in ("sx", "sy", "sxx", "syy", "sxy")],
        F.min("low").over(until).alias("min_demand"),
        F.max("high").over(until).alias("max_demand"),
    ).where("asked AND n > 0")
    return totals.select(
        "product",
        "run",
        "n",
        "distinct_prices",
        F.expr("sxx - sx * sx / n").alias("sxx"),
        F.expr("syy - sy * sy / n").alias("syy"),
        F.expr("sxy - sx * sy / n").alias("sxy"),
        "min_demand",
        "max_demand",
        # Not needed here.
        F.lit(None).cast("double").alias("mean_price"),
        F.lit(None).cast("double").alias("mean_demand"),
        F.lit(None).cast("string").alias("modal_category"),
    )


def price_change_replay(cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every price change with its demand change as predicted by the run valid then, and as it was.

    A change before its product's first estimate has no prediction.
    """
    changes = stored(
        price_change_log(cleaned).select(
            "record_id",
            "product",
            "merchant",
            "changed_at",
            "price_change",
            month_of(F.col("changed_at")).alias("run"),
            ((F.col("demand_after") / F.col("demand_before") - 1) * 100).alias("actual_change_pct"),
        )
    )
    runs = estimates_from_statistics(monthly_statistics(cleaned, changes), settings, keys=("product", "run"))
    valid = stored(runs.select("product", "run", "elasticity", "reliable"))
    return changes.join(valid, ["product", "run"], "left").select(
        "record_id",
        "product",
        "merchant",
        "changed_at",
        "price_change",
        F.timestamp_seconds(F.unix_date("run").cast("bigint") * _SECONDS_PER_DAY).alias("valid_from"),
        "elasticity",
        "reliable",
        demand_change_pct(1 + F.col("price_change"), F.col("elasticity")).alias("predicted_change_pct"),
        "actual_change_pct",
    )
