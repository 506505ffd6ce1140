"""Price changes that sellers made, with demand before and after.

Most histories are short: each is ordered in one task, after a single shuffle of
the records. One seller may hold a large share of all records, though, and such a
history is never ordered in one task. Its records are ordered within a UTC day and
folded into stretches of one price; only one row per day is then ordered over the
whole history, to number the stretches and to join those that midnight cut in two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.operators.periods import utc_date
from pricelens.session import stored

SELLER = ["product", "merchant"]

# Records are counted in so many groups of histories; those of larger groups are ordered day by day.
GROUPS = 1 << 16
GROUP_RECORDS = 1_000_000


def short_history_changes(records: DataFrame) -> DataFrame:
    """Price changes of histories that fit into a task each."""
    history = Window.partitionBy(*SELLER).orderBy("seen_at", "record_id")
    spells = (
        records.withColumn("copy", F.col("record_id") == F.lag("record_id").over(history))
        .where(F.col("copy").isNull() | ~F.col("copy"))
        .withColumn("changed", (F.col("price") != F.lag("price").over(history)).cast("bigint"))
        .withColumn("spell", F.coalesce(F.sum("changed").over(history), F.lit(0)))
        .groupBy(*SELLER, "spell")
        .agg(
            F.min(F.struct("seen_at", "record_id")).alias("first"),
            F.min("price").alias("price"),
            (F.sum("demand") / F.count(F.lit(1))).alias("demand"),
        )
    )
    order = Window.partitionBy(*SELLER).orderBy("spell")
    return spells.withColumns(
        {"old_price": F.lag("price").over(order), "demand_before": F.lag("demand").over(order)}
    ).where("spell > 0")


def price_spells(records: DataFrame) -> DataFrame:
    """Per product and merchant, its numbered spells of one price, in time order.

    Copies of a record count once.
    """
    day = [*SELLER, "day"]
    in_day = Window.partitionBy(*day).orderBy("seen_at", "record_id")
    ordered = (
        records.dropDuplicates(["record_id"])
        .withColumn("day", utc_date(F.col("seen_at")))
        .withColumn("changed", (F.col("price") != F.lag("price").over(in_day)).cast("bigint"))
        .withColumn("part", F.coalesce(F.sum("changed").over(in_day), F.lit(0)))
    )
    parts = stored(
        ordered.groupBy(*day, "part").agg(
            F.min(F.struct("seen_at", "record_id")).alias("first"),
            F.min("price").alias("price"),
            F.sum("demand").alias("demand"),
            F.count(F.lit(1)).alias("records"),
        )
    )
    history = Window.partitionBy(*SELLER).orderBy("day")
    days = (
        parts.groupBy(*day)
        .agg(
            F.min_by("price", "part").alias("opening"),
            F.max_by("price", "part").alias("closing"),
            F.max("part").alias("changes"),
        )
        .withColumn("overnight", (F.col("opening") != F.lag("closing").over(history)).cast("bigint"))
        .withColumn("steps", F.col("changes") + F.coalesce("overnight", F.lit(0)))
        .select(*day, (F.sum("steps").over(history) - F.col("changes")).alias("before"))
    )
    return (
        parts.join(days, day)
        .groupBy(*SELLER, (F.col("before") + F.col("part")).alias("spell"))
        .agg(
            F.min("first").alias("first"),
            F.min("price").alias("price"),
            (F.sum("demand") / F.sum("records")).alias("demand"),
        )
    )


def long_history_changes(records: DataFrame) -> DataFrame:
    """Price changes of histories of any length."""
    spells = stored(price_spells(records))
    earlier = spells.select(
        *SELLER,
        (F.col("spell") + 1).alias("spell"),
        F.col("price").alias("old_price"),
        F.col("demand").alias("demand_before"),
    )
    return spells.join(earlier, [*SELLER, "spell"])


def price_change_log(cleaned: DataFrame) -> DataFrame:
    """One row per price change: when, from and to which price, mean demand before and after.

    Copies of a record count once; rows without a merchant are left out.
    """
    group = F.pmod(F.xxhash64(*SELLER), F.lit(GROUPS))
    records = (
        cleaned.where(F.col("merchant").isNotNull())
        .select("record_id", *SELLER, "price", "demand", "seen_at")
        .withColumn("group", group)
    )
    large = stored(records.groupBy("group").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > GROUP_RECORDS))
    large = F.broadcast(large.select("group"))
    changes = short_history_changes(records.join(large, "group", "left_anti").drop("group"))
    if not large.isEmpty():
        changes = changes.unionByName(
            long_history_changes(records.join(large, "group", "left_semi").drop("group")), allowMissingColumns=True
        )
    return changes.select(
        F.col("first.record_id").alias("record_id"),
        *SELLER,
        F.col("first.seen_at").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
        (F.col("price") / F.col("old_price") - 1).alias("price_change"),
        "demand_before",
        F.col("demand").alias("demand_after"),
    )
