"""How well demand curves fitted on earlier observations predict later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import round_half_even
from pricelens.operators.fit import estimates_from_statistics, fit_statistics
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings

TEST_COLUMNS = ("test_n", "test_sxx", "test_syy", "test_sxy", "test_x", "test_y")


def elasticity_backtest(
    cleaned: DataFrame, cutoff: datetime, settings: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per product estimated on rows seen before ``cutoff``, its error on the rows from then on.

    ``rmse`` is the error of the fitted line in log demand, ``baseline_rmse``
    that of the mean log demand; both are null without later rows. The squared
    errors follow from centred sums of the later rows, so rows are never joined
    to their product's line.
    """
    early = F.unix_micros("seen_at") < int(cutoff.timestamp()) * 1_000_000
    line = ("beta", "mean_log_price", "mean_log_demand")
    trained = estimates_from_statistics(fit_statistics(cleaned.where(early)), settings, keys=("product", *line))
    x, y = F.log("price"), F.log("demand")
    sums = (F.count(F.lit(1)), F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x), F.avg(x), F.avg(y))
    later = cleaned.where(~early).groupBy("product").agg(
        *[column.alias(name) for column, name in zip(sums, TEST_COLUMNS, strict=True)]
    )

    def error(slope: Column) -> Column:
        spread = F.col("test_syy") - 2 * slope * F.col("test_sxy") + slope * slope * F.col("test_sxx")
        offset = F.col("test_y") - F.col("mean_log_demand") - slope * (F.col("test_x") - F.col("mean_log_price"))
        squares = F.when(spread > 0, spread).otherwise(0.0) / F.col("test_n") + offset * offset
        return round_half_even(F.when(F.col("test_n") > 0, F.sqrt(squares)), 4)

    return trained.join(later, "product", "left").select(
        "product",
        F.col("n").alias("train_n"),
        F.coalesce("test_n", F.lit(0)).cast("bigint").alias("test_n"),
        "elasticity",
        "reliable",
        error(F.col("beta")).alias("rmse"),
        error(F.lit(0.0)).alias("baseline_rmse"),
    ).withColumn("beats_baseline", F.col("rmse") < F.col("baseline_rmse"))
