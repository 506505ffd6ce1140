"""A hot product with a third of all rows, and separated output scopes."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import fit, panel
from pricelens.plans.locations import output_folder
from tests.panels import RAW_SCHEMA


def _brute_force(prices, demands, t=1.960201239890626):
    x = np.log(np.array(prices))
    y = np.log(np.array(demands))
    sxx = ((x - x.mean()) ** 2).sum()
    syy = ((y - y.mean()) ** 2).sum()
    sxy = ((x - x.mean()) * (y - y.mean())).sum()
    beta = sxy / sxx
    r2 = min(1.0, sxy * sxy / (sxx * syy))
    se = math.sqrt((1 - r2) * syy / sxx / (len(x) - 2))
    return beta, r2, beta - t * se, beta + t * se


def test_hot_product_over_many_partitions(spark):
    # Made-up skewed panel: "hot" holds a third of all rows.
    rng = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows, series = [], {}
    for i in range(6000):
        product = "hot" if i % 3 == 0 else f"p{i % 97}"
        price = rng.choice([9.99, 10.49, 11.0, 12.5, 13.25, 14.0])
        demand = max(1, round(5000 * price ** -1.7 * rng.uniform(0.6, 1.4)))
        rows.append((i, product, "c", repr(price), str(demand), "m", t0, t0))
        series.setdefault(product, ([], []))
        series[product][0].append(price)
        series[product][1].append(float(demand))
    df = spark.createDataFrame(rows, RAW_SCHEMA).repartition(16)
    got = {r["product"]: r for r in fit.estimate_products(panel.clean_observations(df)).collect()}
    assert got["hot"]["n"] == 2000
    for product in ("hot", "p1", "p50"):
        beta, r2, low, high = _brute_force(*series[product])
        r = got[product]
        assert r["elasticity"] == pytest.approx(round(beta, 4), abs=1e-4)
        assert r["r2"] == pytest.approx(round(r2, 4), abs=1e-4)
        assert r["ci95_low"] == pytest.approx(round(low, 4), abs=1e-4)
        assert r["ci95_high"] == pytest.approx(round(high, 4), abs=1e-4)


def test_output_scopes_are_separate(spark):
    first = output_folder(spark, "/panels/a", "estimates")
    spark.conf.set("spark.pricelens.scope", "staging")
    try:
        second = output_folder(spark, "/panels/a", "estimates")
    finally:
        spark.conf.unset("spark.pricelens.scope")
    assert first != second and second.split("/")[-3] == "staging"
    assert output_folder(spark, "/panels/b", "estimates") != first


def test_hot_product_is_shared_by_several_tasks(spark):
    """Half of the rows on one product, with broadcasts off as for a large key table."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        product = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("p"), F.col("id") % 1000))
        rows = spark.range(0, 400_000, 1, 8).select(
            product.alias("product"), (F.col("id") % 7 + 1.0).alias("price"), (F.rand(1) + 1).alias("demand")
        )
        kept = panel.qualify_products(rows).withColumn("task", F.spark_partition_id())
        # Reads all columns, as the jobs do: product and row number alone compress to almost nothing.
        tasks = kept.where("product = 'hot' AND price * demand > 0").select("task").distinct()
        assert tasks.count() > 1
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
