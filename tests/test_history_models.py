"""Backtest, season control, price changes and merged names against plain pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelens.operators import observations, panel
from pricelens.operators.fit import ESTIMATE_COLUMNS
from pricelens.plans import estimation, landing
from pricelens.sources import tables


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def cleaned_rows(spark, folder) -> pd.DataFrame:
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    rows = cleaned.selectExpr("*", "unix_micros(seen_at) AS micros").drop("seen_at", "ingested_at").toPandas()
    rows["x"], rows["y"] = np.log(rows["price"]), np.log(rows["demand"])
    return rows


def by_product(df) -> dict:
    return {r["product"]: r for r in df.collect()}


def test_backtest_equals_errors_of_each_row(spark, folder):
    rows = cleaned_rows(spark, folder)
    cutoff = int(estimation.BACKTEST_CUTOFF.timestamp()) * 1_000_000
    got = by_product(estimation.elasticity_backtest(spark, folder))
    expected = 0
    for product, group in rows.groupby("product"):
        early, late = group[group.micros < cutoff], group[group.micros >= cutoff]
        if len(early) < 12 or early.price.nunique() < 3:
            continue
        expected += 1
        row, dx = got[product], early.x - early.x.mean()
        slope = 0.0 if early.demand.nunique() == 1 else (dx * early.y).sum() / (dx * dx).sum()
        assert (row["train_n"], row["test_n"]) == (len(early), len(late))
        assert row["elasticity"] == pytest.approx(slope, abs=1e-4)
        if late.empty:
            assert row["rmse"] is None and row["baseline_rmse"] is None and row["beats_baseline"] is None
            continue
        miss = late.y - early.y.mean()
        assert row["baseline_rmse"] == pytest.approx(math.sqrt((miss**2).mean()), abs=1e-4)
        assert row["rmse"] == pytest.approx(
            math.sqrt(((miss - slope * (late.x - early.x.mean())) ** 2).mean()), abs=1e-4
        )
        assert row["beats_baseline"] == (row["rmse"] < row["baseline_rmse"])
    assert len(got) == expected > 0


def test_season_control_equals_regression_on_month_residuals(spark, folder):
    rows = cleaned_rows(spark, folder)
    rows["season"] = pd.to_datetime(rows.micros, unit="us").dt.month
    got = by_product(estimation.season_adjusted_elasticity(spark, folder))
    expected = 0
    for product, group in rows.groupby("product"):
        if len(group) < 12 or group.price.nunique() < 3:
            continue
        expected += 1
        row, months = got[product], group.groupby("season")
        free = len(group) - len(months) - 1
        assert (row["n"], row["seasons"]) == (len(group), len(months))
        values = [row[c] for c in ("elasticity", "ci95_low", "ci95_high", "r2")]
        if free < 1 or months.price.nunique().max() == 1:
            assert values == [None] * 4 and row["reliable"] is False
            continue
        if months.demand.nunique().max() == 1:
            assert values == [0.0] * 4 and row["reliable"] is False
            continue
        x, y = group.x - months.x.transform("mean"), group.y - months.y.transform("mean")
        slope = (x * y).sum() / (x * x).sum()
        fit = min(1.0, (x * y).sum() ** 2 / (x * x).sum() / (y * y).sum())
        margin = 1.960201239890626 * math.sqrt((1 - fit) * (y * y).sum() / (x * x).sum() / free)
        assert values == pytest.approx([slope, slope - margin, slope + margin, fit], abs=1e-4)
    assert len(got) == expected > 0


def test_price_changes_equal_a_walk_over_each_history(spark, folder):
    rows = cleaned_rows(spark, folder).dropna(subset=["merchant"]).drop_duplicates("record_id")
    expected = {}
    for (product, merchant), group in rows.sort_values(["micros", "record_id"]).groupby(["product", "merchant"]):
        spells = [s for _, s in group.groupby((group.price != group.price.shift()).cumsum())]
        for old, new in zip(spells, spells[1:]):
            expected[new.record_id.iloc[0]] = (
                product, merchant, new.micros.iloc[0], old.price.iloc[0], new.price.iloc[0],
                new.price.iloc[0] / old.price.iloc[0] - 1, old.demand.mean(), new.demand.mean(),
            )
    log = estimation.price_change_log(spark, folder)
    got = log.selectExpr("*", "unix_micros(changed_at) AS micros").collect()
    assert len(got) == len(expected) > 0
    for r in got:
        product, merchant, micros, *numbers = expected[r["record_id"]]
        assert (r["product"], r["merchant"], r["micros"]) == (product, merchant, micros)
        assert [r[c] for c in ("old_price", "new_price", "price_change", "demand_before", "demand_after")] == (
            pytest.approx(numbers)
        )


def test_merged_names_keep_every_row_and_single_names_their_estimate(spark, folder):
    cleaned = panel.clean_observations(tables.observations(spark, folder))
    sizes = {r["product"]: r["count"] for r in cleaned.groupBy("product").count().collect()}
    alone = by_product(estimation.fresh_estimates(spark, folder))
    merged = observations.merge_name_variants(cleaned).collect()
    assert len({r["normal_name"] for r in merged}) == len(merged)
    found = [name for r in merged for name in r["names"]]
    assert len(found) == len(set(found)) and set(alone) <= set(found)
    for r in merged:
        assert r["names"] == sorted(r["names"]) and r["n"] == sum(sizes[name] for name in r["names"])
        assert r["estimated_alone"] == sum(name in alone for name in r["names"])
        assert r["reliable_alone"] == sum(name in alone and alone[name]["reliable"] for name in r["names"])
        if len(r["names"]) == 1:
            own = alone[r["names"][0]]
            assert [r[c] for c in ESTIMATE_COLUMNS[1:]] == pytest.approx([own[c] for c in ESTIMATE_COLUMNS[1:]])


def test_refresh_answers_every_request_once_from_the_merged_store(spark, folder):
    got = landing.refresh_store_and_score_requests(spark, folder).collect()
    asked = {r["request_id"]: r for r in tables.price_requests(spark, folder).collect()}
    store = landing.estimate_store(spark, folder, "refreshed_estimates")
    merged = by_product(store.estimates())
    stored = by_product(tables.stored_estimates(spark, folder))
    assert set(stored) <= set(merged) and store.model_card().first()["data_sha256"] != "unknown"
    invalid = spark.read.parquet(f"{store.current_run()}/invalid_csv_records").collect()
    assert invalid and all(r["file_id"] is not None and r["record_no"] is not None and r["reason"] for r in invalid)
    assert len(got) == len(asked) == len({r["request_id"] for r in got})
    for r in got:
        product, change = asked[r["request_id"]]["product"], asked[r["request_id"]]["price_change"]
        reason = (
            "null_product" if product is None
            else "unknown_product" if product not in merged
            else "null_price_change" if change is None
            else None
        )
        assert r["rejection"] == reason
        if reason:
            assert all(r[c] is None for c in ("origin", "reliable", "elasticity", "classification", "new_price"))
        else:
            own = merged[product]
            assert (r["origin"], r["elasticity"]) == (own["origin"], own["elasticity"])
            assert r["new_price"] == pytest.approx(own["avg_price"] * max(0, 1 + change), abs=0.0051)


def test_one_changed_observation_changes_the_stored_fingerprint(spark, sf0001, scratch):
    rows = tables.observations(spark, sf0001)
    changed = rows.withColumn("demand", F.when(F.col("record_id") == 5, "123456").otherwise(F.col("demand")))
    prints = []
    for name, panel_rows in {"same": rows.repartition(3), "again": rows, "changed": changed}.items():
        panel_rows.write.parquet(f"{scratch}/{name}/price_observations.parquet")
        card = estimation.run_estimation(spark, f"{scratch}/{name}").model_card().first()
        prints.append(card["data_sha256"])
    assert prints[0] == prints[1] != prints[2] and "unknown" not in prints
