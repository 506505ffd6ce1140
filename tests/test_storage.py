"""Stored runs, reading with a clear failure, upserts and the model card."""

from __future__ import annotations

import json
import os

import pytest

from pricelens.operators import fit, panel
from pricelens.sources import storage
from tests.panels import known_panel


def _estimates(spark):
    return fit.estimate_products(panel.clean_observations(known_panel(spark)))


def test_store_round_trip_and_newest_run_wins(spark, scratch):
    store = storage.EstimateStore(spark, scratch)
    with pytest.raises(storage.NoStoredRunError):
        store.current_run()
    est = _estimates(spark)
    store.commit_estimates(est, created_at="2026-07-01T00:00:00+00:00")
    first = store.current_run()
    stored = store.estimates()
    assert stored.count() == 8
    assert {r["schema_version"] for r in stored.collect()} == {"1.0"}
    assert tuple(store.summary().first()) == (8, 6, 3, 75.0, -0.6735, 33.3)
    # A run that never publishes stays invisible.
    hidden = store.begin_run()
    est.where("product = 'steep'").write.parquet(f"{hidden}/estimates")
    assert store.current_run() == first
    store.commit_estimates(est.where("product = 'flat'"))
    assert store.estimates().count() == 1


def test_read_estimates_table_fails_clearly(spark, scratch):
    with pytest.raises(storage.NoStoredRunError, match="No stored estimates"):
        storage.read_estimates_table(spark, os.path.join(scratch, "missing"))
    storage.with_schema_version(_estimates(spark).where("false")).write.parquet(
        os.path.join(scratch, "empty")
    )
    with pytest.raises(storage.NoStoredRunError, match="holds no rows"):
        storage.read_estimates_table(spark, os.path.join(scratch, "empty"))


def test_model_card_json_keeps_nulls(spark, scratch):
    est = _estimates(spark)
    card = storage.model_card(est.where("not reliable"), created_at="2026-07-01T00:00:00+00:00")
    back = storage.write_model_card(card, os.path.join(scratch, "card")).first()
    assert back["summary"]["median_reliable_elasticity"] is None
    assert back["most_elastic"] == [] and back["least_elastic"] == []
    text = "".join(
        open(os.path.join(scratch, "card", f)).read()
        for f in os.listdir(os.path.join(scratch, "card"))
        if f.endswith(".json")
    )
    assert json.loads(text)["summary"]["median_reliable_elasticity"] is None
    full = storage.write_model_card(storage.model_card(est), os.path.join(scratch, "card2")).first()
    assert [e["product"] for e in full["most_elastic"]] == ["steep", "noisy", "gentle"]
    assert full["most_elastic"][0]["ci95"] == [-2.0, -2.0]


def test_upsert_replaces_and_keeps(spark):
    est = _estimates(spark)
    stored = storage.with_schema_version(est.where("product in ('steep', 'flat')"))
    fresh = est.where("product in ('steep', 'noisy')").withColumn("n", est["n"] + 1)
    merged = {r["product"]: (r["n"], r["origin"]) for r in storage.upsert(stored, fresh).collect()}
    assert merged == {"steep": (13, "new"), "noisy": (13, "new"), "flat": (12, "stored")}


def test_model_card_job_defaults_and_summary(spark, sf001):
    from pricelens.plans import serving

    card = serving.model_card(spark, sf001).first()
    assert (card["schema_version"], card["created_at"], card["dataset"], card["data_sha256"]) == (
        "1.0",
        "2026-07-01T00:00:00+00:00",
        "electronics-price-panel",
        "unknown",
    )
    summary = serving.summarize_stored_estimates(spark, sf001).first()
    assert tuple(card["summary"]) == tuple(summary)
    most = serving.most_elastic(spark, sf001).orderBy("rank").collect()
    assert [e["product"] for e in card["most_elastic"]] == [r["product"] for r in most]
    assert [e["ci95"] for e in card["most_elastic"]] == [[r["ci95_low"], r["ci95_high"]] for r in most]
