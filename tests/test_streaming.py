"""Streaming jobs give the batch result whatever the batching, and resume without double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.operators import fit, panel, requests
from pricelens.sources import landed, storage, tables
from pricelens.streaming import jobs
from pricelens.streaming.sources import VersionedTable
from tests.sql_compare import _norm


def _split(spark, folder, name, out, order, parts=4):
    """Write a table as several files in arrival order (a test arrangement of real rows)."""
    df = tables.read_table(spark, folder, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(out, f"part{p}")
        )
    return os.path.join(out, "part*")


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def test_streaming_estimates_equal_batch_and_resume(spark, sf0001, scratch):
    source = _split(spark, sf0001, tables.OBSERVATIONS, os.path.join(scratch, "in"), ["ingested_at", "record_id"])
    settings = jobs.StreamSettings(os.path.join(scratch, "job"), max_files_per_trigger=1)
    streamed = jobs.run_streaming_estimates(spark, source, settings)
    batch = fit.estimate_products(panel.clean_observations(tables.observations(spark, sf0001)))
    cols = list(fit.ESTIMATE_COLUMNS)
    assert _rows(streamed.select(*cols), cols) == _rows(batch, cols)
    again = jobs.run_streaming_estimates(spark, source, settings)
    assert _rows(again.select(*cols), cols) == _rows(batch, cols)


def test_streaming_quarantine_and_counts(spark, sf0001, scratch):
    source = _split(spark, sf0001, tables.OBSERVATIONS, os.path.join(scratch, "in"), ["ingested_at", "record_id"])
    obs = tables.observations(spark, sf0001)
    q = jobs.run_streaming_quarantine(spark, source, jobs.StreamSettings(os.path.join(scratch, "q"), 1))
    cols = ["record_id", "product", "price", "demand", "reason"]
    assert _rows(q, cols) == _rows(panel.quarantine_invalid_rows(obs), cols)
    q2 = jobs.run_streaming_quarantine(spark, source, jobs.StreamSettings(os.path.join(scratch, "q"), 1))
    assert q2.count() == q.count()
    counts = jobs.run_streaming_panel_counts(spark, source, jobs.StreamSettings(os.path.join(scratch, "c"), 1))
    raw = obs.where("product is not null").groupBy("product").count()
    report = panel.qualification_report(panel.clean_observations(obs))
    expected = {
        r["product"]: (r["count"], 0, 0, False) for r in raw.collect()
    }
    for r in report.collect():
        expected[r["product"]] = (expected[r["product"]][0], r["rows"], r["distinct_prices"], r["qualifies"])
    got = {r["product"]: (r["raw_rows"], r["valid_rows"], r["distinct_prices"], r["qualifies"]) for r in counts.collect()}
    assert got == expected


def test_streaming_request_scoring(spark, sf001, scratch):
    source = _split(spark, sf001, tables.PRICE_REQUESTS, os.path.join(scratch, "in"), ["requested_at", "request_id"])
    stored = storage.read_estimates_table(spark, tables.table_path(sf001, tables.STORED_ESTIMATES))
    settings = jobs.StreamSettings(os.path.join(scratch, "s"), 1)
    got = jobs.run_streaming_request_scoring(spark, source, stored, settings)
    want = requests.score_requests(tables.price_requests(spark, sf001), stored)
    cols = list(requests.SCORED_COLUMNS)
    assert _rows(got, cols) == _rows(want, cols)
    assert got.select("request_id").distinct().count() == got.count()
    again = jobs.run_streaming_request_scoring(spark, source, stored, settings)
    assert _rows(again, cols) == _rows(want, cols)


def test_streaming_csv_ingest(spark, sf001, scratch):
    source = _split(spark, sf001, tables.LANDED_FILES, os.path.join(scratch, "in"), ["landed_at", "file_id"])
    settings = jobs.StreamSettings(os.path.join(scratch, "i"), 1)
    got = jobs.run_streaming_csv_ingest(spark, source, settings)
    want = landed.loaded_records(tables.landed_files(spark, sf001))
    cols = list(landed.RECORD_COLUMNS)
    assert _rows(got, cols) == _rows(want, cols)
    again = jobs.run_streaming_csv_ingest(spark, source, settings)
    assert _rows(again, cols) == _rows(want, cols)


def test_streaming_estimates_resume_after_new_files(spark, sf0001, scratch):
    obs = tables.observations(spark, sf0001)
    ranked = obs.withColumn("_part", F.ntile(4).over(Window.orderBy("ingested_at", "record_id")))
    landing = os.path.join(scratch, "landing")

    def land(parts):
        for p in parts:
            ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
                os.path.join(landing, f"part{p}")
            )

    settings = jobs.StreamSettings(os.path.join(scratch, "job"), max_files_per_trigger=1)
    source = os.path.join(landing, "part*")
    land([1, 2])
    first = jobs.run_streaming_estimates(spark, source, settings)
    land([3, 4])
    final = jobs.run_streaming_estimates(spark, source, settings)
    cols = list(fit.ESTIMATE_COLUMNS)
    batch = fit.estimate_products(panel.clean_observations(obs))
    assert _rows(final.select(*cols), cols) == _rows(batch, cols)
    assert first.count() <= final.count()


def test_windowed_counts_drop_only_late_rows(spark, scratch):
    """Seven files, each ten days on, and each with one row of the first day."""
    source = os.path.join(scratch, "in")
    for i in range(7):
        days = [10 * i] * 3 + [0]
        rows = spark.createDataFrame([(i, d) for d in days], "record_id long, day int").select(
            "record_id", F.lit("p").alias("product"), F.timestamp_seconds(F.col("day") * 86_400 + 1_704_067_200).alias("seen_at")
        )
        rows.coalesce(1).write.mode("append").parquet(source)
    settings = jobs.StreamSettings(os.path.join(scratch, "w"), max_files_per_trigger=1)
    counts = jobs.run_windowed_observation_counts(spark, source, settings, lateness="3 days")
    late = spark.read.parquet(os.path.join(scratch, "w", "late_rows"))
    until = late.agg(F.max("until")).first()[0]
    seen = spark.read.parquet(source)
    still_open = seen.where((F.floor(F.unix_seconds("seen_at") / 86_400) + 1) * 86_400 > until).count()
    counted = counts.agg(F.sum("observations")).first()[0]
    dropped = late.where(F.col("until") == until).agg(F.sum("rows_late")).first()[0]
    assert still_open == 3 and counted >= 18 and dropped >= 4
    assert counted + dropped + still_open == seen.count()


def test_versioned_table_writes_changes_and_keeps_the_newest_row(spark, scratch):
    table = VersionedTable(spark, scratch, ("key",), compact_every=3)
    assert table.current() is None
    expected = {}
    for batch in [0, 1, 1, 2, 3, 4]:  # one micro-batch is replayed
        rows = [(key, f"{key} of {batch}") for key in (None, "all", f"only {batch}")]
        expected |= dict(rows)
        table.upsert(spark.createDataFrame(rows, "key string, value string"), batch)
        assert {r["key"]: r["value"] for r in table.current().collect()} == expected
    newest = table.store.current_run()
    assert spark.read.parquet(f"{newest}/table").count() == 3
    assert len(table.store.runs_since("full")) == 3
