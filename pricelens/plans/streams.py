"""Streaming jobs over the tables of a folder.

Each job streams its input table, keeps its checkpoint and output in a
folder of its own under the session's shared working folder, and returns
the output once everything available has been processed. Running a job
again over the same folder resumes from its checkpoint: nothing is counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.fit import ESTIMATE_COLUMNS
from pricelens.plans.locations import output_folder
from pricelens.sources import storage, tables
from pricelens.streaming import jobs
from pricelens.streaming.sources import stream_path


def _settings(spark: SparkSession, folder: str, job: str) -> jobs.StreamSettings:
    return jobs.StreamSettings(output_folder(spark, folder, job))


def streaming_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product estimates kept current while observations stream in."""
    est = jobs.run_streaming_estimates(
        spark,
        stream_path(folder, tables.OBSERVATIONS),
        _settings(spark, folder, "streaming_estimates"),
    )
    return est.select(*ESTIMATE_COLUMNS)


def streaming_panel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-product raw and valid counts and distinct prices."""
    return jobs.run_streaming_panel_counts(
        spark,
        stream_path(folder, tables.OBSERVATIONS),
        _settings(spark, folder, "streaming_panel_counts"),
    )


def streaming_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid observation rows, with their reason, appended as they stream in."""
    return jobs.run_streaming_quarantine(
        spark,
        stream_path(folder, tables.OBSERVATIONS),
        _settings(spark, folder, "streaming_quarantine"),
    )


def streaming_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Records of landed CSV files, each file parsed once as it lands."""
    return jobs.run_streaming_csv_ingest(
        spark,
        stream_path(folder, tables.LANDED_FILES),
        _settings(spark, folder, "streaming_csv_ingest"),
    )


def streaming_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored as they stream in against the stored estimates."""
    stored = storage.read_estimates_table(
        spark, tables.table_path(folder, tables.STORED_ESTIMATES)
    )
    return jobs.run_streaming_request_scoring(
        spark,
        stream_path(folder, tables.PRICE_REQUESTS),
        stored,
        _settings(spark, folder, "streaming_request_scoring"),
    )


def windowed_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-product counts by seen_at, closing each day after three days of lateness."""
    return jobs.run_windowed_observation_counts(
        spark,
        stream_path(folder, tables.OBSERVATIONS),
        _settings(spark, folder, "windowed_observation_counts"),
    )
