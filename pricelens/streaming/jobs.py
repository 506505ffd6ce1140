"""Structured Streaming jobs.

Every job reads its input as a file stream, keeps its progress in a
checkpoint folder and writes its output so that a restart after a stop
neither loses nor repeats rows:

* stateful aggregates live in Spark's state store (checkpointed) and the
  rows of their changed keys are folded into a ``VersionedTable`` per
  micro-batch;
* row outputs go to a Parquet file sink, whose commit log makes appends
  exactly-once, or to a per-micro-batch folder; a micro-batch replayed by
  the same query after a restart rewrites its own folder with the same rows.

Each ``run_*`` function processes everything available (``availableNow``)
and returns the output table as stored.
"""

from __future__ import annotations

from datetime import datetime

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.numeric import parse_decimal
from pricelens.operators import panel, requests
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings
from pricelens.sources import landed
from pricelens.operators.fit import estimates_from_statistics
from pricelens.streaming.sources import VersionedTable, read_stream

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("demand", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("price_change", T.DoubleType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


@dataclass(frozen=True)
class StreamSettings:
    """Where a streaming job keeps its progress and output, and how much it reads per batch."""

    work: str
    max_files_per_trigger: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.work}/output"


def _run(writer, settings: StreamSettings):
    query = (
        writer.option("checkpointLocation", settings.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def product_state_aggregates() -> list:
    """Per-product streaming state: everything the fit needs, mergeable across micro-batches.

    The centred co-moments (``regr_*``), means, extremes and the category
    mode are ordinary aggregates that Spark's state store merges batch
    after batch; the distinct prices are kept as the set of the product's
    prices (bounded by its price points, not its rows), since distinct
    counts are not mergeable.
    """
    x = F.log(F.col("price"))
    y = F.log(F.col("demand"))
    return [
        F.count(F.lit(1)).alias("n"),
        F.size(F.collect_set("price")).cast("bigint").alias("distinct_prices"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.avg("price").alias("mean_price"),
        F.avg("demand").alias("mean_demand"),
        F.min("demand").alias("min_demand"),
        F.max("demand").alias("max_demand"),
        F.mode("category", True).alias("modal_category"),
    ]


def run_streaming_estimates(
    spark: SparkSession,
    source: str,
    settings: StreamSettings,
    estimation: EstimationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Keep per-product estimates current while observation rows stream in.

    The state is one row of fit statistics per product (Spark streaming
    aggregation, update mode), so each micro-batch emits only the products
    its rows touched. Their estimates are recomputed from the merged state
    and replace the stored ones; a product that qualifies keeps qualifying,
    since its rows and prices only grow. Rows are never dropped for
    lateness: no watermark is used.
    """
    stream = read_stream(spark, source, OBSERVATION_SCHEMA, settings.max_files_per_trigger)
    stats = panel.clean_observations(stream).groupBy("product").agg(*product_state_aggregates())
    table = VersionedTable(spark, f"{settings.work}/estimates", ("product",))

    def fold(batch: DataFrame, batch_id: int) -> None:
        table.upsert(estimates_from_statistics(batch, estimation), batch_id)

    _run(stats.writeStream.outputMode("update").foreachBatch(fold), settings)
    current = table.current()
    if current is None:
        return estimates_from_statistics(spark.createDataFrame([], stats.schema), estimation)
    return current


def run_streaming_panel_counts(
    spark: SparkSession,
    source: str,
    settings: StreamSettings,
    estimation: EstimationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Running per-product raw and valid row counts and distinct valid prices.

    The streaming state is one row per product (its counts and the set of
    its valid prices); each micro-batch republishes only the products it
    touched.
    """
    stream = read_stream(spark, source, OBSERVATION_SCHEMA, settings.max_files_per_trigger)
    price = parse_decimal(F.col("price"))
    valid = (price > 0) & (parse_decimal(F.col("demand")) > 0)
    counts = (
        stream.where(F.col("product").isNotNull())
        .select("product", F.when(valid, price).alias("valid_price"))
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count("valid_price").alias("valid_rows"),
            F.size(F.collect_set("valid_price")).cast("bigint").alias("distinct_prices"),
        )
    )
    table = VersionedTable(spark, f"{settings.work}/counts", ("product",))
    _run(
        counts.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: table.upsert(with_qualifies(batch, estimation), batch_id)
        ),
        settings,
    )
    current = table.current()
    if current is None:
        empty = spark.createDataFrame(
            [], "product string, raw_rows bigint, valid_rows bigint, distinct_prices bigint"
        )
        return with_qualifies(empty, estimation)
    return current


def with_qualifies(
    counts: DataFrame, estimation: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per-product counts with ``qualifies`` (enough valid rows and distinct prices)."""
    return counts.select(
        "product",
        "raw_rows",
        "valid_rows",
        "distinct_prices",
        (
            (F.col("valid_rows") >= estimation.min_observations)
            & (F.col("distinct_prices") >= estimation.min_price_points)
        ).alias("qualifies"),
    )


def run_streaming_quarantine(spark: SparkSession, source: str, settings: StreamSettings) -> DataFrame:
    """Append every invalid observation row, with its reason, to a quarantine table."""
    stream = read_stream(spark, source, OBSERVATION_SCHEMA, settings.max_files_per_trigger)
    rejected = panel.quarantine_invalid_rows(stream)
    _run(
        rejected.writeStream.format("parquet").outputMode("append").option(
            "path", settings.output
        ),
        settings,
    )
    return spark.read.schema(
        "record_id bigint, product string, price string, demand string, reason string"
    ).parquet(settings.output)


def run_streaming_request_scoring(
    spark: SparkSession, source: str, estimates: DataFrame, settings: StreamSettings
) -> DataFrame:
    """Score requests as they stream in against fixed estimates.

    Streaming ``dropDuplicates`` on request_id keeps each id once across
    batches and restarts (its state is checkpointed); each micro-batch
    writes its scored and unscored requests to folders named by the batch,
    which a replay overwrites.
    """
    stream = read_stream(spark, source, REQUEST_SCHEMA, settings.max_files_per_trigger)
    unique = stream.dropDuplicates(["request_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        requests.score_requests(batch, estimates).write.mode("overwrite").parquet(
            f"{settings.output}/scored/batch_id={batch_id}"
        )
        requests.request_rejections(batch, estimates).write.mode("overwrite").parquet(
            f"{settings.output}/unscored/batch_id={batch_id}"
        )
        batch.unpersist()

    _run(unique.writeStream.foreachBatch(score), settings)
    try:
        scored = spark.read.parquet(f"{settings.output}/scored")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], _scored_schema())
        raise
    return scored.select(*requests.SCORED_COLUMNS)


def _scored_schema() -> str:
    return (
        "request_id bigint, product string, price_change double, elasticity double, "
        "classification string, new_price double, demand_change_pct double, "
        "revenue_change_pct double"
    )


def run_streaming_csv_ingest(spark: SparkSession, source: str, settings: StreamSettings) -> DataFrame:
    """Parse landed CSV files as they arrive and append records of loaded files.

    Per micro-batch: digest the files, keep the first of each content (by
    landing time, then id) that no earlier batch has seen, parse those once,
    and write records and a per-file status report to folders named by the
    batch. Digests seen in earlier batches come from those reports, so a
    replayed batch reads exactly what it read the first time.
    """
    stream = read_stream(spark, source, LANDED_SCHEMA, settings.max_files_per_trigger)
    report_path = f"{settings.output}/report"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        digests = landed.file_digests(batch)
        try:
            seen = (
                spark.read.parquet(report_path)
                .where(F.col("batch_id") < batch_id)
                .where(F.col("sha256").isNotNull())
                .select("sha256")
                .distinct()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            seen = spark.createDataFrame([], "sha256 string")
        in_batch_dups = landed.duplicate_file_drops(digests).select("file_id")
        earlier = digests.join(seen, "sha256", "left_semi").select("file_id")
        repeated = in_batch_dups.unionByName(earlier).distinct()
        fresh = landed.only_files(batch, digests.select("file_id").join(repeated, "file_id", "left_anti"))
        parsed = landed.parse_landed_files(fresh).persist()
        parsed.where(F.col("record_no").isNotNull()).select(*landed.RECORD_COLUMNS).write.mode(
            "overwrite"
        ).parquet(f"{settings.output}/records/batch_id={batch_id}")
        outcome = parsed.where(F.col("record_no").isNull()).select("file_id", "file_outcome")
        status = (
            F.when(F.col("sha256").isNull(), F.lit("unreadable"))
            .when(F.col("_repeated").isNotNull(), F.lit("duplicate"))
            .when(F.col("file_outcome") == landed.REJECTED, F.lit("rejected"))
            .otherwise(F.lit("loaded"))
        )
        digests.join(
            repeated.withColumn("_repeated", F.lit(True)), "file_id", "left"
        ).join(outcome, "file_id", "left").select(
            "file_id", "path", "sha256", status.alias("status")
        ).write.mode("overwrite").parquet(f"{report_path}/batch_id={batch_id}")
        parsed.unpersist()
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(ingest), settings)
    try:
        records = spark.read.parquet(f"{settings.output}/records")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], landed.PARSE_SCHEMA).select(*landed.RECORD_COLUMNS)
        raise
    return records.select(*landed.RECORD_COLUMNS)


def _seen_date() -> F.Column:
    """The UTC day of ``seen_at``."""
    return F.date_from_unix_date(F.floor(F.unix_micros("seen_at") / F.lit(86_400_000_000)).cast("int"))


def record_late_rows(
    spark: SparkSession, source: str, counts: DataFrame, watermark: str, folder: str
) -> None:
    """Per closed day and product, the rows that arrived too late to be counted.

    What the source holds for days that ended before ``watermark``, less what
    was counted: exact for any number of micro-batches, also after a restart.
    One record for each watermark, named for it in seconds.
    """
    until = int(datetime.fromisoformat(watermark.replace("Z", "+00:00")).timestamp())
    rows = spark.read.schema(OBSERVATION_SCHEMA).parquet(source)
    closed = F.unix_seconds(F.timestamp_seconds((F.unix_date("seen_date") + 1) * 86_400)) <= until
    landed_rows = rows.groupBy(_seen_date().alias("seen_date"), "product").agg(F.count("*").alias("landed")).where(closed)
    counted = counts.select(F.col("seen_date").alias("day"), F.col("product").alias("counted_product"), "observations")
    same = (F.col("seen_date") == F.col("day")) & F.col("product").eqNullSafe(F.col("counted_product"))
    late = F.col("landed") - F.coalesce("observations", F.lit(0))
    landed_rows.join(counted, same, "left").select("seen_date", "product", late.alias("rows_late")).where(
        "rows_late > 0"
    ).write.mode("ignore").parquet(f"{folder}/until={until}")


def run_windowed_observation_counts(
    spark: SparkSession,
    source: str,
    settings: StreamSettings,
    lateness: str = "3 days",
) -> DataFrame:
    """Daily observation counts per product by seen_at, from a stream.

    A day closes once the watermark (the latest seen_at minus ``lateness``)
    passes its end; its count is then appended once, and rows arriving after
    that are dropped as too late (counted per day and product in ``late_rows``
    beside the output). State is one counter per open day and product.
    """
    stream = read_stream(spark, source, OBSERVATION_SCHEMA, settings.max_files_per_trigger)
    daily = (
        stream.withWatermark("seen_at", lateness)
        .groupBy(F.window("seen_at", "1 day").alias("day"), "product")
        .agg(F.count(F.lit(1)).alias("observations"))
        .select(
            F.date_from_unix_date(
                F.floor(F.unix_micros(F.col("day.start")) / F.lit(86_400_000_000)).cast("int")
            ).alias("seen_date"),
            "product",
            "observations",
        )
    )
    query = _run(
        daily.writeStream.format("parquet").outputMode("append").option("path", settings.output),
        settings,
    )
    counts = spark.read.schema("seen_date date, product string, observations bigint").parquet(
        settings.output
    )
    watermark = (query.lastProgress or {}).get("eventTime", {}).get("watermark")
    if watermark:
        record_late_rows(spark, source, counts, watermark, f"{settings.work}/late_rows")
    return counts
