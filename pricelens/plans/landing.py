"""Jobs over the CSV files landed in the landing area.

``stage_raw_files`` copies each readable file's bytes into a raw zone once;
``estimate_from_csv_drops`` runs the whole path from staged bytes to stored
estimates. Parsing happens once per job: its output is written to the job's
folder and every later step reads that, so the Python parser never runs
twice over the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import fit, panel, requests
from pricelens.operators.fit import ESTIMATE_COLUMNS
from pricelens.plans.locations import estimate_store, new_run_folder, output_folder
from pricelens.session import stored
from pricelens.sources import csv_files, landed, tables
from pricelens.sources.storage import EstimateStore, upsert


# What makes a staged file the same as a landed one.
STAGED_KEY = ["file_id", "sha256"]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in whatever store it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def raw_zone(spark: SparkSession, folder: str) -> str:
    """The raw zone of a folder's landed files, shared by all jobs."""
    return output_folder(spark, folder, "raw_zone")


def scan_csv_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observation records parsed from every readable, well-formed landed file.

    The files are parsed once into the job's folder; the files rejected for
    a record longer than their header are written beside the records.
    """
    out = new_run_folder(spark, folder, "csv_scan")
    files = tables.landed_files(spark, folder)
    landed.parse_landed_files(files).write.mode("errorifexists").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    rejected = landed.rejected_files(parsed).join(files.select("file_id", "path"), "file_id")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected_files")
    return parsed.where(F.col("record_no").isNotNull()).select(*landed.RECORD_COLUMNS)


def source_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of every landed file, or 'unknown' when its bytes are missing."""
    return landed.source_fingerprint(tables.landed_files(spark, folder))


def duplicate_file_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose bytes repeat an earlier-landed file."""
    return landed.duplicate_file_drops(landed.file_digests(tables.landed_files(spark, folder)))


def csv_drop_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: status and record counts."""
    return landed.load_report(tables.landed_files(spark, folder))


def stage_files(spark: SparkSession, files: DataFrame, zone: str, force: bool = False) -> DataFrame:
    """Copy each readable file into a raw zone once; return the staged files.

    Staged files form a generation, which is published through the zone's
    manifest before anything is written to it. Every staging, the first one
    included, appends the files that the current generation lacks, matched on
    id and digest, in one committed Spark job. So a rerun after a stop stages
    exactly what is missing, a file whose bytes changed is staged again, and
    nothing staged is deleted or overwritten. Only ids and digests are joined,
    so no file's bytes are shuffled. ``force`` starts a new generation. Only files that ``files`` still holds, with their present
    bytes, are returned. Files without content are written to a ``missing``
    report of this staging instead.
    """
    generations = EstimateStore(spark, zone)
    stamp = generations.begin_run("missing").rsplit("/", 1)[-1]
    digests = stored(landed.file_digests(files))
    landed.missing_content(digests).write.mode("errorifexists").parquet(f"{zone}/missing/{stamp}")
    readable = files.where(F.col("content").isNotNull()).select(
        "file_id",
        "path",
        "landed_at",
        F.octet_length("content").cast("bigint").alias("bytes"),
        landed.sha256_hex(F.col("content")).alias("sha256"),
        "content",
    )
    if force or not generations.has_run():
        generations.publish(generations.begin_run("staged"))
    path = f"{generations.current_run()}/files"
    staged = spark.read.schema(readable.schema).option("ignoreMissingFiles", True)
    current = digests.where(F.col("sha256").isNotNull()).select(*STAGED_KEY)
    wanted = readable
    if exists(spark, path):
        wanted = landed.only_files(readable, current.join(staged.parquet(path), STAGED_KEY, "left_anti"))
    wanted.write.mode("append").parquet(path)
    return landed.only_files(staged.parquet(path), current)


def stage_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every readable landed file once; manifest of id, path, time, size, digest."""
    staged = stage_files(spark, tables.landed_files(spark, folder), raw_zone(spark, folder))
    return staged.select("file_id", "path", "landed_at", "bytes", "sha256")


def load_csv_drops(spark: SparkSession, folder: str, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage the landed files and parse each different content once; the parsed records are kept in ``run``.

    Returns the records of loaded files, the digests of those files, and a
    report that names unreadable, repeated and rejected files.
    """
    staged = stage_files(spark, tables.landed_files(spark, folder), raw_zone(spark, folder))
    digests = stored(staged.drop("content"))
    first = landed.only_files(staged, landed.first_drops(digests))
    landed.parse_landed_files(first).write.mode("errorifexists").parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    # Digests of all landed files without reading their bytes again: metadata
    # of every file, with size and digest taken from the staged copy.
    all_files = tables.landed_files(spark, folder).select("file_id", "path", "landed_at")
    all_digests = all_files.join(digests.select("file_id", "bytes", "sha256"), "file_id", "left")
    report = landed.load_report(all_files, parsed, all_digests)
    loaded = digests.join(report.where("status = 'loaded'").select("file_id"), "file_id", "left_semi")
    records = parsed.where(F.col("record_no").isNotNull()).select(*landed.RECORD_COLUMNS)
    return records, loaded, report


def estimate_from_csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job from landed CSV bytes to stored estimates.

    Stage each file once, parse the staged bytes once (written to the job's
    folder), set aside unreadable, repeated and rejected files in a load
    report, clean and qualify the records of loaded files, fit every
    product, and store estimates, summary and model card as one run.
    """
    records, loaded, report = load_csv_drops(spark, folder, new_run_folder(spark, folder, "csv_drops"))
    store = estimate_store(spark, folder, "csv_estimates")
    store.commit_estimates(
        fit.estimate_products(panel.clean_records(records)),
        data_sha256=landed.combined_fingerprint(loaded),
        extra={"load_report": report},
    )
    return store.estimates().select(*ESTIMATE_COLUMNS)


def refresh_store_and_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Whole production cycle: estimate, merge into the stored estimates, answer every price request.

    Observations and the records of loaded CSV files are estimated together.
    Invalid observations, invalid CSV records and the load report are stored with the run, whose
    model card carries a fingerprint of both sources. The merged store becomes
    current only when complete, and requests are answered from it.
    """
    records, loaded, report = load_csv_drops(spark, folder, new_run_folder(spark, folder, "refresh"))
    seen = tables.observations(spark, folder)
    columns = ["product", "category", "price", "demand"]
    cleaned = panel.clean_records(seen.select(columns).unionByName(records.select(columns)))
    reason = panel.rejection_reason(F.col("product"), F.col("price"), F.col("demand")).alias("reason")
    invalid_records = records.select("file_id", "record_no", "product", "price", "demand", reason).where("reason IS NOT NULL")
    store = estimate_store(spark, folder, "refreshed_estimates")
    store.commit_estimates(
        upsert(tables.stored_estimates(spark, folder), fit.estimate_products(cleaned)),
        data_sha256=landed.combined_fingerprint(landed.row_digests(seen).unionByName(loaded.select("sha256"))),
        extra={
            "load_report": report,
            "invalid_rows": panel.quarantine_invalid_rows(seen),
            "invalid_csv_records": invalid_records,
        },
    )
    return requests.answer_requests(tables.price_requests(spark, folder), store.estimates())


def estimate_csv_files(
    spark: SparkSession,
    path: str,
    product: str = "product",
    price: str = "price",
    demand: str = "demand",
    category: str | None = "category",
) -> DataFrame:
    """Whole job from a folder of CSV files with headers, or one such file, to stored estimates.

    Columns are found by name in each file, so files may order them
    differently; without a category column the category is empty. The stored
    run's model card carries a fingerprint of all files. Fails when the path
    holds no file.
    """
    if spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").isEmpty():
        raise FileNotFoundError(f"No CSV file in {path}")
    run = new_run_folder(spark, path, "csv_files")
    csv_files.describe_csv_files(spark, path).write.mode("errorifexists").parquet(f"{run}/files")
    files = spark.read.parquet(f"{run}/files")
    parsed = csv_files.read_csv_records(spark, files, (product, category, price, demand))
    parsed.write.mode("errorifexists").parquet(f"{run}/parsed")
    records = spark.read.parquet(f"{run}/parsed")
    fingerprint = landed.combined_fingerprint(files)
    store = estimate_store(spark, path, "csv_estimates")
    store.commit_estimates(fit.estimate_products(panel.clean_records(records)), data_sha256=fingerprint)
    return store.estimates().select(*ESTIMATE_COLUMNS)
