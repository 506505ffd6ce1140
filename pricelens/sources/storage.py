"""Stored estimation runs and the model card.

A store is a folder holding one sub-folder per run (estimates, summary and
model card) and an append-only manifest table. A run's tables are written
first; the run becomes current only when its manifest row is appended, which
is one committed Spark job. A run stopped halfway therefore never becomes
visible, and readers always see one complete run. Older runs are left in
place; the newest manifest row wins.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.catalogue import SUMMARY_COLUMNS, catalogue_summary, ranked_reliable
from pricelens.operators.fit import ESTIMATE_COLUMNS
from pricelens.settings import SCHEMA_VERSION

PROBLEM = "per-product price elasticity (log-log demand regression)"
DEFAULT_DATASET = "electronics-price-panel"
UNKNOWN_DIGEST = "unknown"

STORED_COLUMNS = (*ESTIMATE_COLUMNS, "schema_version")

SUMMARY_TYPE = T.StructType(
    [
        T.StructField("total_products", T.LongType()),
        T.StructField("well_fit_products", T.LongType()),
        T.StructField("reliable_products", T.LongType()),
        T.StructField("pct_negative_sign", T.DoubleType()),
        T.StructField("median_reliable_elasticity", T.DoubleType()),
        T.StructField("pct_elastic_among_reliable", T.DoubleType()),
    ]
)

CARD_ENTRY_TYPE = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("elasticity", T.DoubleType()),
        T.StructField("ci95", T.ArrayType(T.DoubleType())),
        T.StructField("r2", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("avg_demand", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("well_fit", T.BooleanType()),
        T.StructField("elastic", T.BooleanType()),
        T.StructField("reliable", T.BooleanType()),
    ]
)

CARD_TYPE = T.StructType(
    [
        T.StructField("schema_version", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("data_sha256", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("summary", SUMMARY_TYPE),
        T.StructField("most_elastic", T.ArrayType(CARD_ENTRY_TYPE)),
        T.StructField("least_elastic", T.ArrayType(CARD_ENTRY_TYPE)),
    ]
)

MANIFEST_TYPE = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("sequence", T.LongType()),
    ]
)


class NoStoredRunError(FileNotFoundError):
    """Raised when a store holds no committed run."""


def utc_now_text() -> str:
    """Current UTC time as ISO-8601 text to the second, with offset."""
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def with_schema_version(estimates: DataFrame) -> DataFrame:
    """The estimate columns in stored order, tagged with the schema version.

    A merged table keeps its ``origin`` column.
    """
    origin = [c for c in estimates.columns if c == "origin"]
    return estimates.select(*ESTIMATE_COLUMNS, F.lit(SCHEMA_VERSION).alias("schema_version"), *origin)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """``df`` unchanged, or a clear error when it has no row (reads one row at most)."""
    if df.isEmpty():
        raise NoStoredRunError(f"{what} holds no rows; run the estimation job first.")
    return df


def read_estimates_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored estimates table, failing clearly when it is missing or empty."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NoStoredRunError(
                f"No stored estimates at {path}; run the estimation job first."
            ) from exc
        raise
    return require_rows(df, f"The stored estimates at {path}")


# -- model card --------------------------------------------------------------


def _card_entry(rank_col: str = "rank"):
    return F.struct(
        F.col(rank_col).alias("rank"),
        F.struct(
            "product",
            "elasticity",
            F.array("ci95_low", "ci95_high").alias("ci95"),
            "r2",
            "n",
            "avg_price",
            "avg_demand",
            "category",
            "well_fit",
            "elastic",
            "reliable",
        ).alias("entry"),
    )


def model_card(
    estimates: DataFrame,
    created_at: str | None = None,
    dataset: str = DEFAULT_DATASET,
    data_sha256: str = UNKNOWN_DIGEST,
    k: int = 5,
) -> DataFrame:
    """The run record as one nested row.

    The summary (one row) and the two rankings (k rows each) are tagged and
    unioned, then folded by one global aggregate over at most 2k + 1 rows;
    no cross join and no collection of the catalogue.
    """
    created = created_at or utc_now_text()
    est = estimates.select(
        "product",
        "elasticity",
        "ci95_low",
        "ci95_high",
        "r2",
        "n",
        "avg_price",
        "avg_demand",
        "category",
        "well_fit",
        "elastic",
        "reliable",
    )
    summary = catalogue_summary(est).select(
        F.lit("summary").alias("part"),
        F.struct(*SUMMARY_COLUMNS).alias("summary"),
        F.lit(None).cast(T.StructType([T.StructField("rank", T.IntegerType()),
                                       T.StructField("entry", CARD_ENTRY_TYPE)])).alias("item"),
    )

    def ranking(ranked: DataFrame, part: str) -> DataFrame:
        return ranked.select(
            F.lit(part).alias("part"),
            F.lit(None).cast(SUMMARY_TYPE).alias("summary"),
            _card_entry().alias("item"),
        )

    parts = summary.unionByName(ranking(ranked_reliable(est, k, True), "most")).unionByName(
        ranking(ranked_reliable(est, k, False), "least")
    )

    def entries(part: str):
        items = F.sort_array(F.collect_list(F.when(F.col("part") == part, F.col("item"))))
        return F.transform(items, lambda it: it.getField("entry"))

    folded = parts.agg(
        F.max(F.when(F.col("part") == "summary", F.col("summary"))).alias("summary"),
        entries("most").alias("most_elastic"),
        entries("least").alias("least_elastic"),
    )
    return folded.select(
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(created).alias("created_at"),
        F.lit(dataset).alias("dataset"),
        F.lit(data_sha256).alias("data_sha256"),
        F.lit(PROBLEM).alias("problem"),
        F.col("summary").cast(SUMMARY_TYPE).alias("summary"),
        F.col("most_elastic").cast(T.ArrayType(CARD_ENTRY_TYPE)).alias("most_elastic"),
        F.col("least_elastic").cast(T.ArrayType(CARD_ENTRY_TYPE)).alias("least_elastic"),
    )


def write_model_card(card: DataFrame, path: str) -> DataFrame:
    """Write the card as a JSON document (null fields kept) and read it back."""
    card.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return card.sparkSession.read.schema(CARD_TYPE).json(path)


# -- stores --------------------------------------------------------------------


class EstimateStore:
    """A folder of committed estimation runs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def has_run(self) -> bool:
        """Whether any run has been published."""
        manifest = self._manifest()
        return manifest is not None and not manifest.isEmpty()

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_TYPE).parquet(self.manifest_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current_run(self) -> str:
        """Folder of the newest committed run."""
        manifest = self._manifest()
        latest = (
            manifest.orderBy(F.col("sequence").desc(), F.col("committed_at").desc()).first()
            if manifest is not None
            else None
        )
        if latest is None:
            raise NoStoredRunError(
                f"No estimation run has been stored under {self.root}; run the estimation job first."
            )
        return latest["path"]

    def runs_since(self, label: str) -> list[str]:
        """Folders of the newest run whose name starts with ``label`` and of all published after it."""
        manifest = self._manifest()
        start = manifest.where(F.col("run_id").startswith(label)).agg(F.max("sequence")).first()[0]
        later = manifest.where(F.col("sequence") >= (start or 0)).orderBy("sequence")
        return [row["path"] for row in later.select("path").collect()]

    def begin_run(self, label: str = "") -> str:
        """Folder for a new run's tables; invisible to readers until published."""
        stamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        run_id = f"{label}-{stamp}" if label else stamp
        return f"{self.root}/runs/{run_id}"

    def publish(self, path: str) -> str:
        """Make a fully written run current by appending its manifest row."""
        run_id = path.rstrip("/").rsplit("/", 1)[-1]
        now = datetime.now(timezone.utc)
        row = self.spark.createDataFrame(
            [(run_id, path, now, time.time_ns())], MANIFEST_TYPE
        )
        row.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return path

    def commit_estimates(
        self,
        estimates: DataFrame,
        created_at: str | None = None,
        dataset: str = DEFAULT_DATASET,
        data_sha256: str = UNKNOWN_DIGEST,
        extra: dict[str, DataFrame] | None = None,
    ) -> str:
        """Store a run: estimates (with schema version), summary and model card.

        The estimates are computed and written once; the summary and the card
        are then derived from the written table, not from the fit again.
        """
        path = self.begin_run()
        with_schema_version(estimates).write.mode("errorifexists").parquet(f"{path}/estimates")
        written = self.spark.read.parquet(f"{path}/estimates")
        catalogue_summary(written).coalesce(1).write.mode("errorifexists").parquet(f"{path}/summary")
        write_model_card(
            model_card(written, created_at, dataset, data_sha256), f"{path}/model_card"
        )
        for name, df in (extra or {}).items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
        return self.publish(path)

    def estimates(self) -> DataFrame:
        """Estimates of the current run (may be empty when nothing qualified)."""
        return self.spark.read.parquet(f"{self.current_run()}/estimates")

    def summary(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.current_run()}/summary")

    def model_card(self) -> DataFrame:
        return self.spark.read.schema(CARD_TYPE).json(f"{self.current_run()}/model_card")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.current_run()}/{name}")


def upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge a fresh run into stored estimates: fresh rows replace stored ones.

    Stored products absent from the fresh run are kept unchanged. One full
    outer join on product; ``origin`` says which side a row came from.
    """
    new = with_schema_version(fresh).select(
        *[F.col(c).alias(f"n_{c}") for c in STORED_COLUMNS], F.lit(True).alias("_fresh")
    )
    old = stored.select(*[F.col(c).alias(f"o_{c}") for c in STORED_COLUMNS])
    joined = old.join(new, F.col("o_product") == F.col("n_product"), "full_outer")
    fresh_row = F.col("_fresh").isNotNull()
    cols = [
        F.when(fresh_row, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c)
        for c in STORED_COLUMNS
        if c != "schema_version"
    ]
    return joined.select(
        *cols,
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.when(fresh_row, F.lit("new")).otherwise(F.lit("stored")).alias("origin"),
    )
