"""Streaming sources and versioned state tables.

Streams read Parquet files from a folder (or a single table file) in the
order they arrive. ``VersionedTable`` keeps the current content of a keyed
table that a streaming aggregation updates: each micro-batch writes only the rows
it changed and publishes them through an append-only manifest, so a replayed
micro-batch (after a restart) repeats its rows instead of double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.sources.storage import EstimateStore

BATCH = "_batch"  # the micro-batch that wrote a row
FULL_COPY = "full"  # starts the name of a run that holds every key


def stream_path(folder: str, name: str) -> str:
    """Stream source path of table ``name`` in ``folder``.

    A glob form, so that the table may be one Parquet file or a folder of
    files; a file stream source needs a directory to list.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream with a fixed schema, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class VersionedTable:
    """A keyed table kept as the changes of each micro-batch over an occasional full copy."""

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...], compact_every: int = 20) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.compact_every = compact_every
        self.store = EstimateStore(spark, root)

    def current(self) -> DataFrame | None:
        """The newest row of every key, or None before the first micro-batch."""
        if not self.store.has_run():
            return None
        changes = self.spark.read.parquet(*[f"{path}/table" for path in self.store.runs_since(FULL_COPY)])
        columns = [c for c in changes.columns if c != BATCH]
        newest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), BATCH).alias("row"))
        return newest.select("row.*")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Publish the changed rows of a micro-batch, and a full copy after every few of them.

        Updates carry the full current value of each changed key (streaming
        update mode), so applying the same micro-batch twice gives the same
        table.
        """
        self._publish(updates, batch_id, "batch")
        if (batch_id + 1) % self.compact_every == 0:
            self._publish(self.current(), batch_id, FULL_COPY)

    def _publish(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        path = self.store.begin_run(f"{kind}{batch_id:09d}")
        rows.withColumn(BATCH, F.lit(batch_id)).write.mode("errorifexists").parquet(f"{path}/table")
        self.store.publish(path)
