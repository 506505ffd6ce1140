"""Spark session settings and the shared working folder.

Jobs that store results, cut lineage or keep streaming progress write under
one shared folder: the one the cluster names in ``spark.checkpoint.dir``.
It is read from the session. Only a local session without that setting gets
a fresh folder of its own, so a cluster never writes to a machine-local
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Runtime setting naming a sub-folder for job outputs (stored runs, stream
# state), so independent environments can share one checkpoint folder.
SCOPE_KEY = "spark.pricelens.scope"
DEFAULT_SCOPE = "default"

# Session options the jobs are written for: adaptive execution (runtime
# broadcast of small aggregated sides, skew-join splitting, partition
# coalescing), UTC timestamps, Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = "local[*]",
    app_name: str = "pricelens",
    shuffle_partitions: int = 8,
    **conf: str,
) -> SparkSession:
    """Create a session with the recommended options, or return the running one as it is.

    ``master=None`` leaves the master to the launcher (``spark-submit``).
    """
    running = SparkSession.getActiveSession()
    if running is not None and running.sparkContext._jsc is not None:
        return running
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored runs, checkpoints and stream progress.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a fresh folder, set as its
    checkpoint folder; any other session must name one.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder shared by all executors; "
            "stored runs and stream progress are written there."
        )
    folder = tempfile.mkdtemp(prefix="pricelens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_scope(spark: SparkSession) -> str:
    """The output scope of this session (``spark.pricelens.scope``, default ``default``)."""
    return spark.conf.get(SCOPE_KEY, DEFAULT_SCOPE) or DEFAULT_SCOPE


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; return it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    A join with an aggregate on the same key reuses the aggregate's shuffle,
    which adaptive execution must not split. Read back, the table is shuffled
    for the join itself, so a hot key on the other side is split over tasks.
    """
    path = f"{work_root(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unsplit_key(*columns: str) -> Column:
    """A grouping key for rows that were just joined on (some of) ``columns``.

    Grouped by the columns themselves, the rows would stay where the join put them, so adaptive
    execution could not split a hot key's rows in the join. Grouped by this key, they are shuffled
    once more, after their partial aggregation.
    """
    return F.struct(*columns).alias("_key")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run Python inside tasks (the CSV parser) pickle functions by
    module name, so workers must import ``pricelens``. A zip of the
    package is added with ``addPyFile``, which Spark distributes to every
    executor, as ``--py-files`` would.
    """
    import os
    import zipfile

    context = spark.sparkContext
    key = context.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="pricelens-pyfiles-"), "pricelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    context.addPyFile(archive)
    _SHIPPED.add(key)
