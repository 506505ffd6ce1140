"""Where jobs keep their stored outputs.

Every job writes under the session's shared working folder (see
``pricelens.session.work_root``), in a sub-folder named for the output scope
(``spark.pricelens.scope``), the job and the source folder it read, so runs
over different panels or in different environments never mix.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from pricelens.session import output_scope, work_root
from pricelens.sources.storage import EstimateStore


def output_folder(spark: SparkSession, source_folder: str, job: str) -> str:
    """Folder for ``job``'s outputs over ``source_folder``."""
    tag = hashlib.sha1(source_folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{output_scope(spark)}/{job}/{tag}"


def new_run_folder(spark: SparkSession, source_folder: str, job: str) -> str:
    """A fresh folder for one run of ``job``: nothing earlier is ever replaced."""
    stamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{output_folder(spark, source_folder, job)}/runs/{stamp}"


def estimate_store(spark: SparkSession, source_folder: str, job: str = "estimates") -> EstimateStore:
    """The run store of estimation job ``job`` over ``source_folder``."""
    return EstimateStore(spark, output_folder(spark, source_folder, job))
