"""Reading the input tables of a panel folder.

A panel folder holds one Parquet dataset per table. Only the columns an
operator selects are read: Parquet column pruning and filter pushdown come
from Catalyst once the plan is declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS = "price_observations"
LANDED_FILES = "landed_files"
PRICE_REQUESTS = "price_requests"
STORED_ESTIMATES = "stored_estimates"

# Columns of a raw observation row, in table order.
OBSERVATION_COLUMNS = (
    "record_id",
    "product",
    "category",
    "price",
    "demand",
    "merchant",
    "seen_at",
    "ingested_at",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a panel folder."""
    return spark.read.parquet(table_path(folder, name))


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw observation rows (price and demand as text)."""
    return read_table(spark, folder, OBSERVATIONS)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files, one row per file with its bytes."""
    return read_table(spark, folder, LANDED_FILES)


def price_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested price changes to score."""
    return read_table(spark, folder, PRICE_REQUESTS)


def stored_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The estimates stored by an earlier run."""
    return read_table(spark, folder, STORED_ESTIMATES)
