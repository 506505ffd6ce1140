"""Small hand-built panels with known answers."""

from __future__ import annotations

import math

from pyspark.sql import types as T

from pricelens.sources.landed import PARSED, REJECTED, csv_records, fits_header

RAW_SCHEMA = T.StructType(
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

PRICES = [10.0, 20.0, 40.0, 80.0] * 3

# Demand series of the known-answer panel, by product.
KNOWN_DEMAND = {
    "steep": [6400.0 / p**2 for p in PRICES],
    "gentle": [100.0 / math.sqrt(p) for p in PRICES],
    "noisy": [9, 7, 4, 3, 12, 6, 5, 2, 10, 8, 3, 3],
    "weak": [9, 2, 8, 3, 2, 9, 3, 7, 6, 5, 4, 4],
    "rising": [p**2 / 100.0 for p in PRICES],
    "extreme": [(80.0 / p) ** 12 for p in PRICES],
    "shallow": [100.0 * p**-0.01 for p in PRICES],
    "flat": [7.0] * 12,
}


def raw_rows(series: dict[str, list[float]], prices=PRICES, category="c"):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = []
    rid = 0
    for product, demands in series.items():
        for p, q in zip(prices, demands):
            rid += 1
            rows.append((rid, product, category, repr(float(p)), repr(float(q)), "m", t, t))
    return rows


def known_panel(spark, partitions: int = 1):
    return spark.createDataFrame(raw_rows(KNOWN_DEMAND), RAW_SCHEMA).repartition(partitions)


def parse_csv_text(text: str) -> tuple[str, list[tuple]]:
    """Outcome and records of a CSV file with this text."""
    content = text.encode()
    return (PARSED, list(csv_records(content))) if fits_header(content) else (REJECTED, [])
