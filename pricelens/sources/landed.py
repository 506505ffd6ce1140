"""Observation CSV files dropped in the landing area.

Each landed file is one row holding its bytes. Digests, sizes and duplicate
detection are built-in column expressions and aggregates over file metadata;
the file bytes themselves never pass through a shuffle. Parsing is the one
step Spark's line-based CSV reader cannot express (per-file header mapping,
quoted line breaks, whole-file rejection), so each file is parsed by a small
stdlib ``csv`` helper inside ``mapInPandas``: files are spread over tasks by
the scan, and a task passes a file's records on in pieces.
"""

from __future__ import annotations

import csv
import io
import math
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.numeric import parse_decimal
from pricelens.session import ship_package, stored

# Cell values read as missing (null), quoted or not.
MISSING_TOKENS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)

FIELDS = ("product", "category", "price", "demand")

# Records of a file that the parser holds at once.
FRAME_RECORDS = 20_000

# Files whose ids (and digests, about 100 bytes a file) are broadcast at once.
BROADCAST_FILES = 500_000

# File outcome of parsing.
PARSED = "parsed"
REJECTED = "rejected"

PARSE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("demand", T.StringType()),
        T.StructField("file_outcome", T.StringType()),
    ]
)

RECORD_COLUMNS = ("file_id", "record_no", "product", "category", "price", "demand")


def _cell(value: str | None) -> str | None:
    if value is None or value in MISSING_TOKENS:
        return None
    return value


def _lines(content: bytes) -> Iterator[str]:
    """A file's lines, decoded one after the other, without byte order mark and carriage returns."""
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8", errors="replace", newline="\n")
    for number, line in enumerate(text):
        line = line.replace("\r", "")
        yield line if number else line.removeprefix("\ufeff")


def _rows(content: bytes) -> Iterator[list[str]]:
    """The fields of each record that is not blank, the header first."""
    csv.field_size_limit(sys.maxsize)  # a cell may be as long as its file
    return (fields for fields in csv.reader(_lines(content)) if fields)


def fits_header(content: bytes) -> bool:
    """Whether no record of a CSV file is longer than its header."""
    rows = _rows(content)
    width = len(next(rows, []))
    return all(len(fields) <= width for fields in rows)


def csv_records(content: bytes, fields_wanted: tuple[str | None, ...] = FIELDS) -> Iterator[tuple[str | None, ...]]:
    """Product, category, price and demand of a CSV file's records, read one at a time.

    Line ends are LF or CRLF and a carriage return never belongs to a value.
    Blank lines are skipped; the first non-blank record is the header and
    columns are found by name. A short record gets nulls for the missing fields.
    ``fields_wanted`` names the columns that hold product, category, price and
    demand; None stands for a column that the files do not have.
    """
    rows = _rows(content)
    header = [name.strip() for name in next(rows, [])]
    positions = [header.index(f) if f in header else sys.maxsize for f in fields_wanted]
    for fields in rows:
        yield tuple(_cell(fields[p]) if p < len(fields) else None for p in positions)


def _parser(fields_wanted: tuple[str | None, ...]):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A file's outcome, then its records in frames of bounded length."""
        names = [f.name for f in PARSE_SCHEMA.fields]
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                fits = fits_header(content)
                out = [(file_id, None, None, None, None, None, PARSED if fits else REJECTED)]
                records = enumerate(csv_records(content, fields_wanted) if fits else (), start=1)
                while out:
                    yield pd.DataFrame(out, columns=names)
                    out = [(file_id, i, *record, None) for i, record in islice(records, FRAME_RECORDS)]

    return parse


def parse_landed_files(
    landed: DataFrame, fields_wanted: tuple[str | None, ...] = FIELDS
) -> DataFrame:
    """Parse every readable file.

    Output holds, per readable file, one outcome row (record_no null,
    file_outcome 'parsed' or 'rejected') and one row per data record of a
    parsed file (file_outcome null).
    """
    ship_package(landed.sparkSession)
    files = landed.where(F.col("content").isNotNull()).select("file_id", "content")
    return files.mapInPandas(_parser(fields_wanted), PARSE_SCHEMA)


def scan_csv_observations(landed: DataFrame) -> DataFrame:
    """Observation records of every readable, well-formed landed file."""
    return parse_landed_files(landed).where(F.col("record_no").isNotNull()).select(*RECORD_COLUMNS)


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files whose records do not fit their header (from ``parse_landed_files`` output)."""
    return parsed.where(F.col("file_outcome") == REJECTED).select("file_id")


def sha256_hex(content: Column) -> Column:
    """Lowercase hex SHA-256 of the bytes, null when the bytes are null."""
    return F.sha2(content, 256)


def file_digests(landed: DataFrame) -> DataFrame:
    """Per landed file: id, path, landing time, size and digest (null when unreadable).

    Reads the bytes once and keeps only their 64-character digest, so later
    steps shuffle metadata, never content.
    """
    return landed.select(
        "file_id",
        "path",
        "landed_at",
        F.octet_length("content").cast("bigint").alias("bytes"),
        sha256_hex(F.col("content")).alias("sha256"),
    )


def source_fingerprint(landed: DataFrame) -> DataFrame:
    """Per landed file: SHA-256 digest of its bytes, or 'unknown' when they are missing."""
    return landed.select(
        "file_id", "path", F.coalesce(sha256_hex(F.col("content")), F.lit("unknown")).alias("sha256")
    )


def only_files(files: DataFrame, wanted: DataFrame, at_once: int = BROADCAST_FILES) -> DataFrame:
    """The rows of ``files`` that match a row of ``wanted`` on its columns, ``file_id`` among them.

    The contents stay where they are read: keys of at most about ``at_once``
    files are broadcast. More keys are cut into ranges of file ids, each of
    which reads its own range of the files.
    """
    wanted = stored(wanted.distinct())
    ranges = math.ceil(wanted.count() / at_once)
    if ranges <= 1:
        return files.join(F.broadcast(wanted), wanted.columns, "left_semi")
    cuts = wanted.agg(F.percentile_approx("file_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    file_id, cuts = F.col("file_id"), sorted(set(cuts))
    found = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        inside = (F.lit(True) if low is None else file_id > low) & (F.lit(True) if high is None else file_id <= high)
        found.append(files.where(inside).join(F.broadcast(wanted.where(inside)), wanted.columns, "left_semi"))
    return reduce(DataFrame.union, found)


def first_drops(digests: DataFrame) -> DataFrame:
    """Ids of the readable files whose content did not land before."""
    readable = digests.where(F.col("sha256").isNotNull()).select("file_id")
    return readable.join(duplicate_file_drops(digests), "file_id", "left_anti")


def duplicate_file_drops(digests: DataFrame) -> DataFrame:
    """Files whose bytes repeat an earlier-landed file.

    The first file of each content group (by landing time, then id) is found
    by an aggregate per digest, which combines map-side, so a content landed
    many times never gathers in one task; the other files of the group are
    found by joining back on the digest.
    """
    readable = digests.where(F.col("sha256").isNotNull())
    firsts = readable.groupBy("sha256").agg(
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("first_file_id")
    )
    return (
        readable.join(firsts, "sha256")
        .where(F.col("file_id") != F.col("first_file_id"))
        .select("file_id", "path", "first_file_id", "sha256")
    )


def load_report(
    landed: DataFrame, parsed: DataFrame | None = None, digests: DataFrame | None = None
) -> DataFrame:
    """Per landed file: status ('unreadable', 'duplicate', 'rejected', 'loaded') and counts.

    records and valid_records are given for loaded files only; a valid record
    has a product and a price and demand that parse as finite decimals above 0.
    Without ``parsed``, each different content is parsed once.
    """
    digests = digests if digests is not None else stored(file_digests(landed))
    parsed = parsed if parsed is not None else parse_landed_files(only_files(landed, first_drops(digests)))
    dups = duplicate_file_drops(digests).select("file_id", F.lit(True).alias("_dup"))
    valid = (
        F.col("product").isNotNull()
        & (parse_decimal(F.col("price")) > 0)
        & (parse_decimal(F.col("demand")) > 0)
    )
    per_file = parsed.groupBy("file_id").agg(
        F.max("file_outcome").alias("outcome"),
        F.count("record_no").alias("n_records"),
        F.count_if(F.col("record_no").isNotNull() & valid).alias("n_valid"),
    )
    joined = digests.join(dups, "file_id", "left").join(per_file, "file_id", "left")
    status = (
        F.when(F.col("sha256").isNull(), F.lit("unreadable"))
        .when(F.col("_dup").isNotNull(), F.lit("duplicate"))
        .when(F.col("outcome") == REJECTED, F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    loaded = status == "loaded"
    return joined.select(
        "file_id",
        "path",
        status.alias("status"),
        F.when(loaded, F.col("n_records")).cast("bigint").alias("records"),
        F.when(loaded, F.col("n_valid")).cast("bigint").alias("valid_records"),
    )


def loaded_records(landed: DataFrame) -> DataFrame:
    """Records of loaded files only: readable, first of their content, not rejected."""
    return scan_csv_observations(only_files(landed, first_drops(stored(file_digests(landed)))))


def row_digests(rows: DataFrame) -> DataFrame:
    """One ``sha256`` per row of a table, over all its columns."""
    return rows.select(F.sha2(F.to_json(F.struct("*")), 256).alias("sha256"))


def combined_fingerprint(digests: DataFrame) -> str:
    """One SHA-256 for a set of files, whatever their order; 'unknown' when there is none.

    Sums the digests piecewise, so no list of all files is ever collected.
    """
    pieces = [
        F.sum(F.conv(F.substring("sha256", at, 15), 16, 10).cast("decimal(38,0)")).cast("string")
        for at in (1, 16, 31, 46)
    ]
    count = F.count("sha256")
    combined = F.sha2(F.concat_ws(":", count.cast("string"), *pieces), 256)
    return digests.agg(F.when(count > 0, combined).otherwise(F.lit("unknown"))).first()[0]


def missing_content(digests: DataFrame) -> DataFrame:
    """Files whose content could not be read; reported instead of staged."""
    return digests.where(F.col("sha256").isNull()).select("file_id", "path", "landed_at")
