"""Observation panels stored as headered CSV files.

Spark's CSV reader does the work: files are split across tasks (unless
``multi_line`` is needed for quoted line breaks, which makes each file one
task), every column is read as text, doubled quotes inside quoted fields are
unescaped, and the missing-value tokens become null in every column, so the
result feeds ``clean_observations``/``clean_records`` like any other source.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import and_
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import ship_package
from pricelens.sources.landed import FIELDS, MISSING_TOKENS

# Line digests are the coefficients of a polynomial modulo a prime, so those of a
# file's pieces combine to the same number however the file was split.
PRIME, BASE = (1 << 521) - 1, int.from_bytes(hashlib.sha512(b"lines").digest())


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Every string cell equal to a missing-value token becomes null."""
    tokens = sorted(MISSING_TOKENS)
    return df.select(
        *[
            F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c)
            if t == "string"
            else F.col(c)
            for c, t in df.dtypes
        ]
    )


def read_observation_csv(
    spark: SparkSession, path: str, multi_line: bool = True, encoding: str = "UTF-8"
) -> DataFrame:
    """Read headered CSV files of observations as text columns, tokens nulled.

    Columns keep their header names; values keep their white space. Lines
    may end with LF or CRLF, also mixed within a file.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", encoding)
        .option("lineSep", "\n")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # Lines end at LF or CRLF: split on LF, then drop the carriage returns,
    # which never belong to a header name or a value.
    names = [c.replace("\r", "") for c in raw.columns]
    unreturned = raw.select(
        *[F.translate(F.col(f"`{c}`"), "\r", "").alias(n) for c, n in zip(raw.columns, names)]
    )
    # A blank line (possibly just a carriage return) reads as an empty first
    # field with every other field missing; a real record of empty cells has
    # empty strings, not missing fields.
    blank = reduce(
        and_, [F.col(f"`{n}`").isNull() for n in names[1:]], F.col(f"`{names[0]}`") == ""
    )
    return null_missing_tokens(unreturned.where(~F.coalesce(blank, F.lit(False))))


def _describe_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece of a file: lines, digest, whether a quoted value may go over a line's end, header."""
    piece, lines, digest, broken, header, found = None, 0, 0, False, b"", False

    def row() -> pa.RecordBatch:
        names = next(csv.reader(io.StringIO(header.decode("utf-8", errors="replace").removeprefix("\ufeff"), newline="")), []) if found else None
        values = [*piece, lines, str(digest), broken, names and [n.strip() for n in names]]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], ["path", "size", "start", "lines", "digest", "broken", "header"])

    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string())]
    for batch in batches:
        for path, size, start, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if piece != (path, size, start):
                if piece:
                    yield row()
                piece, lines, digest, broken, header, found = (path, size, start), 0, 0, False, b"", False
            lines += 1
            digest = (digest * BASE + int.from_bytes(hashlib.sha256(line).digest()) + 1) % PRIME
            broken = broken or line.count(b'"') % 2 == 1
            if start == 0 and not found:
                header += line.replace(b"\r", b"") + b"\n"
                found = header.count(b'"') % 2 == 0 and header.strip(b"\n\xef\xbb\xbf") != b""
                header = header if header.strip(b"\n") else b""
    if piece:
        yield row()


def _whole_file(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces, digest = pieces.sort_values("start"), 0
    for lines, own in zip(pieces["lines"], pieces["digest"], strict=True):
        digest = (digest * pow(BASE, int(lines), PRIME) + int(own)) % PRIME
    first = pieces.iloc[0]
    sha256 = hashlib.sha256(f"{first['size']}:{digest}".encode()).hexdigest()
    return pd.DataFrame({"path": [first["path"]], "header": [first["header"]], "broken": [bool(pieces["broken"].any())], "sha256": [sha256]})


def describe_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, header, broken, sha256) of each CSV file with content below a path.

    ``broken``: a quoted value may contain a line break; sha256: a digest of all
    lines and the size. Files are read line by line and in pieces, so they may have any size.
    """
    ship_package(spark)
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start", F.col("value").cast("binary")
    )
    pieces = lines.mapInArrow(_describe_pieces, "path string, size bigint, start bigint, lines bigint, digest string, broken boolean, header array<string>")
    return pieces.groupBy("path").applyInPandas(_whole_file, "path string, header array<string>, broken boolean, sha256 string")


def read_csv_records(spark: SparkSession, files: DataFrame, wanted: tuple[str | None, ...] = FIELDS) -> DataFrame:
    """Product, category, price and demand of all records of the files that ``describe_csv_files`` gave.

    Files with the same header are read together, and split over tasks unless a
    quoted value may contain a line break. ``wanted`` names the columns that hold the
    four fields. A file with a record longer than its header gives no records.
    """
    groups = defaultdict(list)
    for file in files.where("header is not null").select("path", "header", "broken").toLocalIterator():
        groups[tuple(file["header"]), file["broken"]].append(re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file["path"])))
    out = spark.createDataFrame([], ", ".join(f"{f} string" for f in FIELDS))
    for (header, broken), paths in groups.items():
        names = [f"c{i}" for i in range(len(header))]
        rows = (
            spark.read.schema(", ".join(f"{n} string" for n in [*names, "misfit"]))
            .options(header=True, quote='"', escape='"', multiLine=broken, lineSep="\n", recursiveFileLookup=True, maxColumns=len(names) + 20_480)
            .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, columnNameOfCorruptRecord="misfit", columnPruning=False)
            .csv(paths)
            .select(F.col("_metadata.file_path").alias("path"), *names, "misfit")
        )
        # A record with more or fewer fields than the header is kept as it stands, beside its fields.
        commas = F.length(F.regexp_replace(F.regexp_replace("misfit", '"[^"]*"', ""), "[^,]", ""))
        # Spark refuses to read the misfits without any other column.
        too_long = rows.where((commas >= len(header)) & (F.length(F.concat_ws("", *names)) >= 0)).select("path").distinct()
        fields = [F.translate(names[header.index(w)], "\r", "") if w in header else F.lit(None).cast("string") for w in wanted]
        kept = rows.join(too_long, "path", "left_anti").select(*[c.alias(f) for c, f in zip(fields, FIELDS, strict=True)])
        out = out.unionByName(null_missing_tokens(kept))
    return out
