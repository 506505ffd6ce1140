"""Reading headered CSV files of observations with Spark's CSV reader."""

from __future__ import annotations

import os

import duckdb

from pricelens.sources.csv_files import describe_csv_files, read_csv_records, read_observation_csv
from pricelens.sources.landed import PARSED
from tests.panels import parse_csv_text


def test_reader_matches_file_parser(spark, sf001, scratch):
    path = os.path.join(sf001, "landed_files.parquet")
    files = duckdb.sql(
        f"SELECT file_id, content FROM read_parquet('{path}') WHERE content IS NOT NULL ORDER BY file_id"
    ).fetchall()
    checked = 0
    for file_id, content in files[:6]:
        text = bytes(content).decode("utf-8")
        outcome, records = parse_csv_text(text)
        if outcome != PARSED or not records:
            continue
        folder = os.path.join(scratch, str(file_id))
        os.makedirs(folder)
        with open(os.path.join(folder, "part.csv"), "wb") as fh:
            fh.write(bytes(content))
        df = read_observation_csv(spark, folder)
        cols = [c if c in df.columns else None for c in ("product", "category", "price", "demand")]
        got = sorted(
            (tuple(r[c] if c else None for c in cols) for r in df.collect()), key=repr
        )
        assert got == sorted(records, key=repr), file_id
        checked += 1
    assert checked >= 3


def test_mixed_line_ends_and_tokens(spark, scratch):
    # Made-up file mixing CRLF and LF line ends, with quoted commas, doubled
    # quotes, a quoted line break and missing-value tokens.
    text = (
        'product,category,price,demand\r\n"Sub 10"" - Black","a, b",12.5,NA\r\n'
        '"Two\nlines",,  3 ,#N/A\nx,c,1,2\n'
    )
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as fh:
        fh.write(text)
    rows = sorted(tuple(r) for r in read_observation_csv(spark, scratch).collect())
    assert rows == sorted(parse_csv_text(text)[1])


def test_files_in_pieces_equal_whole_files(spark, scratch):
    # Made-up files: split over several tasks, other column orders, a quoted line break, and records that are too long.
    long = "price,product,demand\n" + "".join(f"{i},p{i % 7},{i + 1}\r\n" for i in range(3000))
    texts = {
        "long [1].csv": long,
        "b c.csv": "\ufeff\nproduct,demand,price,category\nx,1,,\n\ny,2\n\"Sub 10\"\" a\",3,4,NA\n",
        "broken.csv": 'product,category,price,demand\n"Two\nlines","a, b",5,6\nz,c,1,2\n',
        "too_long.csv": "product,price\na,1\nb,2,\n",
        "empty.csv": "",
    }
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(text)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    digests = []
    try:
        for size in ("4k", usual):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            files = describe_csv_files(spark, scratch)
            digests.append({r["path"]: r["sha256"] for r in files.collect()})
            got = read_csv_records(spark, files)
            assert size == usual or got.rdd.getNumPartitions() > 10
            rows = [tuple(r) for r in got.collect() if any(r)]
            assert sorted(rows, key=repr) == sorted((r for t in texts.values() for r in parse_csv_text(t)[1]), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert digests[0] == digests[1] and len(set(digests[0].values())) == 4
    with open(os.path.join(scratch, "broken.csv"), "w", newline="") as fh:
        fh.write('product,category,price,demand\nz,c,1,2\n"Two\nlines","a, b",5,6\n')
    changed = {r["path"]: r["sha256"] for r in describe_csv_files(spark, scratch).collect()}
    assert sum(changed[p] != digests[0][p] for p in changed) == 1
