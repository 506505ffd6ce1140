"""CSV parsing of landed files, digests, duplicates and staging."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from pricelens.plans.landing import stage_files
from pricelens.sources import landed
from tests.panels import parse_csv_text


def test_parse_quotes_newlines_and_tokens():
    # Made-up CSV text for the test: quoted commas, a doubled quote, CRLF and
    # LF line ends, a blank line, a quoted line break, a short record.
    text = (
        'product,category,price,demand\r\n'
        '"Sub 10"" - Black","a, b",12.5,NA\r\n'
        '\r\n'
        '"Two\nlines",,  3 ,#N/A\n'
        'short,x\n'
    )
    outcome, records = parse_csv_text(text)
    assert outcome == landed.PARSED
    assert records == [
        ('Sub 10" - Black', "a, b", "12.5", None),
        ("Two\nlines", None, "  3 ", None),
        ("short", "x", None, None),
    ]


def test_header_by_name_and_missing_category():
    # Made-up file with reordered columns, an extra column and no category.
    outcome, records = parse_csv_text("demand,price,product,merchant\n4,2.5,tv,shop")
    assert outcome == landed.PARSED
    assert records == [("tv", None, "2.5", "4")]


def test_extra_field_rejects_file():
    # Made-up file whose second record has one field too many.
    outcome, records = parse_csv_text("product,price,demand\na,1,2\nb,1,2,3\n")
    assert (outcome, records) == (landed.REJECTED, [])


def test_empty_file_parses_to_nothing():
    assert parse_csv_text("") == (landed.PARSED, [])


def _files(spark, rows):
    return spark.createDataFrame(
        rows, "file_id bigint, path string, landed_at timestamp, content binary"
    )


def test_digests_duplicates_and_report(spark):
    # Made-up landed files: a repeated content, an unreadable file, a
    # malformed file and an empty one.
    t0 = dt.datetime(2024, 1, 1)
    a = b"product,price,demand\nx,1,2\n"
    rows = [
        (1, "p/a.csv", t0 + dt.timedelta(hours=2), bytearray(a)),
        (2, "p/b.csv", t0, bytearray(a)),
        (3, "p/c.csv", t0, None),
        (4, "p/d.csv", t0, bytearray(b"product,price\nx,1,2\n")),
        (5, "p/e.csv", t0, bytearray(b"")),
    ]
    files = _files(spark, rows)
    fp = {r["file_id"]: r["sha256"] for r in landed.source_fingerprint(files).collect()}
    assert fp[1] == hashlib.sha256(a).hexdigest() == fp[2]
    assert fp[3] == "unknown"
    assert fp[5] == hashlib.sha256(b"").hexdigest()
    dups = landed.duplicate_file_drops(landed.file_digests(files)).collect()
    assert [(r["file_id"], r["first_file_id"]) for r in dups] == [(1, 2)]
    report = {r["file_id"]: (r["status"], r["records"], r["valid_records"])
              for r in landed.load_report(files).collect()}
    assert report == {
        1: ("duplicate", None, None),
        2: ("loaded", 1, 1),
        3: ("unreadable", None, None),
        4: ("rejected", None, None),
        5: ("loaded", 0, 0),
    }
    loaded = landed.loaded_records(files).collect()
    assert [(r["file_id"], r["record_no"]) for r in loaded] == [(2, 1)]


def test_staging_skips_staged_files(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    first = _files(spark, [(1, "a", t0, bytearray(b"x")), (2, "b", t0, None)])
    staged = stage_files(spark, first, scratch)
    assert [r["file_id"] for r in staged.collect()] == [1]
    both = _files(spark, [(1, "a", t0, bytearray(b"x")), (3, "c", t0, bytearray(b"y"))])
    staged = stage_files(spark, both, scratch)
    assert sorted(r["file_id"] for r in staged.collect()) == [1, 3]
    again = stage_files(spark, both, scratch)
    assert again.count() == 2
    assert {bytes(r["content"]) for r in again.collect()} == {b"x", b"y"}


def test_scan_job_records_rejected_files(spark, sf001):
    import os

    from pricelens.plans import landing
    from pricelens.plans.locations import output_folder

    records = landing.scan_csv_observations(spark, sf001)
    direct = landed.scan_csv_observations(spark.read.parquet(os.path.join(sf001, "landed_files.parquet")))
    assert records.count() == direct.count()
    rejected = spark.read.parquet(f"{output_folder(spark, sf001, 'csv_scan')}/runs/*/rejected_files")
    assert set(rejected.columns) == {"file_id", "path"}


def test_staging_after_a_stop_a_removal_a_change_and_by_force(spark, scratch):
    from pricelens.sources.storage import EstimateStore

    t0 = dt.datetime(2024, 1, 1)
    zone = EstimateStore(spark, scratch)
    zone.publish(zone.begin_run("staged"))  # a first staging that stopped before it wrote a file
    files = _files(spark, [(1, "a", t0, bytearray(b"x")), (2, "b", t0, bytearray(b"y"))])
    for _ in range(2):
        assert sorted(r["file_id"] for r in stage_files(spark, files, scratch).collect()) == [1, 2]
    changed = _files(spark, [(1, "a", t0, bytearray(b"new"))])
    assert [bytes(r["content"]) for r in stage_files(spark, changed, scratch).collect()] == [b"new"]
    before = zone.current_run()
    assert stage_files(spark, changed, scratch, force=True).count() == 1
    assert zone.current_run() != before


def test_very_long_cells():
    name = "n" * 200_000
    assert parse_csv_text(f"product,price,demand\n{name},1,2\n") == ("parsed", [(name, None, "1", "2")])


def test_files_with_other_column_orders_and_names(spark, scratch):
    import os

    from pricelens.plans.landing import estimate_csv_files

    rows = [(f"p{i % 2}", str(1 + i % 5), str(100 - 7 * (i % 5) + i)) for i in range(60)]
    orders = [(0, 1, 2), (2, 0, 1), (1, 2, 0)]
    names = ("item", "offer", "views")
    for folder, parts in (("many", 3), ("one", 1)):
        os.mkdir(f"{scratch}/{folder}")
        for n in range(parts):
            order = orders[n]
            lines = [",".join(names[i] for i in order), *[",".join(r[i] for i in order) for r in rows[n::parts]]]
            with open(f"{scratch}/{folder}/{n}.csv", "w") as file:
                file.write("\n".join(lines))
    columns = {"product": "item", "price": "offer", "demand": "views", "category": None}
    many, one = (estimate_csv_files(spark, f"{scratch}/{f}", **columns).orderBy("product").collect() for f in ("many", "one"))
    assert many == one and [r["category"] for r in many] == ["", ""]
    os.mkdir(f"{scratch}/none")
    with pytest.raises(FileNotFoundError):
        estimate_csv_files(spark, f"{scratch}/none")


def test_a_long_file_is_never_held_as_records():
    import tracemalloc

    content = b"product,category,price,demand\n" + b'"a product, quoted",tv,12.5,300\r\n' * 300_000
    tracemalloc.start()
    assert landed.fits_header(content)
    assert sum(1 for _ in landed.csv_records(content)) == 300_000
    assert tracemalloc.get_traced_memory()[1] < 1_000_000
    tracemalloc.stop()


def test_long_files_leave_the_parser_in_pieces(spark):
    lines = landed.FRAME_RECORDS * 2 + 1
    content = "product,price,demand\n" + "".join(f"p,{i},1\n" for i in range(1, lines + 1))
    parsed = landed.parse_landed_files(_files(spark, [(1, "a", None, bytearray(content.encode()))]))
    assert parsed.where("record_no IS NULL").count() == 1
    records = parsed.where("record_no IS NOT NULL")
    assert records.where("record_no = bigint(price)").count() == records.count() == lines


def test_files_are_chosen_without_shuffling_their_bytes(spark):
    files = spark.range(200).selectExpr("id AS file_id", "id % 2 AS sha256", "binary(string(id)) AS content")
    files = files.unionByName(files.where("file_id % 50 = 0"))  # repeated rows stay repeated
    wanted = files.where("file_id % 5 = 0 AND file_id != 100").select("file_id", "sha256")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for at_once in (1000, 7, 1):
            chosen = landed.only_files(files, wanted, at_once)
            plan = chosen._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
            got = sorted(r["file_id"] for r in chosen.collect())
            assert got == sorted([i for i in range(0, 200, 5) if i != 100] + [0, 50, 150])
        assert landed.only_files(files, wanted.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_a_content_landed_again_is_parsed_once(spark):
    rows = [(i, f"p/{i}.csv", dt.datetime(2024, 1, 1 + i), bytearray(b"product,price,demand\nx,1,2\n")) for i in range(5)]
    files = _files(spark, [*rows, (9, "p/9.csv", dt.datetime(2024, 1, 1), None)])
    assert [r["file_id"] for r in landed.first_drops(landed.file_digests(files)).collect()] == [0]
