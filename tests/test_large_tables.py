"""How steps divide large tables over tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricelens.operators import catalogue, panel, price_changes

RECORD = (
    "record_id bigint, product string, category string, price double, demand double,"
    " merchant string, seen_at timestamp, ingested_at timestamp"
)


def test_price_changes_take_one_shuffle_of_the_records(spark, capsys):
    price_changes.price_change_log(spark.createDataFrame([], RECORD)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_long_histories_give_the_same_changes(spark, monkeypatch):
    rows = spark.range(400).selectExpr(
        "id AS record_id", "concat('p', id % 3) AS product", "'' AS category", "double(1 + id * id % 7 % 3) AS price",
        "double(id + 1) AS demand", "concat('m', id % 2) AS merchant", "timestamp_seconds(id * 20000) AS seen_at",
        "timestamp_seconds(id * 20000) AS ingested_at",
    )
    rows = rows.unionByName(rows.where("record_id % 5 = 0"))
    short = sorted(price_changes.price_change_log(rows).collect())
    monkeypatch.setattr(price_changes, "GROUP_RECORDS", 0)
    assert short and sorted(price_changes.price_change_log(rows).collect()) == short


def test_rows_of_qualifying_products_are_not_sorted(spark, capsys):
    panel.qualify_products(spark.createDataFrame([], RECORD)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan


def test_positions_in_more_partitions_than_usual(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "SORTED_ROWS", 5)
    placed = catalogue.positions(spark.range(100).selectExpr("99 - id AS value"), "value", "place")
    assert all(r["place"] == r["value"] + 1 for r in placed.collect())
