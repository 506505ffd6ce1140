"""The command-line job runner."""

from __future__ import annotations

import os

import pytest

from pricelens.__main__ import find_job, main
from pricelens.plans import serving


def test_find_job_by_name():
    assert find_job("revenue_curve") is serving.revenue_curve
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_writes_result(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "most")
    assert main(["most_elastic", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == serving.most_elastic(spark, sf0001).count()
    assert "written to" in capsys.readouterr().out


def test_estimates_from_csv_files_with_own_column_names(spark, scratch):
    # Made-up panel in three header layouts: demand falls with the square of the price.
    os.mkdir(os.path.join(scratch, "in"))
    layouts = ["item,offer,views", "views,item,offer", "offer,note,views,item"]
    for i, header in enumerate(layouts):
        lines = [header]
        for price in (10, 20, 40, 80):
            row = {"item": "lamp", "offer": price, "views": 6400 / price**2, "note": "x"}
            lines.append(",".join(str(row[name]) for name in header.split(",")))
        with open(os.path.join(scratch, "in", f"{i}.csv"), "w") as file:
            file.write("\n".join(lines))
    out = os.path.join(scratch, "out")
    columns = ["product=item", "price=offer", "demand=views", "category="]
    arguments = [part for column in columns for part in ("--column", column)]
    assert main(["estimate_csv_files", os.path.join(scratch, "in"), "--output", out, *arguments]) == 0
    (row,) = spark.read.parquet(out).collect()
    assert (row["product"], row["elasticity"], row["n"], row["category"]) == ("lamp", -2.0, 12, "")
