"""Run one job from the command line.

    python -m pricelens JOB FOLDER [--output PATH] [--master MASTER]
    python -m pricelens estimate_csv_files CSV_FOLDER --column product=item --column category=
    spark-submit --py-files pricelens.zip pricelens/__main__.py JOB FOLDER --output PATH

JOB is the name of a job function in ``pricelens.plans`` (for example
``estimate_catalogue`` or ``score_price_changes``), FOLDER the folder holding
the input tables. The master and the cluster settings come from the
launcher unless ``--master`` is given; run outside a launcher, the job uses
all local cores. The result is written as Parquet to ``--output`` (a new
folder; an existing one is never replaced) or, without it, its row count is
printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf

from pricelens.plans import estimation, landing, panel, serving, streams, studies
from pricelens.session import build_session

PLAN_MODULES = (estimation, serving, panel, landing, streams, studies)


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"Unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--output")
    parser.add_argument("--master", default=None, help="Spark master; the launcher's by default")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument(
        "--column",
        action="append",
        default=[],
        metavar="ROLE=NAME",
        help="for estimate_csv_files: the files' column for product, price, demand or category (category= for none)",
    )
    args = parser.parse_args(argv)
    job = find_job(args.job)
    master = args.master or (None if SparkConf().contains("spark.master") else "local[*]")
    spark = build_session(master=master, shuffle_partitions=args.shuffle_partitions)
    columns = dict(column.split("=", 1) for column in args.column)
    result = job(spark, args.folder, **{role: name or None for role, name in columns.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
