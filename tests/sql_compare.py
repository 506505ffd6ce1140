"""Compare a Spark job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = (
    "price_observations",
    "landed_files",
    "price_requests",
    "stored_estimates",
    "lineitem",
    "part",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with each table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, folder: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal as multisets)."""
    cols, expected = duckdb_rows(folder, sql)
    problems: list[str] = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} sql {len(exp)}")
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        if not _close(g, e, rel, abs_tol):
            problems.append(f"spark {g}\n   sql {e}")
            if len(problems) > 8:
                break
    return problems
