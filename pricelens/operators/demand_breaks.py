"""Periods between changes of a product's demand curve.

A product's history is cut where separate lines for the periods fit better by more than
a penalty per period. All that a line needs from a day is its row count, means and
centred sums, so the rows are folded into one row per product and day first, spread
over tasks; only those daily rows, at most one per calendar day, meet in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.functions.numeric import round_half_even
from pricelens.operators.fit import slope_columns
from pricelens.operators.groups import map_products
from pricelens.operators.periods import utc_date
from pricelens.session import ship_package
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings

# What a period must save: so many times the variance around a single line, times ln N.
PENALTY = 3.0

# Cuts whose costs differ by less, relative to the spread of demand, are ties.
TIE = 1e-9

PERIOD_SCHEMA = (
    "product string, period int, first_day int, last_day int, n bigint,"
    " sxx double, syy double, sxy double, flat boolean"
)


def daily_history(cleaned: DataFrame, price_points: int) -> DataFrame:
    """Per product and UTC day: rows, means and centred sums of the logs, and the range of demand.

    ``prices`` holds the day's lowest distinct prices, at most ``price_points``: enough to
    tell whether any run of days has that many.
    """
    x, y = F.log("price"), F.log("demand")
    rows = cleaned.select("product", F.unix_date(utc_date(F.col("seen_at"))).alias("day"), "price", "demand")
    sums = rows.groupBy("product", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("x"),
        F.avg(y).alias("y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.min("demand").alias("low"),
        F.max("demand").alias("high"),
    )
    lowest = F.row_number().over(Window.partitionBy("product", "day").orderBy("price"))
    prices = (
        rows.select("product", "day", "price")
        .distinct()
        .withColumn("place", lowest)
        .where(F.col("place") <= price_points)
        .groupBy("product", "day")
        .agg(F.collect_list("price").alias("prices"))
    )
    return sums.join(prices, ["product", "day"])


def latest_starts(rows: np.ndarray, prices: list, settings: EstimationSettings) -> np.ndarray:
    """For every end, the last day at which a long enough period before it can start; -1 if none."""
    starts = np.full(len(rows) + 1, -1)
    rows = rows.tolist()
    first, held, seen = 0, 0, {}
    for end, (count, new) in enumerate(zip(rows, prices, strict=True), 1):
        held += count
        for price in new:
            seen[price] = seen.get(price, 0) + 1
        while held - rows[first] >= settings.min_observations and (
            len(seen) - sum(seen[p] == 1 for p in prices[first]) >= settings.min_price_points
        ):
            held -= rows[first]
            for price in prices[first]:
                seen[price] -= 1
                if not seen[price]:
                    del seen[price]
            first += 1
        if held >= settings.min_observations and len(seen) >= settings.min_price_points:
            starts[end] = first
    return starts


def best_cut(history: Mapping[str, np.ndarray], settings: EstimationSettings, penalty: float = PENALTY) -> list[int]:
    """Indices of the days at which periods start, with the number of days at the end.

    ``history`` is one product's days in order. Dynamic programming over the end of the last
    period; every period's residuals come from prefix sums. Empty if no period is long enough.
    """
    days = len(history["n"])
    starts = latest_starts(np.asarray(history["n"]), list(history["prices"]), settings)
    if starts[days] < 0:
        return []
    n, x, y, own_sxx, own_syy, own_sxy = (np.asarray(history[c], np.float64) for c in ("n", "x", "y", "sxx", "syy", "sxy"))
    dx, dy = x - x @ n / n.sum(), y - y @ n / n.sum()
    sums = np.zeros((6, len(n) + 1))
    np.cumsum(
        [n, n * dx, n * dy, own_sxx + n * dx * dx, own_syy + n * dy * dy, own_sxy + n * dx * dy],
        axis=1,
        out=sums[:, 1:],
    )

    def residuals(latest: int, end: int) -> np.ndarray:
        """Of the periods up to ``end`` that start on any day until ``latest``."""
        rows, sx, sy, sxx, syy, sxy = sums[:, end, None] - sums[:, : latest + 1]
        sxx, syy, sxy = sxx - sx * sx / rows, syy - sy * sy / rows, sxy - sx * sy / rows
        return np.maximum(syy - sxy * sxy / np.maximum(sxx, 1e-300), 0.0)

    whole = residuals(0, days)[0]
    per_period = penalty * whole / (sums[0, days] - 2) * np.log(sums[0, days])
    tie = TIE * sums[4, days]
    cost = np.full(days + 1, np.inf)
    cost[0] = 0.0
    periods, first_break, before = (np.zeros(days + 1, np.int64) for _ in range(3))
    # A period must end where another one can start, or with the history.
    ends = np.flatnonzero((starts >= 0) & (np.arange(days + 1) <= starts[days]))
    for end in [*ends.tolist(), days]:
        total = cost[: starts[end] + 1] + residuals(starts[end], end) + per_period
        near = np.flatnonzero(total <= total.min() + tie)
        broken = np.where(periods[near] > 1, first_break[near], near)
        chosen = np.lexsort((broken, periods[near]))[0]
        before[end] = near[chosen]
        cost[end] = total[near[chosen]]
        periods[end] = periods[near[chosen]] + 1
        first_break[end] = broken[chosen]
    cuts = [days]
    while cuts[-1]:
        cuts.append(int(before[cuts[-1]]))
    return cuts[::-1]


def demand_curve_breaks(cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per qualifying product and period: its days, rows, elasticity and fit score.

    Every period has the settings' rows and distinct prices. A product whose demand never varies
    has one period.
    """
    ship_package(cleaned.sparkSession)

    names = [c.split()[0] for c in PERIOD_SCHEMA.split(", ")]

    def cut(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        columns = {c: table[c].to_numpy() for c in ("day", "n", "x", "y", "sxx", "syy", "sxy", "low", "high")}
        columns["prices"] = table["prices"].to_pylist()
        products = table["product"].take(pa.array(starts[:-1])).to_pylist()
        found = []
        for product, first, last in zip(products, starts, starts[1:], strict=False):
            history = {c: values[first:last] for c, values in columns.items()}
            cuts = best_cut(history, settings)
            flat = history["low"].min() == history["high"].max()
            cuts = cuts[:: len(cuts) - 1] if flat and cuts else cuts
            for period, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False), 1):
                day, n, x, y, sxx, syy, sxy, low, high = (values[start:end] for c, values in history.items() if c != "prices")
                dx, dy = x - x @ n / n.sum(), y - y @ n / n.sum()
                sums = (sxx.sum() + n @ (dx * dx), syy.sum() + n @ (dy * dy), sxy.sum() + n @ (dx * dy))
                found.append((product, period, day[0], day[-1], n.sum(), *sums, low.min() == high.max()))
        types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), *[pa.float64()] * 3, pa.bool_()]
        values = zip(*found, strict=True) if found else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(values, types, strict=True)], names)

    slope, fit, *_ = slope_columns(settings)
    periods = map_products(daily_history(cleaned, settings.min_price_points), ["day"], cut, PERIOD_SCHEMA)
    return periods.select("*", slope, fit).select(
        "product",
        "period",
        F.date_from_unix_date("first_day").alias("first_day"),
        F.date_from_unix_date("last_day").alias("last_day"),
        "n",
        round_half_even(F.col("beta"), 4).alias("elasticity"),
        round_half_even(F.col("r2_raw"), 4).alias("r2"),
    )
