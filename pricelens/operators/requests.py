"""Scoring tables of requested price changes against an estimates table.

Requests are deduplicated on request_id (a re-delivered request repeats its
row exactly), then matched to estimates by exact product name. The match is
an equi-join on product: adaptive execution broadcasts the estimates when
their measured size allows and otherwise splits a hot product's requests
across tasks with its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.scenario import classification, scenario_columns

SCORED_COLUMNS = (
    "request_id",
    "product",
    "price_change",
    "elasticity",
    "classification",
    "new_price",
    "demand_change_pct",
    "revenue_change_pct",
)

ESTIMATE_RECORD_COLUMNS = (
    "elasticity",
    "ci95_low",
    "ci95_high",
    "r2",
    "n",
    "avg_price",
    "avg_demand",
    "category",
    "well_fit",
    "elastic",
    "reliable",
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (copies of a request are identical)."""
    return requests.dropDuplicates(["request_id"])


def score_requests(requests: DataFrame, estimates: DataFrame, strict: bool = False) -> DataFrame:
    """New price, demand and revenue change for every scorable request.

    A request is scored when its product equals an estimated product exactly
    and its price change is not null; unreliable estimates are used too.
    Other requests are left out (``request_rejections`` lists them), or, with
    ``strict``, a request naming no estimated product fails the job.
    """
    req = distinct_requests(requests).where(F.col("price_change").isNotNull())
    est = estimates.select("product", "elasticity", "avg_price", "elastic", F.lit(True).alias("_known"))
    if strict:
        joined = req.join(est, "product", "left")
        unknown = F.raise_error(
            F.concat(F.lit("No estimate for product: "), F.coalesce(F.col("product"), F.lit("<null>")))
        )
        joined = joined.where(F.when(F.col("_known").isNull(), unknown).isNull())
    else:
        joined = req.join(est, "product")
    return joined.select(
        "request_id",
        "product",
        "price_change",
        "elasticity",
        classification(F.col("elastic")).alias("classification"),
        *scenario_columns(F.col("price_change"), F.col("elasticity"), F.col("avg_price")),
    )


def lookup_estimates(requests: DataFrame, estimates: DataFrame) -> DataFrame:
    """The estimate record of each request whose product is known."""
    req = distinct_requests(requests).select("request_id", "product")
    est = estimates.select("product", *ESTIMATE_RECORD_COLUMNS)
    return req.join(est, "product").select("request_id", "product", *ESTIMATE_RECORD_COLUMNS)


def request_rejections(requests: DataFrame, estimates: DataFrame) -> DataFrame:
    """Every request that cannot be scored, with the first reason.

    Reasons in order: null_product, unknown_product (no exactly equal
    estimated product), null_price_change.
    """
    req = distinct_requests(requests).select("request_id", "product", "price_change")
    known = estimates.select("product", F.lit(True).alias("_known"))
    joined = req.join(known, "product", "left")
    reason = (
        F.when(F.col("product").isNull(), F.lit("null_product"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
        .when(F.col("price_change").isNull(), F.lit("null_price_change"))
    )
    return joined.select("request_id", "product", "price_change", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def answer_requests(requests: DataFrame, estimates: DataFrame) -> DataFrame:
    """One row per request: its scenario figures, or the reason why it has none.

    ``estimates`` carry ``origin``, which tells where each of them came from.
    """
    rejection = (
        F.when(F.col("product").isNull(), F.lit("null_product"))
        .when(F.col("avg_price").isNull(), F.lit("unknown_product"))
        .when(F.col("price_change").isNull(), F.lit("null_price_change"))
    )
    figures = [
        F.col("origin"),
        F.col("reliable"),
        F.col("elasticity"),
        classification(F.col("elastic")).alias("classification"),
        *scenario_columns(F.col("price_change"), F.col("elasticity"), F.col("avg_price")),
    ]
    known = estimates.select("product", "origin", "reliable", "elasticity", "elastic", "avg_price")
    answered = distinct_requests(requests).join(known, "product", "left").select(
        "request_id", "product", "price_change", rejection.alias("rejection"), F.struct(*figures).alias("figures")
    )
    scored = F.when(F.col("rejection").isNull(), F.col("figures"))
    return answered.withColumn("figures", scored).select(
        "request_id", "product", "price_change", "rejection", "figures.*"
    )


def unknown_request_products(requests: DataFrame, estimates: DataFrame) -> DataFrame:
    """Request product names with no exactly equal estimate, and how many requests name them."""
    req = distinct_requests(requests).where(F.col("product").isNotNull())
    unknown = req.join(estimates.select("product"), "product", "left_anti")
    return unknown.groupBy("product").agg(F.count(F.lit(1)).alias("requests"))
