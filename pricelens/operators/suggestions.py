"""The stored product that an unknown requested name most likely means.

Names are compared in their normal form, up to two edits apart and with the same digits.
Two edits can spoil at most two of a name's three parts, so one part of the stored name
stands unchanged in the requested one, moved by two characters at most. Names are
joined on that part together with the digits and the length, so no stored name is missed
and few are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.observations import normal_name
from pricelens.operators.requests import unknown_request_products
from pricelens.session import stored

MOST_EDITS = 2
PARTS = MOST_EDITS + 1


def part_start(part: Column, length: Column) -> Column:
    """Characters before a part of a name of ``length`` characters; part ``PARTS`` is its end."""
    return F.floor(part * length / PARTS).cast("int")


def stored_keys(names: DataFrame) -> DataFrame:
    """One row per part of each stored name: (key, name, suggestion)."""
    length = F.length("name")
    start = part_start(F.col("part"), length)
    text = F.substr(F.col("name"), start + 1, part_start(F.col("part") + 1, length) - start)
    return names.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")).select(
        F.struct("digits", length.alias("length"), "part", text.alias("text")).alias("key"), "name", "suggestion"
    )


def requested_keys(names: DataFrame) -> DataFrame:
    """One row per text that may be an unchanged part of a stored name: (key, name)."""
    near = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    options = (
        names.select("*", F.explode(near).alias("longer"))
        .select("*", (F.length("name") + F.col("longer")).alias("length"))
        .where("length >= 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
        .select("*", F.explode(near).alias("moved"))
    )
    own = part_start(F.col("part"), F.col("length"))
    start = own + F.col("moved")
    size = part_start(F.col("part") + 1, F.col("length")) - own
    return (
        options.where((start >= 0) & (start + size <= F.length("name")))
        .select(
            F.struct("digits", "length", "part", F.substr(F.col("name"), start + 1, size).alias("text")).alias("key"),
            "name",
        )
        .distinct()
    )


def request_product_suggestions(requests: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per requested name without an estimate: the nearest stored name and the edits between them, or nulls."""
    unknown = stored(
        unknown_request_products(requests, estimates).withColumn("name", normal_name(F.col("product")))
    )
    digits = F.regexp_replace("name", "[^0-9]", "").alias("digits")
    # Of stored names that differ only in case or white space, the smallest is suggested.
    products = estimates.groupBy(normal_name(F.col("product")).alias("name")).agg(F.min("product").alias("suggestion"))
    left = stored(requested_keys(unknown.select("name").distinct().select("name", digits)))
    right = stored(stored_keys(products.select("*", digits)))
    edits = F.levenshtein(left["name"], right["name"], MOST_EDITS)
    best = (
        left.join(right, "key")
        .select(left["name"], edits.alias("edits"), "suggestion")
        .where("edits >= 0")
        .groupBy("name")
        .agg(F.min(F.struct("edits", "suggestion")).alias("best"))
    )
    return unknown.join(best, "name", "left").select("product", "requests", "best.suggestion", "best.edits")
