"""Cleaning and qualification of the observation panel.

Raw observations carry price and demand as text. Cleaning parses them,
drops rows without a product or with a non-positive or unparseable number,
and qualification keeps the products with enough rows and price points to fit
a slope. Every operator here is a narrow transformation or one aggregate per
product; none collects anything to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import parse_decimal, round_half_even
from pricelens.session import stored
from pricelens.settings import DEFAULT_SETTINGS, EstimationSettings

CLEAN_COLUMNS = (
    "record_id",
    "product",
    "category",
    "price",
    "demand",
    "merchant",
    "seen_at",
    "ingested_at",
)


def coerce_numeric(observations: DataFrame) -> DataFrame:
    """Parse price and demand text into doubles, null where not a finite number.

    Nothing is filtered: zero and negative values parse as themselves.
    """
    return observations.select(
        "record_id",
        "product",
        parse_decimal(F.col("price")).alias("price"),
        parse_decimal(F.col("demand")).alias("demand"),
    )


def _valid_row(price: Column, demand: Column) -> Column:
    return F.col("product").isNotNull() & (price > 0) & (demand > 0)


def clean_records(records: DataFrame) -> DataFrame:
    """Rows of any source with product, category, price and demand text, cleaned.

    Price and demand are parsed in place, an empty category becomes null, and
    only rows with a product and a positive, finite price and demand are
    kept. Other columns pass through in their order. This is a projection
    and a filter directly above the scan, so it pipelines into the scan's
    generated code.
    """
    typed = records.withColumns(
        {
            "category": F.when(F.col("category") != "", F.col("category")),
            "price": parse_decimal(F.col("price")),
            "demand": parse_decimal(F.col("demand")),
        }
    )
    return typed.where(_valid_row(F.col("price"), F.col("demand")))


def clean_numeric(panel_rows: DataFrame) -> DataFrame:
    """Rows of an already numeric panel with a product and a positive, finite price and demand.

    Null category is kept; other columns pass through.
    """
    finite = F.lit(float("inf"))
    price = F.col("price").cast("double")
    demand = F.col("demand").cast("double")
    typed = panel_rows.withColumns({"price": price, "demand": demand})
    return typed.where(
        F.col("product").isNotNull()
        & (F.col("price") > 0)
        & (F.col("price") < finite)
        & (F.col("demand") > 0)
        & (F.col("demand") < finite)
    )


def clean_observations(observations: DataFrame) -> DataFrame:
    """Typed observations with a product and a positive, finite price and demand.

    Repeated rows stay repeated; an empty category becomes null.
    """
    return clean_records(observations).select(*CLEAN_COLUMNS)


def rejection_reason(product: Column, price_text: Column, demand_text: Column) -> Column:
    """First reason a raw row fails cleaning, null when it is kept."""
    price = parse_decimal(price_text)
    demand = parse_decimal(demand_text)
    return (
        F.when(product.isNull(), F.lit("missing_product"))
        .when(price.isNull(), F.lit("invalid_price"))
        .when(demand.isNull(), F.lit("invalid_demand"))
        .when(price <= 0, F.lit("nonpositive_price"))
        .when(demand <= 0, F.lit("nonpositive_demand"))
    )


def quarantine_invalid_rows(observations: DataFrame) -> DataFrame:
    """Every row cleaning drops, with its raw text and the first failing reason."""
    reason = rejection_reason(F.col("product"), F.col("price"), F.col("demand"))
    return observations.select(
        "record_id", "product", "price", "demand", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def product_counts(cleaned: DataFrame) -> DataFrame:
    """Per product: cleaned rows and distinct prices.

    A single ``count_distinct`` makes Spark plan a two-level aggregate: first
    on (product, price), then on product. A product holding a large share of
    all rows is spread over many tasks by its prices in the first level and
    arrives at the second as one partial row per task.
    """
    return cleaned.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("price").alias("distinct_prices"),
    )


def qualification_report(
    cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per product with a cleaned row: rows, distinct prices, whether and why it qualifies."""
    enough_rows = F.col("rows") >= settings.min_observations
    enough_prices = F.col("distinct_prices") >= settings.min_price_points
    return product_counts(cleaned).select(
        "product",
        "rows",
        "distinct_prices",
        (enough_rows & enough_prices).alias("qualifies"),
        F.when(~enough_rows, F.lit(f"under_{settings.min_observations}_rows"))
        .when(~enough_prices, F.lit(f"under_{settings.min_price_points}_prices"))
        .alias("reason"),
    )


def qualifying_products(
    cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Names of the products that qualify, one row each."""
    return (
        product_counts(cleaned)
        .where(
            (F.col("rows") >= settings.min_observations)
            & (F.col("distinct_prices") >= settings.min_price_points)
        )
        .select("product")
    )


def qualify_products(
    cleaned: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every cleaned row of the qualifying products, repeats included.

    A left semi join of the rows with the qualifying keys. Keys are written and
    read back, so that a product with a large share of the rows is split over
    several tasks. A task holds its keys in memory and streams the rows past
    them, so its memory does not grow with the rows.
    """
    keys = stored(qualifying_products(cleaned, settings))
    return cleaned.join(keys.hint("shuffle_hash"), "product", "left_semi").select(*cleaned.columns)


def panel_counts(
    observations: DataFrame, settings: EstimationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One-row census: loaded rows and columns, cleaned and qualifying rows and products.

    One scan and one per-product aggregate over the raw rows (validity is an
    expression, not a second pass), then a global aggregate of that; the
    qualifying figures need no join back to the rows.
    """
    price = parse_decimal(F.col("price"))
    valid = _valid_row(price, parse_decimal(F.col("demand")))
    per_product = (
        observations.select("product", F.when(valid, price).alias("valid_price"))
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count("valid_price").alias("rows"),
            F.count_distinct("valid_price").alias("distinct_prices"),
        )
    )
    qualifies = (F.col("rows") >= settings.min_observations) & (
        F.col("distinct_prices") >= settings.min_price_points
    )

    def total(col: Column) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")

    return per_product.agg(
        total(F.col("raw_rows")).alias("loaded_rows"),
        F.lit(len(observations.columns)).cast("bigint").alias("loaded_columns"),
        total(F.col("rows")).alias("cleaned_rows"),
        F.count_if(F.col("rows") > 0).alias("cleaned_products"),
        total(F.when(qualifies, F.col("rows"))).alias("qualifying_rows"),
        F.count_if(qualifies).alias("qualifying_products"),
    )


def product_profile(cleaned: DataFrame) -> DataFrame:
    """Per product: rows, distinct prices, price range and plain means."""
    return cleaned.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        round_half_even(F.avg("price"), 2).alias("avg_price"),
        round_half_even(F.avg("demand"), 2).alias("avg_demand"),
    )


def modal_from_counts(pairs: DataFrame, keys: tuple[str, ...] = ("product",)) -> DataFrame:
    """Most frequent non-null category per group from (keys..., category, cnt) rows.

    Keeps the value with the highest count, ties to the smallest value in
    code-point order; groups whose categories are all null get the empty
    string.
    """
    best = F.min(
        F.when(
            F.col("category").isNotNull(),
            F.struct((-F.col("cnt")).alias("neg"), F.col("category").alias("value")),
        )
    )
    return pairs.groupBy(*keys).agg(
        F.coalesce(best.getField("value"), F.lit("")).alias("category"),
        F.coalesce(F.sum(F.when(F.col("category").isNotNull(), F.col("cnt"))), F.lit(0))
        .cast("bigint")
        .alias("rows_with_category"),
    )


def modal_category(cleaned: DataFrame, keys: tuple[str, ...] = ("product",)) -> DataFrame:
    """Per product (or other group keys): the most frequent non-null category and rows carrying one.

    Counts (keys..., category) pairs first (combined map-side), so each
    group's second-level state is one row per category value.
    """
    pairs = cleaned.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("cnt"))
    return modal_from_counts(pairs, keys)


def constant_price_products(cleaned: DataFrame) -> DataFrame:
    """Products with at least two cleaned rows, all at one price."""
    return (
        cleaned.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("price").alias("price"),
            F.max("price").alias("max_price"),
        )
        .where((F.col("n") >= 2) & (F.col("price") == F.col("max_price")))
        .select("product", "n", "price")
    )


def price_point_profile(cleaned: DataFrame) -> DataFrame:
    """Per product and price point: rows, mean demand and share of the product's rows.

    The product totals are a second aggregate over the (product, price)
    rows joined back on product, rather than a window: a window would hold
    all price points of a product in one task. The totals are written and read
    back, so they are broadcast if small, and hot products are split otherwise.
    """
    points = cleaned.groupBy("product", "price").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("demand").alias("avg_demand"),
    )
    totals = stored(points.groupBy("product").agg(F.sum("rows").alias("_total")))
    return points.join(totals, "product").select(
        "product", "price", "rows", "avg_demand", (F.col("rows") / F.col("_total")).alias("share")
    )
