"""The star schema: one fact table and four dimensions, built from usable staging rows.

Surrogate keys are hashes of the natural keys, so the facts need no dimension joins and all five
tables can be built in parallel. Conflicting rows for a key are resolved by keeping the first in
ascending order of the columns listed here, which makes rebuilds deterministic.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import salted_lookup
from shelfline.operators.ranking import first_per_key
from shelfline.schemas import CALENDAR_SCHEMA, CLOCK_SCHEMA

Star = dict[str, DataFrame]

EVENT_TIME_KEYS = ("date_id", "time_id")
GRAIN = ("product_url", *EVENT_TIME_KEYS)

PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_brand",
    "product_category",
    "product_subcategory",
    "product_url",
    "product_has_image_url",
    "product_image_url",
    "product_has_ram",
    "product_has_storage",
    "product_ram",
    "product_storage",
)
SELLER_ATTRIBUTES = ("product_seller", "product_is_platform_seller")
TIME_ATTRIBUTES = (*CLOCK_SCHEMA, "timestamp_timezone")
MEASURES = (
    "product_current_price",
    "product_old_price",
    "product_discount_amount",
    "product_discount_percentage",
    "product_has_discount",
    "product_availability",
    "product_count",
    "product_weight",
    "product_measuring_unit",
)

# The fact table's foreign key to each dimension.
DIMENSION_KEYS = {
    "dim_product": "product_sk",
    "dim_seller": "seller_sk",
    "dim_date": "date_id",
    "dim_time": "time_id",
}

SPINE_START = date(2024, 1, 1)
SPINE_DAYS = 3650


def _required_column_prefix(
    columns: Sequence[str], needed: Collection[str] | None
) -> Sequence[str]:
    """Return ``columns`` up to the last needed one. Later columns are tie-breakers that cannot affect these values."""
    if needed is None:
        return columns
    return columns[
        : 1
        + max(
            (index for index, name in enumerate(columns) if name in needed), default=0
        )
    ]


def latest_products(
    rows: DataFrame, needed: Collection[str] | None = None
) -> DataFrame:
    """Build the product dimension, keeping the event time of each row's source scrape."""
    attributes = dict.fromkeys(
        [*_required_column_prefix(PRODUCT_ATTRIBUTES, needed), "product_url"]
    )
    latest_df = first_per_key(
        rows.selectExpr(*attributes, *EVENT_TIME_KEYS),
        ["product_url"],
        latest=EVENT_TIME_KEYS,
    )
    return latest_df.selectExpr("md5(product_url) as product_sk", "*")


def dim_product(rows: DataFrame, needed: Collection[str] | None = None) -> DataFrame:
    """Return the latest attributes for each product URL. Pass ``needed`` to enable column pruning."""
    return latest_products(rows, needed).drop(*EVENT_TIME_KEYS)


def dim_seller(rows: DataFrame) -> DataFrame:
    """Return each seller with its stored platform flag. Conflicting flags yield duplicate keys, which a test detects."""
    sellers_df = rows.select(*SELLER_ATTRIBUTES).distinct()
    return sellers_df.selectExpr("md5(product_seller) as seller_sk", "*")


def dim_date(rows: DataFrame, needed: Collection[str] | None = None) -> DataFrame:
    """Return the stored calendar attributes for each scrape date."""
    return first_per_key(
        rows.selectExpr(
            *_required_column_prefix(tuple(CALENDAR_SCHEMA), needed)
        ).distinct(),
        ["date_id"],
    )


def dim_time(rows: DataFrame, needed: Collection[str] | None = None) -> DataFrame:
    """Return the stored time-of-day attributes for each scrape time."""
    return first_per_key(
        rows.selectExpr(*_required_column_prefix(TIME_ATTRIBUTES, needed)).distinct(),
        ["time_id"],
    )


def facts_with_seller(rows: DataFrame) -> DataFrame:
    """Build the fact table, keeping ``product_seller`` as the tie-breaker for observations with the same grain key."""
    observations_df = rows.filter(" and ".join(f"{name} is not null" for name in GRAIN))
    return first_per_key(
        observations_df.selectExpr(*GRAIN, "product_seller", *MEASURES), GRAIN
    ).selectExpr(
        "md5(concat(product_url, string(date_id), string(time_id), product_seller)) as fact_id",
        "md5(product_url) as product_sk",
        "md5(product_seller) as seller_sk",
        *EVENT_TIME_KEYS,
        *MEASURES,
        "product_seller",
    )


def fact_product(rows: DataFrame) -> DataFrame:
    """Return one price observation per product URL, date and time."""
    return facts_with_seller(rows).drop("product_seller")


def facts_with_product(rows: DataFrame, needed: Collection[str]) -> DataFrame:
    """Join each fact to the ``needed`` product attributes, salting the join to handle skewed catalog URLs."""
    key_counts_df = (
        rows.groupBy("product_url")
        .count()
        .selectExpr("md5(product_url) as product_sk", "count")
    )
    return salted_lookup(
        fact_product(rows),
        dim_product(rows, needed),
        key_counts_df,
        spread_by="time_id",
    )


def join_product_attributes(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Like :func:`facts_with_product`, for marts that are already built."""
    facts_df = star["fact_product"]
    products_df = star["dim_product"].select("product_sk", *attributes)
    return salted_lookup(
        facts_df,
        products_df,
        facts_df.groupBy("product_sk").count(),
        spread_by="time_id",
    )


def build_star(rows: DataFrame, needed: Collection[str] | None = None) -> Star:
    """Return the five marts by name as lazy DataFrames. The dimensions include at least the ``needed`` attributes."""
    return {
        "dim_product": dim_product(rows, needed),
        "dim_seller": dim_seller(rows),
        "dim_date": dim_date(rows, needed),
        "dim_time": dim_time(rows, needed),
        "fact_product": fact_product(rows),
    }


def build_star_with_shared_scan(rows: DataFrame, needed: Collection[str]) -> Star:
    """Like :func:`build_star`, for marts used in one query plan. The three small dimensions share a scan and a shuffle.

    Each row is exploded into seller, date and time structs, which are deduplicated together. The dimension index is
    computed as an aggregate, so Spark cannot push down the filter on it and reuses one shuffle for all three.
    """
    dim_columns = {
        "dim_seller": SELLER_ATTRIBUTES,
        "dim_date": _required_column_prefix(tuple(CALENDAR_SCHEMA), needed),
        "dim_time": _required_column_prefix(TIME_ATTRIBUTES, needed),
    }
    exploded_df = rows.selectExpr(
        "*", f"explode(sequence(0, {len(dim_columns) - 1})) as _part"
    )
    struct_exprs = (
        f"if(_part = {n}, struct({', '.join(dim_columns[mart])}), null) as {mart}"
        for n, mart in enumerate(dim_columns)
    )
    shared_df = (
        exploded_df.selectExpr("_part", *struct_exprs)
        .groupBy(*dim_columns)
        .agg(F.max("_part").alias("part"))
    )
    sellers_df, dates_df, times_df = (
        shared_df.filter(f"part = {n}").select(f"{mart}.*")
        for n, mart in enumerate(dim_columns)
    )
    small_dims = (
        dim_seller(sellers_df),
        dim_date(dates_df, needed),
        dim_time(times_df, needed),
    )
    large_marts = {
        "dim_product": dim_product(rows, needed),
        "fact_product": fact_product(rows),
    }
    return dict(zip(dim_columns, small_dims, strict=True)) | large_marts


def time_spine(
    spark: SparkSession, start: date = SPINE_START, days: int = SPINE_DAYS
) -> DataFrame:
    """Generate a spine of consecutive ``date_day`` values, used to expose days without facts."""
    return spark.range(days, numPartitions=1).selectExpr(
        f"date_add(date'{start}', int(id)) as date_day"
    )
