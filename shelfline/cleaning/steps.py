"""Individual cleaning steps. Each processes all sellers at once and reads the seller's strategy from the row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, when

from shelfline.cleaning.registry import Registry
from shelfline.functions import flags, prices, times, units
from shelfline.functions.calendar import calendar_sql, clock_sql
from shelfline.functions.text import default_if_missing
from shelfline.operators.columns import with_sql_columns
from shelfline.operators.joins import lookup
from shelfline.operators.ranking import Totals, latest_per_key
from shelfline.schemas import RAW_FIELDS, STAGING_SCHEMA
from shelfline.settings import RunSettings

# Defaults for sellers without a profile and for null profile settings.
PROFILE_DEFAULTS = {
    "price_strategy": "swap_fix",
    "availability_strategy": "price_fillna",
    "image_handling": "basic",
    "brand_strategy": "combine_first",
    "dedup_key": "product_url",
    "keep_csv_product_seller": False,
}

# Placeholders for missing string values in the staging table.
UNKNOWN = "unknown"
UNKNOWN_PRODUCT = "unknown_product"
UNKNOWN_SELLER = "unknown_seller"
MISSING_IMAGE = "missing_url"
NO_HOLIDAY = "N/A"

PRICE_FIELDS = ("product_current_price", "product_old_price")
UNUSED_FIELDS = ("name", "product_unit")
TAXONOMY_FIELDS = ("product_category", "product_subcategory", "product_brand")


def with_profile(df: DataFrame, registry: Registry) -> DataFrame:
    """Add the effective profile settings and the ``registered`` flag for each row's ``seller``."""
    defaults = PROFILE_DEFAULTS | {"registered": False}
    effective_settings = {
        name: coalesce(name, lit(default)) for name, default in defaults.items()
    }
    return lookup(df, registry.profiles, ["seller"]).withColumns(effective_settings)


def standardize(raw_df: DataFrame, registry: Registry) -> DataFrame:
    """Add the seller's profile and standardized, non-null name, URL, seller and time zone columns.

    Raw fields missing from the input are treated as null, except for the two prices, which are required.
    """
    input_columns = [
        f"`{name}`" for name in raw_df.columns if name not in UNUSED_FIELDS
    ]
    optional_fields = [
        name for name in RAW_FIELDS if name not in (*PRICE_FIELDS, *UNUSED_FIELDS)
    ]
    null_columns = [
        f"string(null) as {name}"
        for name in optional_fields
        if name not in raw_df.columns
    ]
    product_seller = expr("if(keep_csv_product_seller, product_seller, seller)")
    return with_profile(
        raw_df.selectExpr(*input_columns, *null_columns), registry
    ).withColumns(
        {
            "product_name": default_if_missing("title", UNKNOWN_PRODUCT),
            "product_url": default_if_missing("product_url", UNKNOWN),
            "product_seller": default_if_missing(product_seller, UNKNOWN_SELLER),
            "timestamp_timezone": default_if_missing("timestamp_timezone", UNKNOWN),
        }
    )


def repair_prices(listings: DataFrame) -> DataFrame:
    """Parse both prices and repair them using the seller's strategy. Unknown strategies skip the repair."""
    listed_prices = prices.Prices(*map(col, PRICE_FIELDS))
    discount = col("product_discount")
    strategy = col("price_strategy")
    prices_by_strategy = {
        "swap_fix": prices.swap_fix(listed_prices),
        "text_discount": prices.rebuild_from_text(listed_prices, discount),
        "int_percent": prices.rebuild_from_percent(listed_prices, discount),
    }
    current_price, old_price = listed_prices
    for name, repaired in prices_by_strategy.items():
        current_price = when(strategy == name, repaired.current).otherwise(
            current_price
        )
        old_price = when(strategy == name, repaired.old).otherwise(old_price)
    parsed_df = listings.withColumns(
        {name: prices.parse_price(col(name)) for name in PRICE_FIELDS}
    )
    return parsed_df.withColumns(
        {"product_current_price": current_price, "product_old_price": old_price}
    )


def add_discounts(listings: DataFrame) -> DataFrame:
    """Add the discount amount, percentage and flag, derived from the repaired prices."""
    return listings.withColumns(
        prices.discount_columns(prices.Prices(*map(col, PRICE_FIELDS)))
    )


def resolve_availability(listings: DataFrame, settings: RunSettings) -> DataFrame:
    """Turn ``product_availability`` into 1 or 0 from the stock text or the price, by the seller's strategy."""
    stock_text = col("product_availability")
    strategy = col("availability_strategy")
    has_positive_price = col("product_current_price") > 0
    is_available = (
        when(strategy == "stock_string", flags.contains_stock_keyword(stock_text))
        .when(strategy == "price_positive", has_positive_price)
        .otherwise(coalesce(flags.parse_boolean(stock_text), has_positive_price))
    )
    if settings.strict_availability:
        is_available = coalesce(flags.parse_stock_status(stock_text), is_available)
    return listings.withColumn(
        "product_availability", when(is_available, 1).otherwise(0)
    )


def add_units(listings: DataFrame) -> DataFrame:
    """Add the unit of measure and piece count, and parse ``product_weight`` into a number."""
    return (
        listings.withColumn("_size", units.extract_size_text("product_weight", "title"))
        .withColumn("_code", units.extract_unit_code("_size"))
        .withColumn("product_measuring_unit", units.unit_name(col("_code")))
        .withColumns(units.quantity_columns("_size", col("product_measuring_unit")))
        .drop("_size", "_code")
    )


def fill_defaults(listings: DataFrame) -> DataFrame:
    """Flag and fill missing images, RAM and storage sizes. Categories and brands still missing become null."""
    image = col("product_image_url")
    strategy = col("image_handling")
    is_placeholder = when(
        strategy == "placeholder", lower(image).contains("placeholder")
    ).when(strategy == "unknown", image == UNKNOWN)
    cleaned_image = when(is_placeholder, None).otherwise(image)
    columns = {
        "product_image_url": coalesce(cleaned_image, lit(MISSING_IMAGE)),
        "product_has_image_url": when(cleaned_image != "N/A", 1).otherwise(0),
    }
    for attribute in ("ram", "storage"):
        columns[f"product_{attribute}"] = coalesce(f"product_{attribute}", lit(UNKNOWN))
        columns[f"product_has_{attribute}"] = when(
            lower(f"product_{attribute}") != UNKNOWN, 1
        ).otherwise(0)
    return listings.withColumns(
        columns | {name: default_if_missing(name) for name in TAXONOMY_FIELDS}
    )


def add_event_time(
    listings: DataFrame, settings: RunSettings, now_column: str | None = None
) -> DataFrame:
    """Add ``event_time``, ``time_status`` and ``local_seconds`` (the event time in the market's time zone)."""
    now = col(now_column) if now_column else settings.now
    return (
        listings.withColumn(
            "event_time", times.parse_instant("scraping_time", settings.scrape_zone)
        )
        .withColumns(times.event_time_columns(col("event_time"), now))
        .withColumn("local_seconds", times.local_seconds("event_time", settings.zone))
    )


def add_calendar(
    listings: DataFrame, registry: Registry, settings: RunSettings
) -> DataFrame:
    """Add the 29 date columns derived from ``local_seconds``."""
    return add_day_attributes(add_day(listings, registry), settings)


def add_day(listings: DataFrame, registry: Registry) -> DataFrame:
    """Derive ``scrape_date`` from ``local_seconds`` and look up its ``holiday_name`` (null for non-holidays)."""
    scrape_date = times.local_seconds_to_date(col("local_seconds"))
    with_date_df = listings.withColumns(
        {"scrape_date": scrape_date, "holiday_date": scrape_date.cast("string")}
    )
    return lookup(with_date_df, registry.holidays, ["holiday_date"]).drop(
        "holiday_date"
    )


def add_day_attributes(listings: DataFrame, settings: RunSettings) -> DataFrame:
    """Add the date attributes derived from the output columns of :func:`add_day`."""
    attributes = calendar_sql("scrape_date", settings.weekend_days) | {
        "is_holyday": "int(holiday_name is not null)",
        "holyday_name": f"coalesce(holiday_name, '{NO_HOLIDAY}')",
    }
    return with_sql_columns(listings, attributes).drop("holiday_name")


def add_clock(listings: DataFrame) -> DataFrame:
    """Add the 18 time-of-day columns derived from ``local_seconds``."""
    return with_sql_columns(
        listings, clock_sql(times.second_of_day_sql("local_seconds"))
    )


def deduplicate_listings(
    listings: DataFrame,
    settings: RunSettings,
    scope: Sequence[str],
    row_id: str,
    aggs: Totals | None = None,
) -> DataFrame:
    """Keep the row with the highest ``row_id`` per ``scope`` and product. Add ``dedup_value``, ``copies`` and ``aggs``.

    The seller's ``dedup_key`` selects whether products are identified by URL or by name. For any other key,
    or for a URL key when the optional ``lacks_url_column`` column is true, ``dedup_value`` is null and the
    rows are not deduplicated.
    """
    url = col("product_url")
    name = col("product_name")
    key = col("dedup_key")
    if settings.keep_rows_without_key:
        url = when(url != UNKNOWN, url)
        name = when(name != UNKNOWN_PRODUCT, name)
    if "lacks_url_column" in listings.columns:
        url = when(~col("lacks_url_column"), url)
    keyed_df = listings.withColumn(
        "dedup_value", when(key == "product_url", url).when(key == "product_name", name)
    )
    return keep_latest_per_product(
        keyed_df, scope, row_id, {"copies": count("*"), **(aggs or {})}
    )


def keep_latest_per_product(
    df: DataFrame, scope: Sequence[str], row_id: str, aggs: Totals
) -> DataFrame:
    """Keep the highest ``row_id`` per ``scope`` and ``dedup_value``, plus all rows with a null ``dedup_value``."""
    null_key_id = when(col("dedup_value").isNull(), col(row_id))
    keys = [*scope, "dedup_value", "_alone"]
    return latest_per_key(
        df.withColumn("_alone", null_key_id), keys, [row_id], aggs
    ).drop("_alone")


def cast_to_staging(listings: DataFrame) -> DataFrame:
    """Cast the staging columns present in the input to their types in the staging schema."""
    columns_to_cast = [
        name
        for name, dtype in listings.dtypes
        if STAGING_SCHEMA.get(name, dtype) != dtype
    ]
    return listings.withColumns(
        {name: col(name).try_cast(STAGING_SCHEMA[name]) for name in columns_to_cast}
    )


def tag_platform(listings: DataFrame, settings: RunSettings) -> DataFrame:
    """Flag the delivery platform's first-party listings. Third-party sellers on the platform are not flagged."""
    return listings.withColumn(
        "product_is_platform_seller", col("product_seller") == settings.platform_seller
    )
