"""Queries that return the cleaned listings and the output of individual cleaning steps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfline.cleaning import steps, taxonomy
from shelfline.cleaning.cleaner import Cleaner
from shelfline.cleaning.registry import Registry
from shelfline.functions import times
from shelfline.functions.flags import flag_value
from shelfline.functions.text import normal_form
from shelfline.imputation.filling import fill_from_predictions
from shelfline.operators.dates import clamp_dates, is_date_out_of_range
from shelfline.schemas import CALENDAR_SCHEMA, CLOCK_SCHEMA, STAGING_SUMMARY_COLUMNS
from shelfline.settings import SNAPSHOT, RunSettings
from shelfline.sources.inputs import read_input, read_listings


def build_cleaner_without_cache(
    spark: SparkSession, data_dir: str, settings: RunSettings = SNAPSHOT
) -> Cleaner:
    """Build a cleaner from the profiles, taxonomy and holidays in ``data_dir``, with imputation disabled."""
    return Cleaner(Registry.read(spark, data_dir), settings)


def build_cleaner_with_cache(
    spark: SparkSession, data_dir: str, settings: RunSettings = SNAPSHOT
) -> Cleaner:
    """Build a cleaner that also imputes missing values from the prediction cache. It never calls a predictor."""
    impute = partial(
        fill_from_predictions, cache=read_input(spark, data_dir, "prediction_cache")
    )
    return Cleaner(Registry.read(spark, data_dir), settings, impute)


def _run_cleaning_steps(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return build_cleaner_without_cache(spark, data_dir).apply(
        read_listings(spark, data_dir), "standardize", *names
    )


def clean_listings(
    spark: SparkSession, data_dir: str, settings: RunSettings = SNAPSHOT
) -> DataFrame:
    """Clean all listings into the staging schema, deduplicated to one row per product, seller and run.

    Returns only the summary columns; use :meth:`Cleaner.clean` for all 70.
    """
    cleaned_df = build_cleaner_with_cache(spark, data_dir, settings).clean(
        read_input(spark, data_dir, "raw_listings")
    )
    return cleaned_df.selectExpr(
        "listing_id", "seller", "run_date", *STAGING_SUMMARY_COLUMNS
    )


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, missing categories and missing brands remaining after each of the 16 cleaning steps."""
    return build_cleaner_with_cache(spark, data_dir).step_counts(
        read_listings(spark, data_dir)
    )


def resolve_seller_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective cleaning settings and row count for each seller that has listings."""
    sellers = (
        read_input(spark, data_dir, "raw_listings")
        .groupBy("seller")
        .agg(count("*").alias("listing_rows"))
    )
    profiles_df = steps.with_profile(sellers, Registry.read(spark, data_dir))
    return profiles_df.select(
        "seller", "registered", *steps.PROFILE_DEFAULTS, "listing_rows"
    )


def standardize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's name, URL, seller and time zone label with defaults applied, plus the platform flag."""
    return _run_cleaning_steps(spark, data_dir, "tag").select(
        "listing_id",
        "product_name",
        "product_url",
        "product_seller",
        "timestamp_timezone",
        "product_is_platform_seller",
    )


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's current and old price, swapping or deriving them according to the seller's strategy."""
    return _run_cleaning_steps(spark, data_dir, "prices").select(
        "listing_id", *steps.PRICE_FIELDS
    )


def discount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's discount amount, percentage and flag."""
    return _run_cleaning_steps(spark, data_dir, "prices", "discounts").select(
        "listing_id",
        "product_discount_amount",
        "product_discount_percentage",
        "product_has_discount",
    )


def normalize_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's availability from its stock text or price, according to the seller's profile."""
    return _run_cleaning_steps(spark, data_dir, "prices", "availability").select(
        "listing_id", "product_availability"
    )


def normalize_flag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's stock text as an English or Arabic yes/no flag, ignoring seller profiles."""
    return read_input(spark, data_dir, "raw_listings").select(
        "listing_id", flag_value("product_availability").alias("flag")
    )


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each listing has an image, RAM size and storage size, and fill missing values with defaults."""
    attributes = ("image_url", "ram", "storage")
    columns = [
        name
        for attribute in attributes
        for name in (f"product_{attribute}", f"product_has_{attribute}")
    ]
    return _run_cleaning_steps(spark, data_dir, "fill_defaults").select(
        "listing_id", *columns
    )


def extract_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's unit of measure, piece count and weight or volume from its size text or title."""
    return steps.add_units(read_listings(spark, data_dir)).select(
        "listing_id", "product_measuring_unit", "product_count", "product_weight"
    )


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per product, seller and run, with the size of its duplicate group."""
    cleaner = build_cleaner_without_cache(spark, data_dir)
    listings = cleaner.apply(read_input(spark, data_dir, "raw_listings"), "standardize")
    keys_df = listings.select(
        "listing_id", "seller", "run_date", "dedup_key", "product_url", "product_name"
    )
    return cleaner.apply(keys_df, "dedup").select(
        "listing_id", "seller", "run_date", "dedup_value", "copies"
    )


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape's event time and local time. Unparseable or future values fall back to the run timestamp."""
    return steps.add_event_time(read_listings(spark, data_dir), SNAPSHOT).select(
        "listing_id",
        "event_time",
        times.format_local_seconds(col("local_seconds")).alias("local_time"),
        "time_status",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's local date, its date parts, and weekend, period boundary, season and holiday flags."""
    df = steps.add_event_time(read_listings(spark, data_dir), SNAPSHOT)
    return steps.add_calendar(df, Registry.read(spark, data_dir), SNAPSHOT).selectExpr(
        "listing_id", *CALENDAR_SCHEMA
    )


def clock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's local time of day with its key, formatted strings, components and part-of-day flags."""
    df = steps.add_event_time(read_listings(spark, data_dir), SNAPSHOT)
    return steps.add_clock(df).selectExpr("listing_id", *CLOCK_SCHEMA)


def clamp_out_of_range_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scrape times as they would be written, using the run timestamp for years outside 1 to 9999."""
    scraped_at = col("scraped_at")
    parsed_df = (
        read_input(spark, data_dir, "raw_listings")
        .select(
            "listing_id",
            times.parse_extended_timestamp(col("scraping_time")).alias("scraped_at"),
        )
        .withColumn(
            "scraped_on",
            times.local_seconds_to_date(times.local_seconds(scraped_at, "UTC")),
        )
        .withColumn("clamped", is_date_out_of_range(scraped_at, "timestamp"))
    )
    return clamp_dates(parsed_df, SNAPSHOT.now)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's title, category labels and brand for taxonomy rule matching."""
    fields = ("title", *steps.TAXONOMY_FIELDS)
    normalized_columns = [
        normal_form(name).alias(f"{name.removeprefix('product_')}_form")
        for name in fields
    ]
    return read_listings(spark, data_dir).select("listing_id", *normalized_columns)


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing to a canonical category and subcategory using aliases and ordered rules; null if unresolved."""
    levels = ("product_category", "product_subcategory")
    labels_df = read_input(spark, data_dir, "raw_listings").select(
        "listing_id", "title", *levels
    )
    return (
        build_cleaner_without_cache(spark, data_dir)
        .apply(labels_df, "categories")
        .select("listing_id", *levels)
    )


def extract_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's brand and its source: the brand field, a category label that is a brand, or the title."""
    registry = Registry.read(spark, data_dir)
    resolved_df = taxonomy.resolve_brand(
        steps.with_profile(read_listings(spark, data_dir), registry), registry
    )
    return resolved_df.select("listing_id", "product_brand", "brand_source")
