"""Profiling queries over the raw listings and taxonomy in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.cleaning.queries import build_cleaner_without_cache
from shelfline.cleaning.registry import Registry
from shelfline.profiling import coverage, deliveries
from shelfline.sources.inputs import read_input, read_listings


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_listings")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value placeholders per seller and raw field."""
    return deliveries.count_missing_values(_read_raw_listings(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable prices and scrape times that cleaning silently replaces, to identify broken scrapers."""
    return deliveries.count_unparseable_values(read_listings(spark, data_dir))


def stock_word_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock texts such as ``out_of_stock`` that a seller's strategy misclassifies, to identify profiles to fix."""
    return deliveries.find_availability_conflicts(
        _read_raw_listings(spark, data_dir),
        build_cleaner_without_cache(spark, data_dir),
    )


def sample_rows_per_seller(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Sample up to ``size`` raw rows per seller for quick inspection."""
    return deliveries.sample_per_seller(
        _read_raw_listings(spark, data_dir), size
    ).select(
        "seller",
        "sample_no",
        "seller_rows",
        "listing_id",
        "title",
        "product_current_price",
        "product_url",
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL and title counts per seller and run, per seller, and overall."""
    return deliveries.estimate_distinct_products(_read_raw_listings(spark, data_dir))


def brand_noise_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often sellers misuse each known brand name as a category label."""
    return coverage.count_brands_in_categories(
        _read_raw_listings(spark, data_dir), Registry.read(spark, data_dir)
    )


def taxonomy_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title matches and first matches per taxonomy rule, to identify unused and shadowed rules."""
    return coverage.count_rule_usage(
        _read_raw_listings(spark, data_dir),
        read_input(spark, data_dir, "taxonomy_rules"),
    )


def canonicalize_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map brand spellings in the listings, including Arabic ones, to the registry's canonical brands."""
    return coverage.find_brand_spellings(
        _read_raw_listings(spark, data_dir),
        read_input(spark, data_dir, "taxonomy_terms"),
    )


def unmapped_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category labels that no alias or rule resolves, as candidates for new aliases."""
    return coverage.find_unmapped_labels(
        _read_raw_listings(spark, data_dir), Registry.read(spark, data_dir)
    )


def approx_frequent_unresolved_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent title words in uncategorized listings, as candidates for new rules."""
    return coverage.find_frequent_unresolved_words(
        _read_raw_listings(spark, data_dir), Registry.read(spark, data_dir)
    )
