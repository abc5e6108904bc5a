"""Price monitoring queries over the staging history in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfline.operators.distinct import distinct_rows
from shelfline.pricing import market, offers
from shelfline.warehouse.staging import read_usable_rows


def _read_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.closing_prices(read_usable_rows(spark, data_dir))


def offer_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing price and distinct observation count per seller offer and day."""
    return offers.closing_prices(
        distinct_rows(read_usable_rows(spark, data_dir)), {"observations": count("*")}
    )


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's price changes between consecutive scrape dates."""
    return offers.price_changes(_read_closing_prices(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-day price spikes, which indicate scraping errors that distort averages and alerts."""
    return offers.spikes(_read_closing_prices(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's out-of-stock periods and restock dates."""
    return offers.stockouts(_read_closing_prices(spark, data_dir))


def inflated_old_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts whose advertised old price exceeds the offer's highest price in the previous 30 days."""
    return offers.inflated_discounts(_read_closing_prices(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price inflation per category as a chained weekly index."""
    return market.chained_price_index(_read_closing_prices(spark, data_dir))


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers each seller added and dropped between consecutive scraped weeks."""
    return market.assortment_turnover(_read_closing_prices(spark, data_dir))


def cross_seller_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest prices of products with matching names across sellers and identify the cheapest seller."""
    return market.compare_sellers(_read_closing_prices(spark, data_dir))


def top_discounts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest current discounts in each category."""
    return market.best_deals(read_usable_rows(spark, data_dir))


def unit_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brands within each subcategory by price per kilogram, liter or piece."""
    return market.unit_prices(read_usable_rows(spark, data_dir))
