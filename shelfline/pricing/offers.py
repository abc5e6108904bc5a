"""Daily closing prices per offer, and the price and stock events derived from them.

Scrapes are first deduplicated to one row per offer and day. This bounds each offer's window partition
by the number of days, regardless of scrape frequency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    unix_date,
)
from pyspark.sql.window import WindowSpec

from shelfline.functions.prices import is_finite, is_positive, percent_of
from shelfline.operators.ranking import Totals, first_per_key

# The product name is part of the key because some sellers use one URL for multiple products.
OFFER_KEY = ("product_seller", "product_url", "product_name")

LOOKBACK_DAYS = 30

# A misplaced decimal point inflates a price 100x; real promotions stay well below this threshold.
SPIKE_FACTOR = 20


def closing_prices(rows: DataFrame, totals: Totals | None = None) -> DataFrame:
    """Return the price, old price, availability and category from the latest priced scrape per offer and day."""
    valid_df = rows.filter(
        isnotnull("product_url")
        & isnotnull("scrape_date")
        & is_positive("product_current_price")
    )
    scrapes = valid_df.selectExpr(
        *OFFER_KEY,
        "scrape_date",
        "time_id",
        "product_current_price as price",
        "product_old_price as old_price",
        "product_availability",
        "product_category",
    )
    return first_per_key(
        scrapes, [*OFFER_KEY, "scrape_date"], latest=["time_id"], totals=totals
    ).drop("time_id")


def _daily_offer_window() -> WindowSpec:
    return Window.partitionBy(*OFFER_KEY).orderBy(unix_date("scrape_date"))


def price_changes(daily: DataFrame) -> DataFrame:
    """Return the days on which an offer's price changed since its previous scrape date."""
    price = col("price")
    previous_price = col("previous_price")
    return (
        daily.select(
            *OFFER_KEY,
            "scrape_date",
            lag("scrape_date").over(_daily_offer_window()).alias("previous_date"),
            lag(price).over(_daily_offer_window()).alias("previous_price"),
            price,
        )
        .filter(price != previous_price)
        .withColumn("change_pct", percent_of(price - previous_price, previous_price))
    )


def spikes(daily: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return the days on which an offer's price is at least ``factor`` times its price on both adjacent scrape dates."""
    adjacent_prices = {
        "previous_price": lag("price").over(_daily_offer_window()),
        "next_price": lead("price").over(_daily_offer_window()),
    }
    return (
        daily.select(*OFFER_KEY, "scrape_date", "price")
        .withColumns(adjacent_prices)
        .withColumn("spike_factor", col("price") / greatest(*adjacent_prices))
        .filter(col("spike_factor") >= factor)
        .dropna(subset=list(adjacent_prices))
    )


def stockouts(daily: DataFrame) -> DataFrame:
    """Return each offer's contiguous out-of-stock periods, grouping days by their next in-stock date."""
    descending_window = Window.partitionBy(*OFFER_KEY).orderBy(desc("scrape_date"))
    restocked_date = F.min(
        expr("if(product_availability = 1, scrape_date, null)")
    ).over(descending_window)
    return (
        daily.withColumn("restocked_date", restocked_date)
        .filter("product_availability = 0")
        .groupBy(*OFFER_KEY, "restocked_date")
        .agg(
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
            count("*").alias("scraped_days"),
        )
        .select(*OFFER_KEY, "first_date", "last_date", "scraped_days", "restocked_date")
    )


def inflated_discounts(
    daily: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return discounts whose advertised old price exceeds the offer's highest price in the lookback window."""
    lookback_window = _daily_offer_window().rangeBetween(-lookback_days, -1)
    price = col("price")
    old_price = col("old_price")
    prior_high = col("prior_high")
    return (
        daily.select(*OFFER_KEY, "scrape_date", price, old_price)
        .withColumns(
            {
                "prior_high": F.max(price).over(lookback_window),
                "prior_days": count("*").over(lookback_window),
            }
        )
        .filter(is_finite(old_price) & (old_price > price) & (old_price > prior_high))
        .withColumns(
            {
                "claimed_pct": percent_of(old_price - price, old_price),
                "real_pct": percent_of(prior_high - price, prior_high),
            }
        )
    )
