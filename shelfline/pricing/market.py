"""Market-level reports: inflation, assortment turnover, cheapest sellers, best deals and unit prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    exp,
    expr,
    lag,
    log,
    lower,
    struct,
    trunc,
    unix_date,
    when,
)

from shelfline.cleaning.steps import UNKNOWN_PRODUCT
from shelfline.functions.prices import is_positive
from shelfline.functions.text import name_key
from shelfline.operators.quantiles import exact_median
from shelfline.operators.ranking import first_per_key, latest_per_key, top_per_key
from shelfline.pricing.offers import OFFER_KEY
from shelfline.warehouse import marts

# Maps each unit of measure to its base unit and a SQL expression for the quantity in that base unit.
BASE_UNITS = {
    "Kilogram": ("kg", "product_weight"),
    "Gram": ("kg", "product_weight / 1000"),
    "Liter": ("l", "product_weight"),
    "Milliliter": ("l", "product_weight / 1000"),
    "Piece": ("piece", "product_count"),
}

DEALS_PER_CATEGORY = 10


def _with_week(daily: DataFrame) -> DataFrame:
    return daily.withColumn("week_start", trunc("scrape_date", "week"))


def chained_price_index(daily: DataFrame) -> DataFrame:
    """Compute a chained weekly Jevons index (base 100) per category from offers seen in two consecutive weeks.

    Each offer is compared with its own previous price, so assortment changes do not affect the index.
    """
    prices = _with_week(
        daily.select(*OFFER_KEY, "scrape_date", "price", "product_category")
    )
    weekly_prices = latest_per_key(prices, [*OFFER_KEY, "week_start"], ["scrape_date"])
    offer_window = Window.partitionBy(*OFFER_KEY).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(offer_window)) == 7
    cumulative_log_ratio = F.sum("log_ratio").over(
        Window.partitionBy("product_category").orderBy("week_start")
    )
    return (
        weekly_prices.withColumn(
            "log_ratio",
            when(is_consecutive, log("price") - log(lag("price").over(offer_window))),
        )
        .filter("log_ratio is not null")
        .groupBy("product_category", "week_start")
        .agg(count("*").alias("matched_offers"), avg("log_ratio").alias("log_ratio"))
        .withColumns(
            {
                "weekly_ratio": exp("log_ratio"),
                "price_index": 100 * exp(cumulative_log_ratio),
            }
        )
        .drop("log_ratio")
    )


def assortment_turnover(daily: DataFrame) -> DataFrame:
    """Count the total, added and dropped offers per seller and scraped week.

    An offer is retained if it was last seen in the seller's previous scraped week. Counting offers by
    their last-seen week therefore avoids a self-join between weekly assortments.
    """
    last_seen = lag("week_start").over(
        Window.partitionBy(*OFFER_KEY).orderBy("week_start")
    )
    offer_weeks = (
        _with_week(daily)
        .select(*OFFER_KEY, "week_start")
        .distinct()
        .withColumn("last_seen", last_seen)
    )
    weekly_counts = (
        offer_weeks.groupBy("product_seller", "week_start", "last_seen")
        .count()
        .groupBy("product_seller", "week_start")
        .agg(
            F.sum("count").alias("offers"),
            F.max(struct("last_seen", "count")).alias("most_recent"),
        )
    )
    seller_window = Window.partitionBy("product_seller").orderBy("week_start")
    previous_week = lag("week_start").over(seller_window)
    retained_count = when(
        col("most_recent.last_seen") == previous_week, col("most_recent.count")
    ).otherwise(0)
    return weekly_counts.select(
        "product_seller",
        "week_start",
        previous_week.alias("previous_week"),
        "offers",
        (col("offers") - retained_count).alias("added"),
        (lag("offers", default=0).over(seller_window) - retained_count).alias(
            "dropped"
        ),
    )


def compare_sellers(daily: DataFrame) -> DataFrame:
    """Compare the latest prices across sellers for each product name listed by at least two sellers."""
    keyed_prices = daily.select(
        name_key("product_name").alias("name_key"),
        "product_seller",
        unix_date("scrape_date").alias("day"),
        "price",
    )
    valid_df = keyed_prices.filter(~col("name_key").isin("", UNKNOWN_PRODUCT))
    return (
        first_per_key(valid_df, ["name_key", "product_seller"], latest=["day"])
        .groupBy("name_key")
        .agg(
            count("*").alias("sellers"),
            F.min("price").alias("min_price"),
            avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
            F.min(struct("price", "product_seller"))["product_seller"].alias(
                "cheapest_seller"
            ),
        )
        .filter("sellers > 1")
    )


def best_deals(rows: DataFrame, per_category: int = DEALS_PER_CATEGORY) -> DataFrame:
    """Return the top discounts per category among products whose latest fact row is discounted and in stock."""
    observations = rows.selectExpr(
        *marts.GRAIN, "product_seller", *marts.MEASURES
    ).dropna(subset=marts.GRAIN)
    deals = (
        first_per_key(observations, ["product_url"], latest=marts.EVENT_TIME_KEYS)
        .filter("product_availability = 1 and product_has_discount = 1")
        .filter(
            is_positive("product_current_price")
            & is_positive("product_discount_percentage")
        )
        .join(marts.dim_product(rows, ["product_category"]), "product_url")
    )
    order_by = [desc("product_discount_percentage"), "product_url"]
    return top_per_key(
        deals, ["product_category"], order_by, per_category, "deal_rank"
    ).select(
        "product_category",
        "deal_rank",
        "product_url",
        "product_name",
        "product_current_price",
        "product_discount_percentage",
    )


def unit_prices(rows: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum price per kilogram, liter or piece by subcategory and brand."""
    facts = marts.facts_with_product(rows, ["product_subcategory"])
    conversions = " ".join(
        f"when '{unit}' then struct('{base_unit}' as base_unit, {quantity_expr} as quantity)"
        for unit, (base_unit, quantity_expr) in BASE_UNITS.items()
    )
    valid_df = facts.withColumn(
        "size", expr(f"case product_measuring_unit {conversions} end")
    ).filter(is_positive("size.quantity") & is_positive("product_current_price"))
    normalized_df = valid_df.select(
        "product_subcategory",
        lower("product_brand").alias("product_brand"),
        "size.*",
        "product_current_price",
    )
    group_keys = ["product_subcategory", "product_brand", "base_unit"]
    return exact_median(
        normalized_df, group_keys, col("product_current_price") / col("quantity")
    ).selectExpr(
        *group_keys,
        "rows as fact_rows",
        "minimum as min_unit_price",
        "median as median_unit_price",
        "maximum as max_unit_price",
    )
