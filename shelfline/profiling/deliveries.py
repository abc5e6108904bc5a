"""Seller data profiling: missing, unparseable and misclassified values, samples and distinct product counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfline.cleaning.cleaner import Cleaner
from shelfline.cleaning.steps import PRICE_FIELDS
from shelfline.functions.flags import parse_stock_status
from shelfline.functions.prices import parse_price
from shelfline.functions.text import fold, is_missing, default_if_missing
from shelfline.functions.times import parse_instant
from shelfline.operators.ranking import top_per_key
from shelfline.schemas import RAW_FIELDS

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8 percent.
SKETCH_BITS = 14


def count_missing_values(raw_df: DataFrame) -> DataFrame:
    """Count total, null and missing (null or a placeholder such as ``N/A``) values per seller and raw field."""
    row_count = count("*")
    field_stats = [
        struct(
            lit(name),
            row_count,
            row_count - count(name),
            F.sum(is_missing(name).cast("int")),
        )
        for name in RAW_FIELDS
    ]
    seller_stats = raw_df.groupBy("seller").agg(array(*field_stats).alias("fields"))
    return seller_stats.selectExpr(
        "seller", "inline(fields) as (column_name, total_rows, null_rows, missing_rows)"
    )


def count_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Count non-missing values that fail to parse, per seller and price or time field, and include an example."""
    parsers = dict.fromkeys(PRICE_FIELDS, parse_price) | {
        "scraping_time": parse_instant
    }
    unparseable = [
        when(parse(col(name)).isNull(), default_if_missing(name)).alias(name)
        for name, parse in parsers.items()
    ]
    unpivoted_df = raw_df.select("seller", *unparseable).unpivot(
        "seller", list(parsers), "column_name", "text"
    )
    return (
        unpivoted_df.groupBy("seller", "column_name", "text")
        .count()
        .groupBy("seller", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            expr("sum(count) filter (where text is not null) as unreadable_rows"),
            F.min("text").alias("example"),
        )
        .filter("unreadable_rows > 0")
    )


def find_availability_conflicts(raw_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count rows where the seller's availability strategy contradicts the stock text, per seller and stock text."""
    stock_text_df = raw_df.withColumn("stock_text", fold("product_availability"))
    cleaned_df = cleaner.apply(stock_text_df, "standardize", "prices", "availability")
    return (
        cleaned_df.groupBy(
            "seller", "availability_strategy", "stock_text", "product_availability"
        )
        .agg(count("*").alias("listing_rows"))
        .filter(
            parse_stock_status("stock_text").cast("int") != col("product_availability")
        )
    )


def sample_per_seller(raw_df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample per seller, numbered by ``sample_no``, with the total count in ``seller_rows``."""
    sample_df = top_per_key(
        raw_df, ["seller"], [xxhash64("listing_id"), "listing_id"], size, "sample_no"
    )
    return sample_df.join(
        raw_df.groupBy("seller").agg(count("*").alias("seller_rows")), "seller"
    )


def estimate_distinct_products(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct URL and title counts per seller and run, per seller, and overall.

    HyperLogLog sketches are built once per seller and run, then merged for the higher rollup levels.
    """
    sketch_columns = {"distinct_urls": "product_url", "distinct_titles": "title"}
    run_sketches = raw_df.groupBy("seller", "run_date").agg(
        count("*").alias("listing_rows"),
        *(
            hll_sketch_agg(default_if_missing(column), SKETCH_BITS).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    rollup_aggs = [
        expr("coalesce(sum(listing_rows), 0) as listing_rows"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    ]
    combined_df = run_sketches.select(lit("seller_run").alias("group_level"), "*")
    for level, group_keys in (("seller", ["seller"]), ("all", [])):
        rollup_df = (
            run_sketches.groupBy(*group_keys)
            .agg(*rollup_aggs)
            .withColumn("group_level", lit(level))
        )
        combined_df = combined_df.unionByName(rollup_df, allowMissingColumns=True)
    return combined_df.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )
