"""Queries that build marts from a data directory's staging history, merge into them and compute metrics.

Output is written under ``output_dir``, which defaults to a new folder in the cluster's shared storage.
"""

from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from shelfline.cleaning.queries import build_cleaner_with_cache
from shelfline.functions.prices import is_positive
from shelfline.functions.times import date_key_to_month
from shelfline.operators.changes import with_merge_action
from shelfline.operators.concurrency import run_in_parallel
from shelfline.schemas import STAGING_SUMMARY_COLUMNS
from shelfline.sources.inputs import read_input
from shelfline.sources.tables import overwrite_table
from shelfline.sources.workspace import materialize, output_path
from shelfline.warehouse import marts, merges, metrics, staging
from shelfline.warehouse.history import attribute_versions
from shelfline.warehouse.staging import read_usable_rows

# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def staging_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct usable staging rows, clustered by name and seller, and return their summary columns."""
    model_df = staging.staging_model(read_usable_rows(spark, data_dir))
    return overwrite_table(
        model_df, output_path(spark, output_dir, "staging_model")
    ).selectExpr(*STAGING_SUMMARY_COLUMNS)


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension: the latest attributes of each URL, with a surrogate key."""
    return overwrite_table(
        marts.dim_product(read_usable_rows(spark, data_dir)),
        output_path(spark, output_dir, "dim_product"),
    )


def dim_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension: each seller with its surrogate key and delivery-platform flag."""
    return overwrite_table(
        marts.dim_seller(read_usable_rows(spark, data_dir)),
        output_path(spark, output_dir, "dim_seller"),
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension: the calendar attributes of each scrape date."""
    return overwrite_table(
        marts.dim_date(read_usable_rows(spark, data_dir)),
        output_path(spark, output_dir, "dim_date"),
    )


def dim_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the time dimension: the time-of-day attributes of each scrape time."""
    return overwrite_table(
        marts.dim_time(read_usable_rows(spark, data_dir)),
        output_path(spark, output_dir, "dim_time"),
    )


def fact_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table: one price observation per URL, date and time, with foreign keys to the four dimensions."""
    return overwrite_table(
        marts.fact_product(read_usable_rows(spark, data_dir)),
        output_path(spark, output_dir, "fact_product"),
    )


def _clean_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = build_cleaner_with_cache(spark, data_dir).clean(
        read_input(spark, data_dir, "raw_listings")
    )
    return cleaned_df.filter(staging.is_usable())


def dim_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension from history, upsert the new listings and return each row with its merge action."""
    product_table = merges.open_products(
        spark, output_path(spark, output_dir, "merged_products")
    )
    product_table.table.overwrite(
        marts.latest_products(read_usable_rows(spark, data_dir))
    )
    before_df = product_table.read().drop(*marts.EVENT_TIME_KEYS)
    merges.upsert_products(product_table, _clean_new_listings(spark, data_dir))
    return with_merge_action(
        product_table.read().drop(*marts.EVENT_TIME_KEYS), before_df, ["product_url"]
    )


def fact_product_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Write the historical facts, merge the weekly runs in up to ``loads`` batches by run date, and flag new facts."""
    fact_table = merges.open_facts(
        spark, output_path(spark, output_dir, "merged_facts")
    )
    observations_df = _clean_new_listings(spark, data_dir).select(
        "run_date", *marts.GRAIN, "product_seller", *marts.MEASURES
    )
    _, new_df = run_in_parallel(
        spark,
        lambda: merges.merge_facts(
            fact_table, read_usable_rows(spark, data_dir), load_no=0
        ),
        lambda: materialize(observations_df, "new-observations"),
    )
    run_dates = sorted(
        row.run_date for row in new_df.select("run_date").distinct().collect()
    )
    for load_no, load_dates in enumerate(
        batched(run_dates, ceil(len(run_dates) / loads) or 1), start=1
    ):
        merges.merge_facts(
            fact_table,
            new_df.filter(col("run_date").between(load_dates[0], load_dates[-1])),
            load_no,
        )
    return (
        fact_table.read()
        .withColumn("is_new", col("first_load") > 0)
        .drop("product_seller", "first_load")
    )


def product_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product's name, brand and categories, with its validity period."""
    return attribute_versions(read_usable_rows(spark, data_dir))


def metrics_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six price, discount and count metrics over all facts."""
    return metrics.metric_query(
        {"fact_product": marts.fact_product(read_usable_rows(spark, data_dir))}
    )


def metrics_by_each_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics separately for each of the 17 categorical dimensions."""
    star = marts.build_star_with_shared_scan(
        read_usable_rows(spark, data_dir), metrics.ALL_DIMENSIONS
    )
    return metrics.metrics_by_dimension(star)


def metrics_across_dimensions(
    spark: SparkSession,
    data_dir: str,
    dimensions: tuple[str, ...] = (
        "product_seller",
        "product_category",
        "is_weekend",
        "is_holyday",
        "part_of_day",
    ),
    names: tuple[str, ...] = tuple(metrics.METRICS),
    grain: str | None = None,
) -> DataFrame:
    """Compute the named metrics grouped by ``dimensions``, which by default span all four dimension tables."""
    star = marts.build_star_with_shared_scan(
        read_usable_rows(spark, data_dir), dimensions
    )
    return metrics.metric_query(star, names, dimensions, grain)


def metrics_by_time_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics per day, week, month, quarter and year."""
    return metrics.metrics_by_grain(
        marts.fact_product(read_usable_rows(spark, data_dir))
    )


def daily_metrics_over_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics for each day of the ten-year time spine, including days without scrapes."""
    return metrics.metrics_over_spine(
        marts.fact_product(read_usable_rows(spark, data_dir)), marts.time_spine(spark)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per category and month using mergeable sketches."""
    facts_df = marts.facts_with_product(
        read_usable_rows(spark, data_dir), ["product_category"]
    )
    quantiles = percentile_approx(
        "product_current_price", [0.05, 0.5, 0.95], QUANTILE_ACCURACY
    )
    return (
        facts_df.filter(is_positive("product_current_price"))
        .groupBy(
            "product_category", date_key_to_month(col("date_id")).alias("month_id")
        )
        .agg(count("*").alias("priced_facts"), quantiles.alias("q"))
        .selectExpr(
            "product_category",
            "month_id",
            "priced_facts",
            "q[0] as p05",
            "q[1] as p50",
            "q[2] as p95",
        )
    )
