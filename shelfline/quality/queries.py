"""Data quality queries over a data directory's staging history and the marts built from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, md5

from shelfline.operators.concurrency import run_for_each
from shelfline.operators.distinct import distinct_rows
from shelfline.quality import column_tests, consistency, keys, suite
from shelfline.schemas import STAGING_SUMMARY_COLUMNS
from shelfline.settings import SNAPSHOT
from shelfline.sources.inputs import read_input
from shelfline.sources.tables import overwrite_table
from shelfline.sources.workspace import materialize, output_path
from shelfline.warehouse import marts
from shelfline.warehouse.staging import read_usable_rows

# The Monday after the last week of the staging history.
HISTORY_CHECK_DATE = date(2026, 9, 28)


def dq_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows that fail each declared column test."""
    return suite.source_report(
        read_input(spark, data_dir, "staged_listings"), SNAPSHOT
    ).drop("table_name")


def dq_mart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for each declared column, uniqueness and relationship test on the five marts."""
    star = marts.build_star(read_usable_rows(spark, data_dir))
    return suite.mart_report(
        run_for_each(spark, star, lambda name: materialize(star[name], name))
    )


def dq_quarantine_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write passing and failing staging rows to separate tables; return the failing rows with their failed tests."""
    staged = read_input(spark, data_dir, "staged_listings")
    passing, failing = column_tests.split_by_tests(
        staged, column_tests.build_staging_tests(SNAPSHOT.today.year)
    )
    outputs = {"passed_rows": passing, "quarantined_rows": failing}
    written = run_for_each(
        spark,
        outputs,
        lambda name: overwrite_table(
            outputs[name], output_path(spark, output_dir, name)
        ),
    )
    return written["quarantined_rows"].selectExpr(
        *STAGING_SUMMARY_COLUMNS, "copies", "failed_tests"
    )


def dq_valid_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged product and image URLs that are not HTTP(S), with a row count for each."""
    staged = read_input(spark, data_dir, "staged_listings")
    urls = staged.unpivot(
        [], ["product_url", "product_image_url"], "column_name", "bad_value"
    )
    failing = column_tests.valid_url("bad_value").failing_rows(urls)
    return failing.groupBy("column_name", "bad_value").agg(
        count("*").alias("failing_rows")
    )


def dq_source_freshness(
    spark: SparkSession, data_dir: str, check_date: date = HISTORY_CHECK_DATE
) -> DataFrame:
    """Check staging table freshness, overall and per seller: warn after 3 days without a scrape, fail after 7."""
    return suite.freshness(read_input(spark, data_dir, "staged_listings"), check_date)


def dq_calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates with inconsistent season, quarter or weekend columns."""
    dates = marts.dim_date(read_usable_rows(spark, data_dir))
    return consistency.find_violations(
        dates, consistency.calendar_checks(SNAPSHOT.weekend_days), "date_id"
    )


def dq_clock_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return times of day with inconsistent AM/PM or part-of-day flags."""
    times = marts.dim_time(read_usable_rows(spark, data_dir), ["is_night"])
    return consistency.find_violations(times, consistency.CLOCK_CHECKS, "time_id")


def dq_discount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose discount flag, amount and percentage are inconsistent with each other or the prices."""
    facts = marts.fact_product(read_usable_rows(spark, data_dir))
    return consistency.find_violations(
        facts,
        consistency.DISCOUNT_CHECKS,
        "fact_id",
        "product_sk",
        *marts.EVENT_TIME_KEYS
    )


def dq_image_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose image flag is inconsistent with their image URL."""
    output_columns = (
        "product_sk",
        "product_name",
        "product_has_image_url",
        "product_image_url",
    )
    products = marts.dim_product(read_usable_rows(spark, data_dir), output_columns)
    return consistency.find_violations(
        products, consistency.IMAGE_CHECKS, *output_columns
    ).drop("check_name")


def dq_duplicate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (product, date, time) keys in the staging model and the fact table (which should have none)."""
    usable_df = read_usable_rows(spark, data_dir)
    observations = distinct_rows(usable_df.dropna(subset=marts.GRAIN)).withColumn(
        "product_sk", md5("product_url")
    )
    staging_violations = keys.find_grain_violations(
        observations, "product_seller"
    ).selectExpr("'staging_model' as table_name", "*")
    return staging_violations.union(
        keys.find_grain_violations(
            marts.fact_product(usable_df), "seller_sk"
        ).selectExpr("'fact_product'", "*")
    )


def dq_row_count_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact row count with the distinct source observations, and break down the difference."""
    facts = marts.fact_product(read_usable_rows(spark, data_dir))
    return keys.reconcile_row_counts(
        read_input(spark, data_dir, "staged_listings"), facts
    )
