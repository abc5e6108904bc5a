"""Test suite reports that count ``failures`` per ``table_name``, ``column_name`` and ``test_name``."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, when

from shelfline.quality import consistency, keys
from shelfline.quality.column_tests import (
    ColumnTest,
    count_failures,
    mart_tests,
    build_staging_tests,
)
from shelfline.settings import RunSettings
from shelfline.warehouse.marts import DIMENSION_KEYS, Star

TEST_KEY = ("table_name", "column_name", "test_name")

# Placeholder ``column_name`` for row-level and table-level tests.
WHOLE_ROW = "*"

# Source freshness thresholds, in days since the latest scrape.
WARN_AFTER_DAYS = 3
ERROR_AFTER_DAYS = 7


def source_report(staged: DataFrame, settings: RunSettings) -> DataFrame:
    """Report failure counts for the staging table's column tests."""
    return _with_table_name(
        "staged_listings",
        count_failures(staged, build_staging_tests(settings.today.year)),
    )


def mart_report(star: Star) -> DataFrame:
    """Report failure counts for the column, uniqueness and relationship tests on the five marts."""
    column_reports = [
        _with_table_name(mart, count_failures(df, mart_tests(mart, df.columns)))
        for mart, df in star.items()
    ]
    duplicates = keys.find_duplicate_values(star).selectExpr(
        "table_name", "column_name", "'unique'", "1"
    )
    orphans = keys.find_orphan_keys(star).replace(
        DIMENSION_KEYS, subset="dimension_name"
    )
    declared_tests = [
        *(
            (mart, name, "unique")
            for mart, names in keys.UNIQUE_COLUMNS.items()
            for name in names
        ),
        *(("fact_product", key, "relationships") for key in DIMENSION_KEYS.values()),
    ]
    failures = duplicates.union(
        orphans.selectExpr(
            "'fact_product'", "dimension_name", "'relationships'", "orphan_facts"
        )
    )
    return reduce(
        DataFrame.union, column_reports, _sum_failures(declared_tests, failures)
    )


def assertion_report(star: Star, staged: DataFrame, settings: RunSettings) -> DataFrame:
    """Report failure counts for the calendar, clock, discount, image, grain and row-count checks.

    ``row_count_matches_source`` fails whenever the staging model filters an observation out, whereas
    ``row_count_explained`` fails only for a difference that filtering does not account for.
    """
    checks = {
        "dim_date": consistency.calendar_checks(settings.weekend_days),
        "dim_time": consistency.CLOCK_CHECKS,
        "dim_product": consistency.IMAGE_CHECKS,
        "fact_product": consistency.DISCOUNT_CHECKS,
    }
    reports = [
        _with_table_name(
            mart,
            count_failures(
                star[mart],
                [ColumnTest(WHOLE_ROW, *check) for check in conditions.items()],
            ),
        )
        for mart, conditions in checks.items()
    ]
    grain_violations = keys.find_grain_violations(star["fact_product"], "seller_sk")
    count_tests = [
        ColumnTest(WHOLE_ROW, "row_count_matches_source", "not passed"),
        ColumnTest(
            WHOLE_ROW,
            "row_count_explained",
            "source_rows != filtered_out + null_key_grains + fact_rows",
        ),
    ]
    fact_report = count_failures(
        grain_violations, [ColumnTest(WHOLE_ROW, "no_duplicate_grain", "true")]
    ).union(
        count_failures(
            keys.reconcile_row_counts(staged, star["fact_product"]), count_tests
        )
    )
    return reduce(
        DataFrame.union, reports, _with_table_name("fact_product", fact_report)
    )


def freshness(staged: DataFrame, check_date: date) -> DataFrame:
    """Return the age and freshness status of the latest scrape, for the whole table and per seller.

    ``future_rows`` counts rows dated after ``check_date``, since clock skew can mask a stale source.
    """
    today = lit(check_date)
    seller_stats = staged.groupBy("product_seller").agg(
        F.max("scrape_date").alias("newest_date"),
        count_if(col("scrape_date") > today).alias("future_rows"),
    )
    table_stats = seller_stats.selectExpr(
        "'table'", "string(null)", "max(newest_date)", "coalesce(sum(future_rows), 0)"
    )
    age = datediff(today, "newest_date")
    status = (
        when(age <= WARN_AFTER_DAYS, "pass")
        .when(age <= ERROR_AFTER_DAYS, "warn")
        .otherwise("error")
    )
    all_stats = seller_stats.selectExpr("'seller' as check_level", "*").union(
        table_stats
    )
    return all_stats.select(
        "check_level",
        "product_seller",
        "newest_date",
        age.alias("age_days"),
        status.alias("status"),
        "future_rows",
    )


def _with_table_name(name: str, counts: DataFrame) -> DataFrame:
    return counts.select(lit(name).alias("table_name"), "*")


def _sum_failures(
    declared_tests: Iterable[tuple[str, str, str]], failures: DataFrame
) -> DataFrame:
    """Sum failures per test, defaulting to 0 for declared tests with no failures."""
    zero_rows = ", ".join(
        f"('{table}', '{column}', '{test}', 0L)"
        for table, column, test in declared_tests
    )
    baseline = failures.sparkSession.sql(f"values {zero_rows}").toDF(
        *TEST_KEY, "failures"
    )
    return (
        baseline.union(failures)
        .groupBy(*TEST_KEY)
        .agg(F.sum("failures").alias("failures"))
    )
