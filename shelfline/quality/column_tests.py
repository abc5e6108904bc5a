"""Column-level data quality tests, and the test suites for the staging table and the marts."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.functions.calendar import (
    DAY_NAMES,
    DAY_PART_HOURS,
    MONTH_NAMES,
    SEASON_MONTHS,
)
from shelfline.operators.distinct import distinct_rows_with_counts
from shelfline.schemas import STAGING_SCHEMA


class ColumnTest(NamedTuple):
    """A test on one column. A row fails only if the SQL predicate ``fails`` is true, so nulls pass most tests."""

    column: str
    name: str
    fails: str

    @property
    def label(self) -> str:
        return f"{self.column}:{self.name}"

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_null(column: str) -> ColumnTest:
    """Build a test that fails on null values."""
    return ColumnTest(column, "not_null", f"`{column}` is null")


def not_empty_string(column: str) -> ColumnTest:
    """Build a test that fails on null, empty or space-only strings."""
    return ColumnTest(
        column, "not_empty_string", f"coalesce(trim(`{column}`), '') = ''"
    )


def positive_value(column: str) -> ColumnTest:
    """Build a test that fails on negative values. Zero passes because it represents no discount or no weight."""
    return ColumnTest(column, "positive_value", f"`{column}` < 0")


def boolean_values(column: str) -> ColumnTest:
    """Build a test that fails on values other than 0/1, false/true or False/True."""
    literals = "'0', '1', 'false', 'true', 'False', 'True'"
    return ColumnTest(
        column, "boolean_values", f"string(`{column}`) not in ({literals})"
    )


def accepted_range(column: str, low: float, high: float) -> ColumnTest:
    """Build a test that fails on values outside the inclusive range from ``low`` to ``high``."""
    return ColumnTest(
        column, "accepted_range", f"`{column}` < {low} or `{column}` > {high}"
    )


def accepted_values(column: str, values: Iterable[str]) -> ColumnTest:
    """Build a test that fails on strings with no exact match in ``values``."""
    return ColumnTest(
        column,
        "accepted_values",
        f"`{column}` not in ({', '.join(map(_quote_sql_string, values))})",
    )


def valid_url(column: str) -> ColumnTest:
    """Build a test that fails on strings not starting with ``http://`` or ``https://`` (case-sensitive)."""
    return ColumnTest(
        column, "valid_url", f"`{column}` not like all ('http://%', 'https://%')"
    )


# Per-column expectations for the test suites.
OPTIONAL_IN_MARTS = (
    "product_category",
    "product_subcategory",
    "product_brand",
    "holyday_name",
)
OPTIONAL_IN_STAGING = (
    *OPTIONAL_IN_MARTS,
    "product_measuring_unit",
    "product_ram",
    "product_storage",
    "time_12",
    "time_24",
)
NON_BLANK_COLUMNS = ("product_name", "product_url", "product_seller")
NON_NEGATIVE_COLUMNS = (
    "product_current_price",
    "product_discount_amount",
    "product_discount_percentage",
    "product_weight",
    "product_count",
)
FLAG_PREFIXES = ("is_", "product_is_", "product_has_", "product_availability")
ACCEPTED_RANGES = {
    "product_discount_percentage": (0, 100),
    "day_of_month": (1, 31),
    "month_number": (1, 12),
    "quarter_number": (1, 4),
    "day_of_week": (1, 7),
    "day_of_year": (1, 366),
    "week_of_year": (1, 53),
    "hour_24": (0, 23),
    "hour_12": (0, 12),
    "minute_of_hour": (0, 59),
    "second_of_minute": (0, 59),
}
ACCEPTED_VALUES = {
    "month_name": MONTH_NAMES,
    "day_name": DAY_NAMES,
    "season": tuple(SEASON_MONTHS),
    "meridiem": ("AM", "PM"),
    "part_of_day": tuple(DAY_PART_HOURS),
}
FIRST_STAGING_YEAR = 2026
MART_YEARS = (2024, 2030)


def _build_column_tests(
    columns: Iterable[str], nullable: Sequence[str], years: tuple[int, int]
) -> list[ColumnTest]:
    names = set(columns)
    tests = [
        *(not_null(name) for name in names.difference(nullable)),
        *map(not_empty_string, NON_BLANK_COLUMNS),
        *map(positive_value, NON_NEGATIVE_COLUMNS),
        *(boolean_values(name) for name in names if name.startswith(FLAG_PREFIXES)),
        *(
            accepted_range(name, *bounds)
            for name, bounds in (ACCEPTED_RANGES | {"year_number": years}).items()
        ),
        *(accepted_values(name, values) for name, values in ACCEPTED_VALUES.items()),
    ]
    return sorted(test for test in tests if test.column in names)


def build_staging_tests(current_year: int) -> list[ColumnTest]:
    """Build the column tests for the staging table, allowing scrape dates through ``current_year + 1``."""
    return _build_column_tests(
        STAGING_SCHEMA, OPTIONAL_IN_STAGING, (FIRST_STAGING_YEAR, current_year + 1)
    )


def mart_tests(
    mart: str, columns: Iterable[str], years: tuple[int, int] = MART_YEARS
) -> list[ColumnTest]:
    """Build the column tests for one mart."""
    key_tests = [not_empty_string("product_sk")] if mart == "dim_product" else []
    return _build_column_tests(columns, OPTIONAL_IN_MARTS, years) + key_tests


def _build_failure_conditions(
    df: DataFrame, tests: Iterable[ColumnTest]
) -> Mapping[ColumnTest, str]:
    """Map tests to failure predicates, skipping ``boolean_values`` on boolean columns to avoid a needless cast."""
    redundant_tests = {
        boolean_values(name) for name, dtype in df.dtypes if dtype == "boolean"
    }
    return {test: test.fails for test in tests if test not in redundant_tests}


def count_failures(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return ``column_name``, ``test_name`` and ``failures`` for every test, computed in a single scan."""
    count_exprs = {
        test: f"sum(if({condition}, 1, 0))"
        for test, condition in _build_failure_conditions(df, tests).items()
    }
    row_exprs = [
        f"struct({_quote_sql_string(test.column)}, {_quote_sql_string(test.name)}, coalesce({count_exprs.get(test, 'null')}, 0L))"
        for test in tests
    ]
    report = df.groupBy().agg(expr(f"array({', '.join(row_exprs)}) as lines"))
    return report.selectExpr("inline(lines) as (column_name, test_name, failures)")


def split_by_tests(
    df: DataFrame, tests: Sequence[ColumnTest]
) -> tuple[DataFrame, DataFrame]:
    """Return the passing rows unchanged, and the deduplicated failing rows with ``copies`` and ``failed_tests``."""
    conditions = _build_failure_conditions(
        df, sorted(tests, key=lambda test: test.label)
    )
    labels = ", ".join(
        f"if({condition}, {_quote_sql_string(test.label)}, null)"
        for test, condition in conditions.items()
    )
    failed_tests = expr(f"concat_ws(',', {labels or 'null'})")
    failing = distinct_rows_with_counts(df.filter(failed_tests != ""), "copies")
    return df.filter(failed_tests == ""), failing.withColumn(
        "failed_tests", failed_tests
    )
