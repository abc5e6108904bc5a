"""Rebuild the warehouse from the staging table and run all data tests."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row

from shelfline.errors import DataTestError, named_step
from shelfline.operators.concurrency import run_for_each
from shelfline.quality import suite
from shelfline.settings import RunSettings
from shelfline.sources.tables import overwrite_table
from shelfline.warehouse import marts, staging

log = logging.getLogger(__name__)

KEY_COLUMNS = {
    "staging_model": "product_url",
    **marts.DIMENSION_KEYS,
    "fact_product": "fact_id",
    "time_spine": "date_day",
}


@dataclass(frozen=True)
class Warehouse:
    """The seven warehouse tables, read back from storage, and the failed data tests with their failure counts."""

    tables: dict[str, DataFrame]
    failed_tests: list[Row]

    def key_report(self) -> DataFrame:
        """Return the row, distinct key and null key counts for each table."""
        reports = [
            self.tables[name].selectExpr(
                f"'{name}' as table_name",
                "count(*) as row_count",
                f"count(distinct {key}) as distinct_keys",
                f"count_if({key} is null) as null_keys",
            )
            for name, key in KEY_COLUMNS.items()
        ]
        return reduce(DataFrame.union, reports)


def build_warehouse(
    staging_df: DataFrame, output_dir: str, settings: RunSettings, strict: bool = False
) -> Warehouse:
    """Overwrite the staging model, five marts and time spine in ``output_dir``, and run the source and mart tests.

    A failed write leaves the table's existing rows intact, so the build is safe to rerun. All test results
    are stored as ``source_tests``, ``mart_tests`` and ``assertions``. With ``strict``, failed tests raise
    :class:`DataTestError` after the tables are written.
    """
    spark = staging_df.sparkSession

    def write_tables(dataframes: dict[str, DataFrame]) -> dict[str, DataFrame]:
        def write_table(name: str) -> DataFrame:
            with named_step(name):
                return overwrite_table(dataframes[name], f"{output_dir}/{name}")

        return run_for_each(spark, dataframes, write_table)

    tables = write_tables(
        {
            "source_tests": suite.source_report(staging_df, settings),
            "staging_model": staging.staging_model(
                staging.usable_rows(staging_df, settings.today)
            ),
            "time_spine": marts.time_spine(spark),
        }
    )
    mart_tables = write_tables(marts.build_star(tables["staging_model"]))
    assertions = suite.assertion_report(mart_tables, staging_df, settings)
    reports = write_tables(
        {"mart_tests": suite.mart_report(mart_tables), "assertions": assertions}
    )

    # Safe to collect: there is one row per declared test, regardless of table size.
    test_results = reduce(DataFrame.union, reports.values(), tables.pop("source_tests"))
    failed_tests = sorted(test_results.filter("failures > 0").collect())
    if failed_tests:
        test_names = ", ".join(
            f"{test.table_name}.{test.column_name}:{test.test_name}"
            for test in failed_tests
        )
        if strict:
            raise DataTestError("test", test_names)
        log.warning("%d data tests failed: %s", len(failed_tests), test_names)
    return Warehouse(tables | mart_tables, failed_tests)
