"""Clean all sellers' weekly deliveries and load them into the staging table in a single batch."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull

from shelfline.cleaning.cleaner import Cleaner
from shelfline.errors import BadDeliveryError, EmptyLoadError
from shelfline.operators.dates import clamp_dates
from shelfline.plans.diagnosis import tracing_failures
from shelfline.sources.csv_files import Deliveries
from shelfline.sources.tables import Table
from shelfline.sources.workspace import materialize

log = logging.getLogger(__name__)

# Hash each run's sellers into eight load partitions, so that reloading a seller rewrites only part of the run.
_LOAD_ID = "concat('run-', run_date, '-', pmod(hash(seller), 8))"


class LoadResult(NamedTuple):
    """The number of sellers loaded, and one report row per seller and run."""

    sellers: int
    report: DataFrame


def load_listings(
    source: DataFrame | Deliveries,
    staging: Table,
    cleaner: Cleaner,
    overwrite: bool = False,
    search: bool = False,
) -> LoadResult:
    """Clean raw listings and add them to the staging table, or replace the whole table if ``overwrite`` is set.

    The load is idempotent: a seller's run replaces only earlier loads of that same run. Empty input fails
    before the table is modified. Rejected deliveries raise :class:`BadDeliveryError` after the valid ones
    are loaded, or before any write if ``overwrite`` is set. With ``search``, parts of the load are rerun
    to locate the failing step and seller when the error does not identify them.
    """
    raw_df, rejected = source if isinstance(source, Deliveries) else Deliveries(source)
    with tracing_failures(raw_df, cleaner, search):
        run_count = raw_df.select("run_date").distinct().count()
        if rejected and (overwrite or not run_count):
            raise _build_delivery_error(rejected, loaded=0)
        if not run_count:
            raise EmptyLoadError("read", "no seller delivered any listing")
        cleaned_df = replace(cleaner, lineage=("copies", "load_id")).clean(
            raw_df, lambda df: _sort_by_load_id(df, run_count)
        )
        output_df = clamp_dates(cleaned_df, cleaner.settings.now)
        if overwrite:
            staging.overwrite(output_df)
            staged_df = staging.read()
        else:
            staged_df = staging.replace_matching(output_df, ["seller"])
    report = materialize(load_report(staged_df), "load-report")
    seller_count = report.select("seller").distinct().count()
    log.info("loaded the listings of %d sellers", seller_count)
    if rejected:
        raise _build_delivery_error(rejected, seller_count)
    return LoadResult(seller_count, report)


def _sort_by_load_id(listings: DataFrame, run_count: int) -> DataFrame:
    """Add ``load_id`` and sort by it early, to avoid sorting wide rows at write time.

    Input with multiple runs is rebalanced first; otherwise every task would write a file for every load of every run.
    """
    with_load_id = listings.withColumn("load_id", expr(_LOAD_ID))
    return (
        with_load_id.hint("rebalance", "load_id") if run_count > 1 else with_load_id
    ).sortWithinPartitions("load_id")


def _build_delivery_error(rejected: Sequence[Row], loaded: int) -> BadDeliveryError:
    files = ", ".join(
        f"{file} of {seller!r} for {run_date}" for seller, run_date, file in rejected
    )
    return BadDeliveryError(
        "read",
        f"loaded {loaded} sellers; wrong header or id in {files}",
        rejected[0].seller,
    )


def load_report(staged_df: DataFrame) -> DataFrame:
    """Summarize staged rows per seller and run. The sum of ``copies`` is the row count before deduplication."""
    return staged_df.groupBy("seller", "run_date").agg(
        F.sum("copies").alias("rows_read"),
        count("*").alias("rows_loaded"),
        F.sum("product_has_discount").alias("discounted_rows"),
        F.sum("product_availability").alias("available_rows"),
        count_if(isnull("product_category")).alias("uncategorized_rows"),
        F.sum("product_current_price").alias("price_sum"),
        F.min("scrape_date").alias("first_date"),
        F.max("scrape_date").alias("last_date"),
    )
