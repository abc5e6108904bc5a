"""Incremental export of batch loads to an external warehouse. A load is one seller's rows from one run.

A ledger records each load before it is exported and again after the connector write succeeds. The export
therefore reads the external table only after a partial failure, to determine which rows were already written.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from shelfline.operators.dates import clamp_dates
from shelfline.operators.joins import broadcast_if_small, lookup
from shelfline.schemas import STAGING_SCHEMA
from shelfline.sources.export import ExternalTable
from shelfline.sources.tables import Table, empty_table
from shelfline.sources.workspace import materialize, scratch

log = logging.getLogger(__name__)

LOAD_KEY = ("seller", "run_date")

_LEDGER_SCHEMA = {
    "seller": "string",
    "run_date": "date",
    "size": "bigint",
    "done": "boolean",
}


def export_loads(
    staging_df: DataFrame,
    target: ExternalTable,
    ledger_dir: str,
    now: datetime,
    overwrite: bool = False,
) -> DataFrame:
    """Append all unexported loads, regardless of age, and return every load with its ``rows_sent``.

    Nothing is written if there are no new loads. With ``overwrite``, the external table is replaced with all loads;
    use this to re-export a load that has changed. Streaming rows have no run date and are excluded.
    """
    spark = staging_df.sparkSession
    ledger = Table(spark, f"{ledger_dir}/loads-{target.identity}", _LEDGER_SCHEMA)
    batch_df = clamp_dates(
        staging_df.filter("run_date is not null").select(*LOAD_KEY, *STAGING_SCHEMA),
        now,
    )
    loads = materialize(
        _with_progress(
            batch_df, empty_table(spark, _LEDGER_SCHEMA) if overwrite else ledger.read()
        ),
        "loads",
    )
    if changed_count := loads.filter("size != size_sent").count():
        log.warning(
            "%d loads have changed since they were sent; only an overwrite sends them again",
            changed_count,
        )

    pending = loads.filter("size_sent is null")
    report = loads.withColumn("rows_sent", expr("nvl2(size_sent, 0, size)"))
    if overwrite or not pending.isEmpty():
        write_ledger = ledger.overwrite if overwrite else ledger.append
        write_ledger(pending.selectExpr(*LOAD_KEY, "size", "false as done"))
        with scratch(spark, "export") as write_temp:
            export_df = _filter_by_loads(batch_df, pending.filter("begun is null"))
            if not (incomplete := pending.filter("begun")).isEmpty():
                missing_df = write_temp(
                    _find_unexported_rows(
                        _filter_by_loads(batch_df, incomplete), incomplete, target, now
                    )
                )
                with_counts = lookup(
                    report,
                    materialize(missing_df.groupBy(*LOAD_KEY).count(), "resent"),
                    LOAD_KEY,
                )
                report = with_counts.withColumn(
                    "rows_sent", expr("if(begun, coalesce(count, 0), rows_sent)")
                )
                export_df = export_df.union(missing_df)
            target.write(export_df, now, replace=overwrite)
        ledger.append(pending.selectExpr(*LOAD_KEY, "size", "true as done"))
    return report.select(*LOAD_KEY, "rows_sent")


def with_stored_totals(loads: DataFrame, target: ExternalTable) -> DataFrame:
    """Add ``rows_stored`` and ``price_sum`` to each load, computed from the external table's current contents."""
    if loads.isEmpty():
        return loads.selectExpr(
            "*", "bigint(0) as rows_stored", "double(null) as price_sum"
        )
    aggregations = count("*").alias("rows_stored"), F.sum(
        "product_current_price"
    ).alias("price_sum")
    stored_totals = (
        target.read(loads.sparkSession).groupBy(*LOAD_KEY).agg(*aggregations)
    )
    return materialize(
        lookup(loads, stored_totals, LOAD_KEY).fillna({"rows_stored": 0}),
        "export-report",
    )


def _with_progress(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each load's row count (``size``) and ledger status: ``begun`` and, once complete, ``size_sent``."""
    progress = ledger.groupBy(*LOAD_KEY).agg(
        expr("max(size) filter (where done) as size_sent")
    )
    row_counts = df.groupBy(*LOAD_KEY).agg(count("*").alias("size"))
    return lookup(row_counts, progress.withColumn("begun", lit(True)), LOAD_KEY)


def _filter_by_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter rows to the given loads. Literal run dates allow predicate pushdown to the scan or database."""
    run_dates = [row.run_date for row in loads.select("run_date").distinct().collect()]
    pruned_df = df.filter(col("run_date").isin(run_dates))
    return lookup(
        pruned_df,
        broadcast_if_small(loads.select(*LOAD_KEY)),
        LOAD_KEY,
        how="left_semi",
    )


def _find_unexported_rows(
    df: DataFrame, loads: DataFrame, target: ExternalTable, now: datetime
) -> DataFrame:
    """Return the rows of the given loads that are missing from the external table, preserving duplicates."""
    return df.exceptAll(_filter_by_loads(target.arrived(df, now), loads))
