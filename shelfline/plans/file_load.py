"""Load delivered CSV files with schema drift, rejecting files that lack required columns."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    expr,
    lit,
    size,
    when,
)

from shelfline.cleaning.cleaner import Cleaner
from shelfline.cleaning.registry import Registry
from shelfline.cleaning.steps import with_profile
from shelfline.imputation.filling import SOURCE_COLUMNS
from shelfline.operators.dates import clamp_dates
from shelfline.plans.diagnosis import tracing_failures
from shelfline.plans.lake import Lake
from shelfline.schemas import RAW_FIELDS
from shelfline.sources import csv_files
from shelfline.sources.tables import Table
from shelfline.sources.workspace import scratch

log = logging.getLogger(__name__)

# Maps each column to the seller profile condition under which cleaning requires it.
REQUIRED_COLUMN_CONDITIONS = {
    "product_availability": "availability_strategy != 'price_positive'",
    "product_current_price": "true",
    "product_discount": "price_strategy in ('text_discount', 'int_percent')",
    "product_old_price": "true",
    "product_seller": "keep_csv_product_seller",
}

_FILE_KEY = ("file_id", "seller", "run_date")
_LOAD_PREFIX = "files-"


def filter_file_loaded_rows(staging: Table) -> DataFrame:
    """Return the staging rows written by :func:`load_files`."""
    return staging.read(
        [
            load_id
            for load_id in staging.partitions()
            if load_id.startswith(_LOAD_PREFIX)
        ]
    )


def validate_file_headers(files: DataFrame, registry: Registry) -> DataFrame:
    """Validate headers against seller profiles, marking each file ``accepted``, ``schema_mismatch`` or ``empty``."""
    header = col("header")
    missing = _missing_required_columns(header)
    status = (
        when(col("records") == 0, "empty")
        .when(size(missing) > 0, "schema_mismatch")
        .otherwise("accepted")
    )
    return with_profile(csv_files.parse_file_headers(files), registry).withColumns(
        {
            "missing_needed": array_join(missing, ","),
            "absent_columns": size(array_except(lit(list(RAW_FIELDS)), header)),
            "unknown_columns": size(
                F.filter(header, lambda name: ~name.isin(*RAW_FIELDS))
            ),
            "status": status,
        }
    )


def load_files(
    files: DataFrame, lake: Lake, cleaner: Cleaner, search: bool = False
) -> None:
    """Append accepted files to the staging table. Rejected files are recorded, then logged at the end.

    Rows are deduplicated within each file. Files that are already loaded or recorded are skipped. With imputation,
    each row stores the sources of its categories and brand; rejected files trigger no prediction requests.
    With ``search``, a failure is traced to its step and seller even if that takes additional passes.
    """
    staging = lake.staging
    rejected_table = lake.rejected_files
    new_files = files.join(
        filter_file_loaded_rows(staging).select("file_id").distinct(),
        "file_id",
        "left_anti",
    )
    invalid_files = (
        validate_file_headers(new_files, cleaner.registry)
        .filter("status != 'accepted'")
        .select(*rejected_table.columns)
    )
    rejected_table.append(
        invalid_files.join(rejected_table.read(), "file_id", "left_anti")
    )

    with_headers = with_profile(new_files, cleaner.registry).withColumn(
        "header", csv_files.header()
    )
    valid_files = with_headers.filter(
        size(_missing_required_columns(col("header"))) == 0
    )
    lacks_url = ~array_contains("header", "product_url")
    records = csv_files.parse_file_records(
        valid_files.select(*_FILE_KEY, lacks_url.alias("lacks_url_column"), "csv_text")
    )
    source_cols = tuple(SOURCE_COLUMNS.values()) if cleaner.impute else ()
    file_cleaner = replace(
        cleaner, row_id="record_no", scope=_FILE_KEY, lineage=source_cols
    )
    with tracing_failures(records, file_cleaner, search), scratch(
        lake.spark, "file-load"
    ) as checkpoint:
        if not (parsed_df := checkpoint(records)).isEmpty():
            cleaned_df = clamp_dates(
                file_cleaner.clean(parsed_df), cleaner.settings.now
            )
            output_df = cleaned_df.withColumn(
                "load_id", expr(f"'{_LOAD_PREFIX}' || string(run_date)")
            )
            staging.append(output_df.hint("rebalance", "load_id"))

    skipped_file_ids = new_files.select("file_id").subtract(
        filter_file_loaded_rows(staging).select("file_id").distinct()
    )
    for file in (
        rejected_table.read()
        .join(skipped_file_ids, "file_id", "left_semi")
        .toLocalIterator()
    ):
        log.warning(
            "set aside %s of %r for %s: %s",
            file.file_name,
            file.seller,
            file.run_date,
            file.status,
        )


def _missing_required_columns(header: Column) -> Column:
    required_sql = ", ".join(
        f"if({condition}, '{name}', null)"
        for name, condition in sorted(REQUIRED_COLUMN_CONDITIONS.items())
    )
    return array_except(expr(f"array_compact(array({required_sql}))"), header)
