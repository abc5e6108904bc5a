"""End-to-end jobs that run against a data directory.

Jobs write to ``output_dir``, which defaults to a new directory in the cluster's shared storage. They are
idempotent: rerunning a job with the same ``output_dir`` produces the same result.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.cleaning.queries import (
    build_cleaner_with_cache,
    build_cleaner_without_cache,
)
from shelfline.cleaning.registry import Registry
from shelfline.imputation.filling import SOURCE_COLUMNS
from shelfline.imputation.imputer import Imputer
from shelfline.imputation.replay import make_replay_predictor
from shelfline.operators.layout import repartition_if_small
from shelfline.plans import file_load
from shelfline.plans.backfill import backfill, with_backfill_outcome
from shelfline.plans.lake import Lake
from shelfline.plans.refresh import BATCH, MODES, STREAMING, RefreshPipeline
from shelfline.plans.warehouse_build import build_warehouse
from shelfline.schemas import PRODUCT_SCHEMA, RAW_FIELDS
from shelfline.settings import SNAPSHOT
from shelfline.sources.csv_files import parse_file_records
from shelfline.sources.inputs import read_input, stream_input
from shelfline.sources.topic import decode
from shelfline.sources.workspace import new_folder
from shelfline.warehouse.metrics import metrics_by_seller_and_month

_OFFER_KEY = ("product_url", "product_name", "product_seller")
_VALUES_AND_SOURCES = (*SOURCE_COLUMNS, *SOURCE_COLUMNS.values())


def _create_lake(spark: SparkSession, output_dir: str | None) -> Lake:
    return Lake(spark, output_dir or new_folder(spark, "lake"))


def _create_lake_with_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lake:
    lake = _create_lake(spark, output_dir)
    history = read_input(spark, data_dir, "staged_listings").withColumn(
        "load_id", lit("history")
    )
    lake.staging.append(history, tag="history")
    return lake


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "seller_files"), "file_id")


def read_seller_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all seller CSV files into the 18 raw fields, regardless of each file's column order."""
    return parse_file_records(_files(spark, data_dir)).selectExpr(
        "file_id", "record_no", "seller", "ragged", *RAW_FIELDS
    )


def seller_file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each seller file has the columns required to clean that seller's data."""
    return file_load.validate_file_headers(
        _files(spark, data_dir), Registry.read(spark, data_dir)
    ).select(
        "file_id",
        "seller",
        "records",
        "missing_needed",
        "absent_columns",
        "unknown_columns",
        "status",
    )


def batch_load_seller_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid seller files into staging without imputation and return the stored rows."""
    lake = _create_lake(spark, output_dir)
    file_load.load_files(
        _files(spark, data_dir),
        lake,
        build_cleaner_without_cache(spark, data_dir),
        search=True,
    )
    return file_load.filter_file_loaded_rows(lake.staging).selectExpr(
        "file_id",
        "record_no",
        "seller",
        "run_date",
        *PRODUCT_SCHEMA,
        "date_id",
        "holyday_name",
        "time_id"
    )


def batch_load_with_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid seller files, imputing missing values from the cache and then from logged model responses.

    Returns the stored rows with the source of each category and brand. Rejected files are logged.
    """
    lake = _create_lake(spark, output_dir)
    lake.prediction_cache.append(
        read_input(spark, data_dir, "prediction_cache"), tag="initial"
    )
    predictor = make_replay_predictor(
        repartition_if_small(read_input(spark, data_dir, "model_calls"), "call_id")
    )
    cleaner = replace(
        build_cleaner_without_cache(spark, data_dir),
        impute=Imputer(lake.prediction_cache, predictor),
    )
    file_load.load_files(_files(spark, data_dir), lake, cleaner, search=True)
    observation_columns = (
        "product_current_price",
        "product_old_price",
        "product_availability",
        "date_id",
        "time_id",
    )
    return file_load.filter_file_loaded_rows(lake.staging).select(
        "file_id",
        "record_no",
        "seller",
        "run_date",
        *_OFFER_KEY,
        *_VALUES_AND_SOURCES,
        *observation_columns
    )


def backfill_staging_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a stored copy of the staging history using the current rules and cache, and return all its rows.

    Each category and brand is marked ``stored``, imputed by ``rule`` or ``cache``, or ``open`` (still missing).
    A row is ``recovered`` if it qualifies for the marts only because of the backfill.
    """
    staging = _create_lake_with_history(spark, data_dir, output_dir).staging
    backfill(
        staging,
        Registry.read(spark, data_dir).rules,
        read_input(spark, data_dir, "prediction_cache"),
    )
    return with_backfill_outcome(staging.read()).select(
        *_OFFER_KEY, "date_id", "time_id", *_VALUES_AND_SOURCES, "recovered"
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and test the seven warehouse tables from the staging history, and return their row and key counts."""
    staging_df = read_input(spark, data_dir, "staged_listings")
    return build_warehouse(
        staging_df, _create_lake(spark, output_dir).folder("warehouse"), SNAPSHOT
    ).key_report()


def weekly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw listings and topic messages into staging, rebuild the warehouse, and return monthly seller metrics."""
    lake = _create_lake_with_history(spark, data_dir, output_dir)
    sources = {
        BATCH: lambda: read_input(spark, data_dir, "raw_listings"),
        STREAMING: lambda: decode(stream_input(spark, data_dir, "listing_messages")),
    }
    pipeline = RefreshPipeline(
        lake,
        build_cleaner_with_cache(spark, data_dir),
        sources,
        retry_delay=timedelta(seconds=1),
    )
    return metrics_by_seller_and_month(pipeline.run(MODES).tables)
