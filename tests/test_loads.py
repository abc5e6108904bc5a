"""Tests for reruns, failure handling and reporting in batch loads, the warehouse build and the refresh pipeline."""

import json
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from shelfline.cleaning.cleaner import Cleaner
from shelfline.errors import (
    BadDeliveryError,
    ComputationError,
    DataTestError,
    EmptyLoadError,
)
from shelfline.imputation.imputer import Imputer
from shelfline.imputation.replay import make_replay_predictor
from shelfline.plans.batch_load import load_listings
from shelfline.plans.file_load import load_files
from shelfline.plans.lake import Lake
from shelfline.plans.refresh import BATCH, STREAMING, RefreshPipeline, choose_modes
from shelfline.plans.warehouse_build import build_warehouse
from shelfline.schemas import PREDICTION_CACHE_SCHEMA, RAW_FIELDS, to_ddl
from shelfline.settings import SNAPSHOT
from shelfline.sources.csv_files import read_deliveries
from shelfline.sources.inputs import read_input
from shelfline.sources.workspace import materialize
from tests.support import (
    assert_same_table,
    write_csv_deliveries,
    make_df,
    make_registry,
    collect_sorted_rows,
    make_input_table,
)

WEEK_1 = date(2026, 12, 21)
WEEK_2 = date(2026, 12, 28)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def cleaner(spark):
    rule = {
        "priority": 1,
        "rule_kind": "category",
        "regex_pattern": "rice",
        "target_value": "groceries",
    }
    return Cleaner(make_registry(spark, taxonomy_rules=[rule]), SNAPSHOT)


@pytest.fixture
def listings(spark):
    def make_listings(*deliveries):
        fields = {
            "title": "Rice",
            "product_current_price": "5",
            "scraping_time": "2026-12-20 10:00:00",
        }
        rows = [
            {
                "listing_id": listing_id,
                "seller": seller,
                "run_date": run_date,
                "product_url": f"u{listing_id}",
            }
            | fields
            for listing_id, seller, run_date in deliveries
        ]
        return make_input_table(spark, "raw_listings", rows)

    return make_listings


def test_deliveries_round_trip_through_csv(spark, odd_dir, tmp_path):
    titles = ["a\r\nb", "a\rb", "\r", "\n", '"', '""', "\\", 'a\\"', "#1", " , "]
    edge_cases_df = make_input_table(
        spark,
        "raw_listings",
        [{"listing_id": 0, "seller": "shop", "title": title} for title in titles],
    )
    raw_df = (
        read_input(spark, odd_dir, "raw_listings")
        .union(edge_cases_df)
        .withColumn("run_date", lit(WEEK_1))
    )
    write_csv_deliveries(raw_df, tmp_path)
    parsed_df = read_deliveries(spark, str(tmp_path)).listings.select(*raw_df.columns)
    assert_same_table(parsed_df, raw_df.replace("", None, subset=raw_df.columns[3:]))


def test_reload_replaces_only_matching_seller_run_and_overwrite_replaces_all(
    lake, cleaner, listings
):
    def get_staged_ids():
        return [
            listing_id
            for (listing_id,) in collect_sorted_rows(
                lake.staging.read().select("listing_id")
            )
        ]

    initial_result = load_listings(
        listings((1, "a", WEEK_1), (2, "b", WEEK_1), (3, "a", WEEK_2)),
        lake.staging,
        cleaner,
    )
    reload_result = load_listings(listings((4, "a", WEEK_1)), lake.staging, cleaner)
    assert (initial_result.sellers, reload_result.sellers, get_staged_ids()) == (
        2,
        1,
        [2, 3, 4],
    )

    with pytest.raises(EmptyLoadError):
        load_listings(listings(), lake.staging, cleaner, overwrite=True)
    assert get_staged_ids() == [2, 3, 4]
    load_listings(listings((5, "c", WEEK_1)), lake.staging, cleaner, overwrite=True)
    assert get_staged_ids() == [5]


def write_delivery(landing_dir, seller, file_name, *lines):
    partition_dir = landing_dir / f"seller={seller}" / f"run_date={WEEK_1}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )


def test_bad_deliveries_are_reported_without_blocking_other_sellers(
    spark, lake, cleaner, listings, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_csv_deliveries(
        listings((1, "good", WEEK_1), (2, "bad shop", WEEK_1)), landing_dir
    )
    write_delivery(landing_dir, "bad shop", "colours.csv", "colour,size", "red,2")
    write_delivery(
        landing_dir,
        "worse",
        "ids.csv",
        ",".join(["listing_id", *RAW_FIELDS]),
        "first,Rice",
    )
    deliveries = read_deliveries(spark, str(landing_dir))
    with pytest.raises(BadDeliveryError):
        load_listings(deliveries, lake.staging, cleaner, overwrite=True)
    assert not lake.staging.partitions()

    outcomes = []
    with pytest.raises(
        BadDeliveryError, match="colours.csv of 'bad shop'.*ids.csv of 'worse'"
    ) as exc_info:
        RefreshPipeline(
            lake, cleaner, {BATCH: lambda: deliveries}, outcomes.append
        ).run()
    assert (exc_info.value.step, exc_info.value.seller) == ("read", "bad shop")
    assert [outcome.stage for outcome in outcomes] == [BATCH, "warehouse"]
    assert collect_sorted_rows(
        lake.warehouse_table("dim_seller").select("product_seller")
    ) == [("good",)]


def test_listings_without_ids_are_numbered_imputed_and_reported(
    spark, lake, cleaner, tmp_path
):
    def make_csv_row(title, price, old_price, url, scraping_time):
        return ",".join(
            [title, "", price, old_price, "", url, *[""] * 7, scraping_time, *[""] * 4]
        )

    header = ",".join(RAW_FIELDS)
    landing_dir = tmp_path / "landing"
    write_delivery(
        landing_dir,
        "shop",
        "a.csv",
        header,
        make_csv_row("Tea", "9", "", "u1", "2026-12-18"),
    )
    later_rows = make_csv_row("Tea", "7", "", "u1", "2026-12-18"), make_csv_row(
        "Tea", "8", "10", "u1", "2026-12-19"
    )
    write_delivery(
        landing_dir,
        "shop",
        "b.csv",
        f"\ufeff{header}",
        *later_rows,
        make_csv_row("Rice", "0", "", "u2", "2026-12-20"),
    )
    lake.prediction_cache.append(
        make_df(
            spark,
            to_ddl(PREDICTION_CACHE_SCHEMA),
            [("product_category", "tea", "beverages")],
        )
    )
    imputing_cleaner = replace(
        cleaner, impute=Imputer(lake.prediction_cache, predictor=None)
    )
    result = load_listings(
        read_deliveries(spark, str(landing_dir), [WEEK_1]),
        lake.staging,
        imputing_cleaner,
    )
    assert collect_sorted_rows(result.report) == [
        ("shop", WEEK_1, 4, 2, 1, 1, 0, 8.0, date(2026, 12, 19), date(2026, 12, 20))
    ]
    assert collect_sorted_rows(lake.staging.read().select("product_category")) == [
        ("beverages",),
        ("groceries",),
    ]


def test_corrupt_cache_error_is_attributed_to_impute_step(
    spark, lake, cleaner, listings
):
    lake.prediction_cache.append(
        make_df(
            spark, to_ddl(PREDICTION_CACHE_SCHEMA), [("product_brand", "tea", "acme")]
        )
    )
    # This file is intentionally corrupt.
    Path(lake.prediction_cache.table.current_folders()[0], "broken.parquet").write_text(
        "not a table"
    )
    imputing_cleaner = replace(
        cleaner, impute=Imputer(lake.prediction_cache, predictor=None)
    )
    with pytest.raises(ComputationError) as exc_info:
        load_listings(listings((1, "a", WEEK_1)), lake.staging, imputing_cleaner)
    assert exc_info.value.step == "impute"


def test_job_failure_is_attributed_to_step_and_seller(spark, lake, listings):
    # The regex is intentionally invalid; it is only evaluated for titles that contain its keyword.
    rule = {
        "priority": 1,
        "rule_kind": "category",
        "regex_pattern": "tea(",
        "target_value": "beverages",
    }
    raw_df = listings(*((i, f"shop{i}", WEEK_1) for i in range(3)))
    raw_df = materialize(
        raw_df.withColumn("title", expr("if(listing_id = 1, 'Tea', title)")), "raw"
    )
    with pytest.raises(ComputationError) as exc_info:
        load_listings(
            raw_df,
            lake.staging,
            Cleaner(make_registry(spark, taxonomy_rules=[rule]), SNAPSHOT),
            search=True,
        )
    assert (exc_info.value.step, exc_info.value.seller) == ("categories", "shop1")


def test_files_are_loaded_or_rejected_exactly_once(spark, lake, cleaner):
    required_header = "product_old_price,product_availability,product_current_price"
    csv_texts = [
        f"{required_header}\n1,y,1\n2,y,2",
        f"{required_header},product_url\n1,y,1,u\n2,y,2,u",
        "title\nRice",
        required_header,
    ]
    files = [
        {
            "file_id": file_id,
            "seller": "shop",
            "run_date": WEEK_1,
            "file_name": f"{file_id}.csv",
            "csv_text": text,
        }
        for file_id, text in enumerate(csv_texts)
    ]
    for batch in (files[::2], files):
        load_files(make_input_table(spark, "seller_files", batch), lake, cleaner)
    assert collect_sorted_rows(lake.staging.read().select("file_id", "record_no")) == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]
    assert collect_sorted_rows(
        lake.rejected_files.read().select("file_id", "status", "missing_needed")
    ) == [
        (
            2,
            "schema_mismatch",
            "product_availability,product_current_price,product_old_price",
        ),
        (3, "empty", ""),
    ]


def test_file_load_imputes_from_logged_responses_and_is_idempotent(
    spark, lake, cleaner, caplog
):
    def make_model_call(call_id, days_ago, *predictions):
        response = json.dumps(
            [
                {"input_key": name, "predicted_value": value}
                for name, value in predictions
            ]
        )
        called_at = SNAPSHOT.now - timedelta(days=days_ago)
        return {
            "call_id": call_id,
            "called_at": called_at,
            "target_column": "product_category",
            "response_text": response,
        }

    # The model responses are fake test data.
    calls = [
        make_model_call(
            1,
            1,
            ("tea", "toys"),
            ("TEA 100 g", "Beverages"),
            ("tea", None),
            ("gum", "n/a"),
        ),
        make_model_call(
            2,
            5,
            ("tea", "older"),
            ("soap", "care"),
            ("milk", "dairy"),
            ("salt", "spices"),
        ),
    ]
    header = "title,product_old_price,product_availability,product_current_price"
    csv_texts = [
        "\n".join([header, "Rice", "Tea 2 kg", "Soap", "Gum", "Salt"]),
        "title\nMilk",
    ]
    files = [
        {
            "file_id": file_id,
            "seller": "shop",
            "run_date": WEEK_1,
            "file_name": f"{file_id}.csv",
            "csv_text": text,
        }
        for file_id, text in enumerate(csv_texts)
    ]
    cache = lake.prediction_cache
    cached_rows = [
        ("product_category", "soap", None),
        ("product_category", "salt", "food"),
    ]
    cache.append(make_df(spark, to_ddl(PREDICTION_CACHE_SCHEMA), cached_rows))
    imputing_cleaner = replace(
        cleaner,
        impute=Imputer(
            cache, make_replay_predictor(make_input_table(spark, "model_calls", calls))
        ),
    )

    load_files(make_input_table(spark, "seller_files", files), lake, imputing_cleaner)
    assert collect_sorted_rows(
        lake.staging.read().select(
            "product_name", "product_category", "category_source"
        )
    ) == [
        ("Gum", None, "predicted"),
        ("Rice", "groceries", "rule"),
        ("Salt", "food", "cache"),
        ("Soap", None, "default"),
        ("Tea 2 kg", "Beverages", "predicted"),
    ]
    assert collect_sorted_rows(cache.read().select("input_key")) == [
        ("Gum",),
        ("Tea 2 kg",),
        ("salt",),
        ("soap",),
    ]
    assert "set aside 1.csv of 'shop'" in caplog.text and "0.csv" not in caplog.text

    folders_before_rerun = lake.staging.current_folders(), cache.table.current_folders()
    load_files(make_input_table(spark, "seller_files", files), lake, imputing_cleaner)
    assert (
        lake.staging.current_folders(),
        cache.table.current_folders(),
    ) == folders_before_rerun


def test_strict_build_writes_tables_and_reports_failed_data_tests(spark, lake, odd_dir):
    with pytest.raises(DataTestError) as exc_info:
        build_warehouse(
            read_input(spark, odd_dir, "staged_listings"),
            lake.folder("warehouse"),
            SNAPSHOT,
            strict=True,
        )
    failed_tests = exc_info.value.reason.split(", ")
    assert {
        "staged_listings.date_id:not_null",
        "dim_seller.seller_sk:unique",
        "dim_time.*:am_pm",
    } <= set(failed_tests)
    assert not [
        name
        for name in failed_tests
        if name.endswith(("relationships", "no_duplicate_grain", "count_explained"))
    ]
    assert lake.warehouse_table("time_spine").count() == 3650


def test_default_mode_depends_on_trigger_and_unknown_modes_are_rejected():
    assert (choose_modes(None, scheduled=True), choose_modes([], scheduled=False)) == (
        [STREAMING],
        [BATCH],
    )
    with pytest.raises(ValueError, match="hourly"):
        choose_modes([BATCH, "hourly"], scheduled=False)


def test_refresh_retries_and_output_passes_all_data_tests(lake, cleaner, listings):
    outcomes = []

    def flaky_source():
        if not outcomes:
            # The token is fake test data.
            raise ConnectionError("refused Bearer " + "t0" * 15)
        return listings((1, "a", WEEK_1), (2, "b", WEEK_1))

    warehouse = RefreshPipeline(
        lake, cleaner, {BATCH: flaky_source}, outcomes.append, retry_delay=timedelta()
    ).run()
    assert outcomes == [
        (BATCH, 1, "refused Bearer ***REDACTED***"),
        (BATCH, 2, None),
        ("warehouse", 1, None),
    ]
    assert (warehouse.tables["fact_product"].count(), warehouse.failed_tests) == (2, [])


def test_warehouse_build_is_skipped_when_ingestion_exhausts_retries(lake, cleaner):
    outcomes = []
    with pytest.raises(ZeroDivisionError):
        RefreshPipeline(
            lake,
            cleaner,
            {BATCH: lambda: 1 / 0},
            outcomes.append,
            retry_delay=timedelta(),
        ).run()
    assert [outcome[:2] for outcome in outcomes] == [
        (BATCH, attempt) for attempt in (1, 2, 3, 4)
    ]
