"""End-to-end CLI tests, from batch and streaming ingestion to metrics."""

import pytest

from shelfline.cli import main
from shelfline.plans.lake import Lake
from shelfline.schemas import STAGING_SUMMARY_COLUMNS
from shelfline.sources.inputs import read_input
from tests.support import (
    run_sql_definition,
    write_csv_deliveries,
    write_data_folder,
    collect_sorted_rows,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(lake):
    return lambda command, *arguments: main(
        [command, "--lake", lake.root, "--now", "2027-01-04", *map(str, arguments)]
    )


def test_pipeline_processes_one_week_end_to_end(
    spark, run, lake, odd_dir, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    export_dir = tmp_path / "saved"
    write_csv_deliveries(
        read_input(spark, odd_dir, "raw_listings").filter("run_date >= '2026-12-28'"),
        landing_dir,
    )

    assert run("cache", "--add", f"{odd_dir}/prediction_cache.parquet") == 0
    latest_run_args = ("--landing", landing_dir, "--run-date", "2027-01-04")
    assert (
        run("load", "--registry", odd_dir, *latest_run_args, "--skip-imputation") == 0
    )
    loaded_df = lake.staging.read()
    assert loaded_df.select("run_date").distinct().count() == 1
    assert loaded_df.filter("product_brand = 'unbranded'").isEmpty()

    messages_dir = f"{odd_dir}/listing_messages.parquet"
    assert (
        run(
            "refresh",
            "--scheduled",
            "--registry",
            odd_dir,
            "--message-folder",
            messages_dir,
            "--retry-delay",
            0,
        )
        == 0
    )
    assert run("stream", "--registry", odd_dir, "--message-folder", messages_dir) == 0
    streamed_df = lake.staging.read().filter("message_id is not null")
    streamed_df = streamed_df.select(
        "message_id", "seller", "slot_start", *STAGING_SUMMARY_COLUMNS
    )
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        run_sql_definition("stream_silver_load", odd_dir)
    )

    capsys.readouterr()
    assert (
        run(
            "metrics",
            "--metric",
            "sum_of_discounts",
            "--by",
            "season",
            "--grain",
            "year",
        )
        == 0
    )
    assert "|Winter|2026-01-01" in capsys.readouterr().out
    assert (
        run(
            "export",
            "dim_seller",
            "--connector",
            "parquet",
            "--option",
            f"path={export_dir}",
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(export_dir))
    ) == collect_sorted_rows(lake.warehouse_table("dim_seller"))
    assert (run("freshness"), run("freshness", "--now", "2027-02-01")) == (0, 1)

    capsys.readouterr()
    assert run("obsolete") == 0
    (uncompacted_cache,) = capsys.readouterr().out.split()
    assert uncompacted_cache.startswith(
        f"{lake.root}/prediction_cache/version=00000001-append"
    )


def test_load_files_handles_varying_headers(run, lake, odd_dir, tmp_path, capsys):
    partition_dir = tmp_path / "landing" / "seller=shop" / "run_date=2027-01-04"
    partition_dir.mkdir(parents=True)
    header = "\ufeffproduct_old_price,title,product_current_price,product_availability"
    (partition_dir / "good.csv").write_text(
        f'{header}\r\n8,"أرز,\n5 kg",6,yes\r\n', encoding="utf-8", newline=""
    )
    (partition_dir / "bad.csv").write_text("title\nRice\n")
    assert (
        run("load-files", "--registry", odd_dir, "--landing", tmp_path / "landing") == 0
    )
    assert collect_sorted_rows(
        lake.staging.read().select("product_name", "product_discount_amount")
    ) == [("أرز,\n5 kg", 2)]
    assert "bad.csv" in capsys.readouterr().out


def test_report_reads_lake_staging_table(spark, run, lake, odd_dir, tmp_path):
    lake.staging.append(
        read_input(spark, odd_dir, "staged_listings").selectExpr(
            "*", "'history' as load_id"
        )
    )
    assert run("report", "stockouts", "--save", tmp_path / "saved") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/saved")
    ) == collect_sorted_rows(run_sql_definition("stockout_spells", odd_dir))


def test_metrics_can_query_live_marts(spark, run, lake, odd_dir, tmp_path):
    assert (
        run(
            "stream-star",
            "--registry",
            odd_dir,
            "--message-folder",
            f"{odd_dir}/listing_messages.parquet",
        )
        == 0
    )
    assert (
        run(
            "metrics",
            "--live",
            "--by",
            "season",
            "--by",
            "product_brand",
            "--save",
            tmp_path / "saved",
        )
        == 0
    )
    fact_row_count = (
        spark.read.parquet(f"{tmp_path}/saved").groupBy().sum("fact_rows").first()[0]
    )
    assert fact_row_count == lake.live_star().read()["fact_product"].count() > 0


def test_backfilled_load_is_exported_exactly_once(spark, run, lake, tmp_path):
    rule = {
        "priority": 1,
        "rule_kind": "category",
        "regex_pattern": "rice",
        "target_value": "groceries",
    }
    column_exprs = (
        "'run' as load_id",
        "'shop' as seller",
        "'shop' as product_seller",
        "'Rice' as product_name",
    )
    lake.staging.append(
        spark.range(1).selectExpr(*column_exprs, "date'2027-01-04' as run_date")
    )
    assert (
        run(
            "backfill", "--registry", write_data_folder(tmp_path, taxonomy_rules=[rule])
        )
        == 0
    )
    for _ in range(2):
        assert (
            run(
                "export-loads",
                "--connector",
                "parquet",
                "--option",
                f"path={tmp_path}/outside",
            )
            == 0
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/outside").select("PRODUCT_CATEGORY")
    ) == [("groceries",)]


def test_failed_jobs_exit_with_1(run, odd_dir, tmp_path, caplog):
    assert run("load", "--registry", odd_dir, "--landing", tmp_path) == 1
    assert run("metrics") == 1
    assert "no seller delivered" in caplog.text and "no table is stored" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        ["refresh"],
        ["refresh", "--mode", "hourly"],
        ["stream"],
        ["load", "--landing", "x", "--predictor", "remote"],
    ],
)
def test_invalid_arguments_exit_with_2(run, odd_dir, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments, "--registry", odd_dir)
    assert exc_info.value.code == 2
