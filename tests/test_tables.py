"""Tests for stored tables, the shared working folder and exports."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from shelfline.errors import MissingTableError
from shelfline.plans.lake import Lake
from shelfline.settings import SNAPSHOT
from shelfline.sources.export import ExternalTable, export_incremental
from shelfline.sources.tables import (
    BucketedTables,
    Table,
    read_stored_table,
    overwrite_table,
)
from shelfline.sources.workspace import materialize, scratch, shared_folder
from shelfline.streaming.upserts import BatchLog, UpsertTable
from tests.support import make_df, collect_sorted_rows

COLUMNS = {"run": "string", "seller": "string", "price": "int"}


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, "run string, seller string, price int", values
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), COLUMNS, partition_by="run")


def test_unwritten_table_is_empty(spark, table, tmp_path):
    assert table.read().dtypes == list(COLUMNS.items())
    assert table.read().isEmpty()
    with pytest.raises(MissingTableError):
        read_stored_table(spark, str(tmp_path))


def test_tagged_append_is_idempotent(table, rows):
    for price, tag in enumerate(["first-load", "first-load", None, None]):
        table.append(rows(("r1", "a", price)), tag)
    assert collect_sorted_rows(table.read().select("price")) == [(0,), (2,), (3,)]


def test_failed_write_preserves_existing_rows(spark, table, rows):
    table.overwrite(rows(("r1", "a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'r1' as run", "'b' as seller", "if(id = 7, raise_error('lost'), 1) as price"
    )
    for write in (
        table.overwrite,
        table.overwrite_partitions,
        lambda df: table.append(df, "retried"),
    ):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
    table.append(rows(("r1", "c", 3)), "retried")
    reopened = Table(spark, table.path, COLUMNS, partition_by="run")
    assert collect_sorted_rows(reopened.read()) == [("r1", "a", 1), ("r1", "c", 3)]


def test_partition_overwrite_preserves_other_partitions(table, rows):
    table.overwrite(rows(("r/1=%", "a", 1), ("r/1=%", "b", 2), ("r2", "a", 3)))
    other_partition_files = table.read(["r2"]).inputFiles()
    assert collect_sorted_rows(
        table.replace_matching(rows(("r/1=%", "a", 4)), ["seller"])
    ) == [("r/1=%", "a", 4)]
    assert collect_sorted_rows(table.read()) == [
        ("r/1=%", "a", 4),
        ("r/1=%", "b", 2),
        ("r2", "a", 3),
    ]
    table.overwrite_partitions(rows(("r/1=%", "c", 5)))
    assert collect_sorted_rows(table.read()) == [("r/1=%", "c", 5), ("r2", "a", 3)]
    assert table.read(["r2"]).inputFiles() == other_partition_files


def test_self_overwrite_does_not_affect_existing_readers(spark, rows, tmp_path):
    original_df = overwrite_table(rows(("r1", "a", 1)), str(tmp_path))
    overwrite_table(
        original_df.selectExpr("seller", "price + 1 as price"), str(tmp_path)
    )
    assert collect_sorted_rows(read_stored_table(spark, str(tmp_path))) == [("a", 2)]
    assert collect_sorted_rows(original_df) == [("r1", "a", 1)]


def test_only_fully_replaced_writes_are_obsolete(table, rows):
    table.append(rows(("r1", "a", 1)), "replaced")
    table.append(rows(("r1", "b", 2), ("r2", "b", 3)), "partly")
    table.overwrite_partitions(rows(("r1", "c", 4)))
    assert [folder.rpartition("-")[2] for folder in table.obsolete_folders()] == [
        "replaced"
    ]


def test_out_of_order_upserts_keep_latest_record_and_are_compacted(
    spark, rows, tmp_path
):
    upsert_table = UpsertTable(
        Table(spark, str(tmp_path), COLUMNS), ["seller"], ["run"], max_pending=2
    )
    for row in [("r3", "a", 3), ("r1", "b", 1), ("r1", "a", 1), ("r2", "b", 2)]:
        upsert_table.upsert(rows(row))
    assert collect_sorted_rows(upsert_table.read()) == [("r2", "b", 2), ("r3", "a", 3)]
    assert upsert_table.table.writes_since_overwrite() == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_export_uppercases_column_names_and_replaces_out_of_range_dates(
    spark, tmp_path
):
    df = spark.sql("select 'a' as seller, date'12026-01-01' as scrape_date")
    ExternalTable("staging", "parquet", {"path": str(tmp_path)}).write(df, SNAPSHOT.now)
    assert spark.read.parquet(str(tmp_path)).first().asDict() == {
        "SELLER": "a",
        "SCRAPE_DATE": date(2027, 1, 4),
    }


def test_incremental_export_writes_only_new_rows(spark, rows, tmp_path, caplog):
    table = Table(spark, f"{tmp_path}/prices", COLUMNS, partition_by="run")
    target_path = f"{tmp_path}/outside"

    def run_export(replace=False):
        target = ExternalTable("prices", "parquet", {"path": target_path})
        export_incremental(table, target, f"{tmp_path}/ledgers", SNAPSHOT.now, replace)
        return [
            price
            for (price,) in collect_sorted_rows(
                spark.read.parquet(target_path).select("price")
            )
        ]

    table.append(rows(("r1", "a", 1), ("r1", "b", 2)))
    assert run_export() == run_export() == [1, 2]
    table.append(rows(("r2", "a", 3)))
    table.replace_matching(rows(("r1", "a", 4)), ["seller"])
    assert (
        run_export() == [1, 2, 3, 4]
        and "1 exported rows of prices were replaced" in caplog.text
    )
    assert run_export(replace=True) == [2, 3, 4]


@pytest.mark.parametrize("replace", [False, True])
@pytest.mark.parametrize("taken", [0, 1, 9])
def test_interrupted_export_resumes_without_duplicates(
    spark, table, rows, tmp_path, monkeypatch, taken, replace
):
    target = ExternalTable("prices", "parquet", {"path": f"{tmp_path}/outside"})
    original_write = ExternalTable.write

    def fail_after_partial_write(self, df, *args):
        original_write(self, df.sort("price").limit(taken), *args)
        raise ConnectionError

    table.append(rows(("r1", "a", 1)))
    export_incremental(table, target, f"{tmp_path}/ledgers", SNAPSHOT.now)
    table.append(rows(("r2", "a", 2), ("r2", "a", 2), ("r2", None, None)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ExternalTable, "write", fail_after_partial_write)
        export_incremental(table, target, f"{tmp_path}/ledgers", SNAPSHOT.now, replace)
    for _ in range(2):
        export_incremental(table, target, f"{tmp_path}/ledgers", SNAPSHOT.now)
        assert collect_sorted_rows(target.read(spark)) == collect_sorted_rows(
            table.read()
        )


def test_retention_keeps_exported_versions_and_export_tolerates_their_deletion(
    spark, rows, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    target = ExternalTable("prices", "parquet", {"path": f"{tmp_path}/outside"})

    def write_version(*prices):
        overwrite_table(
            rows(*(("r1", "a", price) for price in prices)),
            lake.folder("warehouse/prices"),
        )
        return lake.table("prices").current_folders()

    def run_export():
        export_incremental(
            lake.table("prices"), target, lake.folder("exports"), SNAPSHOT.now
        )
        return [
            price
            for (price,) in collect_sorted_rows(target.read(spark).select("price"))
        ]

    v1_folders = write_version(1)
    assert run_export() == [1]
    (v2_folder,) = write_version(1, 2)
    assert lake.obsolete_folders() == []
    assert run_export() == [1, 2] and lake.obsolete_folders() == v1_folders
    write_version(1, 2, 3)
    shutil.rmtree(v2_folder)
    assert run_export() == [1, 2, 3]


def test_batch_log_deduplicates_batches_and_compacts_full_buckets(
    spark, rows, tmp_path
):
    log = BatchLog(BucketedTables(spark, str(tmp_path), COLUMNS), batches_per_bucket=2)
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        log.append(rows(("r1", "a", batch_id)), batch_id)
    assert collect_sorted_rows(log.read().select("price")) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert len(log.buckets.current_folders()) == 3


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    with scratch(spark, "numbers") as materialize_temp:
        files = [
            Path(file.removeprefix("file://"))
            for file in materialize_temp(materialized_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and materialized_df.count() == 3
