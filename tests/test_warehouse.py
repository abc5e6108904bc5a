"""Tests for incremental merges, the staging model's file layout, metric queries and column tests."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, pmod, trunc

from shelfline.quality import column_tests
from shelfline.sources.inputs import read_input
from shelfline.sources.tables import overwrite_table
from shelfline.warehouse import marts, merges, metrics
from shelfline.warehouse.staging import read_usable_rows, staging_model
from tests.support import (
    assert_same_table,
    run_sql_definition,
    configured,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def usable(spark, odd_dir):
    return read_usable_rows(spark, odd_dir)


def out_of_order_batches(df):
    """Split the rows into three batches by hash and return them out of order, with one batch repeated."""
    return [
        df.filter(pmod(F.hash(*df.columns), lit(3)) == bucket)
        for bucket in (2, 0, 2, 1)
    ]


def test_incremental_product_upserts_match_full_rebuild(
    spark, usable, odd_dir, tmp_path
):
    products = merges.open_products(spark, str(tmp_path))
    for batch_df in out_of_order_batches(usable):
        merges.upsert_products(products, batch_df)
    assert_same_table(
        products.read().drop(*marts.EVENT_TIME_KEYS),
        run_sql_definition("dim_product", odd_dir),
    )

    previous_folders = products.table.current_folders()
    merges.upsert_products(products, usable.limit(1))
    latest_folder, *other_folders = products.table.current_folders()
    assert (products.table.scan([latest_folder]).count(), other_folders) == (
        1,
        previous_folders,
    )


def test_incremental_fact_merges_match_full_rebuild_and_preserve_other_partitions(
    spark, usable, tmp_path
):
    colliding_keys_df = usable.withColumns(
        {"date_id": expr("20260101 + abs(date_id) % 4"), "time_id": expr("time_id % 3")}
    )
    facts = merges.open_facts(spark, str(tmp_path))
    for load_no, batch_df in enumerate(out_of_order_batches(colliding_keys_df)):
        merges.merge_facts(facts, batch_df, load_no)
    other_partition_files = facts.read(["20260102"]).inputFiles()
    merges.merge_facts(facts, colliding_keys_df.filter("date_id = 20260101"), load_no=9)

    assert_same_table(
        facts.read().drop("product_seller", "first_load"),
        marts.fact_product(colliding_keys_df),
    )
    assert collect_sorted_rows(facts.read().select("first_load").distinct()) == [
        (0,),
        (1,),
        (3,),
    ]
    assert facts.read(["20260102"]).inputFiles() == other_partition_files


def test_staging_model_files_are_sorted_and_non_overlapping(spark, usable, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = overwrite_table(staging_model(usable), str(tmp_path))
    tables = [
        pq.read_table(file, columns=["product_name", "product_seller"])
        for file in stored_df.inputFiles()
    ]
    keys_per_file = sorted(
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    assert len(keys_per_file) > 1 and len(stored_df.columns) == 70
    assert all(
        prev_key <= next_key
        for prev_key, next_key in pairwise(
            key for keys in keys_per_file for key in keys
        )
    )


def test_metric_query_groups_by_dimensions_and_time_grain(spark, usable, odd_dir):
    result = metrics.metric_query(
        marts.build_star(usable),
        ["avg_product_price"],
        ["season", "product_brand"],
        "year",
    )
    facts_df = spark.createDataFrame(
        run_sql_definition("facts_with_attributes", odd_dir)
    )
    day = expr(
        "try_to_timestamp(if(length(date_id) = 8, string(date_id), null), 'yyyyMMdd')"
    )
    expected = (
        facts_df.filter(day.isNotNull())
        .groupBy("season", "product_brand", trunc(day, "year").alias("period_start"))
        .agg(
            count("*").alias("fact_rows"),
            avg("product_current_price").alias("avg_product_price"),
        )
    )
    assert_same_table(result, expected)


@pytest.mark.parametrize(
    "choice",
    [{"metrics": ["revenue"]}, {"dimensions": ["product_url"]}, {"grain": "hour"}],
)
def test_metric_query_rejects_unknown_names(usable, choice):
    with pytest.raises(ValueError, match="unknown .*; choose from"):
        metrics.metric_query(marts.build_star(usable), **choice)


@pytest.mark.parametrize(
    ("test", "failing"),
    [
        (column_tests.not_null("value"), [None]),
        (column_tests.not_empty_string("value"), [" ", None]),
        (
            column_tests.boolean_values("value"),
            [" ", "HTTP://a", "TRUE", "https://a", "it's"],
        ),
        (
            column_tests.accepted_values("value", ["it's", "1", "TRUE"]),
            [" ", "HTTP://a", "https://a"],
        ),
        (column_tests.valid_url("value"), [" ", "1", "HTTP://a", "TRUE", "it's"]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_column_test_returns_failing_rows(spark, test, failing):
    df = make_df(
        spark,
        "value string",
        zip([None, " ", "1", "TRUE", "it's", "https://a", "HTTP://a"]),
    )
    assert collect_sorted_rows(test.failing_rows(df)) == list(zip(failing))


def test_union_of_valid_and_quarantined_rows_matches_input(spark, odd_dir):
    staged_df = read_input(spark, odd_dir, "staged_listings")
    valid_df, quarantined_df = column_tests.split_by_tests(
        staged_df, column_tests.build_staging_tests(2027)
    )
    exploded_df = quarantined_df.withColumn(
        "copy", expr("explode(sequence(1, copies))")
    ).select(*staged_df.columns)
    assert_same_table(valid_df.union(exploded_df), staged_df)
