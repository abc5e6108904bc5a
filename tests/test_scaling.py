"""Tests for the physical plan properties that jobs need in order to scale to 1000x the data."""

import random
import re
from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from shelfline.cleaning.queries import (
    clean_listings,
    build_cleaner_with_cache,
    normalize_prices,
)
from shelfline.errors import JobError
from shelfline.operators import graph, joins, similarity
from shelfline.plans.batch_load import load_listings
from shelfline.pricing.queries import price_change_events, top_discounts_per_category
from shelfline.sources.inputs import read_input
from shelfline.warehouse.queries import (
    metrics_across_dimensions,
    metrics_by_each_dimension,
    metrics_overall,
)
from shelfline.warehouse.staging import read_usable_rows, staging_model
from tests.support import (
    configured,
    data_dir,
    write_data_folder,
    make_df,
    collect_sorted_rows,
)

# Simulate large inputs with a few thousand rows: disable auto-broadcast and lower the skew threshold to a few KB.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    untruncated_plan_config = {
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.maxPlanStringLength": "10m",
    }
    with configured(spark, LARGE_SCALE_CONFIG | untruncated_plan_config):
        yield get_final_plan


def test_scan_prunes_unused_columns(spark, plan_of):
    scan = re.search(
        r"FileScan parquet \[(listing_id.*?)\]",
        plan_of(normalize_prices(spark, data_dir("sf0.001"))),
    )
    expected_columns = [
        "listing_id",
        "seller",
        "product_current_price",
        "product_old_price",
        "product_discount",
    ]
    assert re.findall(r"(\w+)#", scan[1]) == expected_columns


def test_facts_use_filter_pushdown_and_partial_aggregation_before_single_shuffle(
    spark, plan_of
):
    plan = plan_of(metrics_overall(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[.*IsNotNull\(product_url\)", plan)
    assert re.search(r"Exchange hashpartitioning\(product_url.*\n.*partial_min", plan)
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_facts_are_computed_once_for_all_dimension_slices(spark, plan_of):
    plan = plan_of(metrics_by_each_dimension(spark, data_dir("sf0.001")))
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(product_url#\d+, date_id", plan))
        == 1
    )


@pytest.mark.parametrize(
    "query", [metrics_across_dimensions, metrics_by_each_dimension]
)
def test_small_dimensions_share_one_scan(spark, plan_of, query):
    assert plan_of(query(spark, data_dir("sf0.001"))).count("FileScan parquet") == 3


def test_ranking_applies_window_group_limit_before_shuffle(spark, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(top_discounts_per_category(spark, data_dir("sf0.001"))),
    )


@pytest.mark.parametrize("query", [clean_listings, price_change_events])
def test_jobs_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, plan_of, query
):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_identical_descriptions_do_not_cause_partition_skew(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id as listing_id", "'Rice 5 kg' as title"
    )
    with configured(
        spark, LARGE_SCALE_CONFIG | {"spark.sql.adaptive.enabled": "false"}
    ):
        resolved_df = build_cleaner_with_cache(spark, data_dir("sf0.001")).apply(
            skewed_df, "categories"
        )
        partition_sizes = collect_sorted_rows(
            resolved_df.groupBy(spark_partition_id(), "product_category").count()
        )
    assert {category for _, category, _ in partition_sizes} == {"groceries"}
    assert (
        sum(count for *_, count in partition_sizes)
        == 60_000
        > 6 * max(count for *_, count in partition_sizes)
    )


def test_lookup_uses_skew_join_when_right_side_is_aggregated(spark, plan_of):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, null, string(id)) as key", "md5(string(id)) as text"
    )
    assert "SortMergeJoin(skew=true)" in plan_of(
        joins.lookup(df, df.groupBy("key").count(), ["key"])
    )


def test_table_is_broadcast_only_within_size_limit(spark, plan_of, monkeypatch):
    raw_df, profiles_df = (
        read_input(spark, data_dir("sf0.001"), name)
        for name in ("raw_listings", "seller_profiles")
    )

    def build_join():
        return joins.lookup(
            raw_df, joins.broadcast_if_small(profiles_df), ["seller"]
        ).select(F.count("dedup_key"))

    assert "BroadcastHashJoin" in plan_of(broadcast_df := build_join())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of(shuffled_df := build_join())
    assert broadcast_df.first() == shuffled_df.first()


def test_staging_model_shuffles_once_without_product_name_skew(spark, plan_of):
    df = read_usable_rows(spark, data_dir("sf0.01")).withColumn(
        "product_name", expr("left(product_name, 0)")
    )
    assert plan_of(staging_model(df)).count("Exchange") == 1
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                staging_model(df).groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) > 6 * max(partition_sizes)


def test_load_repartitions_before_adding_date_and_time_columns(spark, plan_of, capsys):
    staging = Mock(**{"replace_matching.side_effect": JobError("write", "refused")})
    folder = data_dir("sf0.001")
    with pytest.raises(JobError, match="refused"):
        load_listings(
            read_input(spark, folder, "raw_listings"),
            staging,
            build_cleaner_with_cache(spark, folder),
        )
    with configured(spark, {"spark.sql.debug.maxToStringFields": "500"}):
        staging.replace_matching.call_args.args[0].explain()
    downstream, exchange, upstream = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(load_id"
    )
    assert exchange and all(
        name in downstream and name not in upstream
        for name in ("month_name", "time_24")
    )


def make_listings_for_runs(runs):
    return [
        {
            "listing_id": n,
            "seller": f"shop{n % 5}",
            "run_date": date(2026, 10, 1 + n % runs),
            "product_url": f"u{n}",
        }
        for n in range(40)
    ]


@pytest.mark.parametrize("runs", [1, 3])
def test_load_sorts_before_adding_date_and_time_columns(spark, plan_of, tmp_path, runs):
    staging = Mock(**{"replace_matching.side_effect": JobError("write", "refused")})
    holidays = [{"entry_no": 1, "date_iso": "2027-01-04", "holiday_name": "Feast"}]
    folder = write_data_folder(
        tmp_path, raw_listings=make_listings_for_runs(runs), holiday_calendar=holidays
    )
    with pytest.raises(JobError, match="refused"):
        load_listings(
            read_input(spark, folder, "raw_listings"),
            staging,
            build_cleaner_with_cache(spark, folder),
        )
    output_df = staging.replace_matching.call_args.args[0]
    with configured(spark, {"spark.sql.debug.maxToStringFields": "500"}):
        downstream, sort, upstream = plan_of(output_df).partition("Sort [load_id")
    assert sort and downstream.count("Project [") == 1
    assert all(
        name in downstream and name not in upstream
        for name in ("month_name", "time_24")
    )
    assert [row.holyday_name for row in output_df.collect()] == ["Feast"] * 40


def test_cleaning_finds_distinct_descriptions_and_hot_keys_in_one_scan(
    spark, plan_of, tmp_path
):
    plan = plan_of(
        clean_listings(
            spark,
            write_data_folder(tmp_path, raw_listings=make_listings_for_runs(1) * 300),
        )
    )
    assert len(re.findall(r"FileScan parquet .*raw_listings", plan)) == 2


def test_long_keys_with_small_vocabulary_generate_few_candidate_pairs(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(0), []
    keys = [
        ("s", " ".join(f"w{word}" for word in rng.sample(range(300), 14)), "v")
        for _ in range(4000)
    ]

    def spy_candidate_pairs(*args, original=similarity.candidate_pairs):
        pair_counts.append((pairs_df := original(*args)).count())
        return pairs_df

    monkeypatch.setattr(similarity, "candidate_pairs", spy_candidate_pairs)
    queries_df, candidates_df = (
        make_df(spark, "scope string, key string, value string", keys[i::2])
        for i in (0, 1)
    )
    assert similarity.find_best_matches(queries_df, candidates_df).isEmpty()
    assert pair_counts[0] < 0.01 * 2000**2


def test_label_search_writes_each_visited_node_once(spark, tmp_path):
    chains_df = spark.range(400).selectExpr(
        "id div 2 as node", "struct(id div 20, (id + 1) div 2) as `group`"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}), patch.object(
        graph, "new_folder"
    ) as new_folder:
        new_folder.return_value = str(tmp_path)
        labels_df = graph.find_nearest_labels(
            chains_df, make_df(spark, "node long, label string", [(0, "a")])
        )
        assert collect_sorted_rows(labels_df.dropna()) == [
            (node, "a", node) for node in range(10)
        ]
    assert (
        spark.read.parquet(f"{tmp_path}/*").count() == 9
        and len(list(tmp_path.iterdir())) == 3
    )
