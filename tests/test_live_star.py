"""Tests that the streaming marts match a full rebuild regardless of batch boundaries, message order or restarts."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfline.cleaning.cleaner import Cleaner
from shelfline.cleaning.queries import build_cleaner_with_cache
from shelfline.definitions import SqlDefinitions
from shelfline.operators.ranking import first_per_key
from shelfline.settings import SNAPSHOT
from shelfline.sources.folders import Folder
from shelfline.sources.inputs import read_input, stream_input
from shelfline.sources.tables import BucketedTables
from shelfline.sources.topic import decode
from shelfline.streaming.queries import stream_star_schema
from shelfline.streaming.runner import drain
from shelfline.streaming.star import StreamingStarSchema, to_staging_rows, star_sink
from shelfline.warehouse import marts
from shelfline.warehouse.merges import DailyMergeOnReadTable
from tests.support import (
    assert_same_table,
    data_dir,
    make_df,
    make_registry,
    collect_sorted_rows,
    run_in_duckdb,
)
from tests.test_streaming import Topic, message


@pytest.fixture
def topic(odd_dir, tmp_path):
    return Topic(odd_dir, tmp_path)


def run_star_sink(spark, topic, cleaner):
    star_dir = f"{topic.output_dir}/live_star"
    drain(
        star_sink(
            decode(stream_input(spark, topic.data_dir, "listing_messages")),
            star_dir,
            cleaner,
        )
    )
    return StreamingStarSchema(spark, star_dir)


def test_all_marts_match_full_rebuild_after_out_of_order_batches_and_crash(
    spark, topic
):
    messages = [
        row for row in topic.sample.to_pylist() if row["broker_time"] < SNAPSHOT.now
    ]
    random.Random(1).shuffle(messages)
    cleaner = build_cleaner_with_cache(spark, topic.data_dir)
    definitions = SqlDefinitions()
    topic.offer(messages[::2])
    run_star_sink(spark, topic, cleaner)
    topic.forget_last_commit()
    topic.offer(messages[1::2])
    staging_cte = (
        f"WITH staged_listings AS ({definitions.statement('live_staging_rows')})"
    )
    for name, mart_df in run_star_sink(spark, topic, cleaner).read().items():
        assert_same_table(
            mart_df,
            run_in_duckdb(
                f"{staging_cte} FROM ({definitions.statement(name)})", topic.data_dir
            ),
        )


def test_clock_follows_broker_time_and_failed_batch_is_reprocessed(
    spark, topic, monkeypatch
):
    def make_scrape_message(message_id, minutes, title, scraping_time):
        arrival_seconds = timedelta(days=31, minutes=minutes).total_seconds()
        fields = {
            "title": title,
            "product_url": "u",
            "product_current_price": str(message_id),
            "scraping_time": scraping_time,
        }
        return message(message_id, arrival_seconds, **fields)

    def failing_add(table, rows):
        raise OSError("disk full")

    rule = {
        "priority": 1,
        "rule_kind": "category",
        "regex_pattern": "rice",
        "target_value": "groceries",
    }
    cleaner = Cleaner(
        make_registry(spark, taxonomy_rules=[rule]), replace(SNAPSHOT, zone="UTC")
    )
    messages = [
        make_scrape_message(1, 1, "Rice", "2027-02-01 00:00:30"),
        make_scrape_message(2, 4, "Rice", "soon"),
        make_scrape_message(3, 6, "New rice", "2030-01-01"),
        make_scrape_message(4, 60, "Old rice", "2027-01-20 12:00:00"),
        make_scrape_message(5, 61, "Rice", "2027-02-01 00:00:30"),
        make_scrape_message(6, 62, "Without a category", "2027-02-01 00:30:00"),
    ]
    # This payload is intentionally truncated.
    topic.offer([*messages, message(7) | {"payload": '{"title": "Ri'}])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(DailyMergeOnReadTable, "add", failing_add)
        run_star_sink(spark, topic, cleaner)

    star_schema = run_star_sink(spark, topic, cleaner)
    facts_df = star_schema.read()["fact_product"].select(
        "date_id", "time_id", "product_current_price"
    )
    assert collect_sorted_rows(facts_df) == [
        (20270120, 120000, 4),
        (20270201, 30, 1),
        (20270201, 600, 2),
        (20270201, 900, 3),
    ]
    assert collect_sorted_rows(
        star_schema.read()["dim_product"].select("product_name")
    ) == [("New rice",)]
    assert collect_sorted_rows(
        star_schema.undecodable.read().select("message_id", "rejected_payload")
    ) == [(7, b'{"title": "Ri')]


def test_avro_stream_facts_match_batch_build(spark):
    input_dir = data_dir("sf0.001")
    staging_df = to_staging_rows(
        decode(read_input(spark, input_dir, "avro_messages"), "avro"),
        build_cleaner_with_cache(spark, input_dir),
    )
    streamed_df = stream_star_schema(spark, input_dir)
    batch_df = marts.facts_with_product(
        staging_df.checkpoint(), ["product_name", "product_category"]
    )
    assert_same_table(streamed_df, batch_df.select(*streamed_df.columns))
    assert not streamed_df.isEmpty()


def open_daily_min_price_table(spark, path):
    daily_tables = BucketedTables(spark, str(path), {"date_id": "int", "price": "int"})
    return DailyMergeOnReadTable(
        daily_tables, lambda df: first_per_key(df, ["date_id"]), max_pending=2
    )


def test_daily_partition_is_compacted_after_max_pending_writes_or_on_new_day(
    spark, tmp_path
):
    table = open_daily_min_price_table(spark, tmp_path)
    snapshots = []
    for prices in ([(1, 9), (2, 5)], [(2, 3)], [(2, 4)], [(2, 2)], [], [(7, 1)]):
        table.add(make_df(spark, "date_id int, price int", prices))
        snapshots.append(
            (collect_sorted_rows(table.read()), len(table.days.current_folders()))
        )
    assert snapshots[:3] == [
        ([(1, 9), (2, 5)], 2),
        ([(1, 9), (2, 3)], 3),
        ([(1, 9), (2, 3)], 2),
    ]
    assert snapshots[3:] == [
        ([(1, 9), (2, 2)], 3),
        ([(1, 9), (2, 2)], 3),
        ([(1, 9), (2, 2), (7, 1)], 3),
    ]
    assert "version=00000001" in min(table.days.current_folders())


def test_restarted_job_lists_only_the_partition_it_writes_to(
    spark, tmp_path, monkeypatch
):
    open_daily_min_price_table(spark, tmp_path).add(
        make_df(spark, "date_id int, price int", [(day, 5) for day in range(6)])
    )
    listed_names, list_folder = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_names.extend(names := list_folder(*args)) or names,
    )
    open_daily_min_price_table(spark, tmp_path).add(
        make_df(spark, "date_id int, price int", [(5, 4)])
    )
    assert sorted(name[:16] for name in set(listed_names) if "=" in name) == [
        "version=00000001",
        "version=00000002",
    ]
