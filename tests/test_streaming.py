"""Tests that streaming jobs match a single run over all messages, regardless of micro-batch boundaries or restarts."""

import json
import os
import random
import time
from datetime import UTC, datetime, timedelta
from functools import partial
from hashlib import md5
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfline.cleaning.cleaner import Cleaner
from shelfline.plans.lake import Lake
from shelfline.plans.stream_load import load_stream
from shelfline.schemas import INPUT_TABLES
from shelfline.settings import SNAPSHOT, RunSettings
from shelfline.sources.folders import Folder
from shelfline.sources.inputs import stream_input
from shelfline.sources.topic import decode
from shelfline.streaming import ingest, monitors, offers, queries
from shelfline.streaming.runner import drain, run_until_idle
from shelfline.streaming.upserts import BatchLog
from shelfline.warehouse import marts
from tests.support import (
    assert_same_table,
    run_sql_definition,
    make_registry,
    collect_sorted_rows,
)

START = datetime(2027, 1, 1, tzinfo=UTC)


class Topic:
    """A data folder with an initially empty, file-backed topic. Each ``offer`` call appends one Parquet file."""

    def __init__(self, source_dir: str, root: Path) -> None:
        self.data_dir = str(root / "data")
        self.output_dir = str(root / "output")
        self._files = Path(self.data_dir, "listing_messages.parquet")
        self._files.mkdir(parents=True)
        for name in INPUT_TABLES.keys() - {"listing_messages"}:
            Path(self.data_dir, f"{name}.parquet").symlink_to(
                f"{source_dir}/{name}.parquet"
            )
        self.sample = pq.read_table(f"{source_dir}/listing_messages.parquet")

    def offer(self, messages: list[dict], age: timedelta = timedelta()) -> None:
        file = self._files / f"{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(messages, self.sample.schema), file)
        os.utime(file, (time.time() - age.total_seconds(),) * 2)

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in Path(self.output_dir).glob("*/progress/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in [
                *commits_dir.glob(f"{last_batch_id}*"),
                *commits_dir.glob(f".{last_batch_id}.*"),
            ]:
                file.unlink()


@pytest.fixture
def topic(odd_dir, tmp_path):
    return Topic(odd_dir, tmp_path)


def message(
    number: int, seconds: float = 0, seller: str = "shop", **fields: str
) -> dict:
    broker_time = START + timedelta(seconds=seconds)
    return {
        "message_id": number,
        "message_key": seller,
        "payload": json.dumps(fields),
        "broker_time": broker_time,
    }


def run_in_batches(spark, topic, query, messages):
    midpoint = len(messages) // 2
    topic.offer(messages[:midpoint])
    query(spark, topic.data_dir, topic.output_dir)
    topic.forget_last_commit()
    topic.offer(messages[midpoint:])
    return query(spark, topic.data_dir, topic.output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_bronze_sink,
        queries.stream_silver_load,
        queries.stream_seller_counts,
        queries.stream_daily_metrics,
        queries.stream_scrape_sessions,
        queries.stream_latest_offer,
    ],
)
def test_results_are_unaffected_by_arrival_order_and_crash_recovery(
    spark, topic, query
):
    messages = random.Random(1).sample(topic.sample.to_pylist(), topic.sample.num_rows)
    assert_same_table(
        run_in_batches(spark, topic, query, messages),
        run_sql_definition(query.__name__, topic.data_dir),
    )


def test_alerts_fire_exactly_once_and_recover_price_state_after_crash(spark, topic):
    messages = topic.sample.sort_by(
        [("broker_time", "ascending"), ("message_id", "ascending")]
    ).to_pylist()
    alerts_df = run_in_batches(spark, topic, queries.stream_price_drop_alerts, messages)
    assert_same_table(
        alerts_df, run_sql_definition("stream_price_drop_alerts", topic.data_dir)
    )
    assert not alerts_df.isEmpty()


def test_redelivered_messages_are_deduplicated_after_restart(spark, topic):
    sent = topic.sample.to_pylist()
    redelivered = [
        row
        | {
            "message_id": -1 - row["message_id"],
            "broker_time": START.replace(year=2030),
        }
        for row in sent
    ]
    deduped_df = run_in_batches(
        spark, topic, queries.stream_drop_redeliveries, sent + redelivered
    )
    candidates = {
        (
            row["message_key"],
            md5(row["payload"].encode()).hexdigest(),
            row["message_id"],
        )
        for row in sent
        if row["payload"] is not None
    }
    deduped_rows = collect_sorted_rows(deduped_df.drop("broker_time"))
    assert set(deduped_rows) <= candidates
    assert (
        len(deduped_rows)
        == len({row[:2] for row in deduped_rows})
        == len({row[:2] for row in candidates})
    )


def test_gap_of_exactly_ten_minutes_extends_session(spark, topic):
    seconds = [0, 1200, 1800.000001, 600, 2400.000001]
    sessions_df = run_in_batches(
        spark, topic, queries.stream_scrape_sessions, [*map(message, range(5), seconds)]
    )
    assert [row[-1] for row in collect_sorted_rows(sessions_df)] == [3, 2]


def test_silver_retries_failed_batch_and_reports_unregistered_sellers(spark, topic):
    lake = Lake(spark, topic.output_dir)
    registry = make_registry(spark, seller_profiles=[{"seller": "shop"}])

    def load(impute=None):
        decoded_df = decode(stream_input(spark, topic.data_dir, "listing_messages"))
        drain(
            ingest.silver_sink(
                decoded_df,
                lake.folder("silver"),
                lake.staging,
                Cleaner(registry, SNAPSHOT, impute),
            )
        )

    topic.offer([message(1, seller=""), message(2) | {"payload": "{"}])
    load()
    assert not Path(lake.staging.path).exists()

    topic.offer(
        [
            message(3, product_url="u"),
            message(4, 179, product_url="u"),
            message(5, 180, product_url="u"),
        ]
    )
    topic.offer([message(6, seller="Shop")])
    with pytest.raises(StreamingQueryException, match="step 'impute' failed"):
        load(impute=lambda df: df.select("no_such_column"))
    load()
    assert collect_sorted_rows(lake.staging.read().select("message_id")) == [
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(
        ingest.open_unregistered_sellers(spark, lake.folder("silver")).read()
    ) == [("Shop", 1)]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_job_stops_when_idle_and_retains_malformed_payloads(spark, topic, file_format):
    topic.offer([message(1, title="rice"), message(2) | {"payload": '{"title": "ri'}])
    decoded_df = decode(stream_input(spark, topic.data_dir, "listing_messages"))
    sink = ingest.bronze_sink(decoded_df, topic.output_dir, file_format)
    interval = timedelta(milliseconds=100)
    run_until_idle(sink, every=interval, idle=10 * interval, poll=interval)
    assert not spark.streams.active
    stored_df = sink.read().select("message_id", "title", "rejected_payload")
    assert collect_sorted_rows(stored_df) == [
        (1, "rice", None),
        (2, None, '{"title": "ri'),
    ]


def decoded_topic(spark, topic):
    return decode(stream_input(spark, topic.data_dir, "listing_messages"))


def test_month_old_file_is_ingested_exactly_once(spark, topic):
    for message_id, age_days in [(1, 0), (2, 31), (3, 0)]:
        topic.offer([message(message_id)], age=timedelta(age_days))
        bronze_df = queries.stream_bronze_sink(spark, topic.data_dir, topic.output_dir)
    assert collect_sorted_rows(bronze_df.select("message_id")) == [(1,), (2,), (3,)]


def test_processing_time_is_set_per_batch_and_preserved_on_replay(spark, topic):
    lake = Lake(spark, topic.output_dir)
    cleaner = Cleaner(make_registry(spark), RunSettings(now=START))

    def load(hours):
        return load_stream(
            decoded_topic(spark, topic),
            lake,
            cleaner,
            clock=lambda: START + timedelta(hours=hours),
        )

    for hour, scraping_time in [
        (1, "2027-01-01 01:00:00"),
        (2, "2027-01-01 02:00:00"),
        (3, "unreadable"),
    ]:
        topic.offer(
            [
                message(
                    hour, 3600 * hour, product_url="u", scraping_time=scraping_time
                ),
                message(-hour, seller=""),
            ]
        )
        load(hour + 0.5)
    rows_before_replay = collect_sorted_rows(lake.staging.read())
    topic.forget_last_commit()
    report_df = load(9)
    assert collect_sorted_rows(lake.staging.read()) == rows_before_replay
    assert collect_sorted_rows(
        marts.fact_product(lake.staging.read()).select("time_id")
    ) == [(30000,), (40000,), (53000,)]
    assert collect_sorted_rows(report_df) == [
        ("", 3, 0, 0, datetime(2027, 1, 1)),
        ("shop", 3, 0, 3, datetime(2027, 1, 1, 3)),
    ]

    lake.staging.overwrite(lake.staging.read().limit(1))
    assert (
        lake.staging.read().count() == 1
        and f"{lake.staging.path}/stream/since=0" in lake.obsolete_folders()
    )


def test_price_alerts_record_and_log_out_of_order_messages(spark, topic, caplog):
    prices = {1: "10", 3: "8", 2: "5", 4: "8"}
    messages = [
        message(n, n, product_url="u", product_current_price=price)
        for n, price in prices.items()
    ]
    run_in_batches(spark, topic, queries.stream_price_drop_alerts, messages)
    late_df = offers.open_late_messages(
        spark, f"{topic.output_dir}/price_alerts"
    ).read()
    assert (
        collect_sorted_rows(late_df.select("message_id")) == [(2,)]
        and "1 messages out of order" in caplog.text
    )


def test_last_daily_partition_is_compacted_after_week_long_gap(
    spark, topic, monkeypatch
):
    lake = Lake(spark, topic.output_dir)
    cleaner = Cleaner(make_registry(spark), SNAPSHOT)
    monkeypatch.setattr(ingest, "_WRITES_PER_PAST_DAY", 1)
    for message_id, seconds in enumerate([0, 3600, 7 * 86400]):
        topic.offer([message(message_id, seconds, product_url="u")])
        drain(
            ingest.silver_sink(
                decoded_topic(spark, topic),
                lake.folder("silver"),
                lake.staging,
                cleaner,
            )
        )
    assert [
        table.writes_since_overwrite() for table in lake.staging.streamed().tables()
    ] == [1, 1]
    assert collect_sorted_rows(lake.staging.read().select("message_id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_each_daily_merge_in_backlog_reads_only_its_own_files(
    spark, topic, monkeypatch
):
    lake = Lake(spark, topic.output_dir)
    cleaner = Cleaner(make_registry(spark), SNAPSHOT)
    files_read = []

    def spy_merge_slots(batch_df, *args, original=ingest._merge_slots):
        files_read.extend(
            {file for (file,) in batch_df.selectExpr("input_file_name()").collect()}
        )
        original(batch_df, *args)

    monkeypatch.setattr(ingest, "_merge_slots", spy_merge_slots)
    topic.offer([message(i, i % 3 * 86400, product_url=f"u{i}") for i in range(30)])
    drain(
        ingest.silver_sink(
            decoded_topic(spark, topic), lake.folder("silver"), lake.staging, cleaner
        )
    )
    assert len(files_read) == len(set(files_read)) >= 3
    assert [table.read().count() for table in lake.staging.streamed().tables()] == [
        10,
        10,
        10,
    ]


def test_batch_cost_does_not_grow_with_history(spark, topic, monkeypatch):
    lake = Lake(spark, topic.output_dir)
    cleaner = Cleaner(make_registry(spark), SNAPSHOT)
    listed_names = []
    list_folder = Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_names.extend(names := list_folder(*args)) or names,
    )
    monkeypatch.setattr(ingest, "_WRITES_PER_PAST_DAY", 1)
    for module in (ingest, monitors, offers):
        monkeypatch.setattr(module, "BatchLog", partial(BatchLog, batches_per_bucket=2))
    sinks = [
        ingest.silver_sink(
            decoded_topic(spark, topic), lake.folder("silver"), lake.staging, cleaner
        ),
        monitors.sessions_sink(
            stream_input(spark, topic.data_dir, "listing_messages"),
            lake.folder("sessions"),
        ),
        offers.price_alert_sink(
            decoded_topic(spark, topic), lake.folder("alerts"), cleaner
        ),
    ]

    def count_rows_written():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(lake.root).rglob("*.parquet")
        )

    totals = []
    for batch_id in range(6):
        # Two batches per day, each with one price drop. The second starts in the last time slot of the first.
        start_seconds = batch_id // 2 * 86400 + batch_id % 2 * 19 * 180
        payloads = [
            {"product_url": "u", "product_current_price": str(100 - batch_id - i // 10)}
            for i in range(20)
        ]
        topic.offer(
            [
                message(20 * batch_id + i, start_seconds + 180 * i, **payloads[i])
                for i in range(20)
            ]
        )
        drain(*sinks)
        totals.append((sum("=" in name for name in listed_names), count_rows_written()))
    costs = [
        (after[0] - before[0], after[1] - before[1])
        for before, after in pairwise(totals)
    ]
    assert costs[1:3] == costs[3:5] and costs[4][1] < 30
    assert [sink.read().count() for sink in sinks] == [3 * 39, 3, 6]
