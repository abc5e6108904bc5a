"""Streaming ingestion from the topic into the bronze and staging tables."""

import logging
import math
import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shelfline.cleaning.cleaner import Cleaner
from shelfline.cleaning.steps import keep_latest_per_product, with_profile
from shelfline.functions.times import local_seconds_to_date, slot_start
from shelfline.operators.concurrency import run_for_each
from shelfline.operators.dates import clamp_dates
from shelfline.operators.joins import lookup
from shelfline.settings import Clock
from shelfline.sources.folders import Folder
from shelfline.sources.tables import BucketedTables, Table
from shelfline.sources.topic import usable
from shelfline.sources.workspace import scratch
from shelfline.streaming.runner import (
    ROCKSDB_STATE_CONFIG,
    Sink,
    file_sink,
    checkpointed_writer,
    reusable,
)
from shelfline.streaming.upserts import BatchLog
from shelfline.warehouse.staging import Staging

log = logging.getLogger(__name__)

SLOT_SECONDS = 180
SLOT = ("seller", "slot_start")

# Number of salt buckets that spread a message's duplicates across state partitions in the first deduplication stage.
_DEDUP_BUCKETS = 64

# A past day is compacted into a single write once it has more than this many writes.
_WRITES_PER_PAST_DAY = 4
_DAY = timedelta(days=1)


def bronze_sink(decoded: DataFrame, folder: str, file_format: str = "parquet") -> Sink:
    """Append all messages without cleaning. Undecodable ones keep their payloads in the ``decoded=false`` partition."""
    return file_sink(decoded, folder, "decoded", file_format=file_format)


def deduplicated_messages_sink(messages: DataFrame, folder: str) -> Sink:
    """Append messages deduplicated by key and payload, no matter how late a duplicate arrives.

    The state holds a digest per message and never expires, so it is stored in RocksDB. Deduplication runs in
    two stages, the first on a salted key, so a producer that keeps resending one message cannot overload a task.
    """
    salted = messages.filter("payload is not null").selectExpr(
        "string(message_key) as seller",
        "md5(payload) as payload_md5",
        "message_id",
        "broker_time",
        "payload",
        "unhex(sha2(payload, 256)) as digest",
        f"pmod(hash(message_id), {_DEDUP_BUCKETS}) as lane",
    )
    deduplicated = salted.dropDuplicates(["seller", "digest", "lane"]).dropDuplicates(
        ["seller", "digest"]
    )
    return replace(
        file_sink(deduplicated.drop("digest", "lane"), folder),
        defaults=ROCKSDB_STATE_CONFIG,
    )


def open_unregistered_sellers(spark: SparkSession, folder: str) -> BatchLog:
    """Open the log of unregistered sellers seen by the silver sink at ``folder``, with message counts per batch."""
    return BatchLog(
        BucketedTables(
            spark,
            f"{folder}/unregistered_sellers",
            {"seller": "string", "messages": "bigint"},
        )
    )


def silver_sink(
    decoded: DataFrame,
    folder: str,
    staging: Staging,
    cleaner: Cleaner,
    clock: Clock | None = None,
) -> Sink:
    """Clean valid messages with the batch load's rules and stage one row per product, seller and three-minute slot.

    With a ``clock``, each batch is cleaned as of its own start time, so recent scrapes are not treated as future-dated.
    Otherwise, all batches are cleaned as of the fixed time in the cleaner's settings.
    """
    spark = decoded.sparkSession
    settings = cleaner.settings
    slot_cleaner = replace(
        cleaner, row_id="message_id", scope=SLOT, lineage=("dedup_value", "slot_day")
    )
    unregistered_log = open_unregistered_sellers(spark, folder)
    daily_tables = staging.streamed()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with reusable(batch) as messages:
            enriched = with_profile(messages, cleaner.registry)
            slot = unix_seconds("slot_start")
            daily_stats = (
                enriched.groupBy(local_seconds_to_date(slot))
                .agg(F.min(slot), F.max(slot), bool_and("registered"))
                .collect()
            )
            if not all(registered for *_, registered in daily_stats):
                log.warning(
                    "batch %d has sellers without a profile; see %s/unregistered_sellers",
                    batch_id,
                    folder,
                )
                unregistered_counts = (
                    enriched.filter("not registered")
                    .groupBy("seller")
                    .agg(count("*").alias("messages"))
                )
                unregistered_log.append(unregistered_counts, batch_id)
            if daily_stats:
                now = (
                    _get_or_record_batch_time(
                        Folder(spark, f"{folder}/times"), batch_id, clock
                    )
                    if clock
                    else settings.now
                )
                batch_cleaner = replace(
                    slot_cleaner, settings=replace(settings, now=now)
                )
                _write_daily_partitions(
                    messages,
                    batch_cleaner,
                    {day: (first, last) for day, first, last, _ in daily_stats},
                    daily_tables,
                )

    messages_with_slot = usable(decoded).withColumn(
        "slot_start", slot_start("broker_time", SLOT_SECONDS)
    )
    return Sink(
        spark,
        checkpointed_writer(messages_with_slot, folder).foreachBatch(process_batch),
        daily_tables.read,
    )


def _get_or_record_batch_time(
    batch_times: Folder, batch_id: int, clock: Clock
) -> datetime:
    """Return the time of the batch's first attempt, recorded before staging any rows so retries are deterministic."""
    if not batch_times.names(str(batch_id)):
        batch_times.touch(f"{batch_id}/{math.ceil(clock().timestamp())}")
    return datetime.fromtimestamp(min(map(int, batch_times.names(str(batch_id)))), UTC)


def _write_daily_partitions(
    messages: DataFrame,
    cleaner: Cleaner,
    slot_ranges: Mapping[date, tuple[int, int]],
    days: BucketedTables,
) -> None:
    """Clean a batch, merge it into the daily tables using each day's first and last slot, and compact past days.

    The batch is materialized by day while its rows are still narrow, so a multi-day backlog is read only once.
    """
    if not any(
        days.table(str(day)).writes_since_overwrite()
        for day in (min(slot_ranges), min(slot_ranges) - _DAY)
    ):
        # The topic was idle for at least a day, so look up the latest stored day to compact it.
        for latest_table in sorted(days.tables(), key=lambda table: table.path)[-1:]:
            _compact_day(latest_table)
    spark = messages.sparkSession
    slot_day = local_seconds_to_date(unix_seconds("slot_start"))
    with scratch(spark, "micro-batch") as materialize:
        cleaned = cleaner.clean(
            messages,
            lambda df: materialize(df.withColumn("slot_day", slot_day), "slot_day"),
        )
        rows = clamp_dates(cleaned, cleaner.settings.now)

        def merge_day(day: date) -> None:
            _merge_slots(
                rows.filter(col("slot_day") == day).drop("slot_day"),
                *slot_ranges[day],
                days.table(str(day)),
            )

        run_for_each(spark, slot_ranges, merge_day)
    for day in {*slot_ranges, *(day - _DAY for day in slot_ranges)} - {
        max(slot_ranges)
    }:
        _compact_day(days.table(str(day)))


def _compact_day(table: Table) -> None:
    """Compact a past day into a single write with one partition per hour, if it exceeds the write threshold."""
    if table.writes_since_overwrite() > _WRITES_PER_PAST_DAY:
        hour_start = unix_seconds("slot_start") - pmod(
            unix_seconds("slot_start"), lit(3600)
        )
        by_hour = table.read().withColumn(
            "load_id", _load_id(hour_start, hour_start + 3600 - SLOT_SECONDS, "folded")
        )
        table.overwrite(by_hour.hint("rebalance", "load_id"))


def _merge_slots(batch: DataFrame, first: int, last: int, day: Table) -> None:
    """Upsert one day of a batch, rewriting only the ``load_id`` partitions with a matching product and slot.

    The last slot is still open and is normally the only one the next batch overlaps, so it gets its own partition.
    A row that supersedes a stored row inherits its ``load_id``, so replaying messages is idempotent.
    """
    slot = unix_seconds("slot_start")
    suffix = uuid.uuid4().hex
    closed_load_id = _load_id(lit(first), lit(last - 1), suffix)
    open_load_id = _load_id(slot, slot, suffix)
    rows = batch.filter(
        col("slot_start").between(
            *(timestamp_seconds(lit(bound)) for bound in (first, last))
        )
    )
    rows = rows.withColumn(
        "load_id", when(slot < last, closed_load_id).otherwise(open_load_id)
    )
    slot_ranges = {
        load_id: list(map(int, load_id.split("_")[1:3])) for load_id in day.partitions()
    }
    if overlapping := [
        load_id
        for load_id, (start, end) in slot_ranges.items()
        if start <= last and end >= first
    ]:
        join_keys = [*SLOT, "dedup_value"]
        matched = lookup(
            day.read(overlapping),
            rows.select(*join_keys).distinct(),
            join_keys,
            how="left_semi",
        )
        if affected_load_ids := [
            row.load_id for row in matched.select("load_id").distinct().collect()
        ]:
            load_id_agg = {
                "load_id": min_by("load_id", col("load_id").endswith(suffix))
            }
            rows = keep_latest_per_product(
                rows.union(day.read(affected_load_ids).selectExpr(*rows.columns)),
                SLOT,
                "message_id",
                load_id_agg,
            )
    day.overwrite_partitions(rows.hint("rebalance"))


def _load_id(first: Column, last: Column, suffix: str) -> Column:
    """Build a load id that encodes its range of slot start times in seconds, so partitions can be pruned by name."""
    return concat_ws("_", lit("stream"), first, last, lit(suffix))
