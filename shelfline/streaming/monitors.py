"""Streaming metrics for the topic.

Late messages are never dropped, so these queries have no watermark. Their state is one small row per seller and
slot, day or session, and messages are partially aggregated within each task before the state is updated.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, unix_micros

from shelfline.cleaning.cleaner import Cleaner
from shelfline.cleaning.registry import Registry
from shelfline.cleaning.steps import with_profile
from shelfline.functions.times import local_seconds_to_date, local_seconds, slot_start
from shelfline.sources.tables import BucketedTables
from shelfline.streaming.ingest import SLOT_SECONDS
from shelfline.streaming.offers import listings_with_valid_scrape_time
from shelfline.streaming.runner import Sink, checkpointed_writer
from shelfline.streaming.upserts import BatchLog, aggregate_sink

SESSION_GAP_SECONDS = 600

_SESSION_COLUMNS = {
    "seller": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "messages": "bigint",
}


def seller_counts_sink(decoded: DataFrame, folder: str, registry: Registry) -> Sink:
    """Count total and undecodable messages per three-minute slot and seller, with current registration status."""
    counts = (
        decoded.filter("seller != ''")
        .groupBy(slot_start("broker_time", SLOT_SECONDS).alias("slot_start"), "seller")
        .agg(count("*").alias("messages"), count_if(~col("decoded")).alias("undecoded"))
    )
    sink = aggregate_sink(counts, ["slot_start", "seller"], folder)
    return replace(
        sink,
        read=lambda: with_profile(sink.read(), registry).select(
            *counts.columns, "registered"
        ),
    )


def daily_metrics_sink(decoded: DataFrame, folder: str, cleaner: Cleaner) -> Sink:
    """Aggregate prices and discounts per seller and local scrape date. Late messages count toward their scrape date."""
    scrape_date = local_seconds_to_date(col("local_seconds"))
    arrival_date = local_seconds_to_date(
        local_seconds("broker_time", cleaner.settings.zone)
    )
    metrics = (
        listings_with_valid_scrape_time(decoded, cleaner, "discounts")
        .groupBy("seller", scrape_date.alias("scrape_date"))
        .agg(
            count("*").alias("messages"),
            count_if(arrival_date > scrape_date).alias("late_messages"),
            avg("product_current_price").alias("avg_product_price"),
            F.min("product_current_price").alias("min_product_price"),
            F.max("product_current_price").alias("max_product_price"),
            F.sum("product_discount_amount").alias("sum_of_discounts"),
        )
    )
    return aggregate_sink(metrics, ["seller", "scrape_date"], folder)


def sessions_sink(
    messages: DataFrame, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> Sink:
    """Sessionize each seller's messages into scraper runs, splitting on gaps longer than ``gap_seconds``.

    Each batch appends only its own sessions. Sessions that span batches or are bridged by a late message are merged
    on compaction or read, so no streaming state is needed and batches do not update earlier sessions.
    """
    spark = messages.sparkSession
    merge_sessions = partial(_merge_sessions, gap_seconds=gap_seconds)
    session_log = BatchLog(
        BucketedTables(spark, f"{folder}/table", _SESSION_COLUMNS), merge_sessions
    )

    def append_sessions(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = batch.groupBy(
            "seller", slot_start("broker_time", gap_seconds)
        ).agg(
            F.min("broker_time").alias("session_start"),
            F.max("broker_time").alias("session_end"),
            count("*").alias("messages"),
        )
        session_log.append(merge_sessions(partial_sessions), batch_id)

    arrivals = (
        messages.selectExpr("string(message_key) as seller", "broker_time")
        .dropna()
        .filter("seller != ''")
    )
    return Sink(
        spark,
        checkpointed_writer(arrivals, folder).foreachBatch(append_sessions),
        session_log.read,
    )


def _merge_sessions(stretches: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each seller's partial sessions that overlap or are at most ``gap_seconds`` apart.

    The number of input rows scales with elapsed time, not message volume.
    """
    window = Window.partitionBy("seller").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros("session_start") - unix_micros(previous_end)
        > gap_seconds * 1_000_000
    )
    sessionized = stretches.withColumn("begins", is_new_session).withColumn(
        "session", count_if("begins").over(window)
    )
    aggregates = F.min("session_start"), F.max("session_end"), F.sum("messages")
    return (
        sessionized.groupBy("seller", "session")
        .agg(*aggregates)
        .drop("session")
        .toDF(*_SESSION_COLUMNS)
    )
