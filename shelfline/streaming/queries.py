"""Streaming jobs that process all available messages in a data folder's topic, then stop.

Tables and checkpoints are written under ``output_dir``, which defaults to a new folder in the cluster's shared storage.
Rerunning a job with the same ``output_dir`` resumes from its checkpoint and processes only new messages.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.cleaning.queries import (
    build_cleaner_with_cache,
    build_cleaner_without_cache,
)
from shelfline.cleaning.registry import Registry
from shelfline.schemas import STAGING_SUMMARY_COLUMNS
from shelfline.sources.inputs import stream_input
from shelfline.sources.topic import decode
from shelfline.sources.workspace import output_path
from shelfline.streaming import ingest, monitors, offers, star
from shelfline.streaming.runner import Sink, drain
from shelfline.warehouse.staging import Staging


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "listing_messages")


def _drain_and_read(sink: Sink) -> DataFrame:
    drain(sink)
    return sink.read()


def stream_bronze_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON topic into a bronze table, decoding every message without cleaning it."""
    sink = ingest.bronze_sink(
        decode(_read_message_stream(spark, data_dir)),
        output_path(spark, output_dir, "bronze"),
    )
    return _drain_and_read(sink).drop("rejected_payload")


def stream_decode_avro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the Avro topic into a bronze table."""
    decoded = decode(stream_input(spark, data_dir, "avro_messages"), "avro")
    return _drain_and_read(
        ingest.bronze_sink(decoded, output_path(spark, output_dir, "avro_bronze"))
    ).drop("rejected_payload")


def stream_silver_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream messages into staging, cleaned by seller profile and deduplicated per product and three-minute slot."""
    staging = Staging(spark, output_path(spark, output_dir, "staging"))
    folder = output_path(spark, output_dir, "silver")
    cleaner = build_cleaner_with_cache(spark, data_dir)
    rows = _drain_and_read(
        ingest.silver_sink(
            decode(_read_message_stream(spark, data_dir)), folder, staging, cleaner
        )
    )
    return rows.selectExpr("message_id", *ingest.SLOT, *STAGING_SUMMARY_COLUMNS)


def stream_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the five marts from the Avro topic and return each fact with its product name and category."""
    decoded = decode(stream_input(spark, data_dir, "avro_messages"), "avro")
    folder = output_path(spark, output_dir, "live_star")
    return _drain_and_read(
        star.star_sink(decoded, folder, build_cleaner_with_cache(spark, data_dir))
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages resent by producers."""
    folder = output_path(spark, output_dir, "first_deliveries")
    return _drain_and_read(
        ingest.deduplicated_messages_sink(_read_message_stream(spark, data_dir), folder)
    ).drop("payload")


def stream_seller_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count messages per seller and three-minute slot, reporting undecodable messages and unregistered sellers."""
    decoded = decode(_read_message_stream(spark, data_dir))
    folder = output_path(spark, output_dir, "seller_counts")
    return _drain_and_read(
        monitors.seller_counts_sink(decoded, folder, Registry.read(spark, data_dir))
    )


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily price and discount metrics per seller, attributing late messages to their scrape date."""
    decoded = decode(_read_message_stream(spark, data_dir))
    folder = output_path(spark, output_dir, "daily_metrics")
    return _drain_and_read(
        monitors.daily_metrics_sink(
            decoded, folder, build_cleaner_without_cache(spark, data_dir)
        )
    )


def stream_scrape_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each seller's messages into scraper runs using a ten-minute inactivity gap."""
    return _drain_and_read(
        monitors.sessions_sink(
            _read_message_stream(spark, data_dir),
            output_path(spark, output_dir, "sessions"),
        )
    )


def stream_latest_offer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest price and availability per seller and product."""
    decoded = decode(_read_message_stream(spark, data_dir))
    folder = output_path(spark, output_dir, "latest_offers")
    return _drain_and_read(
        offers.latest_offer_sink(
            decoded, folder, build_cleaner_without_cache(spark, data_dir)
        )
    )


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each message with a lower price than the same offer's previous message."""
    decoded = decode(_read_message_stream(spark, data_dir))
    folder = output_path(spark, output_dir, "price_alerts")
    return _drain_and_read(
        offers.price_alert_sink(
            decoded, folder, build_cleaner_without_cache(spark, data_dir)
        )
    )
