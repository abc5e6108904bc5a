"""Sinks for the latest state of each offer and for price drop alerts.

State is stored in a table because per-key operator state would route all messages for a hot key to one task.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shelfline.cleaning.cleaner import Cleaner
from shelfline.cleaning.steps import UNKNOWN, UNKNOWN_PRODUCT, add_event_time
from shelfline.functions.prices import percent_of
from shelfline.operators.joins import lookup
from shelfline.operators.ranking import latest_per_key
from shelfline.operators.sequences import with_previous
from shelfline.sources.tables import BucketedTables, SingleWriterTable
from shelfline.sources.topic import usable
from shelfline.streaming.runner import Sink, checkpointed_writer, reusable
from shelfline.streaming.upserts import BatchLog, UpsertTable

log = logging.getLogger(__name__)

OFFER_KEY_COLUMNS = ("seller", "offer_key")
ARRIVAL_ORDER = ("broker_time", "message_id")

_OFFER_KEY_EXPR = (
    "if(dedup_key = 'product_name', product_name, product_url) as offer_key"
)
_MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "seller": "string",
    "offer_key": "string",
    "broker_time": "timestamp",
}
_PRICE_COLUMNS = _MESSAGE_COLUMNS | {"price": "double"}
_ALERT_COLUMNS = _MESSAGE_COLUMNS | {
    "previous_price": "double",
    "price": "double",
    "drop_pct": "double",
}


def listings_with_valid_scrape_time(
    decoded: DataFrame, cleaner: Cleaner, *steps: str
) -> DataFrame:
    """Clean usable messages through the price step and any extra ``steps``, keeping rows with a valid scrape time."""
    listings = cleaner.apply(usable(decoded), "standardize", "prices", *steps)
    return add_event_time(listings, cleaner.settings).filter("time_status = 'ok'")


def latest_offer_sink(decoded: DataFrame, folder: str, cleaner: Cleaner) -> Sink:
    """Upsert each offer's latest prices and availability. Older scrapes that arrive late or are resent are ignored."""
    offers = listings_with_valid_scrape_time(
        decoded, cleaner, "availability"
    ).selectExpr(
        "seller",
        _OFFER_KEY_EXPR,
        "message_id",
        "event_time",
        "product_current_price",
        "product_old_price",
        "product_availability",
    )
    spark = decoded.sparkSession
    order_by = ("event_time", "message_id")
    offer_table = UpsertTable(
        SingleWriterTable(spark, f"{folder}/table", dict(offers.dtypes)),
        OFFER_KEY_COLUMNS,
        order_by,
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        offer_table.upsert(latest_per_key(batch, OFFER_KEY_COLUMNS, order_by))

    return Sink(
        spark,
        checkpointed_writer(offers, folder).foreachBatch(upsert_batch),
        offer_table.read,
    )


def price_alert_sink(decoded: DataFrame, folder: str, cleaner: Cleaner) -> Sink:
    """Emit an alert for every message with a lower price than the offer's previous message.

    Batches must arrive in broker time order for each offer, as a broker delivers them. Out-of-order messages
    make the offer's alerts unreliable, so they are logged and stored (see :func:`open_late_messages`). A
    batch's alerts are written exactly once, before the last prices are updated, so retries add no duplicates.
    """
    prices = (
        cleaner.apply(usable(decoded), "standardize", "prices")
        .selectExpr(
            "message_id",
            "seller",
            _OFFER_KEY_EXPR,
            "broker_time",
            "product_current_price as price",
        )
        .filter((col("price") > 0) & ~col("offer_key").isin(UNKNOWN, UNKNOWN_PRODUCT))
    )
    spark = decoded.sparkSession
    alert_log = BatchLog(BucketedTables(spark, f"{folder}/table", _ALERT_COLUMNS))
    late_log = open_late_messages(spark, folder)
    last_prices = UpsertTable(
        SingleWriterTable(spark, f"{folder}/last_prices", _PRICE_COLUMNS),
        OFFER_KEY_COLUMNS,
        ARRIVAL_ORDER,
    )

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        with reusable(batch) as incoming:
            if not incoming.count():
                return
            with reusable(last_prices.read(incoming)) as existing:
                combined = incoming.selectExpr("*", "true as is_new").union(
                    existing.selectExpr("*", "false")
                )
                price_pairs = with_previous(
                    combined,
                    OFFER_KEY_COLUMNS,
                    ARRIVAL_ORDER,
                    "price",
                    "previous_price",
                )
                if not alert_log.has(batch_id) and (
                    late_count := (
                        late_messages := _find_late_messages(incoming, existing)
                    ).count()
                ):
                    log.warning(
                        "batch %d has %d messages out of order; see %s/late",
                        batch_id,
                        late_count,
                        folder,
                    )
                    late_log.append(late_messages, batch_id)
                alert_log.append(
                    _find_price_drops(price_pairs.filter("is_new").drop("is_new")),
                    batch_id,
                )
            last_prices.upsert(
                latest_per_key(incoming, OFFER_KEY_COLUMNS, ARRIVAL_ORDER)
            )

    return Sink(
        spark,
        checkpointed_writer(prices, folder).foreachBatch(emit_alerts),
        alert_log.read,
    )


def open_late_messages(spark: SparkSession, folder: str) -> BatchLog:
    """Open the log of messages that reached the alert sink at ``folder`` after a newer message for the same offer."""
    return BatchLog(BucketedTables(spark, f"{folder}/late", _PRICE_COLUMNS))


def _find_late_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    last_seen = existing.select(
        *OFFER_KEY_COLUMNS, struct(*ARRIVAL_ORDER).alias("last")
    )
    return (
        lookup(incoming, last_seen, OFFER_KEY_COLUMNS, how="inner")
        .filter(struct(*ARRIVAL_ORDER) < col("last"))
        .drop("last")
    )


def _find_price_drops(price_pairs: DataFrame) -> DataFrame:
    price = col("price")
    previous = col("previous_price")
    return price_pairs.filter(price < previous).withColumn(
        "drop_pct", percent_of(previous - price, previous)
    )
