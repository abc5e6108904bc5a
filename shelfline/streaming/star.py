"""The fact table and its four dimensions, updated incrementally from the topic.

Each mart keeps the first row per key in a deterministic order. Deduplicating the per-batch results again matches
a full rebuild, so batches can arrive out of order, be split arbitrarily or be replayed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add

from shelfline.cleaning.cleaner import Cleaner
from shelfline.functions.times import slot_start
from shelfline.operators.concurrency import run_for_each
from shelfline.schemas import STAGING_SCHEMA
from shelfline.sources.tables import (
    BucketedTables,
    SingleWriterTable,
    Table,
    empty_table,
)
from shelfline.sources.topic import usable
from shelfline.sources.workspace import scratch
from shelfline.streaming.ingest import SLOT_SECONDS
from shelfline.streaming.runner import Sink, checkpointed_writer, reusable
from shelfline.streaming.upserts import BatchLog
from shelfline.warehouse import marts, merges
from shelfline.warehouse.staging import is_usable

_DIMENSIONS = {
    "dim_product": marts.latest_products,
    "dim_seller": marts.dim_seller,
    "dim_date": marts.dim_date,
    "dim_time": marts.dim_time,
}
# Facts are stored with their seller and products with their event time, to deduplicate against later rows.
_TIE_BREAKERS = {
    "dim_product": marts.EVENT_TIME_KEYS,
    "fact_product": ("product_seller",),
}

_UNDECODABLE_COLUMNS = {
    "message_id": "bigint",
    "seller": "string",
    "broker_time": "timestamp",
    "rejected_payload": "binary",
}


class StreamingStarSchema:
    """The five marts stored under ``folder``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        empty_df = empty_table(spark, STAGING_SCHEMA)
        daily_tables = BucketedTables(
            spark,
            f"{folder}/fact_product",
            dict(marts.facts_with_seller(empty_df).dtypes),
        )
        self.spark = spark
        self._folder = folder
        self._facts = merges.DailyMergeOnReadTable(daily_tables, merges.first_facts)
        self._columns = {
            name: dict(build(empty_df).dtypes) for name, build in _DIMENSIONS.items()
        }
        self._own_dimensions = self._dimensions(SingleWriterTable)
        self.undecodable = BatchLog(
            BucketedTables(spark, f"{folder}/undecodable", _UNDECODABLE_COLUMNS)
        )

    def add(self, df: DataFrame) -> None:
        """Add usable staging rows, writing dimensions first to avoid orphan facts. ``df`` is read five times."""
        run_for_each(
            self.spark,
            _DIMENSIONS,
            lambda name: self._own_dimensions[name].add(_DIMENSIONS[name](df)),
        )
        self._facts.add(marts.facts_with_seller(df))

    def read(self) -> marts.Star:
        """Return the current marts by name, with the same columns as a full rebuild."""
        facts_first = {"fact_product": self._facts} | self._dimensions(Table)
        return {
            name: mart.read().drop(*_TIE_BREAKERS.get(name, ()))
            for name, mart in facts_first.items()
        }

    def obsolete_folders(self) -> list[str]:
        """Return the folders superseded by compaction."""
        tables = [
            *self._facts.days.tables(),
            *(mart.table for mart in self._dimensions(Table).values()),
        ]
        return [folder for table in tables for folder in table.obsolete_folders()]

    def _dimensions(self, table_cls: type[Table]) -> dict[str, merges.MergeOnReadTable]:
        tables = {
            name: table_cls(self.spark, f"{self._folder}/{name}", columns)
            for name, columns in self._columns.items()
        }
        return {
            name: merges.MergeOnReadTable(table, _DIMENSIONS[name])
            for name, table in tables.items()
        }


def to_staging_rows(decoded_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Clean decoded messages into usable staging rows, without deduplicating.

    Each message is cleaned as of the end of the three-minute slot in which it reached the broker. This reference
    time advances with the topic but is deterministic on replay.
    """
    slot_end = timestamp_add(
        "SECOND", lit(SLOT_SECONDS), slot_start("broker_time", SLOT_SECONDS)
    )
    slot_cleaner = replace(
        cleaner, row_id="message_id", scope=(), lineage=(), now_column="slot_end"
    )
    steps = [name for name in slot_cleaner.steps if name != "dedup"]
    return slot_cleaner.apply(
        usable(decoded_df).withColumn("slot_end", slot_end), *steps
    ).filter(is_usable())


def star_sink(decoded_df: DataFrame, folder: str, cleaner: Cleaner) -> Sink:
    """Build a sink that loads the :class:`StreamingStarSchema` under ``folder`` and quarantines undecodable messages.

    Reading the sink returns the facts joined with each product's current name and category.
    """
    spark = decoded_df.sparkSession
    star = StreamingStarSchema(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reusable(batch_df) as messages_df, scratch(
            spark, "live-star"
        ) as materialize:
            if (undecodable_df := messages_df.filter("not decoded")).count():
                typed_columns = (
                    col(name).cast(dtype)
                    for name, dtype in _UNDECODABLE_COLUMNS.items()
                )
                star.undecodable.append(undecodable_df.select(*typed_columns), batch_id)
            if not (
                staging_df := materialize(to_staging_rows(messages_df, cleaner))
            ).isEmpty():
                star.add(staging_df)

    def read_facts() -> DataFrame:
        return marts.join_product_attributes(
            star.read(), ["product_name", "product_category"]
        )

    return Sink(
        spark,
        checkpointed_writer(decoded_df, folder).foreachBatch(process_batch),
        read_facts,
    )
