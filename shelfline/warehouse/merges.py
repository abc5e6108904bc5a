"""Incremental merges that update the stored marts without rereading the staging history.

Both merges apply the full build's deduplication rule to the existing and new rows. The rule selects a
minimum, so the result matches a full rebuild even if loads are reordered, split or replayed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline.operators.concurrency import run_for_each
from shelfline.operators.layout import repartition_for_write
from shelfline.operators.ranking import Totals, first_per_key
from shelfline.schemas import STAGING_SCHEMA
from shelfline.sources.tables import BucketedTables, Table
from shelfline.sources.workspace import scratch
from shelfline.warehouse.marts import (
    MEASURES,
    EVENT_TIME_KEYS,
    PRODUCT_ATTRIBUTES,
    facts_with_seller,
    latest_products,
)

FACT_KEY = ("product_sk", *EVENT_TIME_KEYS)

# A weekly load touches many of the products, so limit the number of loads that a read has to merge.
_MAX_PENDING_PRODUCT_LOADS = 8


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table that deduplicates all added rows with ``choose``.

    New rows are appended, and reads deduplicate them if there are multiple writes. The table is compacted
    once there are more than ``max_pending`` writes.
    """

    table: Table
    choose: Callable[[DataFrame], DataFrame]
    max_pending: int = 40

    def add(self, df: DataFrame) -> None:
        """Append ``df``, which must already be deduplicated, and compact if needed."""
        self.table.append(df)
        self.fold(self.max_pending)

    def fold(self, max_writes: int = 1) -> None:
        """Compact the table into a single deduplicated write if it has more than ``max_writes`` writes."""
        if self.table.writes_since_overwrite() > max_writes:
            self.table.overwrite(self.read())

    def read(self) -> DataFrame:
        """Return the current deduplicated rows."""
        df = self.table.scan(folders := self.table.current_folders())
        return self.choose(df).select(*df.columns) if len(folders) > 1 else df


@dataclass(frozen=True)
class DailyMergeOnReadTable:
    """One :class:`MergeOnReadTable` per ``date_id``, which must be non-null and the same for all rows of a key.

    A write opens only the days present in its input, so its cost does not grow with the history. Existing days are
    compacted when a new day starts, so a read shuffles only the few days written to since then.
    """

    days: BucketedTables
    choose: Callable[[DataFrame], DataFrame]
    max_pending: int = 40

    def add(self, df: DataFrame) -> None:
        """Append ``df``, which must already be deduplicated, to the daily tables."""
        spark = df.sparkSession
        date_col = col("date_id")
        with scratch(spark, "daily-winners") as materialize:
            materialized_df = materialize(df.sortWithinPartitions(date_col))
            tables = {
                date_id: self.days.table(str(date_id))
                for (date_id,) in materialized_df.select(date_col).distinct().collect()
            }
            if tables and not tables[max(tables)].current_folders():
                run_for_each(
                    spark, self.days.tables(), lambda table: self._winners(table).fold()
                )
            run_for_each(
                spark,
                tables,
                lambda date_id: self._winners(tables[date_id]).add(
                    materialized_df.filter(date_col == date_id)
                ),
            )

    def read(self) -> DataFrame:
        """Return the current deduplicated rows for all days."""
        compacted_folders, pending_folders = [], []
        for table in self.days.tables():
            folders = table.current_folders()
            (pending_folders if len(folders) > 1 else compacted_folders).extend(folders)
        return self.days.scan(compacted_folders).unionByName(
            self.choose(self.days.scan(pending_folders))
        )

    def _winners(self, table: Table) -> MergeOnReadTable:
        return MergeOnReadTable(table, self.choose, self.max_pending)


def _column_types(*names: str) -> dict[str, str]:
    return {name: STAGING_SCHEMA.get(name, "string") for name in names}


def open_products(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the stored product dimension, which keeps each row's event time to detect late-arriving scrapes."""
    table = Table(
        spark, path, _column_types("product_sk", *PRODUCT_ATTRIBUTES, *EVENT_TIME_KEYS)
    )
    return MergeOnReadTable(table, latest_products, _MAX_PENDING_PRODUCT_LOADS)


def upsert_products(product_table: MergeOnReadTable, staging_df: DataFrame) -> None:
    """Upsert usable staging rows into the product dimension, writing only their products unless compaction is due."""
    product_table.add(latest_products(staging_df))


def open_facts(spark: SparkSession, path: str) -> Table:
    """Open the stored fact table, partitioned by date.

    It keeps the seller name as a tie-breaker for later merges, and ``first_load``, the lowest load number
    that contained the fact's key.
    """
    columns = _column_types(
        "fact_id",
        "product_sk",
        "seller_sk",
        *EVENT_TIME_KEYS,
        *MEASURES,
        "product_seller",
    )
    return Table(spark, path, columns | {"first_load": "int"}, partition_by="date_id")


def first_facts(rivals: DataFrame, totals: Totals | None = None) -> DataFrame:
    """Deduplicate facts by key, keeping the same row as a full rebuild. The input must include ``product_seller``."""
    ordered_columns = (
        *FACT_KEY,
        "product_seller",
        *MEASURES,
        "fact_id",
        "seller_sk",
        *(totals or ()),
    )
    return first_per_key(rivals.select(*ordered_columns), FACT_KEY, totals=totals)


def merge_facts(fact_table: Table, staging_df: DataFrame, load_no: int) -> None:
    """Merge usable staging rows into the fact table, reading and rewriting only the affected date partitions.

    ``staging_df`` is read twice, once to collect its dates, so it should be materialized to avoid recomputation.
    """
    merged_df = facts_with_seller(staging_df).withColumn("first_load", lit(load_no))
    if fact_table.partitions():
        affected_partitions = {
            str(row.date_id)
            for row in staging_df.select("date_id").distinct().collect()
        }
        merged_df = first_facts(
            merged_df.unionByName(fact_table.read(affected_partitions)),
            {"first_load": F.min("first_load")},
        )
    fact_table.overwrite_partitions(
        repartition_for_write(merged_df, ["date_id"], "fact_id")
    )
