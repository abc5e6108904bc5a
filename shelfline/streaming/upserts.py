"""Tables for micro-batch writes whose cost scales with the batch size rather than the table's history."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.layout import cluster_by_range
from shelfline.operators.ranking import latest_per_key
from shelfline.sources.tables import BucketedTables, SingleWriterTable, Table
from shelfline.streaming.runner import ROCKSDB_STATE_CONFIG, Sink, checkpointed_writer


@dataclass(frozen=True)
class BatchLog:
    """A log that stores each micro-batch exactly once, even if the batch is retried.

    Each bucket holds ``batches_per_bucket`` batches. A full bucket is compacted into one write using ``combine``.
    """

    buckets: BucketedTables
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    batches_per_bucket: int = 100

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been written."""
        bucket = batch_id // self.batches_per_bucket
        if (
            previous_table := self.buckets.table(str(bucket - 1))
        ).writes_since_overwrite() > 1:
            previous_table.overwrite(
                self.combine(previous_table.read()).hint("rebalance")
            )
        self.buckets.table(str(bucket)).append(df, tag=f"batch{batch_id}")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been written."""
        return self.buckets.table(str(batch_id // self.batches_per_bucket)).has_write(
            f"batch{batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all batches and apply ``combine``."""
        return self.combine(self.buckets.read())


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the row with the highest ``order`` values per key, regardless of arrival order.

    Upserts are appended and merged on read. Once there are more than ``max_pending`` writes, the table is
    compacted and clustered by key. Upserts are idempotent.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]
    max_pending: int = 40

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        self.table.append(df)
        if self.table.writes_since_overwrite() > self.max_pending:
            self.table.overwrite(cluster_by_range(self.read(), self.keys))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only for the keys in ``keys_df``, using their range to skip files."""
        df = self.table.read()
        if keys_df is not None:
            leading_key = col(self.keys[0])
            in_range_df = df.filter(
                leading_key.between(
                    *keys_df.select(F.min(leading_key), F.max(leading_key)).first()
                )
            )
            df = in_range_df.join(
                broadcast_if_small(keys_df.select(*self.keys).distinct()),
                list(self.keys),
                "left_semi",
            )
        if self.table.writes_since_overwrite() > 1:
            df = latest_per_key(df, self.keys, self.order)
        return df.selectExpr(*self.table.columns)


def aggregate_sink(aggregates_df: DataFrame, keys: Sequence[str], folder: str) -> Sink:
    """Build a sink for a streaming aggregation that upserts only the groups changed by each batch."""
    spark = aggregates_df.sparkSession
    columns = dict(aggregates_df.dtypes, batch_id="bigint")
    target = UpsertTable(
        SingleWriterTable(spark, f"{folder}/table", columns), keys, ["batch_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    writer = checkpointed_writer(aggregates_df, folder, "update").foreachBatch(
        upsert_batch
    )
    return Sink(
        spark, writer, lambda: target.read().drop("batch_id"), ROCKSDB_STATE_CONFIG
    )
