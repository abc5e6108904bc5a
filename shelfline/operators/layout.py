"""Partitioning and file layout helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shelfline.operators.joins import estimated_bytes

# Spark's minimum file split size (spark.sql.files.openCostInBytes).
_SMALLEST_SPLIT_BYTES = 4 << 20

# Below this size, running a single task is faster than shuffling.
_TRIVIAL_BYTES = 100 << 10


def repartition_if_small(
    df: DataFrame, *columns: Column | str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input with too few splits to use every core, ahead of expensive per-row work.

    Larger inputs are returned unchanged. Streams have no size estimate, so pass ``sized_like`` as a proxy.
    """
    should_repartition = (
        _TRIVIAL_BYTES
        < estimated_bytes(sized_like or df)
        < _repartition_threshold_bytes(df)
    )
    return (
        df.repartition(_default_parallelism(df), *columns) if should_repartition else df
    )


def repartition_for_write(
    df: DataFrame, partition_columns: Sequence[str], high_cardinality_col: str
) -> DataFrame:
    """Colocate the rows of each output partition so that a partitioned write produces few, large files.

    Skewed partitions are split across tasks. AQE would coalesce a small input into one task even though
    opening files dominates its cost, so small inputs are range-partitioned with one partition per core instead.
    """
    if estimated_bytes(df) < _repartition_threshold_bytes(df):
        return df.repartitionByRange(
            _default_parallelism(df), *partition_columns, high_cardinality_col
        )
    return df.hint("rebalance", *partition_columns)


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort the rows into disjoint ranges, so that readers filtering on ``columns`` skip most files.

    Rows with equal keys share a file, so end ``columns`` with tiebreakers that split up skewed values.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _repartition_threshold_bytes(df: DataFrame) -> int:
    """Return the size at which half of the cores get a split and repartitioning costs more than it saves."""
    return _default_parallelism(df) * _SMALLEST_SPLIT_BYTES // 2
