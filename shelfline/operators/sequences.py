"""Window functions for groups that are too large for one task.

Each group is split into blocks. One window runs within each block, and a second window over one summary row per
block propagates values across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lag,
    lit,
    percentile_approx,
    pmod,
    row_number,
    size,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from shelfline.operators.joins import lookup

BLOCKS = 4096
_QUANTILES = 32


def number_rows(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, consecutive from 1 within each key, and ``group_rows``, the key's row count.

    ``id_cols`` must uniquely identify rows within a key. The order is arbitrary but deterministic, so a
    retried task assigns the same numbers.
    """
    blocked = df.withColumn("_block", pmod(xxhash64(*id_cols), lit(BLOCKS)))
    key_window = Window.partitionBy(*keys)
    block_size = col("count")
    offsets = (
        blocked.groupBy(*keys, "_block")
        .count()
        .select(
            *keys,
            "_block",
            (F.sum(block_size).over(key_window.orderBy("_block")) - block_size).alias(
                "_before"
            ),
            F.sum(block_size).over(key_window).alias("group_rows"),
        )
    )
    numbered = blocked.withColumn(
        "row_no",
        row_number().over(Window.partitionBy(*keys, "_block").orderBy(*id_cols)),
    )
    with_offsets = lookup(numbered, offsets, [*keys, "_block"])
    return with_offsets.withColumn("row_no", col("_before") + col("row_no")).drop(
        "_block", "_before"
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: tuple[str, str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the lag of the non-null ``value_col`` within each key (null for the first row).

    ``order_by`` is a time column and a numeric tiebreaker. ``df`` is scanned three times.
    """
    blocked = df.withColumn("_block", _ordered_blocks(df, *order_by))
    last_values = blocked.groupBy(*keys, "_block").agg(
        F.max(struct(*order_by, value_col))[value_col].alias("_carried")
    )
    previous_block_values = last_values.withColumn(
        "_carried", lag("_carried").over(Window.partitionBy(*keys).orderBy("_block"))
    )
    lagged = blocked.withColumn(
        output_col,
        lag(value_col).over(Window.partitionBy(*keys, "_block").orderBy(*order_by)),
    )
    joined = lookup(
        lagged,
        previous_block_values.filter(col("_carried").isNotNull()),
        [*keys, "_block"],
    )
    return joined.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        "_block", "_carried"
    )


def _ordered_blocks(df: DataFrame, time_col: str, tiebreaker_col: str) -> Column:
    """Build a block key that is non-decreasing in (time, tiebreaker) order, based on equal-width time buckets.

    Dense buckets are split at the time quantiles, and rows exactly on a quantile are split by the tiebreaker.
    """
    timestamp = col(time_col).cast("double")
    tiebreaker = col(tiebreaker_col).cast("double")
    probabilities = [i / _QUANTILES for i in range(1, _QUANTILES)]
    bound_exprs = (
        F.min(timestamp),
        F.max(timestamp),
        F.min(tiebreaker),
        F.max(tiebreaker),
    )
    *bounds, quantiles = df.select(
        *bound_exprs, percentile_approx(timestamp, probabilities)
    ).first()
    min_time, max_time, min_tiebreaker, max_tiebreaker = (
        lit(bound).cast("double") for bound in bounds
    )
    split_points = lit(sorted(set(quantiles or [0.0])))
    return struct(
        width_bucket(timestamp, min_time, max_time, BLOCKS),
        size(F.filter(split_points, lambda point: point < timestamp)),
        when(
            array_contains(split_points, timestamp),
            width_bucket(tiebreaker, min_tiebreaker, max_tiebreaker, BLOCKS),
        ),
    )
