"""Size-balanced sharding using sampled range boundaries. Rows are processed only by built-in DataFrame functions."""

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from shelfline.llm.columns import array_literal, let, unique_column_name, text_or_empty
from shelfline.operators.layout import cluster_by_range
from shelfline.sources.workspace import scratch

RECORD_OVERHEAD_BYTES = 16

# Each range is sorted by a single task, so large shards are split into many ranges.
MAX_RANGE_BYTES = 512 << 20


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    ranges_per_shard: int = 64,
    samples_per_range: int = 16,
) -> DataFrame:
    """Add or replace ``size``, ``shard`` and ``slot`` (the row's consecutive, zero-based position in its shard).

    Rows are sorted by the hash of the text, then the hash of ``doc_id``. This randomizes the corpus order and keeps
    identical texts adjacent. A boundary can still fall between them, so a group of duplicates cannot skew a shard.

    Keys are sampled with probability proportional to row size, and the sample quantiles become range boundaries.
    Range sizes are then computed over all rows, and any range over twice the target size is resampled and split.
    Each shard is assigned consecutive ranges. Its size differs from the mean by at most the largest range, which is
    ``2 / ranges_per_shard`` of a shard or a single document.

    A row's size is the UTF-8 byte length of its text plus 16; null text counts as zero bytes. Rows with the same text
    and ``doc_id`` share a sort key and get adjacent slots in one shard. If there are fewer rows than shards, some
    shards stay empty. Empty input produces no rows.
    """
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    sort_key = concat(
        *(
            lpad(F.hex(xxhash64(part)), 16, "0")
            for part in (text_or_empty(), col("doc_id"))
        )
    )
    with scratch(docs.sparkSession, "shard-keys") as materialize:
        records = materialize(docs.select(sort_key.alias("key"), size.alias("size")))
        total_bytes = records.agg(F.sum("size")).first()[0] or 1
        target_bytes = min(
            total_bytes / (num_shards * ranges_per_shard), MAX_RANGE_BYTES
        )
        boundaries, range_stats = _compute_balanced_ranges(
            records, target_bytes, samples_per_range
        )

    shard_by_range = [0] * (len(boundaries) + 1)
    slot_offsets = [0] * (len(boundaries) + 1)
    cumulative_bytes = 0
    shard_row_counts = [0] * num_shards
    for stats in range_stats:
        shard = (cumulative_bytes + stats.bytes // 2) * num_shards // total_bytes
        shard_by_range[stats.number], slot_offsets[stats.number] = (
            shard,
            shard_row_counts[shard],
        )
        cumulative_bytes += stats.bytes
        shard_row_counts[shard] += stats.rows

    range_id = col(range_col_name := unique_column_name(docs, "key_range"))
    position_in_range = (
        row_number().over(Window.partitionBy(range_id).orderBy(sort_key)) - 1
    )
    docs_with_range = docs.withColumns(
        {"size": size, range_col_name: _range_index(sort_key, boundaries)}
    )
    slot = array_literal(slot_offsets, "long")[range_id] + position_in_range
    return docs_with_range.withColumns(
        {"shard": array_literal(shard_by_range, "int")[range_id], "slot": slot}
    ).drop(range_col_name)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file holding a sorted, contiguous range of slots."""
    cluster_by_range(sharded_docs, ["shard", "slot"]).write.parquet(
        path, partitionBy="shard"
    )


def _compute_balanced_ranges(
    records: DataFrame, target_bytes: float, samples_per_range: int
) -> tuple[list[str], list[Row]]:
    """Return sorted boundaries and per-range statistics, refining until no splittable range is oversized."""
    boundaries: list[str] = []
    records_to_split = records
    while True:
        sample = _sample_keys_by_size(
            records_to_split, target_bytes / samples_per_range, seed=len(boundaries)
        )
        boundaries = sorted({*boundaries, *_select_splitters(sample, target_bytes)})
        records_with_range = records.withColumn(
            "number", _range_index(col("key"), boundaries)
        )
        size_aggs = F.sum("size").alias("bytes"), count("*").alias("rows")
        key_aggs = F.min("key").alias("first"), F.max("key").alias("last")
        range_stats = sorted(
            records_with_range.groupBy("number").agg(*size_aggs, *key_aggs).collect()
        )
        oversized = [
            stats
            for stats in range_stats
            if stats.bytes > 2 * target_bytes and stats.first != stats.last
        ]
        if not oversized:
            return boundaries, range_stats
        records_to_split = records_with_range.filter(
            f"number in ({', '.join(str(stats.number) for stats in oversized)})"
        )
        # Splitting at the maximum key shrinks the range even if the next sample contains none of its keys.
        boundaries = [*boundaries, *(stats.last for stats in oversized)]


def _sample_keys_by_size(
    records: DataFrame, bytes_per_sample: float, seed: int
) -> list[Row]:
    """Sample about one key per ``bytes_per_sample`` bytes and return sorted (key, estimated bytes) rows."""
    uniform = pmod(xxhash64("key", lit(seed)), lit(1 << 53)) / (1 << 53)
    sample = records.filter(uniform * bytes_per_sample < col("size"))
    return sorted(
        sample.groupBy("key")
        .agg(F.sum(greatest("size", lit(math.ceil(bytes_per_sample)))))
        .collect()
    )


def _select_splitters(sample: Iterable[Row], target_bytes: float) -> Iterator[str]:
    """Yield the sampled keys that must start a new range to keep estimated range sizes within ``target_bytes``."""
    range_bytes = 0
    for key, weight in sample:
        if range_bytes and range_bytes + weight > target_bytes:
            yield key
            range_bytes = 0
        range_bytes += weight


def _range_index(key: Column, boundaries: list[str]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    boundary_array = array_literal(boundaries, "string")
    strides = array_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundary_array, index + stride - 1) <= value, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(key, binary_search)
