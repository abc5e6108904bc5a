"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the member keys. The second contains the first filter's false positives from the universe,
the third contains the members that match the second, and so on until a filter has no false positives. A key in the
universe is a member if and only if it matches an odd number of consecutive filters, starting from the first. This
takes a few bytes per member, regardless of key length and almost independently of the size of the universe.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, expr

from shelfline.llm.arrays import GOLDEN_RATIO_64, hash_strings, mix64
from shelfline.llm.batches import map_batches
from shelfline.sources.workspace import scratch

# (seed, number of hashes per key, bit array packed into 64-bit words)
BloomFilter = tuple[int, int, np.ndarray]


def build_cascade(
    members: DataFrame, universe: DataFrame, error_rate: float = 1 / 64
) -> list[BloomFilter]:
    """Build a cascade from two tables of non-null ``key`` values. ``universe`` must contain every key to be queried.

    The first filter is sized to yield about ``error_rate`` false positives per member, so only those few keys are
    shuffled. Later filters have a false positive rate of ``error_rate``. Duplicate keys and empty tables are allowed.
    """
    filters: list[BloomFilter] = []
    with scratch(members.sparkSession, "cascade") as store:
        build_keys, probe_keys = store(members.distinct()), universe
        while num_keys := build_keys.count():
            num_probes = (
                num_keys
                if filters
                else universe.agg(approx_count_distinct("key")).first()[0]
            )
            filters.append(
                _build_bloom_filter(
                    build_keys,
                    num_keys,
                    error_rate * num_keys / max(num_probes, num_keys),
                    seed=len(filters),
                )
            )
            build_keys, probe_keys = (
                store(
                    _apply_bloom_filter(probe_keys, filters[-1])
                    .distinct()
                    .join(build_keys, "key", "anti")
                ),
                build_keys,
            )
    return filters


def cascade_contains(keys: pa.Array, cascade: Sequence[BloomFilter]) -> np.ndarray:
    """Test each key for membership. The result is exact for members and for keys in the universe."""
    is_member = np.zeros(len(keys), bool)
    candidate_indices = np.arange(len(keys))
    for bloom in cascade:
        candidate_indices = candidate_indices[
            _might_contain(keys.take(candidate_indices), bloom)
        ]
        is_member[candidate_indices] ^= True
    return is_member


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, error_rate: float, seed: int
) -> BloomFilter:
    num_hashes = max(1, round(-math.log2(error_rate)))
    bitset = np.zeros(math.ceil(num_keys * num_hashes / math.log(2) / 64), np.int64)
    num_bits = 64 * len(bitset)
    positions = map_batches(
        keys,
        lambda batch: [_bit_positions(batch, seed, num_hashes, num_bits).ravel()],
        "bit long",
    )
    masks = (
        positions.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset[masks[0].to_numpy()] = masks[1].to_numpy()
    return seed, num_hashes, bitset


def _apply_bloom_filter(keys: DataFrame, bloom: BloomFilter) -> DataFrame:
    broadcast_bloom = keys.sparkSession.sparkContext.broadcast(bloom)

    def filter_batch(batch: pa.Array) -> list:
        distinct_keys = batch.unique()
        return [
            distinct_keys.filter(_might_contain(distinct_keys, broadcast_bloom.value))
        ]

    return map_batches(keys, filter_batch, "key string")


def _might_contain(keys: pa.Array, bloom: BloomFilter) -> np.ndarray:
    seed, num_hashes, bitset = bloom
    positions = _bit_positions(keys, seed, num_hashes, 64 * len(bitset))
    return (bitset[positions >> 6] >> (positions & 63) & 1).all(axis=1)


def _bit_positions(
    keys: pa.Array, seed: int, num_hashes: int, num_bits: int
) -> np.ndarray:
    hash_offsets = GOLDEN_RATIO_64 * np.arange(num_hashes, dtype=np.uint64)
    return (mix64(hash_strings(keys, seed)[:, None] + hash_offsets) % num_bits).view(
        np.int64
    )
