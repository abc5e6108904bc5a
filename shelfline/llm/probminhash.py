"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity.

The probability Jaccard similarity of weight vectors x and y (Moulton and Jiang, 2018) is the sum, over shared
shingles i, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. It equals standard Jaccard similarity when no shingle repeats.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    hash_strings,
    mix64,
    segment_offsets,
    segment_positions,
    segment_ids,
    split_words,
)

# Prevents rounding error from rejecting a similarity that equals the threshold.
FLOAT_TOLERANCE = 1e-9

_ARRIVALS_PER_PASS = 1 << 16
_CELLS_PER_PRODUCT = 1 << 21


class Shingles(NamedTuple):
    """Distinct shingles grouped by text, as parallel arrays of row index, shingle hash and occurrence count."""

    rows: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


def extract_weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Extract shingles of ``shingle_size`` lowercased words. A shorter or empty text yields a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    padded = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * segment_ids(words.counts)] = (
        hash_strings(words.vocabulary)[words.codes]
    )
    shingle_counts = np.maximum(words.counts - shingle_size + 1, 1)
    rows = segment_ids(shingle_counts)
    starts = segment_offsets(words.counts + shingle_size)[rows] + segment_positions(
        shingle_counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset:][starts]
    hashes = mix64(hashes)
    codes = factorize(hashes + rows.astype(np.uint64) * GOLDEN_RATIO_64)
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    return Shingles(rows[first_indices], hashes[first_indices], np.bincount(codes))


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a signature per text. Two texts match in a register with probability equal to their similarity.

    Each shingle generates arrivals at random registers as a Poisson process, seeded by its hash and with its weight
    as the rate. Each register stores the shingle with the earliest arrival. Sampling stops for a shingle once its
    arrival time exceeds that of every register of its text, so most shingles in a long text need only one or two
    draws rather than ``num_registers``.
    """
    rows, hashes, weights = shingles
    min_times = np.full((rows[-1] + 1) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    last_times, draw_offset = np.zeros(len(rows)), 0
    while len(rows):
        num_draws = min(num_registers, max(1, _ARRIVALS_PER_PASS // len(rows)))
        bits = mix64(
            hashes
            + GOLDEN_RATIO_64
            * np.arange(draw_offset + 1, draw_offset + num_draws + 1, dtype=np.uint64)[
                :, None
            ]
        )
        times = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40) / weights
        for arrival_times in times:
            arrival_times += last_times
            last_times = arrival_times
        registers = rows * num_registers + (
            (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_earliest = min_times[registers] == times
        signatures[registers[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
            is_earliest
        ]
        active = np.flatnonzero(
            last_times < min_times.reshape(-1, num_registers).max(axis=1)[rows]
        )
        rows = rows[active]
        hashes = hashes[active]
        weights = weights[active]
        last_times = last_times[active]
        draw_offset += num_draws
    return signatures.reshape(-1, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per text and band by hashing the band's index and registers."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for register_values in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix64(keys + register_values)
    return keys.view(np.int64)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity of two texts. Sorting by weight ratio turns the inner sums into cumulative sums."""
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx][order]
    y = right.weights[right_idx][order]
    x_above = left.weights.sum() - np.cumsum(x)
    y_below = right.weights.sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_above / x + y_below / y)).sum())


def group_similar_texts(shingles: Shingles, threshold: float) -> np.ndarray:
    """Label each text in a small batch with the lowest index in its connected component of the similarity graph."""
    split_points = segment_offsets(np.bincount(shingles.rows))[1:-1]
    texts = [
        Shingles(*parts)
        for parts in zip(
            *(np.split(field, split_points) for field in shingles), strict=True
        )
    ]
    containment = _compute_containment_matrix(shingles, len(texts))
    # If shared shingles make up weight fractions a and b of two texts, their similarity is at most 1 / (1/a + 1/b - 1).
    product = containment * containment.T
    is_candidate = (product > 0) & (
        product
        >= (threshold - FLOAT_TOLERANCE) * (containment + containment.T - product)
    )
    roots = np.arange(len(texts))
    for i, text in enumerate(texts):
        for j in np.flatnonzero(is_candidate[i, :i]).tolist():
            if (
                roots[i] != roots[j]
                and probability_jaccard(text, texts[j]) >= threshold - FLOAT_TOLERANCE
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots[roots == max_root] = min_root
    return roots


def _compute_containment_matrix(shingles: Shingles, num_texts: int) -> np.ndarray:
    """Return a matrix where ``[i, j]`` is the fraction of text i's weight on shingles also in text j, for i != j."""
    codes = factorize(shingles.hashes)
    is_shared = np.bincount(codes)[codes] > 1
    rows = shingles.rows[is_shared]
    weights = shingles.weights[is_shared]
    columns = factorize(codes[is_shared])
    block_width = min(
        max(1, _CELLS_PER_PRODUCT // num_texts), columns.max(initial=0) + 1
    )
    block_ids, columns = np.divmod(columns, block_width)
    shared_weights = np.zeros((num_texts, num_texts))
    for block_id in range(block_ids.max(initial=0) + 1):
        in_block = block_ids == block_id
        matrix = np.zeros((num_texts, block_width))
        matrix[rows[in_block], columns[in_block]] = weights[in_block]
        shared_weights += matrix @ np.sign(matrix).T
    return shared_weights / np.bincount(shingles.rows, shingles.weights)[:, None]
