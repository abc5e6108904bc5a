"""Plan sequence packing from the histogram of piece lengths (Krell et al., 2021).

The cost depends on the window size, not the corpus size, because the histogram has one entry per possible length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The solver rounds lengths up into this many size buckets, which gives 22,102 combinations at depth 3.
NUM_SIZE_BUCKETS = 512


class PackingPattern(NamedTuple):
    """A layout used by ``repeats`` sequences, each containing ``pieces[length]`` pieces of each length."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(
    histogram: Mapping[int, int], window: int, depth: int = 3
) -> tuple[list[PackingPattern], list[PackingPattern]]:
    """Return the least-squares patterns and the greedy residual patterns, which together use each piece once."""
    bucket_width = -(-window // NUM_SIZE_BUCKETS)
    num_buckets = window // bucket_width
    demand = np.zeros(num_buckets + 2)
    for length, count in histogram.items():
        demand[-(-length // bucket_width)] += count
    candidates = np.array(list(combinations(num_buckets, depth)))
    candidates = candidates[((demand[candidates] > 0) | (candidates == 0)).all(axis=1)]
    repeats = np.rint(solve_repeats(candidates, demand)).astype(np.int64)

    inventory = _PieceInventory(histogram)
    nnls_patterns = []
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        length_ranges = [
            ((size - 1) * bucket_width, size * bucket_width)
            for size in candidates[i].tolist()
            if size
        ]
        nnls_patterns += inventory.take_combination(length_ranges, int(repeats[i]))
    return nnls_patterns, list(inventory.take_rest(window))


def combinations(
    total: int, depth: int, min_size: int = 0
) -> Iterator[tuple[int, ...]]:
    """Yield all non-decreasing tuples of ``depth`` sizes that sum to ``total``. Size 0 denotes an empty slot."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min_size, total // depth + 1):
        for rest in combinations(total - first, depth - 1, first):
            yield first, *rest


def solve_repeats(candidates: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to ``demand`` using Lawson-Hanson non-negative least squares (NNLS).

    The solution uses no more combinations than there are size buckets, so rounding affects few sequences.
    """
    selected, coeffs, matrix = (
        np.zeros(0, np.int64),
        np.zeros(0),
        np.zeros((0, len(demand))),
    )
    tolerance = max(1e-3, 1e-9 * demand.max())
    for _ in range(3 * len(demand) if len(candidates) else 0):
        gains = (demand - coeffs @ matrix)[candidates].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= tolerance:
            break
        size_counts = np.bincount(candidates[best], candidates[best] > 0, len(demand))
        selected, coeffs, matrix = (
            np.append(selected, best),
            np.append(coeffs, 0),
            np.vstack([matrix, size_counts]),
        )
        while (
            (optimum := np.linalg.solve(matrix @ matrix.T, matrix @ demand)) < 0
        ).any():
            # Step toward the unconstrained optimum until a coefficient reaches zero, then drop that combination.
            step_sizes = np.divide(
                coeffs,
                coeffs - optimum,
                out=np.full(len(coeffs), np.inf),
                where=optimum < 0,
            )
            coeffs += step_sizes.min() * (optimum - coeffs)
            selected, coeffs, matrix = (
                np.delete(array, step_sizes.argmin(), axis=0)
                for array in (selected, coeffs, matrix)
            )
        coeffs = optimum
    return np.bincount(selected, coeffs, len(candidates))


class _PieceInventory:
    """Counts of unassigned pieces, keyed by exact length."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self._counts = +Counter(histogram)
        self._lengths = sorted(self._counts)

    def take_combination(
        self, length_ranges: list[tuple[int, int]], repeats: int
    ) -> Iterator[PackingPattern]:
        """Allocate up to ``repeats`` sequences with one piece per length range, stopping if a range is exhausted."""
        while repeats:
            pieces = Counter()
            for lower, upper in length_ranges:
                if (length := self._longest(upper, pieces)) <= lower:
                    return
                pieces[length] += 1
            yield (pattern := self._take(pieces, repeats))
            repeats -= pattern.repeats

    def take_rest(self, window: int) -> Iterator[PackingPattern]:
        """Greedily pack the remaining pieces, longest first, repeating each pattern while enough pieces remain."""
        while self._lengths:
            pieces, capacity = Counter(), window
            while length := self._longest(capacity, pieces):
                pieces[length] = min(self._counts[length], capacity // length)
                capacity -= length * pieces[length]
            yield self._take(pieces, self._counts[self._lengths[-1]])

    def _longest(self, max_length: int, reserved: Counter[int]) -> int:
        for i in reversed(range(bisect_right(self._lengths, max_length))):
            if self._counts[length := self._lengths[i]] > reserved[length]:
                return length
        return 0

    def _take(self, pieces: Counter[int], max_repeats: int) -> PackingPattern:
        repeats = min(
            max_repeats,
            *(self._counts[length] // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            self._counts[length] -= count * repeats
            if not self._counts[length]:
                del self._lengths[bisect_right(self._lengths, length) - 1]
        return PackingPattern(pieces, repeats)
