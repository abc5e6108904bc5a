"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD (Halko et al., 2011)."""

import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfline.llm.arrays import (
    to_byte_buffers,
    compressed,
    decompressed,
    hash_strings,
    segment_offsets,
    segment_positions,
    segment_ids,
    from_byte_buffers,
    split_words,
    drop_empty_words,
)
from shelfline.llm.batches import map_groups, map_partitions

# Words are feature-hashed to this many terms, which bounds matrix sizes for any corpus. Term 0 is padding.
NUM_TERMS = 1 << 14

# Passages are sliding windows of 2 * STRIDE words, starting every STRIDE words.
STRIDE = 16

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_ROWS_IN_CACHE = 64
_PASSAGES_PER_TASK = 8192
_BANDS = 64
_OVERSAMPLING_DIMS = 10


class Passages(NamedTuple):
    """Overlapping passages for a batch of texts.

    The word hashes of text i are ``words[offsets[i] : offsets[i + 1]]``. Passage j belongs to text ``rows[j]`` and
    begins at word offset ``starts[j]`` in it. Its term ids are the two rows of ``strides`` indexed by ``halves[j]``.
    """

    words: np.ndarray
    offsets: np.ndarray
    strides: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    halves: np.ndarray

    def words_of(self, row: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[self.offsets[row] : self.offsets[row + 1]]

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return self.strides[self.halves].reshape(-1, 2 * STRIDE)

    def vectors(
        self, term_vectors: np.ndarray, selection: slice = slice(None)
    ) -> np.ndarray:
        """Sum the term vectors of each selected passage. Strides shared by adjacent passages are summed only once."""
        stride_ids, halves = np.unique(
            self.halves[selection].ravel(), return_inverse=True
        )
        sums = np.empty((len(stride_ids), term_vectors.shape[1]), np.float32)
        for offset in range(0, len(sums), _ROWS_IN_CACHE):
            chunk = slice(offset, offset + _ROWS_IN_CACHE)
            term_vectors.take(self.strides[stride_ids[chunk]].T, axis=0).sum(
                axis=0, out=sums[chunk]
            )
        return sums[halves[::2]] + sums[halves[1::2]]


class CorpusProfile(NamedTuple):
    """Term statistics over all ``strides`` of a corpus: the smoothed ``idf`` and a low-rank co-occurrence factor.

    Let B have one row per stride, holding the IDF weights of its distinct terms, scaled to unit Frobenius norm.
    Then ``factor @ factor.T`` is the Nystrom approximation of ``B.T @ B`` (Tropp et al., 2017).
    """

    strides: int
    idf: np.ndarray
    factor: np.ndarray


def to_term_ids(words: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return (words % (NUM_TERMS - 1) + 1).astype(np.int32)


def split_passages(texts: pa.Array) -> Passages:
    """Split texts into overlapping passages, ignoring case, punctuation and whitespace."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    words = split_words(
        from_byte_buffers(cleaned, offsets, as_text=True).cast(pa.string())
    )
    words = drop_empty_words(
        words._replace(
            vocabulary=pc.replace_substring_regex(words.vocabulary, r"[^\pL\pN\pM]", "")
        )
    )
    hashes = hash_strings(words.vocabulary)

    stride_counts = -(-words.counts // STRIDE)
    stride_offsets = segment_offsets(stride_counts)
    strides = np.zeros((stride_offsets[-1] + 1, STRIDE), np.int32)
    flat_idx = np.repeat(
        stride_offsets[:-1] * STRIDE, words.counts
    ) + segment_positions(words.counts)
    strides.ravel()[flat_idx] = to_term_ids(hashes)[words.codes]

    passage_counts = stride_counts - (stride_counts > 1)
    rows = segment_ids(passage_counts)
    positions = segment_positions(passage_counts)
    first_half = stride_offsets[rows] + positions
    halves = np.column_stack(
        [
            first_half,
            np.where(stride_counts[rows] > 1, first_half + 1, len(strides) - 1),
        ]
    )
    return Passages(
        hashes[words.codes],
        segment_offsets(words.counts),
        strides,
        rows,
        positions * STRIDE,
        halves,
    )


def profile_corpus(texts: DataFrame, rank: int) -> CorpusProfile:
    """Compute term statistics for a ``rank``-dimensional space in one pass over a DataFrame with one text column.

    Co-occurrences go into a count sketch: each term gets a random bucket and sign, and adds to that bucket a signed
    count of the terms it shares a stride with. The sums are integers, so they do not depend on partitioning.
    """
    width = rank + _OVERSAMPLING_DIMS
    rng = np.random.default_rng(0)
    buckets = rng.integers(width, size=NUM_TERMS)
    signs = rng.choice([-1, 1], NUM_TERMS)
    sums = _compute_cooccurrences(
        texts, (2 * buckets + (signs < 0)).astype(np.min_scalar_type(2 * width)), width
    )
    sketch, counts = sums[:-1], sums[-1]
    idf = np.log((counts[0] + 1) / (counts + 0.5)).astype(np.float32)
    idf[0] = 0

    eigvals, eigvecs = np.linalg.eigh(
        np.stack([np.bincount(buckets, row * signs, width) for row in sketch])
    )
    is_nonzero = eigvals > 1e-11 * eigvals.max()
    scaled = eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero] * (counts @ idf**2))
    return CorpusProfile(
        int(counts[0]), idf, (sketch.T @ scaled).astype(np.float32) * idf[:, None]
    )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over all strides of a DataFrame with one text column."""
    return profile_corpus(texts, rank=0).idf


def compute_term_vectors(
    passages: DataFrame,
    idf: np.ndarray,
    rank: int,
    power_iterations: int = 1,
    background: np.ndarray | None = None,
) -> np.ndarray:
    """Compute one latent vector per term. Summed over a passage, they give the projection of its TF-IDF vector.

    ``passages`` holds the ``terms`` and ``weight`` of each row of the matrix A, and the columns of ``background``
    are additional rows. Starting from a random basis, the executors multiply by A and its transpose, so only
    term-by-dimension matrices are collected to the driver.
    """
    num_tasks = max(1, -(-passages.count() // _PASSAGES_PER_TASK))
    keyed_passages = passages.select(
        pmod(xxhash64("terms"), lit(num_tasks)).alias("task"), "terms", "weight"
    )

    def apply_gram_matrix(basis: np.ndarray) -> np.ndarray:
        product = _gram_product(keyed_passages, idf, basis)
        return (
            product
            if background is None
            else product + background @ (background.T @ basis)
        )

    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, rank + _OVERSAMPLING_DIMS), np.float32
    )
    for _ in range(power_iterations + 1):
        basis = _orthonormalize(apply_gram_matrix(basis))
    _, eigvecs = np.linalg.eigh(basis.T @ apply_gram_matrix(basis))
    return basis @ eigvecs[:, ::-1][:, :rank] * idf[:, None]


def _compute_cooccurrences(
    texts: DataFrame, slots: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of signed co-occurrence counts per bucket, then a row counting the strides containing each term.

    In the last row, term 0 holds the total stride count. A term's slot is twice its bucket, plus one for a negative sign.
    """

    def count_partition(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        sums = np.zeros((width + 1, NUM_TERMS), np.int64)
        for (batch,) in batches:
            strides = np.sort(split_passages(batch).strides[:-1], axis=1)
            strides[:, 1:] *= strides[:, 1:] != strides[:, :-1]
            flat_idx = np.flatnonzero(strides)
            term_slots = slots[terms := strides.ravel()[flat_idx]]
            sums[-1] += np.bincount(terms, minlength=NUM_TERMS)
            sums[-1, 0] += len(strides)
            rows_by_slot = np.split(
                flat_idx[np.argsort(term_slots, kind="stable")] // STRIDE,
                np.cumsum(np.bincount(term_slots))[:-1],
            )
            for slot, rows in enumerate(rows_by_slot):
                cooccurrences = np.bincount(strides.take(rows, axis=0).ravel())[1:]
                sums[slot // 2, 1 : len(cooccurrences) + 1] += (
                    -cooccurrences if slot % 2 else cooccurrences
                )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield nonzero_rows, [compressed(sums[row]) for row in nonzero_rows]

    def merge_counts(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        sums = defaultdict(lambda: np.zeros(NUM_TERMS, np.int64))
        for rows, partials in batches:
            for row, partial in zip(
                rows.to_pylist(), partials.to_pylist(), strict=True
            ):
                sums[row] += np.frombuffer(decompressed(partial), np.int64)
        yield list(sums), list(map(compressed, sums.values()))

    schema = "line int, sums binary"
    totals = np.zeros((width + 1, NUM_TERMS))
    for row, total in map_partitions(
        map_partitions(texts, count_partition, schema).repartition("line"),
        merge_counts,
        schema,
    ).collect():
        totals[row] += np.frombuffer(decompressed(total), np.int64)
    return totals


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space. With few passages, its rank may be lower than requested."""
    matrix_f64 = matrix.astype(np.float64)
    eigvals, eigvecs = np.linalg.eigh(matrix_f64.T @ matrix_f64)
    is_nonzero = eigvals > 1e-11 * eigvals.max()
    return (
        matrix_f64 @ (eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero]))
    ).astype(np.float32)


def _gram_product(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``. Each row of A is a passage's TF-IDF vector, scaled to a squared norm of ``weight``."""
    broadcast_basis = passages.sparkSession.sparkContext.broadcast(basis)

    def compute_partial(_: pa.Array, term_lists: pa.Array, weights: pa.Array) -> tuple:
        terms = term_lists.flatten().to_numpy().reshape(-1, 2 * STRIDE)
        product = np.zeros(broadcast_basis.value.shape, np.float32)
        for row in np.lexsort((weights.to_numpy(), *terms.T)):
            term_ids, counts = np.unique(terms[row], return_counts=True)
            tfidf = counts.astype(np.float32) * idf[term_ids]
            scale = weights[row].as_py() / (tfidf @ tfidf)
            product[term_ids] += np.outer(
                tfidf * scale, tfidf @ broadcast_basis.value[term_ids]
            )
        return np.arange(_BANDS), from_byte_buffers(
            product.ravel(), np.arange(_BANDS + 1) * (product.size // _BANDS)
        )

    def sum_partials(bands: pa.Array, partials: pa.Array) -> tuple:
        total = (
            to_byte_buffers(partials)[0]
            .view(np.float32)
            .reshape(len(partials), -1)
            .sum(axis=0, dtype=np.float64)
        )
        return bands[:1], [total.astype(np.float32).tobytes()]

    schema = "band int, cells binary"
    bands = map_groups(
        map_groups(passages, ["task"], compute_partial, schema),
        ["band"],
        sum_partials,
        schema,
    ).toArrow()
    broadcast_basis.destroy()
    return (
        to_byte_buffers(bands.sort_by("band")["cells"].combine_chunks())[0]
        .view(np.float32)
        .reshape(basis.shape)
    )
