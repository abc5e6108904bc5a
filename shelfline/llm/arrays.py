"""Vectorized tokenization, hashing and offset utilities for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order. ``codes`` indexes ``vocabulary``, and text i has ``counts[i]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def frequencies(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and their occurrence counts."""
        totals = np.bincount(self.codes, minlength=len(self.vocabulary))
        return self.vocabulary.filter(totals > 0), totals[totals > 0]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return drop_empty_words(
        TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.value_lengths().to_numpy(),
        )
    )


def drop_empty_words(words: TokenizedTexts) -> TokenizedTexts:
    """Remove zero-length words from each text."""
    empty_indices = np.flatnonzero(
        (pc.binary_length(words.vocabulary).to_numpy() == 0)[words.codes]
    )
    dropped_counts = np.diff(
        np.searchsorted(empty_indices, segment_offsets(words.counts))
    )
    return TokenizedTexts(
        words.vocabulary,
        np.delete(words.codes, empty_indices),
        words.counts - dropped_counts,
    )


def segment_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of contiguous segments."""
    offsets = segment_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``."""
    sums = np.zeros(len(counts), np.result_type(values, np.int64))
    sums[counts > 0] = np.add.reduceat(
        values, segment_offsets(counts)[:-1][counts > 0], dtype=sums.dtype
    )
    return sums


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, as_text: bool = False
) -> pa.Array:
    """Build a binary or string array from the slices of ``data`` between ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_string() if as_text else pa.large_binary(), len(offsets) - 1, buffers
    )


def compressed(data: np.ndarray | pa.Buffer) -> bytes:
    """Compress ``data`` to reduce shuffle size. The output is the uncompressed length, then a Zstandard frame."""
    buffer = pa.py_buffer(data)
    return buffer.size.to_bytes(8) + pa.compress(buffer, "zstd", asbytes=True)


def decompressed(data: bytes) -> bytes:
    """Decompress the output of :func:`compressed`."""
    return pa.decompress(
        memoryview(data)[8:], decompressed_size(data), "zstd", asbytes=True
    )


def decompressed_size(data: bytes) -> int:
    """Read the uncompressed size in bytes from the header written by :func:`compressed`."""
    return int.from_bytes(data[:8])


def index_in(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values, [seed] * len(values)),
        np.uint64,
        len(values),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values
