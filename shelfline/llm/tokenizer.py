"""Tokenize each distinct pre-token once instead of every text in full.

A pre-token here is a word with its leading whitespace, or the punctuation that ends a word. Texts are split only
where byte-level and word-level BPE tokenizers also split them, so concatenating the pre-tokens' token IDs gives the
text's token IDs. Everything else, from Unicode classes to special tokens, is left to the ``tokenizers`` library.
"""

import os
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfline.llm.arrays import (
    TokenizedTexts,
    to_byte_buffers,
    index_in,
    segment_offsets,
    from_byte_buffers,
)

ID_TYPE = np.dtype("<u4")

# Each Python worker caches the IDs of this many pre-tokens, in about 80 MB. Others are encoded whenever they occur.
MAX_CACHE_SIZE = 2_000_000

_ASCII_SPACES = " \t\n\v\f\r"
# The non-ASCII code points with Unicode's White_Space property.
_WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_SPACE, _LETTER, _STOP = 1, 2, 3

_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's 12,5  words.\n\n\tNo, ÉTÉ  سعر!? x.y "


def pre_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split texts where whitespace begins, and between an ASCII letter and one of ``.,;:!?``."""
    data, offsets = to_byte_buffers(texts)
    class_table = np.zeros(256, np.uint8)
    for char_class, characters in (
        (_SPACE, _ASCII_SPACES),
        (_LETTER, string.ascii_letters),
        (_STOP, ".,;:!?"),
    ):
        class_table[list(characters.encode())] = char_class
    raw = data.tobytes()
    char_classes = np.frombuffer(raw.translate(class_table.tobytes()), np.uint8)
    before = char_classes[:-1]
    after = char_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == _SPACE) & (before != _SPACE)) | (
        (after == _STOP) & (before == _LETTER)
    )
    is_boundary[
        _after_wide_space(data, np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1)
    ] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    encoded = (
        from_byte_buffers(data, starts, as_text=True)
        .cast(pa.string())
        .dictionary_encode()
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(starts, offsets)),
    )


def _after_wide_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    prev_bytes = sum(
        data.take(positions - lag, mode="clip").astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    spaces = [int.from_bytes(chr(space).encode()) for space in _WIDE_SPACES]
    return positions[np.isin(prev_bytes, spaces) | np.isin(prev_bytes & 0xFFFF, spaces)]


class Encoder:
    """A tokenizer that adds no special tokens, and neither truncates nor pads."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().items()
        separators = [
            (token.content, id_)
            for id_, token in added_tokens
            if not (token.lstrip or token.rstrip)
        ]
        self._separator, self._separator_id = min(separators, default=("", -1))
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())
        if (
            self.encode_texts(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._encode([_PROBE_TEXT])[0].tolist()
        ):
            raise ValueError(
                "this tokenizer does not cut texts at white space and at the punctuation after words"
            )

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the pre-tokens, and the token count of each."""
        chunks = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids, counts = zip(
            (np.zeros(0, ID_TYPE), np.zeros(0, np.int64)),
            *map(self._encode_chunk, chunks),
            strict=True,
        )
        return np.concatenate(ids), np.concatenate(counts)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the texts, and the token count of each."""
        words = pre_tokens(texts)
        data, offsets = to_byte_buffers(
            self._recall(words.vocabulary).take(words.codes)
        )
        return (
            data.view(ID_TYPE),
            np.diff(offsets[segment_offsets(words.counts)]) // ID_TYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct pre-tokens, encoding only the cache misses."""
        indices = index_in(self._known, words)
        cache_slots = np.full(len(words), -1)
        cache_slots[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        misses = words.filter(cache_slots < 0)
        cache_slots[cache_slots < 0] = len(self._known) + np.arange(len(misses))
        ids, counts = self.encode_words(misses)
        all_ids = pa.concat_arrays(
            [self._known_ids, from_byte_buffers(ids, segment_offsets(counts))]
        )
        if len(all_ids) <= MAX_CACHE_SIZE and all_ids.nbytes <= 32 * MAX_CACHE_SIZE:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, misses]),
                all_ids,
            )
        return all_ids.take(cache_slots)

    def _encode_chunk(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, separated by a special token, which costs half as much as one call per word."""
        (ids,) = self._encode([self._separator.join(words)])
        boundaries = np.flatnonzero(ids == self._separator_id)
        if len(boundaries) == len(words) - 1:
            return (
                np.delete(ids, boundaries),
                np.diff(boundaries, prepend=-1, append=len(ids)) - 1,
            )
        ids_per_word = self._encode(list(words))
        return np.concatenate(ids_per_word), np.array(
            [len(ids) for ids in ids_per_word]
        )

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]


class SharedEncoder:
    """A tokenizer file that is read once and broadcast to executors. Each Python worker builds one encoder from it.

    A relative path is resolved against the ``TOKENIZER_DIR`` environment variable, if it is set.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        definition = Path(
            os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
        ).read_text("utf-8")
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        """Return the calling worker's encoder, creating it on first use."""
        state = self._state.value
        if "encoder" not in state:
            # Spark gives a task one core, so the library's own threads would only compete with other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]
