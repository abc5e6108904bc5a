"""Language-model scores from a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

The root is the smoothed distribution of all training tokens. Below it, a context stores the tokens that often follow
it, and backs off with the remaining probability mass to its parent, which is the context without its oldest word.
A context is retained only if it diverges from its parent.

An n-gram is represented as a tab-separated ``string`` of tokens. The tree is a table of n-grams that grows with the
corpus. Each has a weight, such that a text's log probability is a sum over its n-grams, so they can be looked up in
any order. Hashes are only used for sharding and to skip lookups: counts and weights are keyed by the exact string.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    call_function,
    coalesce,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    sequence,
    transform,
)

from shelfline.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    to_byte_buffers,
    compressed,
    decompressed,
    decompressed_size,
    index_in,
    hash_strings,
    mix64,
    segment_offsets,
    segment_positions,
    segment_ids,
    from_byte_buffers,
    split_words,
)
from shelfline.llm.batches import map_batches, map_groups, map_partitions
from shelfline.llm.columns import split_frequent, text_or_empty
from shelfline.sources.workspace import Store, materialize, scratch

# End-of-text token. It cannot collide with a word, because words are never whitespace.
END_TOKEN = " "

_GAP, _LINE_END = "\t", "\n"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# A message with a null batch holds model n-grams and their weights. One with a batch holds n-grams to look up and
# their row indices or, if strings is null, per-row sums. One message per batch also has the doc IDs and token counts.
_LOOKUP_REQUEST_SCHEMA = "shard int, strings binary, numbers binary, batch long, doc_ids array<long>, n_tokens array<long>"

# One tokenized batch of texts: the three fields of its TokenizedTexts, each compressed.
_TOKEN_BATCH_SCHEMA = "vocabulary binary, codes binary, counts binary"

_TOKENS_PER_SHARD = 1 << 20
_STRINGS_PER_SHARD = 1 << 19
_HASHES_PER_BLOCK = 1 << 14
_BYTES_PER_LOOKUP = 16 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_STRINGS_PER_CELL, _MAX_CELLS = 4, 1 << 22
_BIT_PAIR_MASKS = np.array(
    [1 << low | 1 << high for high in range(64) for low in range(64)], np.uint64
).view(np.int64)


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Training parameters for the suffix tree.

    Contexts have up to ``max_depth`` tokens. An n-gram is frequent if it occurs at least ``min_count`` times,
    regardless of corpus size. The root adds ``pseudo_count`` to every token and to one unknown token, and a context
    subtracts ``discount`` from each count that it stores.
    """

    max_depth: int = 4
    min_count: int = 5
    pseudo_count: float = 0.1
    discount: float = 0.75


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. Logarithms are base 10, and ``log_unknown`` is the log probability of an unseen token.

    ``strings`` has every unigram and every frequent n-gram as a ``string``, with its ``length``, its ``count`` and
    whether it is ``retained`` as a context. A text's score starts at ``log_unknown`` per token. Each occurrence of an
    n-gram adds its ``weight`` under the full tree, and its ``base_weight`` under the root alone.
    """

    train_tokens: int
    log_unknown: float
    max_depth: int
    strings: DataFrame


def fit_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Train on the ``text`` column. A text's tokens are its ASCII-lowercased words, followed by one end token.

    The texts are read and tokenized once. Each n-gram length is counted exactly in a separate pass over the stored
    tokens, pre-aggregated within batches before the shuffle. Null texts are treated as empty, and duplicate rows are
    counted each time. If the input is empty, every token is unknown.
    """
    with scratch(docs.sparkSession, "strings") as store:
        with scratch(docs.sparkSession, "tokens") as store_tokens:
            tokens = store_tokens(
                map_batches(
                    docs.select(text_or_empty()), _serialize_tokens, _TOKEN_BATCH_SCHEMA
                )
            )
            partial_counts = _map_tokens(
                tokens, TokenizedTexts.frequencies, "string string, count long"
            )
            levels = [
                store(
                    partial_counts.groupBy("string").agg(F.sum("count").alias("count"))
                )
            ]
            n_tokens, vocab_size = (
                levels[0].agg(coalesce(F.sum("count"), lit(0)), F.count("*")).first()
            )
            for length in range(2, config.max_depth + 2):
                bloom = _build_bloom_filter(
                    levels[-1].filter(F.col("count") >= config.min_count)
                )
                if not bloom.any():
                    break
                levels.append(
                    _find_frequent_ngrams(
                        tokens, length, bloom, n_tokens, config.min_count, store
                    )
                )

        counts = reduce(
            DataFrame.union,
            (level.withColumn("length", lit(n)) for n, level in enumerate(levels, 1)),
        )
        smoothed_total = n_tokens + config.pseudo_count * (vocab_size + 1)
        ngrams = materialize(
            _compute_ngram_weights(counts, smoothed_total, config, store), "suffix-tree"
        )
    return SuffixTree(
        n_tokens,
        math.log10(config.pseudo_count / smoothed_total),
        config.max_depth,
        ngrams,
    )


def score_documents(
    docs: DataFrame, tree: SuffixTree, max_broadcast: int = 100_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``score`` predicts each token from the longest retained suffix of the tokens before it, and ``base_score`` from
    the root alone. A null or empty text is one end token. Rows with a null or duplicate ``doc_id`` are scored
    independently, other columns are ignored, and an empty input returns no rows.

    Up to ``max_broadcast`` of the most frequent n-grams are broadcast, and the rest are partitioned into shards of
    bounded size. Each batch of texts sends each shard one compressed lookup request and receives per-text sums.
    """
    sc = docs.sparkSession.sparkContext
    scoring_ngrams = tree.strings.filter("length = 1 or weight != 0")
    exprs = "string", "double(length = 1) as known", "base_weight", "weight"
    common, rare = (
        df.selectExpr(*exprs)
        for df in split_frequent(scoring_ngrams, "count", max_broadcast)
    )
    n_shards = max(rare.count() // _STRINGS_PER_SHARD + 1, 2 * sc.defaultParallelism)
    broadcast = sc.broadcast(
        (
            _build_bloom_filter(scoring_ngrams),
            _build_bloom_filter(common),
            common.toArrow(),
        )
    )
    max_length = tree.max_depth + 1
    log_unknown = tree.log_unknown

    def shard_model(ngrams: pa.Array, *weights: pa.Array) -> tuple:
        order, shards, bounds = _group_by_shard(_hash_strings(ngrams) % n_shards)
        payloads = _compress_slices(
            _append_suffix(ngrams, _LINE_END).take(order), bounds
        )
        numbers = [
            compressed(chunk.ravel())
            for chunk in np.split(np.stack(weights)[:, order], bounds[1:-1], axis=1)
        ]
        return shards, payloads, numbers, *[[None] * len(shards)] * 3

    def build_requests(doc_ids: pa.Array, texts: pa.Array, row_ids: pa.Array) -> tuple:
        (bloom, common_bloom, table), ngrams = broadcast.value, _NgramBatch(
            _tokenize(texts)
        )
        starts, lengths, hashes = ngrams.passing(bloom, max_length)
        indices = ngrams.places_in(
            table["string"].combine_chunks(), common_bloom, starts, lengths, hashes
        )
        sums = _serialize_row_sums(
            ngrams.rows[starts], indices, np.stack(table.columns[1:])
        )
        misses = np.flatnonzero(indices < 0)
        order, shards, bounds = _group_by_shard(hashes[misses] % n_shards)
        starts = starts[misses][order]
        lengths = lengths[misses][order]
        payloads = _compress_slices(ngrams.lines(starts, lengths), bounds)
        rows = ngrams.rows[starts]
        deltas = [
            compressed(np.diff(rows[start:end], prepend=0).astype(np.int32))
            for start, end in pairwise(bounds)
        ]
        batch_id = row_ids[0].as_py()
        nulls = [None] * len(shards)
        metadata = [*nulls, doc_ids.cast(pa.int64()).to_pylist()], [
            *nulls,
            ngrams.tokens.counts.tolist(),
        ]
        return (
            [*shards, hash((batch_id,)) % n_shards],
            [*payloads, None],
            [*deltas, sums],
            [batch_id] * (len(shards) + 1),
            *metadata,
        )

    def aggregate_scores(*columns: pa.Array) -> tuple:
        shards, _, responses, _, doc_ids, n_tokens = columns
        responses, counts = (
            responses.take(pc.sort_indices(shards)).to_pylist(),
            n_tokens.flatten().to_numpy(),
        )
        rows, *sums = np.hstack(
            [
                np.frombuffer(decompressed(response)).reshape(4, -1)
                for response in responses
            ]
        )
        n_known, *scores = (
            np.bincount(rows.astype(np.int64), values, len(counts)) for values in sums
        )
        return (
            doc_ids.flatten(),
            counts,
            n_known.astype(np.int64),
            *(counts * log_unknown + score for score in scores),
        )

    # Sort so that a retried task produces the same batch boundaries and IDs, regardless of input row order.
    sorted_docs = docs.select(
        "doc_id", text_or_empty().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    requests = map_batches(
        sorted_docs.select("*", monotonically_increasing_id()),
        build_requests,
        _LOOKUP_REQUEST_SCHEMA,
    )
    messages = requests.union(
        map_batches(rare, shard_model, _LOOKUP_REQUEST_SCHEMA)
    ).repartitionById(n_shards, "shard")
    partial_sums = map_partitions(
        messages.sortWithinPartitions(asc_nulls_first("batch")),
        _answers,
        _LOOKUP_REQUEST_SCHEMA,
    )
    scored = materialize(
        map_groups(partial_sums, ["batch"], aggregate_scores, _SCORE_SCHEMA), "scores"
    )
    broadcast.destroy()
    return scored


def _answers(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
    """Resolve one shard's requests to per-row sums. Its model n-grams arrive first, and only they stay in memory."""
    model_ngrams = pa.array([], pa.large_binary())
    weights = np.zeros((3, 0))
    for columns in _coalesce_batches(batches):
        _, strings, numbers, batch_ids, *_ = columns
        if n_model_rows := batch_ids.null_count:
            model_ngrams = pa.concat_arrays(
                [model_ngrams, _lines(strings[:n_model_rows]).flatten()]
            )
            new_weights = (
                np.frombuffer(decompressed(data)).reshape(3, -1)
                for data in numbers[:n_model_rows].to_pylist()
            )
            weights = np.hstack([weights, *new_weights])
        shard, strings, numbers, *other_columns = (
            column[n_model_rows:] for column in columns
        )
        requests = _lines(strings.drop_null())
        responses = numbers.to_pylist()
        if len(requests):
            matches = np.split(
                index_in(requests.flatten(), model_ngrams),
                requests.offsets.to_numpy()[1:-1],
            )
            for i, indices in zip(
                np.flatnonzero(strings.is_valid()), matches, strict=True
            ):
                rows = np.cumsum(np.frombuffer(decompressed(responses[i]), np.int32))
                responses[i] = _serialize_row_sums(rows, indices, weights)
        yield shard, [None] * len(shard), responses, *other_columns


def _coalesce_batches(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
    """Merge small message batches to amortize the cost of a lookup, which first hashes all n-grams in the shard."""
    pending, n_bytes = [], 0
    for columns in batches:
        pending.append(columns)
        _, strings, *other_columns = columns
        n_bytes += sum(map(decompressed_size, strings.drop_null().to_pylist())) + sum(
            col.nbytes for col in other_columns
        )
        if n_bytes >= _BYTES_PER_LOOKUP:
            yield list(map(pa.concat_arrays, zip(*pending, strict=True)))
            pending, n_bytes = [], 0
    if pending:
        yield list(map(pa.concat_arrays, zip(*pending, strict=True)))


def _serialize_row_sums(
    rows: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> bytes:
    """Return a compressed matrix of the rows with a matched n-gram, then their sums for each vector in ``weights``."""
    rows, indices = rows[indices >= 0], indices[indices >= 0]
    matched = np.flatnonzero(np.bincount(rows))
    return compressed(
        np.stack(
            [matched, *(np.bincount(rows, w[indices])[matched] for w in weights)],
            dtype=np.float64,
        )
    )


def _group_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return the indices that sort by shard, the non-empty shard IDs, and the shard boundaries in sorted order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(shard_ids.view(np.int64))
    return order, np.flatnonzero(sizes).tolist(), segment_offsets(sizes[sizes > 0])


def _append_suffix(strings: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        strings, pa.scalar("", strings.type), pa.scalar(suffix, strings.type)
    )


def _compress_slices(lines: pa.Array, bounds: Sequence[int]) -> list[bytes]:
    """Compress the lines between each pair of consecutive bounds into one payload."""
    data, offsets = to_byte_buffers(lines)
    return [
        compressed(data[start:end]) for start, end in pairwise(offsets[bounds].tolist())
    ]


def _lines(payloads: pa.Array) -> pa.ListArray:
    """Decompress each payload into a list of lines. Terminators are kept to avoid copying lines individually."""
    blobs = payloads.to_pylist()
    data = np.frombuffer(b"".join(map(decompressed, blobs)), np.uint8)
    offsets = np.append(0, np.flatnonzero(data == ord(_LINE_END)) + 1)
    bounds = np.searchsorted(
        offsets, segment_offsets(list(map(decompressed_size, blobs)))
    )
    return pa.ListArray.from_arrays(bounds, from_byte_buffers(data, offsets))


def _strip_terminators(lines: pa.Array) -> pa.Array:
    return pc.binary_slice(lines, 0, -1).view(pa.large_string())


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, counts = split_words(pc.ascii_lower(texts))
    full_vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([END_TOKEN], vocabulary.type)]
    )
    return TokenizedTexts(
        full_vocabulary,
        np.insert(codes, np.cumsum(counts), len(vocabulary)),
        counts + 1,
    )


def _serialize_tokens(texts: pa.Array) -> tuple:
    """Tokenize texts into one ``_TOKEN_BATCH_SCHEMA`` row. Codes are split into byte planes to compress better."""
    vocabulary, codes, counts = _tokenize(texts)
    byte_planes = codes.astype(np.int32).view(np.uint8).reshape(-1, 4).T.ravel()
    vocab_payloads = _compress_slices(
        _append_suffix(vocabulary, _LINE_END), [0, len(vocabulary)]
    )
    return (
        vocab_payloads,
        [compressed(byte_planes)],
        [compressed(counts.astype(np.int32))],
    )


def _map_tokens(
    tokens: DataFrame, func: Callable[[TokenizedTexts], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``_TOKEN_BATCH_SCHEMA`` row, deserializing only one row at a time."""

    def process_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Sequence]:
        for vocabularies, byte_planes, counts in batches:
            for row in range(len(vocabularies)):
                vocabulary = _strip_terminators(
                    _lines(vocabularies[row : row + 1]).flatten()
                )
                codes = np.stack(
                    np.frombuffer(
                        decompressed(byte_planes[row].as_py()), np.uint8
                    ).reshape(4, -1),
                    axis=1,
                )
                sizes = np.frombuffer(decompressed(counts[row].as_py()), np.int32)
                yield func(
                    TokenizedTexts(vocabulary, codes.ravel().view(np.int32), sizes)
                )

    return map_partitions(tokens, process_partition, schema)


class _NgramBatch:
    """The n-grams in a batch of texts, each identified by its length and start position."""

    def __init__(self, tokens: TokenizedTexts) -> None:
        self.tokens = tokens
        self.rows = segment_ids(tokens.counts)
        self._hashes = _token_hashes(tokens.vocabulary).take(tokens.codes)
        self._sums = [self._hashes]

    def hashes(
        self, length: int, starts: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash the n-gram at each start, consistently with :func:`_hash_strings`. Some cross text boundaries."""
        for factor in GOLDEN_RATIO_64 ** np.arange(
            len(self._sums), length, dtype=np.uint64
        ):
            self._sums.append(
                self._hashes[len(self._sums) :] * factor + self._sums[-1][:-1]
            )
        return mix64(self._sums[length - 1][starts])

    def sifted(self, bloom: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the n-grams that pass the Bloom filter, computed in blocks that fit the CPU cache."""
        blocks = (
            slice(start, start + _HASHES_PER_BLOCK)
            for start in range(0, len(self.rows) + 1, _HASHES_PER_BLOCK)
        )
        return np.concatenate(
            [
                _bloom_might_contain(self.hashes(length, block), bloom)
                for block in blocks
            ]
        )

    def within_texts(self, mask: np.ndarray, length: int) -> np.ndarray:
        """Return the start positions selected by ``mask`` whose n-grams do not cross a text boundary."""
        return np.flatnonzero(
            mask & (self.rows[: len(mask)] == self.rows[length - 1 :])
        )

    def tallied(
        self, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a start position, the 32-bit hash prefix and the count of each n-gram, sorted by hash prefix.

        Only adjacent entries with equal tokens are merged, so n-grams whose hashes collide may appear more than once.
        """
        keys = np.sort(self.hashes(length, starts) >> 32 << 32 | starts.view(np.uint64))
        starts = keys.view(np.int64) & 0xFFFFFFFF
        is_new_group = np.zeros(len(keys), bool)
        for offset in range(length):
            is_new_group |= (
                np.diff(self.tokens.codes[offset:].take(starts), prepend=np.int32(-1))
                != 0
            )
        group_starts = np.flatnonzero(is_new_group)
        return (
            starts[group_starts],
            keys[group_starts] >> 32,
            np.diff(group_starts, append=len(keys)),
        )

    def spelt(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the n-grams at ``starts`` as tab-separated strings."""
        words = (
            self.tokens.vocabulary.take(self.tokens.codes[offset:].take(starts))
            for offset in range(length)
        )
        return pc.binary_join_element_wise(
            *words, pa.scalar(_GAP, self.tokens.vocabulary.type)
        )

    def lines(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given n-grams as newline-terminated strings, using a single gather from the vocabulary."""
        bounds = segment_offsets(lengths)
        positions = np.repeat(starts - bounds[:-1], lengths)
        positions += np.arange(len(positions), dtype=np.int32)
        words = _append_suffix(
            self.tokens.vocabulary.cast(pa.large_string()), _GAP
        ).take(self.tokens.codes[positions])
        _, offset_buffer, data_buffer = words.buffers()
        data = np.frombuffer(data_buffer, np.uint8).copy()
        offsets = np.frombuffer(offset_buffer, np.int64)[bounds]
        data[offsets[1:] - 1] = ord(_LINE_END)
        return from_byte_buffers(data, offsets)

    def passing(
        self, bloom: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and hashes of all unigrams, then of longer n-grams that pass the Bloom filter."""
        starts = [np.arange(len(self.rows))]
        hashes = [self.hashes(1)]
        for length in range(2, max_length + 1):
            starts.append(self.within_texts(self.sifted(bloom, length), length))
            hashes.append(self.hashes(length, starts[-1]))
        lengths = np.repeat(
            np.arange(1, max_length + 1, dtype=np.int16), list(map(len, starts))
        )
        return np.concatenate(starts), lengths, np.concatenate(hashes)

    def places_in(
        self,
        strings: pa.Array,
        bloom: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Return the index in ``strings`` of each n-gram from :meth:`passing`, or -1 if it is missing.

        Multi-token n-grams are only converted to strings if they pass ``bloom``, the Bloom filter over ``strings``.
        """
        vocabulary, codes, _ = self.tokens
        candidates = len(codes) + np.flatnonzero(
            _bloom_might_contain(hashes[len(codes) :], bloom)
        )
        starts, lengths, indices = (
            starts[candidates],
            lengths[candidates],
            np.full(len(hashes), -1, np.int32),
        )
        ngrams = (
            self.spelt(starts[lengths == length], length)
            for length in range(2, lengths.max(initial=0) + 1)
        )
        matches = index_in(pa.concat_arrays([vocabulary, *ngrams]), strings)
        indices[: len(codes)], indices[candidates] = (
            matches[codes],
            matches[len(vocabulary) :],
        )
        return indices


def _token_hashes(tokens: pa.Array) -> np.ndarray:
    """Hash each token. Tokens of up to 16 bytes take a vectorized path using their size and first and last 8 bytes."""
    data, offsets = to_byte_buffers(tokens)
    windows = sliding_window_view(np.pad(data, (0, 8)), 8).view("<u8")[:, 0]
    sizes = np.diff(offsets)
    hashes = mix64(
        (windows[offsets[:-1]] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
        + sizes.view(np.uint64) * GOLDEN_RATIO_64
    )
    over_8_bytes = np.flatnonzero(sizes > 8)
    over_16_bytes = np.flatnonzero(sizes > 16)
    hashes[over_8_bytes] = mix64(
        hashes[over_8_bytes] + windows[offsets[over_8_bytes + 1] - 8]
    )
    hashes[over_16_bytes] = hash_strings(tokens.take(over_16_bytes))
    return hashes


def _hash_strings(ngrams: pa.Array) -> np.ndarray:
    token_lists = pc.split_pattern(ngrams, _GAP)
    lengths = token_lists.value_lengths().to_numpy()
    factors = GOLDEN_RATIO_64 ** np.arange(lengths.max(initial=0), dtype=np.uint64)
    terms = _token_hashes(token_lists.flatten()) * factors[segment_positions(lengths)]
    return mix64(np.add.reduceat(terms, segment_offsets(lengths)[:-1]))


def _bloom_positions(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bit mask for each hash."""
    signed = hashes.view(np.int64)
    return ((hashes >> 32) * n_cells >> 32).view(np.int64), _BIT_PAIR_MASKS[
        signed & 4095
    ] | _BIT_PAIR_MASKS[signed >> 12 & 4095]


def _bloom_might_contain(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    cells, bits = _bloom_positions(hashes, len(bloom))
    return bloom[cells] & bits == bits


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB over ``string``. False positives rise as it fills, but only add work."""
    bloom = np.zeros(
        n_cells := min(ngrams.count() // _STRINGS_PER_CELL + 1, _MAX_CELLS), np.int64
    )
    masks = map_batches(
        ngrams.select("string"),
        lambda batch: _bloom_positions(_hash_strings(batch), n_cells),
        "cell int, bits long",
    )
    cells, bits = masks.groupBy("cell").agg(bit_or("bits")).toArrow().columns
    bloom[cells.to_numpy()] = bits.to_numpy()
    return bloom


def _find_frequent_ngrams(
    tokens: DataFrame,
    length: int,
    prev_bloom: np.ndarray,
    n_tokens: int,
    min_count: int,
    store: Store,
) -> DataFrame:
    """Return the ``string`` and ``count`` of each frequent n-gram of the given length.

    An n-gram is a candidate only if both its (n-1)-token prefix and suffix pass ``prev_bloom``. Most candidates turn
    out to be rare, so they are shuffled as one payload per batch and shard rather than as one row each.
    The number of shards scales with the token count, which bounds the size of each shard.
    """
    broadcast = tokens.sparkSession.sparkContext.broadcast(prev_bloom)
    n_shards = n_tokens // _TOKENS_PER_SHARD + 1

    def shard_candidates(batch: TokenizedTexts) -> tuple:
        ngrams = _NgramBatch(batch)
        mask = ngrams.sifted(broadcast.value, length - 1)
        starts, hash_prefixes, counts = ngrams.tallied(
            ngrams.within_texts(mask[:-1] & mask[1:], length), length
        )
        order, shards, bounds = _group_by_shard(hash_prefixes * n_shards >> 32)
        lines = ngrams.lines(starts[order], np.full(len(order), length))
        counts = counts[order].astype(np.int32)
        return (
            shards,
            _compress_slices(lines, bounds),
            from_byte_buffers(counts, bounds),
        )

    def aggregate_counts(_: pa.Array, payloads: pa.Array, counts: pa.Array) -> tuple:
        encoded = _lines(payloads).flatten().dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), to_byte_buffers(counts)[0].view(np.int32)
        ).astype(np.int64)
        return (
            _strip_terminators(encoded.dictionary.filter(totals >= min_count)),
            totals[totals >= min_count],
        )

    candidates = _map_tokens(
        tokens, shard_candidates, "shard long, strings binary, counts binary"
    )
    frequent = store(
        map_groups(candidates, ["shard"], aggregate_counts, "string string, count long")
    )
    broadcast.destroy()
    return frequent


def _compute_ngram_weights(
    counts: DataFrame, smoothed_total: float, config: SuffixTreeConfig, store: Store
) -> DataFrame:
    """Build the ``strings`` table of :class:`SuffixTree` from n-gram counts.

    A retained context's weight includes its log backoff, whichever token follows. An n-gram that extends the context
    cancels that backoff, and replaces the parent's probability of its last token with the context's own.
    """
    count = F.col("count")
    is_unigram = F.col("length") == 1
    context = _part("string", F.col("length") - 1)
    suffix = _part("string", 1 - F.col("length"))
    within_depth = F.col("length") <= config.max_depth
    root = counts.filter(is_unigram).withColumn(
        "own", (count + config.pseudo_count) / smoothed_total
    )

    # Sorting strings costs more than hashing them, but a hash join cannot spill, so its partitions must be small.
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = (
        "shuffle_hash"
        if counts.count() <= n_partitions * _STRINGS_PER_SHARD
        else "merge"
    )

    totals = counts.filter(within_depth & (count >= config.min_count)).selectExpr(
        "string as context", "count as context_count"
    )
    ngrams = (
        counts.filter(~is_unigram)
        .join(totals.hint(join_hint), context == F.col("context"))
        .drop("context")
    )
    ngrams = store(ngrams).withColumn(
        "own", prob := (count - config.discount) / F.col("context_count")
    )
    parents = root.filter(count >= config.min_count).unionByName(
        ngrams.filter(within_depth).drop("context_count")
    )
    parents = parents.selectExpr("string as suffix", "own as inherited").hint(join_hint)
    ngrams = store(
        ngrams.join(parents, suffix == F.col("suffix")).drop("suffix", "own")
    ).withColumn("own", prob)
    retained = _prune_contexts(ngrams.withColumn("context", context), store).hint(
        join_hint
    )

    gain = expr("nvl(log_ratio - log_backoff, 0)")
    ratios = ngrams.selectExpr(*counts.columns, "log10(own / inherited) as log_ratio")
    ngram_gains = ratios.join(retained, context == F.col("context"), "left").select(
        *counts.columns, gain.alias("gain")
    )
    unigram_gains = root.select(
        *counts.columns, log10(1 + count / config.pseudo_count).alias("gain")
    )
    gains = unigram_gains.filter(count >= config.min_count).union(ngram_gains)
    gains = gains.join(
        retained.withColumnRenamed("context", "string"), "string", "left"
    )
    return gains.unionByName(
        unigram_gains.filter(count < config.min_count), allowMissingColumns=True
    ).selectExpr(
        *counts.columns,
        "log_backoff is not null as retained",
        "if(length = 1, gain, 0) as base_weight",
        "gain + nvl(log_backoff, 0) as weight",
    )


def _prune_contexts(ngrams: DataFrame, store: Store) -> DataFrame:
    """Return each retained ``context`` with its ``log_backoff``, applied to tokens that fall back to the parent.

    A context passes if its count times its Kullback-Leibler divergence from its parent exceeds the Bayesian
    information criterion penalty for the tokens that it stores. All suffixes of a retained context are also retained.
    """
    stats = ngrams.groupBy("context", "length", "context_count").agg(
        expr("1 - sum(own)").alias("unlisted"),
        expr("(1 - sum(own)) / (1 - sum(inherited))").alias("backoff"),
        expr("sum(own * ln(own / inherited))").alias("listed_part"),
        F.count("*").alias("n_listed"),
    )
    bic_test = "context_count * (listed_part + unlisted * ln(backoff)) > n_listed * ln(context_count) / 2"
    contexts = store(
        stats.selectExpr(
            "context",
            "length",
            "log10(backoff) as log_backoff",
            f"{bic_test} as passes",
        )
    )
    suffixes = transform(
        sequence(lit(1), F.col("length") - 2), lambda n: _part("context", -n)
    )
    ancestors = (
        contexts.filter("passes and length > 2")
        .select(explode(suffixes).alias("context"))
        .distinct()
    )
    retained_ancestors = store(
        contexts.filter("not passes").join(ancestors, "context", "semi")
    )
    return (
        contexts.filter("passes")
        .unionByName(retained_ancestors)
        .select("context", "log_backoff")
    )


def _part(string: str, n_tokens: Column) -> Column:
    """Return the first ``n_tokens`` tokens of an n-gram column, or the last ones if ``n_tokens`` is negative."""
    return call_function("substring_index", F.col(string), lit(_GAP), n_tokens)
