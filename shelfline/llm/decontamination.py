"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space and compared with the benchmark passages by cosine
similarity. A quote may be too short to make its passage similar, so word n-grams are also matched exactly.
The text around each candidate from either method is then aligned with the full benchmark item.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shelfline.llm.arrays import GOLDEN_RATIO_64, index_in, segment_positions
from shelfline.llm.batches import map_batches, create_local_dataframe
from shelfline.llm.columns import join_findings, row_key, text_digest, text_or_empty
from shelfline.llm.latent_space import (
    STRIDE,
    CorpusProfile,
    Passages,
    split_passages,
    profile_corpus,
    compute_term_vectors,
    to_term_ids,
)
from shelfline.sources.workspace import Store, materialize, scratch

_MATCH_SCHEMA = "row_key binary, item_id long, overlap double, has_answer boolean"
_PASSAGES_PER_MATMUL = 512


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval and verification.

    The latent space has ``rank`` dimensions. It is fitted on the benchmark passages and the full corpus, with equal
    total weight on each. The IDF and the search also cover the full corpus. A passage is a candidate if its cosine
    similarity to a benchmark passage is at least ``min_cosine`` and its projection onto that passage's vector is at
    least ``min_reach`` times the vector's norm. The latter rules out matches on a single shared word.

    The *overlap* is the IDF-weighted fraction of an item covered by its longest common subsequence with the text
    around the candidate. An item counts as leaked at ``min_overlap``, or at ``min_overlap_with_answer`` if its
    answer appears there verbatim. If it has no answer, its last ``answer_words`` words are used instead.
    Regardless of overlap, it also counts as leaked if ``min_excerpt_words`` consecutive words match, such as when
    a page quotes one paragraph of a long reading task.

    A question shorter than ``min_item_words`` words is treated as a common phrase. It only matches near its answer,
    so it never matches without one. If question and answer together reach that length, ``min_overlap`` applies.
    Otherwise the question must appear verbatim, followed by the answer with at most ``max_label_words`` words in
    between, such as "The answer is".

    The benchmark is split into blocks of about ``block_bytes``, each with its own latent space, and each corpus scan
    searches ``blocks_per_scan`` blocks. This bounds the broadcast size, which is 64 KB per block per dimension.
    """

    rank: int = 256
    min_cosine: float = 0.5
    min_reach: float = 0.35
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    answer_words: int = 5
    min_excerpt_words: int = 13
    min_item_words: int = 8
    max_label_words: int = 3
    block_bytes: int = 256 << 10
    blocks_per_scan: int = 8


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Add or replace ``contaminated``, the leaked ``item_ids`` and their maximum ``overlap`` on every row.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Null and empty texts on either side never match.
    Each row is evaluated on its own text, even if its ``doc_id`` is null or duplicated, and duplicate items are
    listed once. An item with a null id flags the row but is not listed. An empty benchmark leaves all rows clean,
    with an ``overlap`` of 0, and empty ``docs`` produces no rows.
    """
    with scratch(docs.sparkSession, "retrieval") as store:
        grouped = _find_matches(docs, benchmark, config, store).groupBy("row_key")
        row_matches = grouped.agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
        )
        joined, findings_col = join_findings(docs, materialize(row_matches, "leaks"))
    columns = {
        "contaminated": col(findings_col).isNotNull(),
        "item_ids": coalesce(
            col(findings_col)["item_ids"], array().cast("array<long>")
        ),
        "overlap": coalesce(col(findings_col)["overlap"], lit(0.0)),
    }
    return joined.withColumns(columns).drop(findings_col)


def weighted_lcs(
    item_words: np.ndarray, weights: np.ndarray, region: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``item_words`` and ``region``."""
    scores = np.zeros(len(region) + 1)
    for word, weight in zip(item_words, weights, strict=True):
        np.maximum.accumulate(
            np.maximum(scores[1:], (scores[:-1] + weight) * (region == word)),
            out=scores[1:],
        )
    return float(scores[-1])


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig, store: Store
) -> DataFrame:
    """Return one ``_MATCH_SCHEMA`` row per matching pair of document and benchmark item."""
    texts = docs.select(
        row_key(text_digest()).alias("row_key"), text_or_empty().alias("text")
    )
    corpus = profile_corpus(texts.select("text"), config.rank)
    indexes = _iter_benchmark_indexes(benchmark, corpus.idf, config, store)
    scans = (
        _search(texts, index_batch, corpus, store)
        for index_batch in batched(indexes, config.blocks_per_scan)
    )
    return reduce(
        DataFrame.union,
        scans,
        create_local_dataframe(docs.sparkSession, [], _MATCH_SCHEMA),
    )


def _ngram_hashes(words: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for each n from 1 to ``max_n``."""
    yield (hashes := words)
    for offset in range(1, max_n):
        hashes = hashes[:-1] * GOLDEN_RATIO_64
        hashes += words[offset:]
        yield hashes


class _NgramIndex:
    """Index of the ``max_n``-word n-grams in each item's phrase. Shorter phrases are indexed as a single n-gram."""

    def __init__(self, phrases: dict[int, np.ndarray], max_n: int) -> None:
        by_length, self._runs = defaultdict(list), {}
        for item, words in phrases.items():
            *_, hashes = _ngram_hashes(words, length := min(len(words), max_n))
            by_length[length].append(
                (hashes, np.full(len(hashes), item), np.arange(len(hashes)))
            )
        for length, postings in by_length.items():
            hashes, items, positions = map(np.concatenate, zip(*postings, strict=True))
            order = np.argsort(hashes)
            self._runs[length] = hashes[order], items[order], positions[order]

    def candidates(self, texts: Passages) -> np.ndarray:
        """Return n-gram hash matches as a 3 x N array of text index, item index and implied phrase start in words."""
        matches = [np.zeros((3, 0), np.int64)]
        for length, text_hashes in enumerate(
            _ngram_hashes(texts.words, max(self._runs)), 1
        ):
            if length in self._runs:
                hashes, items, positions = self._runs[length]
                hits = np.flatnonzero(index_in(text_hashes, hashes) >= 0)
                lo, hi = (
                    np.searchsorted(hashes, text_hashes[hits], side)
                    for side in ("left", "right")
                )
                hits, ngram_idx = np.repeat(hits, hi - lo), np.repeat(
                    lo, hi - lo
                ) + segment_positions(hi - lo)
                rows = np.searchsorted(texts.offsets, hits, "right") - 1
                matches.append(
                    np.stack(
                        [
                            rows,
                            items[ngram_idx],
                            hits - texts.offsets[rows] - positions[ngram_idx],
                        ]
                    )
                )
        return np.concatenate(matches, axis=1)


class _BenchmarkIndex:
    """Index over one benchmark block, used to search batches of texts for its items."""

    def __init__(
        self, items: pa.Table, idf: np.ndarray, config: RetrievalConfig
    ) -> None:
        self.idf = idf
        self.retrieval = config
        self._ids = items["item_id"].to_pylist()
        self._answers = split_passages(items["answer"].combine_chunks())
        questions = split_passages(items["text"].combine_chunks())
        question_lens = np.diff(questions.offsets)
        answer_lens = np.diff(self._answers.offsets)
        mask = (question_lens + answer_lens)[questions.rows] >= config.min_item_words
        self.passages = questions._replace(
            rows=questions.rows[mask],
            starts=questions.starts[mask],
            halves=questions.halves[mask],
        )
        phrases = {
            item: questions.words_of(item)
            for item in np.flatnonzero(question_lens >= config.min_item_words)
        }
        for item in np.flatnonzero(
            (question_lens > 0)
            & (question_lens < config.min_item_words)
            & (answer_lens > 0)
        ):
            phrases[item] = max(
                questions.words_of(item), self._answers.words_of(item), key=len
            )
        self.n_items = len(phrases)
        self._quotes = _NgramIndex(phrases, config.min_excerpt_words)

    def leaks(
        self, texts: Passages, term_vectors: np.ndarray
    ) -> Iterator[tuple[int, int | None, float, bool]]:
        """Return the best (row, item_id, overlap, has_answer) match for each text and item leaked into it."""
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        candidates = np.concatenate(
            [self._candidates(texts, term_vectors), self._quotes.candidates(texts)],
            axis=1,
        )
        for row, item, start, end in self._regions(*candidates):
            if (current := best.get((row, item), (0.0, False))) < (1.0, True):
                best[row, item] = max(
                    current,
                    self._confirm(
                        item, texts.words_of(row)[max(start, 0) : max(end, 0)]
                    ),
                )
        return (
            (row, self._ids[item], *match)
            for (row, item), match in best.items()
            if match[0]
        )

    def _candidates(self, texts: Passages, term_vectors: np.ndarray) -> np.ndarray:
        """Return similar passages as a 3 x N array of text index, item index and implied item start in words."""
        targets = self.passages.vectors(term_vectors)
        norms = np.maximum(np.linalg.norm(targets, axis=1), 1e-12)
        unit_targets = np.ascontiguousarray(targets.T / norms)
        pairs = [np.zeros((2, 0), np.int64)]
        for offset in range(0, len(texts.rows), _PASSAGES_PER_MATMUL):
            batch = texts.vectors(
                term_vectors, slice(offset, offset + _PASSAGES_PER_MATMUL)
            )
            projections = batch @ unit_targets
            query, target = np.divmod(
                np.flatnonzero(projections >= self.retrieval.min_reach * norms),
                len(norms),
            )
            is_similar = (
                projections[query, target]
                >= self.retrieval.min_cosine
                * np.sqrt(np.einsum("ij,ij->i", batch, batch))[query]
            )
            pairs.append(np.stack([query[is_similar] + offset, target[is_similar]]))
        query, target = np.concatenate(pairs, axis=1)
        return np.stack(
            [
                texts.rows[query],
                self.passages.rows[target],
                texts.starts[query] - self.passages.starts[target],
            ]
        )

    def _regions(
        self, rows: np.ndarray, items: np.ndarray, starts: np.ndarray
    ) -> list[list[int]]:
        """Return deduplicated word spans (row, item, start, end), padded to cover each candidate's full item."""
        lengths = (np.diff(self.passages.offsets) + np.diff(self._answers.offsets))[
            items
        ]
        padding = 2 * STRIDE + lengths // 4
        starts = starts // padding * padding
        regions = np.column_stack(
            [rows, items, starts - padding, starts + lengths + 2 * padding]
        )
        return np.unique(regions, axis=0).tolist()

    def _confirm(self, item: int, region: np.ndarray) -> tuple[float, bool]:
        """Return (overlap, has_answer) if the region meets the leak criteria, otherwise (0.0, False)."""
        words = self.passages.words_of(item)
        config = self.retrieval
        weights = self.idf[to_term_ids(words)].astype(np.float64)
        weights /= weights.sum()
        if len(words) < config.min_item_words:
            return self._confirm_short(
                words, weights, self._answers.words_of(item), region
            )
        in_region = np.fromiter(
            map(set(region.tolist()).__contains__, words.tolist()), bool, len(words)
        )
        has_excerpt = _has_common_ngram(
            words, in_region, region, config.min_excerpt_words
        )
        if not has_excerpt and round(weights @ in_region, 9) < min(
            config.min_overlap, config.min_overlap_with_answer
        ):
            return 0.0, False
        overlap = round(weighted_lcs(words[in_region], weights[in_region], region), 9)
        answer = (
            explicit_answer
            if len(explicit_answer := self._answers.words_of(item))
            else words[-config.answer_words :]
        )
        has_answer = answer.tobytes() in region.tobytes()
        is_leak = (
            has_excerpt
            or overlap >= config.min_overlap
            or (has_answer and overlap >= config.min_overlap_with_answer)
        )
        return (overlap, has_answer) if is_leak else (0.0, False)

    def _confirm_short(
        self,
        words: np.ndarray,
        weights: np.ndarray,
        answer: np.ndarray,
        region: np.ndarray,
    ) -> tuple[float, bool]:
        """Verify a match for a short question. An answer contained in the question needs an additional occurrence."""
        config = self.retrieval
        answer_starts = _find_phrase_starts(answer, region)
        if len(words) + len(answer) < config.min_item_words:
            gaps = np.subtract.outer(
                answer_starts, _find_phrase_starts(words, region) + len(words)
            )
            return (
                (1.0, True)
                if ((gaps >= 0) & (gaps <= config.max_label_words)).any()
                else (0.0, False)
            )
        if len(answer_starts) <= len(_find_phrase_starts(answer, words)):
            return 0.0, False
        overlap = round(weighted_lcs(words, weights, region), 9)
        return (overlap, True) if overlap >= config.min_overlap else (0.0, False)


def _find_phrase_starts(phrase: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the start index of every occurrence of ``phrase`` in ``words``."""
    if len(words) < len(phrase):
        return np.zeros(0, np.int64)
    return np.flatnonzero(
        (sliding_window_view(words, len(phrase)) == phrase).all(axis=1)
    )


def _has_common_ngram(
    item_words: np.ndarray, in_region: np.ndarray, region: np.ndarray, n: int
) -> bool:
    """Check whether the item shares an n-gram with ``region``. ``in_region`` flags the item words that occur in it."""
    if np.count_nonzero(in_region) < n:
        return False
    starts = np.flatnonzero(sliding_window_view(in_region, n).all(axis=1))
    region_bytes = region.tobytes()
    return any(
        item_words[start : start + n].tobytes() in region_bytes for start in starts
    )


def _iter_benchmark_indexes(
    benchmark: DataFrame, idf: np.ndarray, config: RetrievalConfig, store: Store
) -> Iterator[_BenchmarkIndex]:
    """Lazily load and index each benchmark block, skipping blocks with no searchable items."""
    answer = (
        coalesce(col("answer").cast("string"), lit(""))
        if "answer" in benchmark.columns
        else lit("")
    )
    items = benchmark.select(
        col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    )
    items = store(items.distinct())
    total_bytes = (
        items.agg(F.sum(octet_length(concat("text", "answer")) + 8)).first()[0] or 0
    )
    num_blocks = -(-total_bytes // config.block_bytes)
    for block_id in range(num_blocks):
        block = items.filter(pmod(xxhash64("*"), lit(num_blocks)) == block_id).toArrow()
        index = _BenchmarkIndex(
            block.sort_by([(name, "ascending") for name in block.column_names]),
            idf,
            config,
        )
        if index.n_items:
            yield index


def _fitted_space(
    spark: SparkSession, index: _BenchmarkIndex, corpus: CorpusProfile
) -> np.ndarray:
    """Fit the latent space for one benchmark block and return its term vectors."""
    if not (terms := index.passages.terms().tolist()):
        return np.zeros((len(index.idf), 1), np.float32)
    passages = create_local_dataframe(
        spark, [(row, 1.0) for row in terms], "terms array<int>, weight double"
    )
    background = corpus.factor * min(len(terms), corpus.strides) ** 0.5
    return compute_term_vectors(
        passages, index.idf, index.retrieval.rank, background=background
    )


def _search(
    texts: DataFrame,
    indexes: Sequence[_BenchmarkIndex],
    corpus: CorpusProfile,
    store: Store,
) -> DataFrame:
    """Search all texts against the given benchmark blocks, reading and splitting each text only once."""
    sc = texts.sparkSession.sparkContext
    broadcasts = [
        sc.broadcast(_fitted_space(texts.sparkSession, index, corpus))
        for index in indexes
    ]

    def search_batch(keys: pa.Array, batch: pa.Array) -> list:
        passages, records = split_passages(batch), []
        for index, broadcast in zip(indexes, broadcasts, strict=True):
            records += [
                (keys[row].as_py(), *match)
                for row, *match in index.leaks(passages, broadcast.value)
            ]
        return [[match[column] for match in records] for column in range(4)]

    matches = store(map_batches(texts, search_batch, _MATCH_SCHEMA))
    for broadcast in broadcasts:
        broadcast.destroy()
    return matches
