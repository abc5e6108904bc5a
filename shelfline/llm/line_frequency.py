"""Document quality filtering: remove per-host boilerplate lines and flag low-quality or mostly boilerplate documents."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    xxhash64,
)

from shelfline.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    factorize,
    hash_strings,
    mix64,
    segment_offsets,
    segment_ids,
    split_words,
    segment_sums,
)
from shelfline.llm.batches import map_batches, with_batch_columns
from shelfline.llm.columns import (
    join_findings,
    row_key,
    split_frequent,
    text_digest,
    text_or_empty,
)
from shelfline.operators.joins import broadcast_if_small, lookup
from shelfline.sources.workspace import Store, materialize, scratch

SYMBOLS = "[#*$%&|<>]"

# Lines are normalized by lowercasing, mapping digits to 0, and stripping ASCII punctuation and whitespace.
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_IGNORED_CHARS = (string.punctuation + string.whitespace).encode()

# Texts are related if they match in any MinHash band, which is likely once they share half of their shingles.
_BANDS, _HASHES_PER_BAND = 16, 4

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_removed_lines long, n_removed_words long, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document rejection.

    A line is boilerplate on a host if it appears in more than ``max_host_share`` of the host's documents. That
    threshold is clamped between ``lowest_limit`` and ``highest_limit`` documents. Regardless of host size, a line
    is also boilerplate if it appears in more than ``max_unrelated`` unrelated documents. Near-duplicates count as
    one document for this rule; otherwise, such a low threshold would strip their shared content from all of them.

    A document is flagged as ``depleted`` if boilerplate exceeds ``max_loss_percent`` of its words. It fails the base
    rules if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of them are in repeated trigrams.
    """

    max_host_share: float = 0.005
    lowest_limit: int = 5
    highest_limit: int = 1000
    max_loss_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50
    max_unrelated: int = 10


def evaluate_document_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
    max_broadcast: int = 500_000,
) -> DataFrame:
    """Return all rows with the following quality columns added or replaced.

    * Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
      that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    * ``clean_text`` (the text without boilerplate), ``n_removed_lines`` and ``n_removed_words``.
    * The flags ``base_failed``, ``depleted`` and ``kept`` (true when neither of the other two is set).

    Exact duplicates, including duplicate rows, count as one document, so they do not turn their own lines into
    boilerplate. Rows with a null host are treated as one host. Lines with only punctuation and whitespace are never
    removed. Null text is treated as empty and therefore fails the base rules. Empty input returns no rows.

    Only hashes are shuffled to count line frequencies. Up to ``max_broadcast`` of the most frequent boilerplate
    lines are broadcast; any others are matched to their documents with a join.
    """
    host_key = xxhash64(col(host_col).cast("string"))
    with scratch(docs.sparkSession, "lines") as store:
        lines = store(_hash_lines(docs, host_key))
        frequent, remaining = split_frequent(
            store(_find_boilerplate_lines(lines, rules, store)),
            "documents",
            max_broadcast,
        )
        broadcast_hashes = docs.sparkSession.sparkContext.broadcast(
            frozenset(frequent.toArrow()["line"].to_pylist())
        )
        temp_cols, row_boilerplate = [], lit(None).cast("array<long>")
        if not remaining.isEmpty():
            matches = lines.select("row_key", explode("lines").alias("line")).join(
                remaining, "line", "semi"
            )
            matches_by_row = matches.groupBy("row_key").agg(
                collect_set("line").alias("lines")
            )
            docs, match_col = join_findings(
                docs, materialize(matches_by_row, "boilerplate")
            )
            temp_cols, row_boilerplate = [match_col], col(match_col)["lines"]

    def evaluate_batch(
        texts: pa.Array, hosts: pa.Array, joined_hashes: pa.Array
    ) -> tuple:
        rows = zip(
            texts.to_pylist(), hosts.to_pylist(), joined_hashes.to_pylist(), strict=True
        )
        cleaned = [
            _remove_boilerplate_lines(
                text, seed, broadcast_hashes.value, frozenset(hashes or ())
            )
            for text, seed, hashes in rows
        ]
        return *_compute_text_metrics(texts), *zip(*cleaned, strict=True)

    base_failed = expr(
        f"n_words < {rules.min_words} or 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    depleted = expr(f"100 * n_removed_words > {rules.max_loss_percent} * n_words")
    evaluated = with_batch_columns(
        docs,
        [text_or_empty(), host_key, row_boilerplate],
        evaluate_batch,
        _METRICS_SCHEMA,
    ).drop(*temp_cols)
    return evaluated.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def _hash_lines(docs: DataFrame, host_key: Column) -> DataFrame:
    """Compute each row's LSH ``bands`` and the hashes of its distinct ``lines``. Line hashes are seeded by host."""

    def hash_batch(
        keys: pa.Array, text_hashes: pa.Array, hosts: pa.Array, texts: pa.Array
    ) -> tuple:
        rows = zip(texts.to_pylist(), hosts.to_pylist(), strict=True)
        line_hashes = [
            list({_hash_line(line, seed) for line in text.split("\n")} - {None})
            for text, seed in rows
        ]
        return (
            keys,
            text_hashes,
            hosts,
            line_hashes,
            _compute_lsh_bands(split_words(texts)),
        )

    inputs = docs.select(
        row_key(text_digest()), xxhash64(text_or_empty()), host_key, text_or_empty()
    )
    schema = (
        "row_key binary, version long, host long, lines array<long>, bands array<long>"
    )
    return map_batches(inputs, hash_batch, schema)


def _compute_lsh_bands(words: TokenizedTexts) -> pa.Array:
    """Compute MinHash band hashes over each text's word trigrams. A text without words gets an empty list."""
    rows = segment_ids(words.counts)
    hashes = hash_strings(words.vocabulary)[words.codes]
    trigrams = hashes.copy()
    for shift in (1, 2):
        trigrams *= GOLDEN_RATIO_64
        trigrams[:-shift] += hashes[shift:] * (rows[:-shift] == rows[shift:])
    trigrams = mix64(trigrams).astype(np.uint32)
    starts = segment_offsets(words.counts)[:-1][words.counts > 0]
    bands = np.zeros((_BANDS, len(starts)), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(_BANDS * _HASHES_PER_BAND, dtype=np.uint64)).astype(np.uint32)
        | 1
    ):
        bands[i % _BANDS] = mix64(
            bands[i % _BANDS] + np.minimum.reduceat(trigrams * multiplier, starts)
        )
    return pa.ListArray.from_arrays(
        segment_offsets(_BANDS * (words.counts > 0)), bands.T.ravel().view(np.int64)
    )


def _find_boilerplate_lines(
    lines: DataFrame, rules: QualityRules, store: Store
) -> DataFrame:
    """Return each ``line`` that exceeds a frequency threshold on its host, with its distinct ``documents`` count."""
    occurrences = lines.select("host", "version", explode("lines").alias("line"))
    line_counts = occurrences.groupBy("host", "line").agg(
        count_distinct("version").alias("documents")
    )
    host_counts = lines.groupBy("host").agg(
        count_distinct("version").alias("host_documents")
    )
    repeated = store(
        lookup(
            line_counts.filter(col("documents") > rules.lowest_limit),
            host_counts,
            ["host"],
        )
    )
    threshold = least(
        col("host_documents") * rules.max_host_share, lit(rules.highest_limit)
    )
    boilerplate = repeated.filter(col("documents") > threshold)
    candidates = repeated.filter(
        col("documents").between(rules.max_unrelated + 1, threshold)
    )
    if not candidates.isEmpty():
        confirmed = _count_unrelated_documents(
            lines, candidates.select("line"), store
        ).filter(col("unrelated") > rules.max_unrelated)
        boilerplate = boilerplate.unionByName(
            candidates.join(confirmed, "line", "semi")
        )
    return boilerplate.select("line", "documents")


def _count_unrelated_documents(
    lines: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Count ``unrelated`` documents per candidate ``line``, grouping texts by the lowest text hash sharing a band."""
    occurrences = lines.select("version", explode("lines").alias("line"))
    occurrences = store(
        occurrences.join(broadcast_if_small(candidates), "line", "semi").distinct()
    )
    matching_docs = lines.join(
        broadcast_if_small(store(occurrences.select("version").distinct())),
        "version",
        "semi",
    )
    bands = matching_docs.select("version", explode("bands").alias("band"))
    representatives = bands.groupBy("band").agg(F.min("version").alias("leader"))
    clusters = (
        lookup(bands, representatives, ["band"])
        .groupBy("version")
        .agg(F.min("leader").alias("family"))
    )
    return (
        lookup(occurrences, clusters, ["version"])
        .groupBy("line")
        .agg(count_distinct("family").alias("unrelated"))
    )


def _hash_line(line: str, host_hash: int) -> int | None:
    normalized = line.lower().encode().translate(_DIGITS_TO_ZERO, _IGNORED_CHARS)
    return (
        xxhash.xxh3_64_intdigest(normalized, host_hash % 2**64) - 2**63
        if normalized
        else None
    )


def _remove_boilerplate_lines(
    text: str,
    host_hash: int,
    broadcast_hashes: frozenset[int],
    row_hashes: frozenset[int],
) -> tuple[int, int, str]:
    retained, removed = [], []
    for line in text.split("\n"):
        line_hash = _hash_line(line, host_hash)
        (
            removed
            if line_hash in broadcast_hashes or line_hash in row_hashes
            else retained
        ).append(line)
    return (
        len(removed),
        sum(len(line.encode().split()) for line in removed),
        "\n".join(retained),
    )


def _compute_text_metrics(texts: pa.Array) -> tuple:
    words = split_words(texts)
    word_chars = segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.counts
    )
    symbol_counts = segment_sums(
        pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[words.codes],
        words.counts,
    )
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return (
        words.counts,
        word_chars,
        symbol_counts,
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    rows = segment_ids(words.counts)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    bigrams = factorize(
        (rows[starts] * vocab_size + words.codes[starts]) * vocab_size
        + words.codes[starts + 1]
    )
    trigrams = factorize(bigrams * vocab_size + words.codes[starts + 2])
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return segment_sums(is_repeated, words.counts)
