"""Detect and redact personal data (PII) using weak supervision (Ratner et al., 2016), with no hand-labeled data.

Labelers vote on candidate spans. Expectation-maximization estimates each labeler's accuracy from their agreement,
and the resulting labels train the span classifier. Text is processed only by built-in DataFrame functions: the
models are fitted on vote counts and a bounded sample, then applied as a column expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from shelfline.llm.columns import (
    array_literal,
    let,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from shelfline.llm.span_labelers import PII_KINDS, LABELERS, candidates
from shelfline.sources.workspace import scratch

# Prior probability that a candidate span is PII.
PRIOR = 0.25

# Clip estimated accuracies so that no labeler is treated as worse than random or as always correct.
ACCURACY_RANGE = 0.55, 0.95

# Number of buckets for span feature hashing.
NUM_HASHED_FEATURES = 1 << 13

_PRIOR_VOTES = 20
_PATTERN_WEIGHT, _EXAMPLE_WEIGHT = 30, 3
_TRAINING_EPOCHS = 50


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model over labeler votes and span features, with estimated ``accuracies`` per PII kind and labeler."""

    accuracies: dict[tuple[str, str], float]
    vote_weights: Sequence[float]
    trait_weights: Sequence[float]

    def accepts(self, span: Column) -> Column:
        """Return a boolean column that is true when the span's predicted PII probability exceeds 0.5."""
        vote_weights = array_literal(self.vote_weights, "double")
        feature_weights = array_literal(self.trait_weights, "double")
        vote_terms = transform(
            span["votes"],
            lambda vote, i: vote * vote_weights[span["kind"] * len(LABELERS) + i],
        )
        feature_terms = transform(_feature_indices(span), lambda i: feature_weights[i])
        return (
            aggregate(
                concat(vote_terms, feature_terms),
                lit(_logit(PRIOR)),
                lambda acc, term: acc + term,
            )
            > 0
        )


def fit_span_classifier(docs: DataFrame, max_examples: int = 50_000) -> SpanClassifier:
    """Estimate labeler accuracies over all candidate spans and train the classifier on the resulting labels.

    There are few distinct vote patterns regardless of corpus size. Training uses up to about ``max_examples``
    candidates, sampled evenly across those patterns. With no candidates, the classifier falls back to a weighted
    vote using the labelers' initial accuracies.
    """
    spans = docs.select(
        xxhash64(text_or_empty()).alias("origin"), explode(candidates()).alias("span")
    )
    sample_key = pmod(xxhash64("origin", "span.end"), lit(1 << 53)) / (1 << 53)
    featurized = spans.select(
        "span.kind",
        "span.votes",
        _feature_indices(col("span")).alias("traits"),
        sample_key.alias("draw"),
    )
    with scratch(docs.sparkSession, "candidates") as store:
        materialized = store(featurized)
        patterns = store(materialized.groupBy("kind", "votes").count())
        pattern_counts = sorted(patterns.collect())
        max_per_pattern = max_examples / max(len(pattern_counts), 1)
        sampled = materialized.join(broadcast(patterns), ["kind", "votes"]).filter(
            col("draw") * col("count") < max_per_pattern
        )
        sample_weight = least(
            _PATTERN_WEIGHT / least("count", lit(max_per_pattern)), lit(_EXAMPLE_WEIGHT)
        )
        examples = sorted(
            sampled.groupBy("kind", "votes", "traits")
            .agg(F.sum(sample_weight).alias("weight"))
            .collect()
        )
    accuracies = estimate_accuracies(
        _build_vote_matrix(pattern_counts),
        np.array([row["count"] for row in pattern_counts]),
    )
    vote_weights, feature_weights = _train(examples, _logit(accuracies))
    labeler_keys = product((kind.name for kind in PII_KINDS), LABELERS)
    return SpanClassifier(
        dict(zip(labeler_keys, accuracies.tolist(), strict=True)),
        vote_weights,
        feature_weights,
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Detect PII and add or replace ``spans`` and ``redacted_text`` on every row, without a shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``certain`` flag for
    well-formed emails, IP addresses, card numbers and phone numbers. ``certain`` spans are always reported, even if
    they overlap. Other spans are reported if the classifier accepts them and no ``certain`` span contains them.
    Spans are sorted by start, then by ``PII_KINDS`` order. In ``redacted_text``, each run of overlapping spans is
    replaced by a placeholder for the first span's kind, such as ``[EMAIL]``.

    Null text has no spans and remains null. Rows are processed independently, and empty input returns no rows.
    """

    def build_result(spans: Column) -> Column:
        redacted = _redact_text(col("text"), spans)
        return struct(
            transform(spans, _to_output_span).alias("spans"),
            redacted.alias("redacted_text"),
        )

    accepted = F.filter(
        candidates(), lambda span: span["certain"] | classifier.accepts(span)
    )
    return with_struct_fields(
        docs,
        let(_drop_covered_spans(transform(accepted, _to_offset_span)), build_result),
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximization over the ``votes`` patterns, weighted by ``counts``.

    Labeler errors are assumed independent. Single-vote patterns carry no information on accuracy and are excluded.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    vote_totals = counts @ np.abs(votes)
    initial = accuracies = np.resize(list(LABELERS.values()), votes.shape[1])
    for _ in range(iterations):
        posterior = _sigmoid(_logit(PRIOR) + votes @ _logit(accuracies))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        accuracies = np.clip(
            (expected_correct + _PRIOR_VOTES * initial) / (vote_totals + _PRIOR_VOTES),
            *ACCURACY_RANGE,
        )
    return accuracies


def _train(
    examples: Sequence[Row], prior_weights: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit a logistic regression by coordinate descent, with L2 regularization toward the weighted vote.

    Candidates with votes are labeled by the weighted vote. The rest use the prior as a soft label, which keeps
    their predictions near the prior unless their features resemble those of labeled spans.
    """
    vote_weights = prior_weights.copy()
    feature_weights = np.zeros(NUM_HASHED_FEATURES)
    votes = _build_vote_matrix(examples)
    sample_weights = np.array([row.weight for row in examples])
    features = np.array([row.traits for row in examples]).T
    logits = _logit(PRIOR) + votes @ prior_weights
    labels = np.where(votes.any(axis=1), logits > 0, PRIOR)
    for _ in range(_TRAINING_EPOCHS):
        for i, labeler_votes in enumerate(votes.T):
            gradient = (
                sample_weights * (labels - _sigmoid(logits))
            ) @ labeler_votes - (vote_weights[i] - prior_weights[i])
            step = gradient / (sample_weights @ np.abs(labeler_votes) / 4 + 1)
            vote_weights[i] += step
            logits += step * labeler_votes
        for feature in features:
            weight_sums = np.bincount(feature, sample_weights, NUM_HASHED_FEATURES)
            gradients = (
                np.bincount(
                    feature,
                    sample_weights * (labels - _sigmoid(logits)),
                    NUM_HASHED_FEATURES,
                )
                - feature_weights
            )
            steps = (weight_sums > 0) * gradients / (weight_sums / 4 + 1)
            feature_weights += steps
            logits += steps[features].sum(axis=0)
    return vote_weights.round(4).tolist(), feature_weights.round(4).tolist()


def _feature_indices(span: Column) -> Column:
    """Return hashed feature indices for a span's kind, shape, first word, last word and preceding word."""
    value = left(span["value"], lit(64))
    word_pattern = r"\p{L}++"
    shape = value
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = regexp_replace(shape, pattern, replacement)
    last_words = (
        regexp_extract(text, rf"({word_pattern})\P{{L}}*+\z", 1)
        for text in (value, lower(span["before"]))
    )
    features = enumerate(
        (lit(""), shape, regexp_extract(value, word_pattern, 0), *last_words)
    )
    return array(
        *(
            pmod(F.hash(span["kind"], lit(i), feature), lit(NUM_HASHED_FEATURES))
            for i, feature in features
        )
    )


def _to_offset_span(span: Column) -> Column:
    return struct(
        (span["end"] - length(span["value"])).alias("start"),
        *(span[field].alias(field) for field in ("kind", "end", "certain")),
        (span["byte_end"] - octet_length(span["value"])).alias("byte_start"),
        span["byte_end"].alias("byte_end"),
    )


def _to_output_span(span: Column) -> Column:
    return struct(
        _kind_name(span).alias("kind"),
        *(span[field].alias(field) for field in ("start", "end", "certain")),
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Sort the spans and drop classifier-predicted spans that are contained in a ``certain`` span."""

    def drop_covered(sorted_spans: Column) -> Column:
        certain_ends = transform(
            sorted_spans, lambda span: when(span["certain"], span["end"]).otherwise(0)
        )
        running_max_ends = prefix_scan(certain_ends, greatest)
        return let(
            running_max_ends,
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
            ),
        )

    return let(sort_array(spans), drop_covered)


def _redact_text(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing by byte offset because code point lookups scan from the start."""

    def replace_spans(text_bytes: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = substr(text_bytes, prev_end + 1, span["byte_start"] - prev_end).cast(
                "string"
            )
            return when(
                span["byte_start"] >= prev_end,
                concat(gap, lit("["), upper(_kind_name(span)), lit("]")),
            )

        suffix = substr(text_bytes, element_at(max_ends, -1) + 1).cast("string")
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    running_max_ends = prefix_scan(
        transform(spans, lambda span: span["byte_end"]), greatest
    )
    redacted = let(
        text.cast("binary"),
        lambda text_bytes: let(
            running_max_ends, lambda max_ends: replace_spans(text_bytes, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _kind_name(span: Column) -> Column:
    return array_literal([kind.name for kind in PII_KINDS], "string")[span["kind"]]


def _build_vote_matrix(rows: Sequence[Row]) -> np.ndarray:
    """Build one vote column per PII kind and labeler, since a labeler may be accurate for passwords but not numbers."""
    votes = np.zeros((len(rows), len(PII_KINDS), len(LABELERS)), np.int8)
    for i, row in enumerate(rows):
        votes[i, row.kind] = row.votes
    return votes.reshape(-1, len(PII_KINDS) * len(LABELERS))


def _logit[T: (float, np.ndarray)](probability: T) -> T:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
