"""Tests for suffix-tree scoring, using a dictionary-based reference implementation and held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, repeat

from shelfline.llm import queries, suffix_tree
from shelfline.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_documents
from shelfline.sources import workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import configured, data_dir, collect_sorted_rows


def tokens_of(text: str | None) -> tuple:
    return *(word.encode().lower() for word in words_of(text)), None


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], depth: int = 4) -> None:
        self.counts = Counter()
        self.listed = defaultdict(dict)
        self.depth = depth
        for tokens in map(tokens_of, texts):
            for size in range(1, depth + 2):
                self.counts.update(
                    tokens[start : start + size]
                    for start in range(len(tokens) - size + 1)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        for (*context, token), count in self.counts.items():
            if context and count >= 5:
                self.listed[tuple(context)][token] = (count - 0.75) / self.counts[
                    tuple(context)
                ]
        self.backoff = {context: self._backoff(context) for context in self.listed}
        self.retained = {
            context[start:]
            for context in filter(self._diverges, self.listed)
            for start in range(depth + 1)
        }

    def chance(self, context: tuple, token: bytes | None) -> float:
        if not context:
            return (self.counts[token,] + 0.1) / self.total
        return self.listed[context].get(token) or self.backoff[context] * self.chance(
            context[1:], token
        )

    def scores(self, text: str | None) -> tuple:
        tokens, score = tokens_of(text), 0
        for position, token in enumerate(tokens):
            suffixes = (
                tokens[start:position]
                for start in range(max(0, position - self.depth), position)
            )
            score += math.log10(
                self.chance(
                    next(filter(self.retained.__contains__, suffixes), ()), token
                )
            )
        base_score = sum(math.log10(self.chance((), token)) for token in tokens)
        return (
            len(tokens),
            sum((token,) in self.counts for token in tokens),
            base_score,
            score,
        )

    def _backoff(self, context: tuple) -> float:
        token_probs = self.listed[context]
        return (1 - sum(token_probs.values())) / (
            1 - sum(self.chance(context[1:], token) for token in token_probs)
        )

    def _diverges(self, context: tuple) -> bool:
        token_probs = self.listed[context]
        count = self.counts[context]
        divergence = sum(
            prob * math.log(prob / self.chance(context[1:], token))
            for token, prob in token_probs.items()
        )
        divergence += (1 - sum(token_probs.values())) * math.log(self.backoff[context])
        return count * divergence > len(token_probs) * math.log(count) / 2


def generate_patterned_text(seed: int) -> str:
    """Generate text in which the token after "b" depends on the token before "b"."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["a b X", "c b y", "a", "d", generate_text(1, rng.random())])
        for _ in range(30)
    )


def assert_scores(scores, rows: list[tuple], reference: ReferenceSuffixTree) -> None:
    expected = sorted(
        ((doc_id, *reference.scores(text)) for doc_id, text in rows),
        key=lambda row: (row[0] is None, row),
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(scores), expected, strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_scores_match_reference_implementation(spark):
    train_rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_patterned_text(n)) for n in range(100, 160)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_patterned_text(n)) for n in range(200, 210)),
        (300, "never seen before b y"),
    ]
    tree = fit_suffix_tree(with_clashing_columns(documents(spark, train_rows)))
    reference = ReferenceSuffixTree([text for _, text in train_rows])
    assert_scores(
        score_documents(with_clashing_columns(documents(spark, rows)), tree),
        rows,
        reference,
    )

    assert {(b"a", b"b"), (b"c", b"b")} <= reference.retained and (
        b"d",
        b"a",
        b"b",
    ) not in reference.retained
    vocabulary = [
        b"never seen",
        *(ngram[0] for ngram in reference.counts if len(ngram) == 1),
    ]
    for context in [(), (b"b",), (b"a", b"b")]:
        assert sum(
            reference.chance(context, token) for token in vocabulary
        ) == pytest.approx(1)


def test_prunes_uninformative_contexts(spark):
    rng = random.Random(0)
    tree = fit_suffix_tree(
        documents(spark, [(1, " ".join(rng.choices("abcdef", k=30_000)))]),
        SuffixTreeConfig(max_depth=2),
    )
    counts_by_length = tree.strings.groupBy("length").agg(
        F.count("*"), count_if("retained")
    )
    assert collect_sorted_rows(counts_by_length) == [(1, 7, 0), (2, 36, 0), (3, 216, 0)]


def test_learns_informative_bigram_at_min_count_in_large_corpus(spark):
    filler_df = spark.range(6000).select(repeat(lit("a b "), 500).alias("text"))
    bigrams_df = documents(spark, enumerate(["lapis lazuli"] * 5 + ["terra cotta"] * 4))
    tree = fit_suffix_tree(filler_df.union(bigrams_df.select("text")))
    gains = dict(
        collect_sorted_rows(
            score_documents(bigrams_df, tree).selectExpr("doc_id", "score - base_score")
        )
    )
    assert tree.train_tokens > 6_000_000
    lazuli_prob = 5.1 / (tree.train_tokens + 0.8)
    eos_prob = 6009.1 / (tree.train_tokens + 0.8)
    assert gains[0] == pytest.approx(math.log10(0.85 / lazuli_prob * 0.85 / eos_prob))
    assert gains[8] == pytest.approx(0)


@pytest.mark.parametrize(("max_broadcast", "cells"), [(0, 1000), (10, 1)])
def test_scores_are_independent_of_broadcast_limit_and_prefilter_saturation(
    spark, monkeypatch, max_broadcast, cells
):
    monkeypatch.setattr(suffix_tree, "_MAX_CELLS", cells)
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_SHARD", 150)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_patterned_text(n)) for n in range(100, 170)),
    ]
    tree = fit_suffix_tree(documents(spark, rows[:-10]))
    reference = ReferenceSuffixTree([text for _, text in rows[:-10]])
    assert_scores(
        score_documents(documents(spark, rows), tree, max_broadcast), rows, reference
    )


def test_scoring_does_not_materialize_each_rare_ngram_occurrence(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, [(n, generate_text(5000, n % 4)) for n in range(20)])
    tree = fit_suffix_tree(docs, SuffixTreeConfig(max_depth=1))
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    assert collect_sorted_rows(
        score_documents(docs, tree, max_broadcast=0).select("n_known").distinct()
    ) == [(5001,)]
    assert 0 < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20_000


def test_scores_are_independent_of_shard_and_batch_counts(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_STRINGS_PER_SHARD", 2000)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_patterned_text(n)) for n in range(100, 170)),
    ]
    tree = fit_suffix_tree(documents(spark, rows[:-10]))
    reference = ReferenceSuffixTree([text for _, text in rows[:-10]])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_scores(
            score_documents(documents(spark, rows), tree, max_broadcast=3),
            rows,
            reference,
        )


def test_fitting_reads_each_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [(n, "one two three four five") for n in range(6)]).select(
        "text"
    )
    tree = fit_suffix_tree(
        docs.mapInArrow(count_rows, docs.schema), SuffixTreeConfig(max_depth=2)
    )
    assert collect_sorted_rows(tree.strings.groupBy("length").agg(F.sum("count"))) == [
        (1, 36),
        (2, 30),
        (3, 24),
    ]
    assert rows_read.value == 6


def test_counts_ngrams_separately_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        suffix_tree, "_token_hashes", lambda tokens: np.zeros(len(tokens), np.uint64)
    )
    batch = suffix_tree._NgramBatch(
        suffix_tree._tokenize(pa.array(["a a a b a a", "", "b a"]))
    )
    starts, _, counts = batch.tallied(batch.within_texts(np.ones(10, bool), 2), 2)
    bigram_counts = Counter(np.repeat(batch.spelt(starts, 2).to_pylist(), counts))
    assert bigram_counts == {"a\ta": 3, "a\tb": 1, "b\ta": 2, "a\t ": 2}


def test_token_hash_uses_all_token_bytes_and_ignores_adjacent_tokens():
    tokens = [
        ("a" * position + "b").ljust(size, "a")[:size]
        for size in range(20)
        for position in range(size + 1)
    ]
    hashes = suffix_tree._token_hashes(pa.array(tokens)).tolist()
    assert len(set(hashes)) == len(tokens)
    assert (
        suffix_tree._token_hashes(pa.array(["other", *reversed(tokens)])[1:]).tolist()
        == hashes[::-1]
    )


def test_scores_are_independent_of_lookup_batch_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_BYTES_PER_LOOKUP", 500)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_patterned_text(n)) for n in range(100, 120)),
    ]
    tree = fit_suffix_tree(documents(spark, rows), SuffixTreeConfig(max_depth=1))
    reference = ReferenceSuffixTree([text for _, text in rows], 1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_scores(
            score_documents(documents(spark, rows), tree, max_broadcast=3),
            rows,
            reference,
        )


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    scores = queries.suffix_tree_scores(spark, data_dir("sf0.001")).toArrow()
    assert_scores(
        scores.drop_columns(["held_out", "train_tokens"]),
        rows,
        ReferenceSuffixTree(train_texts),
    )
    assert set(scores["train_tokens"].to_pylist()) == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    held_out_scores = scores.filter(scores["held_out"]).to_pydict()
    assert set(held_out_scores["doc_id"]) == held_out_ids and sum(
        held_out_scores["score"]
    ) > sum(held_out_scores["base_score"])


def test_handles_empty_inputs(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "two words")]), tree)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), tree).isEmpty()
