"""Tests for near-duplicate clustering against exact pairwise similarity."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import near_duplicates, queries
from shelfline.llm.arrays import GOLDEN_RATIO_64, mix64
from shelfline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from shelfline.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    extract_weighted_shingles,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import data_dir, collect_sorted_rows


def shingles_of(text: str | None) -> Counter:
    words = words_of(text and text.lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def similarity(x: Counter, y: Counter) -> float:
    pair_counts = Counter((x[key], y[key]) for key in x | y)
    denominators = {
        (a, b): sum(n * max(c / a, d / b) for (c, d), n in pair_counts.items())
        for a, b in pair_counts
        if a and b
    }
    return sum(
        pair_counts[weights] / denominator
        for weights, denominator in denominators.items()
    )


def classes_by_brute_force(rows: list[tuple]) -> Counter:
    """Compute exact duplicate classes, skipping pairs with at most 50% shingle overlap (an upper bound on similarity)."""
    shingles = [shingles_of(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, doc_shingles in enumerate(shingles):
        for shingle in doc_shingles:
            inverted_index[shingle].append(index)
    classes = [{index} for index in range(len(rows))]
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        x, y = shingles[left], shingles[right]
        if (
            sum(x[key] for key in x.keys() & y.keys()) > x.total() / 2
            and similarity(x, y) >= 0.8 - 1e-9
        ):
            for member in (merged := classes[left] | classes[right]):
                classes[member] = merged
    member_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in classes
    ]
    return Counter(
        (doc_id, min(member_ids[index], default=None), len(classes[index]))
        for index, (doc_id, _) in enumerate(rows)
    )


def actual_duplicate_classes(
    docs, config: SimilarityConfig = SimilarityConfig()
) -> Counter:
    return Counter(
        collect_sorted_rows(
            assign_duplicate_classes(docs, config).select(
                "doc_id", "class_id", "class_size"
            )
        )
    )


@pytest.mark.parametrize("seed", range(5))
def test_signatures_approximate_probability_jaccard(seed):
    repeated_phrase = generate_text(12, seed) + " "
    body = generate_text(60, seed + 10)
    texts = repeated_phrase * 8 + body, repeated_phrase * (
        1 + 2 * seed
    ) + replace_random_words(body, seed, seed)
    expected = similarity(*map(shingles_of, texts))
    assert probability_jaccard(
        *(extract_weighted_shingles(pa.array([text]), 5) for text in texts)
    ) == pytest.approx(expected)
    signature_a, signature_b = compute_signatures(
        extract_weighted_shingles(pa.array(texts), 5), 4096
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.025)


def test_early_stopping_does_not_change_signatures():
    texts = [generate_text(300, 1) + " la" * 30, "two words", generate_text(40, 2)]
    for text, signature in zip(
        texts,
        compute_signatures(extract_weighted_shingles(pa.array(texts), 5), 16),
        strict=True,
    ):
        _, hashes, weights = extract_weighted_shingles(pa.array([text]), 5)
        bits = mix64(
            hashes + GOLDEN_RATIO_64 * np.arange(1, 400, dtype=np.uint64)[:, None]
        )
        arrival_times = np.cumsum(
            -np.log(((bits >> 24) + 0.5) / 2**40) / weights, axis=0
        )
        min_indices = [
            np.where(
                (bits & 0xFFFFFF) >> 20 == register, arrival_times, np.inf
            ).argmin()
            for register in range(16)
        ]
        assert (
            signature.tolist() == hashes[np.array(min_indices) % len(hashes)].tolist()
        )


def test_sample_duplicate_classes_match_brute_force(spark):
    classes = collect_sorted_rows(
        queries.near_duplicate_classes(spark, data_dir("sf0.01"))
    )
    assert Counter(classes) == classes_by_brute_force(
        sample_rows("documents", "doc_id", "text")
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(400, 1).split()
    transitive_rows = [
        (20 + step, " ".join(words[10 * step : 10 * step + 104])) for step in range(12)
    ]
    boundary_rows = [
        (40, generate_text(104, 2)),
        (41, generate_text(84, 2).upper()),
        (42, generate_text(104, 3)),
        (43, generate_text(83, 3)),
    ]
    rows = [*EDGE_CASE_ROWS, *transitive_rows, *boundary_rows]
    classes = actual_duplicate_classes(with_clashing_columns(documents(spark, rows)))
    assert classes == classes_by_brute_force(rows)
    assert {(31, 20, 12), (41, 40, 2), (43, 43, 1), (None, 1, 4)} <= classes.keys()


def test_large_candidate_groups_preserve_cross_block_matches(spark):
    template = generate_text(200, 1)
    variant = replace_random_words(generate_text(200, 1), 7, 0)
    texts = [
        template,
        *(replace_random_words(template, 1 + n % 9, n) for n in range(1, 90)),
    ]
    texts += [replace_random_words(variant, 1 + n % 4, n) for n in range(100, 130)]
    texts += [
        replace_random_words(text, 1, 1000 + n) for n, text in enumerate(texts[8:90:9])
    ]
    rows = list(enumerate(texts))
    assert actual_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_bytes=10_000)
    ) == classes_by_brute_force(rows)


def test_verification_cost_is_linear_for_many_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    template = generate_text(200, 1)
    passage = generate_text(100, 2)
    tile_row_counts = []
    texts = [
        template,
        *(replace_random_words(template, 1 + n % 8, n) for n in range(1, 1200)),
    ]
    texts += [f"{passage} {generate_text(25, n)}" for n in range(2000, 2800)]

    def verify_spy(tiles, *args, verify=near_duplicates._verified):
        tile_row_counts.append(tiles.count())
        return verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    classes = actual_duplicate_classes(
        documents(spark, enumerate(texts)), SimilarityConfig(block_bytes=30_000)
    )
    expected_ids = {
        n
        for n, text in enumerate(texts)
        if similarity(shingles_of(template), shingles_of(text)) >= 0.8
    }
    assert {doc_id for doc_id, _, size in classes if size > 1} == expected_ids
    assert (
        len(tile_row_counts) == 2
        and sum(tile_row_counts) < 10 * len(texts)
        and tile_row_counts[1] < len(texts)
    )


def test_deduplication_keeps_one_unmodified_row_per_class(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (10, replace_random_words(generate_text(120, 5), 1, 0))],
        )
    )
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns and set(
        collect_sorted_rows(deduplicated)
    ) <= set(collect_sorted_rows(docs))
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [
        -(2**63),
        1,
        4,
        5,
        5,
        7,
        8,
        9,
        None,
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
