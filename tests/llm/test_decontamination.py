"""Tests for benchmark decontamination, comparing the SVD with NumPy and retrieval with brute-force alignment."""

import random
from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import decontamination, queries
from shelfline.llm.decontamination import (
    RetrievalConfig,
    weighted_lcs,
    mark_contaminated,
)
from shelfline.llm.latent_space import (
    NUM_TERMS,
    split_passages,
    compute_idf,
    profile_corpus,
    compute_term_vectors,
    to_term_ids,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import data_dir, make_df, collect_sorted_rows

BENCHMARK = "item_id long, text string"


def planted(item: str, seed: int) -> str:
    return f"{generate_text(40 + seed % 37, 10_000 + seed)} {item} {generate_text(60, 20_000 + seed)}"


def contaminated_pairs(marked_df) -> set[tuple]:
    return {
        (doc_id, item_id)
        for doc_id, item_ids in marked_df.select("doc_id", "item_ids").collect()
        for item_id in item_ids
    }


@pytest.mark.parametrize("seed", range(20))
def test_weighted_lcs_matches_recursive_reference(seed):
    rng = np.random.default_rng(seed)
    item = rng.integers(0, 5, 12)
    region = rng.integers(0, 5, seed)
    weights = rng.random(12)

    @cache
    def reference_lcs(i: int, j: int) -> float:
        if i == len(item) or j == len(region):
            return 0.0
        return max(
            reference_lcs(i + 1, j),
            reference_lcs(i, j + 1),
            (item[i] == region[j]) * weights[i] + reference_lcs(i + 1, j + 1),
        )

    assert weighted_lcs(item, weights, region) == pytest.approx(reference_lcs(0, 0))


def test_distributed_svd_finds_leading_singular_vectors(spark):
    rng = random.Random(0)
    topics = [generate_text(15, seed).split() for seed in range(6)]
    texts = [
        " ".join(rng.choices(topic, k=32))
        for size, topic in enumerate(topics, 2)
        for _ in range(10 * size)
    ]
    terms = split_passages(pa.array(texts)).terms()
    idf = compute_idf(make_df(spark, "text string", zip(texts)))
    passages = make_df(
        spark, "terms array<int>, weight double", [(row, 1.0) for row in terms.tolist()]
    )
    matrix = np.array([np.bincount(row, minlength=NUM_TERMS) * idf for row in terms])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    embeddings = compute_term_vectors(passages, idf, rank=6)[terms].sum(axis=1) / norms
    assert np.linalg.norm(embeddings, axis=0) == pytest.approx(
        np.linalg.svd(matrix / norms, compute_uv=False)[:6], 0.01
    )


def fitted_cosine_similarity(run_search, *words: str) -> float:
    """Return the cosine similarity of two words in the latent space fitted by ``run_search``."""
    fitted_spaces = []

    def fit_spy(*args, fit=decontamination._fitted_space):
        fitted_spaces.append(fit(*args))
        return fitted_spaces[-1]

    with patch.object(decontamination, "_fitted_space", fit_spy):
        run_search()
    vector_a, vector_b = fitted_spaces[0][
        to_term_ids(split_passages(pa.array(words)).words)
    ]
    return (
        vector_a
        @ vector_b
        / max(np.linalg.norm(vector_a) * np.linalg.norm(vector_b), 1e-3)
    )


def rows_with_one_rare_prefix() -> list[tuple]:
    return [
        (0, f"lapis lazuli {'plain filler ' * 100}"),
        *((n, "plain filler") for n in range(1, 20_000)),
    ]


def test_latent_space_captures_rare_prefix_in_large_corpus(spark):
    docs = documents(spark, rows_with_one_rare_prefix())
    benchmark = make_df(spark, BENCHMARK, [(1, generate_text(40, 1))])
    assert (
        fitted_cosine_similarity(
            lambda: mark_contaminated(docs, benchmark), "lapis", "lazuli"
        )
        > 0.99
    )


def test_small_vocabulary_profile_matches_gram_matrix_regardless_of_partitioning(spark):
    rng = random.Random(0)
    words = generate_text(12, 0).split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(70))) for _ in range(300)]
    df = make_df(spark, "text string", zip(texts))
    profile, repartitioned_profile = (
        profile_corpus(df.repartition(num_partitions), rank=1000)
        for num_partitions in (1, 3)
    )
    strides = split_passages(pa.array(texts)).strides[:-1]
    terms = np.unique(strides)
    matrix = (strides[:, :, None] == terms).any(axis=1) * profile.idf[terms].astype(
        float
    )
    factor = profile.factor[terms]
    assert factor @ factor.T == pytest.approx(
        matrix.T @ matrix / (matrix**2).sum(), abs=1e-6
    )
    assert profile.strides == len(strides) and np.array_equal(
        profile.factor, repartitioned_profile.factor
    )


def test_sample_contamination_matches_substring_search(spark):
    docs = sample_rows("documents", "doc_id", "text")
    items = sample_rows("benchmark", "item_id", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item.lower() in text.lower()
    }
    assert (
        expected
        and contaminated_pairs(queries.benchmark_leaks(spark, data_dir("sf0.01")))
        == expected
    )


@pytest.mark.parametrize(
    ("item_count", "retrieval"),
    [(1100, RetrievalConfig()), (200, RetrievalConfig(block_bytes=20_000))],
)
def test_paraphrase_recall_is_close_to_brute_force(spark, item_count, retrieval):
    items = [generate_text(14 + n % 47, n) for n in range(item_count)]
    texts = [
        planted(replace_random_words(item, len(item.split()) * (n % 4) // 10, n), n)
        for n, item in enumerate(items[:200])
    ]
    docs = documents(
        spark,
        enumerate([*texts, *(generate_text(300, 30_000 + n) for n in range(300))]),
    )
    idf, doc_passages, item_passages = compute_idf(docs.select("text")), *(
        split_passages(pa.array(t)) for t in (texts, items)
    )
    expected = set()
    for n in range(200):
        weights = idf[to_term_ids(item_passages.words_of(n))]
        if (
            weighted_lcs(
                item_passages.words_of(n),
                weights / weights.sum(),
                doc_passages.words_of(n),
            )
            >= retrieval.min_overlap
        ):
            expected.add((n, n))
    actual = contaminated_pairs(
        mark_contaminated(docs, make_df(spark, BENCHMARK, enumerate(items)), retrieval)
    )
    assert all(doc_id == item_id < 200 for doc_id, item_id in actual)
    assert {(n, n) for n in range(0, 200, 4)} <= actual
    assert len(expected) > 150 and len(actual & expected) >= 0.98 * len(expected)


def test_flags_loose_paraphrase_only_with_answer(spark):
    question = generate_text(60, 1)
    answer = generate_text(4, 2)
    paraphrase = replace_random_words(question, 24, 3)
    shuffled = " ".join(random.Random(0).sample(question.split(), 60))
    texts = [
        f"{paraphrase} Answer: {answer}",
        paraphrase,
        answer,
        f"{shuffled} {answer}",
        question.upper().replace(" ", ",\n"),
    ]
    docs = documents(
        spark,
        [
            *((n, planted(text, n)) for n, text in enumerate(texts)),
            (9, generate_text(20_000, 9)),
        ],
    )
    benchmark = make_df(spark, f"{BENCHMARK}, answer string", [(7, question, answer)])
    assert contaminated_pairs(mark_contaminated(docs, benchmark)) == {(0, 7), (4, 7)}


def test_flags_long_item_excerpts_but_not_short_phrases(spark):
    items = [generate_text(400, n).split() for n in range(60)]
    excerpts = [item[5 * n :][: 32 + n % 20] for n, item in enumerate(items)]
    short_phrases = [item[5 * n :][:12] for n, item in enumerate(items)]
    shuffled = [random.Random(0).sample(item[:50], 50) for item in items]
    texts = [
        planted(f"quote {' '.join(words)} unquote", n)
        for n, words in enumerate(excerpts + short_phrases + shuffled)
    ]
    benchmark = make_df(spark, BENCHMARK, enumerate(map(" ".join, items)))
    marked_df = mark_contaminated(documents(spark, enumerate(texts)), benchmark)
    assert contaminated_pairs(marked_df) == {(n, n) for n in range(60)}
    assert marked_df.filter(
        "contaminated and not overlap between 0.01 and 0.25"
    ).isEmpty()


def test_flags_all_excerpts_of_at_least_thirteen_words(spark):
    items = [generate_text(400 if n % 2 else 40, n).split() for n in range(76)]
    excerpts = [item[4 * n * (n % 2) :][: 13 + n % 19] for n, item in enumerate(items)]
    texts = [
        planted(f"quote {' '.join(words)} unquote", n)
        for n, words in enumerate(excerpts)
    ]
    excerpt_halves = [" ".join(items[1][:7]), " ".join(items[1][7:14])]
    benchmark = make_df(spark, BENCHMARK, enumerate(map(" ".join, [*items, items[0]])))
    marked_df = mark_contaminated(
        documents(spark, enumerate([*texts, *excerpt_halves])), benchmark
    )
    assert contaminated_pairs(marked_df) == {(0, 76), *((n, n) for n in range(76))}


def test_flags_short_question_only_with_its_long_answer(spark):
    question = generate_text(7, 1)
    answer = generate_text(40, 2)
    texts = [
        f"{question}? Answer: {answer}",
        question,
        answer,
        f"{question} {generate_text(40, 3)}",
    ]
    docs = documents(spark, [(n, planted(text, n)) for n, text in enumerate(texts)])
    benchmark = make_df(
        spark,
        f"{BENCHMARK}, answer string",
        [(7, question, answer), (8, question, None)],
    )
    assert contaminated_pairs(mark_contaminated(docs, benchmark)) == {(0, 7)}


def test_flags_very_short_item_only_on_exact_match_with_answer(spark):
    # The questions and answers are made up for the test.
    items = [
        (1, "Capital of Zembia?", "Onhava"),
        (2, "Teal or mauve?", "mauve"),
        (3, None, "Onhava"),
    ]
    contaminated_texts = [
        "capital of Zembia: Onhava",
        "Capital of Zembia? The answer is Onhava.",
        "Teal or mauve? Mauve.",
    ]
    clean_texts = [
        "Capital of Zembia?",
        "capital of Zembia lies far away from Onhava",
        "Zembia Onhava",
        "Teal or mauve?",
    ]
    docs = documents(
        spark,
        [
            (n, planted(text, n))
            for n, text in enumerate(contaminated_texts + clean_texts)
        ],
    )
    marked_df = mark_contaminated(
        docs, make_df(spark, f"{BENCHMARK}, answer string", items)
    )
    assert contaminated_pairs(marked_df) == {(0, 1), (1, 1), (2, 2)}


def test_batching_blocks_reduces_scans_without_changing_matches(spark):
    items = [generate_text(40, n) for n in range(30)]
    docs = documents(
        spark, enumerate([*map(planted, items, range(30)), generate_text(5000, 99)])
    )
    block_counts = []
    for blocks_per_scan in (1, 2):
        retrieval = RetrievalConfig(
            rank=32, block_bytes=2500, blocks_per_scan=blocks_per_scan
        )
        with patch.object(
            decontamination, "_search", wraps=decontamination._search
        ) as search_spy:
            marked_df = mark_contaminated(
                docs, make_df(spark, BENCHMARK, enumerate(items)), retrieval
            )
        assert contaminated_pairs(marked_df) == {(n, n) for n in range(30)}
        block_counts.append([len(call.args[1]) for call in search_spy.call_args_list])
    assert block_counts == [[1, 1, 1], [2, 1]]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_item = generate_text(400, 150)
    suffix_item = " ".join(generate_text(400, 199).split()[-15:])
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (4, generate_text(30, 5)),
        (4, generate_text(30, 5)),
        (None, generate_text(90, 7)),
    ]
    benchmark = make_df(spark, BENCHMARK, [*items, (5, long_item), (6, suffix_item)])
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    marked_df = mark_contaminated(docs, benchmark)
    assert collect_sorted_rows(
        marked_df.drop("contaminated", "item_ids", "overlap")
    ) == collect_sorted_rows(docs)
    contaminated_rows = collect_sorted_rows(
        marked_df.filter("contaminated").select("doc_id", "item_ids", "overlap")
    )
    assert contaminated_rows == [
        (5, [4], 1.0),
        (5, [4], 1.0),
        (6, [4], 1.0),
        (8, [5, 6], 1.0),
        (None, [], 1.0),
    ]
    assert mark_contaminated(docs, benchmark.limit(0)).filter("contaminated").isEmpty()
    assert mark_contaminated(documents(spark, []), benchmark).isEmpty()
