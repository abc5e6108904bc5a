"""Tests for document quality rules, using a brute-force reference and synthetic hosts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfline.llm import queries
from shelfline.llm.line_frequency import QualityRules, evaluate_document_quality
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

MEASURES = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_measures(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_quality_metrics_match_brute_force(spark):
    result = queries.quality_verdicts(spark, data_dir("sf0.01")).toArrow()
    expected = sorted(
        expected_measures(*row) for row in sample_rows("documents", "doc_id", "text")
    )
    assert collect_sorted_rows(result.select(MEASURES)) == expected
    outcome_counts = Counter(
        collect_sorted_rows(result.select(["base_failed", "kept"]))
    )
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, False] < 0.01 * outcome_counts[False, True]
    )


def test_computes_edge_case_metrics_and_preserves_input_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = evaluate_document_quality(
        docs.withColumn("KEPT", lit("replaced"))
    ).toArrow()
    assert Counter(collect_sorted_rows(result.select(MEASURES))) == Counter(
        expected_measures(*row) for row in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(result.select(docs.columns)) == collect_sorted_rows(docs)
    assert all(
        kept != base_failed
        for kept, base_failed in collect_sorted_rows(
            result.select(["kept", "base_failed"])
        )
    )
    assert evaluate_document_quality(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("max_broadcast", [0, 1, 100])
def test_removes_boilerplate_lines_per_host(spark, max_broadcast):
    boilerplate = generate_text(80, 999)
    duplicate_text = generate_text(60, 998)
    rows = [
        (n, f"{generate_text(60, n)}\n\nPAGE {n % 10} of 9!", "shop") for n in range(20)
    ]
    rows += [
        (n, f"page 1, of 2\n{generate_text(60, n)}", "blog") for n in range(20, 25)
    ]
    rows += [
        (n, f"{boilerplate}\n{generate_text(79 if n == 30 else 80, n)}", None)
        for n in range(30, 36)
    ]
    rows += [(n, duplicate_text, "shop") for n in range(40, 60)]
    result = evaluate_document_quality(
        documents(spark, rows), max_broadcast=max_broadcast
    )
    expected = [(n, f"{generate_text(60, n)}\n", 1, 4, True) for n in range(20)]
    expected += [
        (n, f"page 1, of 2\n{generate_text(60, n)}", 0, 0, True) for n in range(20, 25)
    ]
    expected += [
        (30, generate_text(79, 30), 1, 80, False),
        *((n, generate_text(80, n), 1, 80, True) for n in range(31, 36)),
    ]
    expected += [(n, duplicate_text, 0, 0, True) for n in range(40, 60)]
    assert (
        collect_sorted_rows(
            result.select(
                "doc_id", "clean_text", "n_removed_lines", "n_removed_words", "kept"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "removed"),
    [
        (QualityRules(max_host_share=0.09), 10),
        (QualityRules(max_host_share=0.1), 0),
        (QualityRules(max_host_share=0.1, highest_limit=9), 10),
    ],
)
def test_line_frequency_threshold_scales_with_host_size(spark, rules, removed):
    rows = [(n, generate_text(5, n) + "\nmenu" * (n < 10), "shop") for n in range(100)]
    assert (
        evaluate_document_quality(documents(spark, rows), rules=rules)
        .agg(F.sum("n_removed_lines"))
        .first()[0]
        == removed
    )


def test_removes_boilerplate_from_small_and_large_hosts_but_keeps_near_duplicates(
    spark,
):
    boilerplate = generate_text(60, 9000)
    article = "\n".join(generate_text(20, 9001 + n) for n in range(15))
    rows, expected = [], []
    for host, num_docs in [("small", 100), ("large", 8000)]:
        for n in range(num_docs):
            unique_text = generate_text(
                10 if n == 0 else 200 if n < 15 else 50, 10_000 + len(rows)
            )
            expected.append((len(rows), int(n < 15), n > 0))
            rows.append(
                (
                    len(rows),
                    f"{unique_text}\n{boilerplate}" if n < 15 else unique_text,
                    host,
                )
            )
    for n in range(35):
        expected.append((len(rows), 0, True))
        rows.append((len(rows), replace_random_words(article, 1 + n % 10, n), "large"))
    assert (
        collect_sorted_rows(
            evaluate_document_quality(documents(spark, rows)).select(
                "doc_id", "n_removed_lines", "kept"
            )
        )
        == expected
    )
