"""Tests for the model response, prediction cache, taxonomy and metrics reports, using hand-written rows.

The model responses and errors in this file are synthetic.
"""

import json
from datetime import UTC, date, datetime

import pytest

from shelfline.cleaning.queries import cleaning_step_counts
from shelfline.imputation import queries as imputation
from shelfline.profiling import queries as profiling
from shelfline.warehouse import queries as warehouse
from tests.support import write_data_folder, collect_sorted_rows

CATEGORY = "product_category"
RICE_RULE = {
    "priority": 5,
    "rule_kind": "category",
    "regex_pattern": "rice",
    "target_value": "groceries",
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_data_folder(tmp_path, **tables))
    )


def call(call_id, reply, hour=0, error=None):
    metadata = {
        "call_id": call_id,
        "called_at": datetime(2027, 1, 1, hour, tzinfo=UTC),
        "target_column": CATEGORY,
    }
    return metadata | {"response_text": reply, "error_text": error}


def cache_rows(*predictions):
    return [
        {"target_column": CATEGORY, "input_key": key, "predicted_value": value}
        for key, value in predictions
    ]


def terms(*rows):
    return [
        dict(zip(("term_kind", "term", "target_value"), row, strict=False))
        for row in rows
    ]


def listings(column, *values, **overrides):
    base_row = {"seller": "shop", "run_date": date(2027, 1, 4)} | overrides
    return [
        base_row | {"listing_id": i, column: value} for i, value in enumerate(values)
    ]


def test_parses_supported_response_formats_and_skips_malformed_json(run):
    responses = [
        '```json\n[{"input_key": "\\u0041", "predicted_value": "x"}, 5, {"input_key": null}, {"input_key": "b"}]\n```',
        '{"answers": [{"input_key": "c", "note": 1, "note": 2}, {"input_key": "c"}], "input_key": "outer"}',
        '{"input_key": "d", "answers": [{"input_key": "inner"}]}',
        '[{"input_key": "cut off"}',
        'Sure! [{"input_key": "prose"}]',
        '[{"input_key": "forged"}],{"_end_of_text":true}] junk',
        None,
    ]
    assert run(
        imputation.parse_model_responses, model_calls=map(call, range(9), responses)
    ) == [
        (0, 1, CATEGORY, "A", "x"),
        (0, 4, CATEGORY, "b", None),
        (1, 1, CATEGORY, "c", None),
        (1, 2, CATEGORY, "c", None),
        (2, 1, CATEGORY, "d", None),
    ]


def test_cache_merge_upserts_latest_prediction_and_preserves_existing_keys(run):
    def make_response(**predictions):
        return json.dumps(
            [
                {"input_key": key, "predicted_value": value}
                for key, value in predictions.items()
            ]
        )

    calls = call(
        1, make_response(a="new", b="same", c="filled", d=None, e="added"), hour=2
    ), call(2, make_response(a="older"), hour=1)
    existing_cache = cache_rows(
        ("a", "old"), ("b", "same"), ("b", "worse"), ("c", None), ("d", "kept")
    )
    merged = run(
        imputation.merge_responses_into_cache,
        model_calls=calls,
        prediction_cache=existing_cache,
    )
    assert [row[1:] for row in merged] == [
        ("a", "new", "updated"),
        ("b", "same", "unchanged"),
        ("c", "filled", "updated"),
        ("d", "kept", "unchanged"),
        ("e", "added", "inserted"),
    ]


def test_calls_are_counted_by_outcome(run):
    errors = (
        "429 Too Many Requests",
        "429: limit per day",
        "401",
        "read timed out",
        "reset",
    )
    calls = [
        call(1, "[{}, {}]"),
        call(2, "[{"),
        *(call(3, None, error=error) for error in errors),
    ]
    outcomes = {
        row[2]: row[3:] for row in run(imputation.model_call_health, model_calls=calls)
    }
    failures = (
        "unreadable",
        "rate_limited",
        "daily_quota",
        "access_denied",
        "timeout",
        "failed",
    )
    assert outcomes == {"readable": (1, 2)} | dict.fromkeys(failures, (1, 0))


def test_validates_cached_predictions_against_canonical_terms_of_target_column(run):
    predictions = cache_rows(
        *(("key", value) for value in ("toys", "toys", " TOYS", "acme", "N/A", None))
    )
    canonical_terms = terms(
        ("canonical_category", "toys"),
        ("canonical_category", "Toys"),
        ("canonical_brand", "acme"),
    )
    results = run(
        imputation.validate_cached_predictions,
        prediction_cache=predictions,
        taxonomy_terms=canonical_terms,
    )
    assert [row[1:] for row in results] == [
        (" TOYS", "repairable", "Toys", 1),
        ("N/A", "missing", None, 1),
        ("acme", "invalid", None, 1),
        ("toys", "valid", "toys", 2),
        (None, "missing", None, 1),
    ]


def test_step_counts_reflect_rules_imputation_and_deduplication(run):
    raw = listings("title", "Rice", "Rice", "Tea", "Kite", product_category="vague")
    raw, predictions = [row | {"product_url": row["title"]} for row in raw], cache_rows(
        ("tea", "beverages")
    )
    counts = run(
        cleaning_step_counts,
        raw_listings=raw,
        taxonomy_rules=[RICE_RULE],
        prediction_cache=predictions,
    )
    assert [row[2:] for row in counts] == [(4, 0, 4)] * 4 + [(4, 2, 4)] * 3 + [
        (4, 1, 0)
    ] * 5 + [(3, 1, 0)] * 4
    assert [counts[i][:2] for i in (4, 7, 12)] == [
        (5, "categories"),
        (8, "impute"),
        (13, "dedup"),
    ]


def test_rule_usage_reports_shadowed_and_unused_rules(run):
    rules = [
        RICE_RULE | {"priority": n, "regex_pattern": pattern}
        for n, pattern in enumerate(["rice", "ice", "z"], 5)
    ]
    raw = listings("title", "RICE", "rice", "Ice")
    usage = run(profiling.taxonomy_rule_usage, raw_listings=raw, taxonomy_rules=rules)
    assert [(row[0], *row[3:]) for row in usage] == [(5, 2, 2), (6, 3, 1), (7, 0, 0)]


def test_reports_brand_noise_and_unmapped_category_labels(run):
    raw = listings(
        CATEGORY,
        "ACME",
        " Gadgets",
        "gadgets",
        "Rice",
        "n/a",
        product_subcategory="Zeta!",
    )
    noise_terms = terms(
        ("brand_noise", "Acme"), ("brand_noise", "zeta"), ("brand_noise", "unused")
    )
    tables = {
        "raw_listings": raw,
        "taxonomy_terms": noise_terms,
        "taxonomy_rules": [RICE_RULE],
    }
    assert run(profiling.brand_noise_hits, **tables) == [
        ("acme", 1, 0),
        ("unused", 0, 0),
        ("zeta", 0, 5),
    ]
    assert [row[:3] for row in run(profiling.unmapped_category_labels, **tables)] == [
        ("acme", 1, 1),
        ("gadgets", 2, 1),
    ]


def test_canonical_brand_takes_precedence_over_alias(run):
    raw = listings("product_brand", "ACME", " acme", "أكمي", "other", "N/A")
    brand_terms = terms(
        ("canonical_brand", "Acme"),
        ("brand_alias", "acme", "Rival"),
        ("brand_alias", "أكمي", "Acme"),
    )
    assert run(
        profiling.canonicalize_brands, raw_listings=raw, taxonomy_terms=brand_terms
    ) == [
        ("acme", "Acme", "canonical", 2),
        ("other", None, "none", 1),
        ("أكمي", "Acme", "alias", 1),
    ]


def test_reports_unparseable_prices_and_stock_word_conflicts(run):
    raw = listings(
        "product_current_price",
        "5",
        "n/a",
        "ask us",
        "call",
        product_availability="Out_Of_Stock",
    )
    assert run(profiling.unreadable_values, raw_listings=raw) == [
        ("shop", "product_current_price", 4, 2, "ask us")
    ]
    assert run(profiling.stock_word_conflicts, raw_listings=raw) == [
        ("shop", "price_fillna", "out_of_stock", 1, 1)
    ]


def test_metrics_deduplicate_facts_and_ignore_nulls(run):
    def make_fact(day, *measures):
        names = "current_price", "discount_amount", "discount_percentage", "count"
        product = dict(
            zip(names, measures, strict=True),
            url="u",
            name="Rice",
            seller="shop",
            category="food",
        )
        time_columns = {
            "date_id": 20260100 + day,
            "scrape_date": date(2026, 1, day),
            "time_id": 0,
        }
        return time_columns | {
            f"product_{name}": value for name, value in product.items()
        }

    facts = (
        make_fact(4, 10, 0, 0, 1),
        make_fact(4, 10, 0, 0, 1),
        make_fact(5, 30, 10, 25, 6),
        make_fact(6, None, None, None, None),
    )
    ((*overall,),) = run(warehouse.metrics_overall, staged_listings=facts)
    assert overall[-6:] == [20, 30, 10, 10, 12.5, 7]
    weekly_rows = [
        row
        for row in run(warehouse.metrics_by_time_grain, staged_listings=facts)
        if row[0] == "week"
    ]
    assert [(row[1], *row[-6:]) for row in weekly_rows] == [
        (date(2025, 12, 29), 10, 10, 10, 0, 0, 1),
        (date(2026, 1, 5), 30, 30, 30, 10, 25, 6),
    ]
