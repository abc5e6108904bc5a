"""Test approximate aggregations and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import inf

import pytest

from shelfline.functions.text import MISSING_WORDS
from shelfline.profiling.deliveries import estimate_distinct_products
from shelfline.profiling.queries import approx_distinct_products, sample_rows_per_seller
from shelfline.sources.inputs import read_input
from shelfline.warehouse.queries import approx_price_quantiles
from tests.support import run_sql_definition, data_dir, collect_sorted_rows


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_each_rollup_level(
    spark, folder
):
    groups = defaultdict(list)
    raw_df = read_input(spark, folder, "raw_listings").select(
        "seller", "run_date", "product_url", "title"
    )
    for seller, run_date, *values in collect_sorted_rows(raw_df):
        for key in (
            ("seller_run", seller, run_date),
            ("seller", seller, None),
            ("all", None, None),
        ):
            groups[key].append(values)

    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_distinct_products(spark, folder))
    }
    assert {key: row[0] for key, row in estimates.items()} == {
        key: len(rows) for key, rows in groups.items()
    }
    for key, rows in groups.items():
        for estimate, values in zip(
            estimates[key][1:], zip(*rows, strict=True), strict=True
        ):
            exact = len(
                {
                    value
                    for value in values
                    if (value or "").strip(" ").lower() not in ("", *MISSING_WORDS)
                }
            )
            assert estimate == pytest.approx(exact, rel=0.03, abs=1)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    raw_df = spark.range(600_000).selectExpr(
        "'shop' as seller",
        "id % 2 as run_date",
        "string(id) as product_url",
        "hex(id div 3) as title",
    )
    totals = estimate_distinct_products(raw_df).filter("group_level = 'all'").first()
    assert (totals.distinct_urls, totals.distinct_titles) == pytest.approx(
        (600_000, 200_000), rel=0.03
    )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    facts = run_sql_definition("facts_with_attributes", folder)
    for price, category, date_id in collect_sorted_rows(
        facts.select(["product_current_price", "product_category", "date_id"])
    ):
        if 0 < (price or 0) < inf:
            groups[category, date_id // 100].append(price)

    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_price_quantiles(spark, folder))
    }
    assert {key: row[0] for key, row in estimates.items()} == {
        key: len(prices) for key, prices in groups.items()
    }
    for key, prices in groups.items():
        for quantile, estimate in zip(
            (0.05, 0.5, 0.95), estimates[key][1:], strict=True
        ):
            ranks = range(
                bisect_left(prices, estimate) + 1, bisect_right(prices, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.001 * len(prices) + 1
                for rank in ranks
            )


def test_sample_contains_distinct_source_rows_per_seller(spark, odd_dir):
    sample_df = sample_rows_per_seller(spark, odd_dir)
    sampled_rows = collect_sorted_rows(sample_df.drop("sample_no", "seller_rows"))
    raw_rows = collect_sorted_rows(
        read_input(spark, odd_dir, "raw_listings").select(
            "seller", *sample_df.columns[3:]
        )
    )
    assert len(set(sampled_rows) & set(raw_rows)) == len(sampled_rows)
    seller_counts = Counter(row[0] for row in raw_rows)
    expected = [
        (seller, index + 1, count)
        for seller, count in seller_counts.items()
        for index in range(min(3, count))
    ]
    assert (
        collect_sorted_rows(sample_df.select("seller", "sample_no", "seller_rows"))
        == expected
    )
