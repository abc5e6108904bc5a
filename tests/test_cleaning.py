"""Tests for the cleaning steps, using handwritten listings."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array

from shelfline.cleaning.cleaner import Cleaner
from shelfline.cleaning.queries import build_cleaner_with_cache
from shelfline.errors import ComputationError, SchemaMismatchError
from shelfline.operators.dates import clamp_dates
from shelfline.schemas import STAGING_SCHEMA
from shelfline.settings import SNAPSHOT, RunSettings
from shelfline.sources.inputs import read_input
from tests.support import (
    assert_same_table,
    run_sql_definition,
    configured,
    make_df,
    make_registry,
    collect_sorted_rows,
    make_input_table,
)


@pytest.fixture
def after(spark):
    """Provide a helper that runs cleaning steps on one seller's listings and returns each listing's ``columns``."""

    def run_steps(steps, listings, columns, settings=SNAPSHOT, profile=None, **tables):
        registry = make_registry(
            spark, seller_profiles=[{"seller": "shop"} | (profile or {})], **tables
        )
        rows = [
            {"listing_id": index, "seller": "shop"} | listing
            for index, listing in enumerate(listings)
        ]
        result = Cleaner(registry, settings).apply(
            make_input_table(spark, "raw_listings", rows), "standardize", *steps
        )
        return [
            row[1:] if len(columns) > 1 else row[1]
            for row in collect_sorted_rows(result.select("listing_id", *columns))
        ]

    return run_steps


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (
            "swap_fix",
            {
                ("10", "8", None): (8, 10),
                ("10", "0", None): (0, 10),
                ("N/A", "8", None): (0, 8),
            },
        ),
        (
            "swap_fix",
            {(" 1e2 ", "1,299", None): (100, 100), ("nan", "Infinity", None): (0, 0)},
        ),
        (
            "text_discount",
            {("60", None, "Save 40 EGP"): (60, 100), ("70", None, "12.5%"): (70, 80)},
        ),
        (
            "text_discount",
            {
                ("5", None, "100%"): (5, 5),
                (None, None, "5 جنيه"): (0, 0),
                ("5", "4", "50%"): (5, 4),
            },
        ),
        (
            "int_percent",
            {("50", None, "50.9%"): (50, 100), ("5", None, "100"): (5, None)},
        ),
        ("int_percent", {("5", None, "150"): (5, -10), ("5", None, "Sale"): (5, 5)}),
        ("unheard_of", {("10", "8", None): (10, 8), ("-", None, "50%"): (None, None)}),
    ],
)
def test_prices_follow_seller_strategy(after, strategy, expected):
    fields = ("product_current_price", "product_old_price", "product_discount")
    listings = [dict(zip(fields, values, strict=True)) for values in expected]
    assert after(
        ["prices"], listings, fields[:2], profile={"price_strategy": strategy}
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("strategy", "strict", "expected"),
    [
        ("stock_string", False, [1, 0, 0, 0]),
        ("price_positive", False, [1, 1, 1, 1]),
        ("price_fillna", False, [1, 1, 1, 0]),
        ("stock_string", True, [0, 1, 0, 0]),
        ("price_fillna", True, [0, 1, 0, 0]),
    ],
)
def test_availability_follows_stock_status_only_in_strict_mode(
    after, strategy, strict, expected
):
    statuses = ("Unavailable", "In Stock", "out_of_stock", " No")
    listings = [
        {"product_current_price": "5", "product_availability": status}
        for status in statuses
    ]
    settings = replace(SNAPSHOT, strict_availability=strict)
    profile = {"availability_strategy": strategy}
    assert (
        after(
            ["prices", "availability"],
            listings,
            ["product_availability"],
            settings,
            profile,
        )
        == expected
    )


def test_unit_parsing_prefers_size_text_over_title(after):
    expected = {
        ("Rice 5 kg", "1.5L"): ("Liter", 1, 1.5),
        ("Phone 256GB 20 grams", "n/a"): ("Gram", 1, 20),
        ("Eggs 5 pieces", None): ("Piece", 1, 0),
        ("Eggs 12pcs", None): ("Piece", 12, 0),
        (None, "3"): ("Piece", 3, 0),
        (None, "12 OZ"): ("Oz", 1, 12),
    }
    listings = [{"title": title, "product_weight": size} for title, size in expected]
    columns = ["product_measuring_unit", "product_count", "product_weight"]
    assert after(["units"], listings, columns) == list(expected.values())


def test_category_falls_back_to_subcategory_then_title(after):
    terms = [
        {
            "term_kind": "category_alias",
            "term": " Pantry ",
            "target_value": "groceries",
        },
        {"term_kind": "category_alias", "term": "pantry", "target_value": "staples"},
        {"term_kind": "brand_noise", "term": "Tea &amp; Co"},
    ]
    rules = [
        {
            "priority": 1,
            "rule_kind": "category",
            "regex_pattern": r"\btea\b",
            "target_value": "beverages",
        },
        {
            "priority": 2,
            "rule_kind": "category",
            "regex_pattern": "doll",
            "target_value": "toys",
        },
    ]
    listings = [
        {"product_category": "PANTRY", "product_subcategory": "tea", "title": "doll"},
        {
            "product_category": "Offers",
            "product_subcategory": "Green Tea",
            "title": "doll",
        },
        {"product_category": "Tea & Co", "title": "doll"},
        {"title": "pantry"},
    ]
    categories = after(
        ["categories"],
        listings,
        ["product_category"],
        taxonomy_terms=terms,
        taxonomy_rules=rules,
    )
    assert categories == ["groceries", "beverages", "toys", None]


@pytest.mark.parametrize(
    ("unicode", "expected"), [(False, (None, "Caf")), (True, ("toys", "Café"))]
)
def test_non_ascii_characters_are_preserved_only_with_unicode_labels(
    after, unicode, expected
):
    terms = [{"term_kind": "category_alias", "term": "ألعاب", "target_value": "toys"}]
    listings = [{"product_category": "ألعاب!", "product_brand": "CAFÉ"}]
    columns = ["product_category", "product_brand"]
    settings = replace(SNAPSHOT, unicode_labels=unicode)
    assert after(
        ["categories", "brand"], listings, columns, settings, taxonomy_terms=terms
    ) == [expected]


def test_brand_source_precedence(after):
    listings = [
        {"product_brand": "KIDO'S-TEK", "product_category": "acme"},
        {"product_subcategory": "ACME", "title": "Zeta soap"},
        {"title": "Zeta'' soap"},
        {"title": "X soap"},
    ]
    terms = [{"term_kind": "brand_noise", "term": "Acme"}]
    profile = {"brand_strategy": "title_only"}
    assert after(
        ["brand"],
        listings,
        ["product_brand", "brand_source"],
        profile=profile,
        taxonomy_terms=terms,
    ) == [
        ("Kido's Tek", "brand_column"),
        ("Acme", "subcategory_brand_noise"),
        ("Zeta", "product_name_first_token"),
        (None, "llm_pending"),
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_local_times_observe_dst_in_any_session_time_zone(spark, after, session_zone):
    expected = {
        "2026-07-01 21:00:00": (20260702, 0, "Thursday"),
        "2026-12-01T09:00:00.999-01:00": (20261201, 120000, "Tuesday"),
        "2026-12-04": (20261204, 20000, "Friday"),
        "2026-02-30 10:00:00": (20270104, 20000, "Monday"),
        "2031-01-01 10:00:00": (20270104, 20000, "Monday"),
    }
    listings = [{"scraping_time": timestamp} for timestamp in expected]
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        assert after(
            ["date", "time"], listings, ["date_id", "time_id", "day_name"]
        ) == list(expected.values())


def test_market_time_zone_and_weekend_are_configurable(after):
    tokyo_settings = RunSettings(
        datetime(2030, 1, 1, tzinfo=UTC),
        "Asia/Tokyo",
        scrape_zone="Asia/Tokyo",
        weekend_days=(6, 7),
    )
    listings = [
        {"scraping_time": "2029-12-28 23:30:00"},
        {"scraping_time": "2029-12-29 23:30:00Z"},
        {},
    ]
    assert after(
        ["date", "time"],
        listings,
        ["scrape_date", "time_id", "is_weekend"],
        tokyo_settings,
    ) == [
        (date(2029, 12, 28), 233000, False),
        (date(2029, 12, 30), 83000, True),
        (date(2030, 1, 1), 90000, False),
    ]


def test_run_settings_reject_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        RunSettings(datetime(2027, 1, 4))


@pytest.mark.parametrize(
    ("key", "keep_keyless", "survivors"),
    [
        ("product_url", False, "bd"),
        ("product_url", True, "bcd"),
        ("product_name", False, "ad"),
        ("sku", False, "abcd"),
    ],
)
def test_dedup_keeps_latest_row_per_product(after, key, keep_keyless, survivors):
    rows = zip(
        "abcd", ("u1", "u1", None, "N/A"), ("Rice", "rice", "rice", "rice"), strict=True
    )
    listings = [
        {"product_ram": row_label, "product_url": url, "title": title}
        for row_label, url, title in rows
    ]
    settings = replace(SNAPSHOT, keep_rows_without_key=keep_keyless)
    assert after(
        ["dedup"], listings, ["product_ram"], settings, {"dedup_key": key}
    ) == list(survivors)


def test_cleaned_output_matches_staging_schema_and_sql_definition(spark, odd_dir):
    cleaned_df = build_cleaner_with_cache(spark, odd_dir).clean(
        read_input(spark, odd_dir, "raw_listings")
    )
    assert cleaned_df.dtypes[3:] == list(STAGING_SCHEMA.items())
    assert_same_table(
        cleaned_df,
        run_sql_definition("cleaned_rows", odd_dir).select(cleaned_df.columns),
    )


def test_optional_columns_may_be_absent(spark):
    schema = "listing_id bigint, seller string, run_date date, product_current_price string, product_old_price string"
    cleaned_df = Cleaner(make_registry(spark), SNAPSHOT).clean(
        make_df(spark, schema, [(1, "shop", None, "5", "10")])
    )
    actual_df = cleaned_df.select(
        "product_name",
        "product_discount_percentage",
        "product_brand",
        "product_count",
        "date_id",
    )
    assert collect_sorted_rows(actual_df) == [
        ("unknown_product", 50, None, 1, 20270104)
    ]


def test_errors_report_step_and_distinguish_missing_columns_from_other_failures(spark):
    cleaner = Cleaner(make_registry(spark), SNAPSHOT)
    raw_df = make_input_table(spark, "raw_listings", [])
    with pytest.raises(SchemaMismatchError) as schema_error:
        cleaner.clean(raw_df.drop("product_old_price"))
    with pytest.raises(ComputationError) as computation_error:
        cleaner.apply(raw_df.withColumn("scraping_time", array("title")), "date")
    assert (schema_error.value.step, computation_error.value.step) == ("prices", "date")


def test_clamp_dates_applies_to_all_temporal_columns(spark):
    strings_df = make_df(
        spark,
        "text string",
        [("0000-12-31",), ("10000-01-01",), ("9999-12-31",), (None,)],
    )
    typed_df = strings_df.selectExpr(
        "text",
        *(f"cast(text as {dtype}) as {dtype}_" for dtype in ("date", "timestamp_ntz")),
    )
    clamped_df = clamp_dates(typed_df, SNAPSHOT.now).selectExpr(
        "text", "year(date_)", "year(timestamp_ntz_)"
    )
    assert [row[1:] for row in collect_sorted_rows(clamped_df)] == [
        (2027, 2027),
        (2027, 2027),
        (9999, 9999),
        (None, None),
    ]
