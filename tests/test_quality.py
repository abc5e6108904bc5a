"""Tests for each data quality check, using hand-written passing and failing rows."""

from datetime import date
from hashlib import md5

import pytest

from shelfline.quality import consistency, keys, queries
from shelfline.warehouse import marts
from tests.support import write_data_folder, collect_sorted_rows, make_input_table

CHECKS = consistency.calendar_checks((5, 6)) | consistency.CLOCK_CHECKS
CHECKS |= consistency.DISCOUNT_CHECKS | consistency.IMAGE_CHECKS


def discount(flag=1, old=200, price=200, amount=None, percentage=None):
    names = (
        "has_discount",
        "old_price",
        "current_price",
        "discount_amount",
        "discount_percentage",
    )
    return {
        f"product_{name}": value
        for name, value in zip(
            names, (flag, old, price, amount, percentage), strict=True
        )
    }


def image_row(flag, url):
    return {"product_has_image_url": flag, "product_image_url": url}


# Maps each check name to (passing rows, failing rows).
CASES = {
    "season_matches_month": (
        [
            {"season": "Winter", "month_number": 12},
            {"season": "winter", "month_number": 6},
            {"season": "Autumn"},
        ],
        [
            {"season": "Winter", "month_number": 3},
            {"season": "Autumn", "month_number": 12},
        ],
    ),
    "quarter_matches_month": (
        [
            {"quarter_number": 2, "month_number": 4},
            {"quarter_number": 5, "month_number": 1},
        ],
        [
            {"quarter_number": 2, "month_number": 3},
            {"quarter_number": 2, "month_number": 7},
        ],
    ),
    "weekend_matches_day": (
        [
            {"is_weekend": True, "day_name": "Friday"},
            {"is_weekend": False, "day_name": "Sunday"},
            {"is_weekend": True},
        ],
        [
            {"is_weekend": True, "day_name": "Sunday"},
            {"is_weekend": False, "day_name": "Saturday"},
        ],
    ),
    "one_season_flag": (
        [{"is_summer": True}],
        [{}, {"is_summer": True, "is_autumn": True}],
    ),
    "one_part_of_day_flag": (
        [{"is_night": True}],
        [{"is_night": False}, {"is_night": True, "is_morning": True}],
    ),
    "am_pm": (
        [
            {"meridiem": "AM", "is_am": True, "is_pm": False},
            {"meridiem": "PM", "is_am": True},
        ],
        [
            {"is_am": False, "is_pm": False},
            {"is_am": True, "is_pm": True},
            {"meridiem": "PM", "is_pm": False},
        ],
    ),
    "amount_matches_prices": (
        [
            discount(amount=0.01),
            discount(price=150, amount=50),
            discount(flag=2, amount=9),
            discount(),
        ],
        [discount(amount=0.0101), discount(price=150, amount=49.98)],
    ),
    "percentage_matches_prices": (
        [discount(price=150, percentage=25.5), discount(old=0, percentage=50)],
        [discount(price=150, percentage=25.51), discount(price=150, percentage=24.49)],
    ),
    "flag_has_positive_values": (
        [discount(amount=1, percentage=1), discount(flag=0, amount=0)],
        [discount(amount=0), discount(amount=1, percentage=-1)],
    ),
    "no_discount_is_zero": (
        [discount(0, amount=0, percentage=0), discount(0)],
        [discount(0, percentage=0.001)],
    ),
    "image_flag_matches_url": (
        [
            image_row(1, "http://a"),
            image_row(0, "MISSING_URL"),
            image_row(0, None),
            image_row(2, "http://a"),
        ],
        [image_row(1, "Missing_Url"), image_row(0, " missing_url")],
    ),
}


def staging_row(url="u", time_id=0, **columns):
    product = {
        "product_url": url,
        "product_name": "Rice",
        "product_seller": "shop",
        "product_category": "food",
    }
    return product | {"date_id": 20260105, "time_id": time_id} | columns


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *rows: collect_sorted_rows(
        query(spark, write_data_folder(tmp_path, staged_listings=rows))
    )


@pytest.mark.parametrize("name", CHECKS)
def test_check_flags_exactly_the_inconsistent_rows(spark, name):
    passing, failing = CASES[name]
    rows = [row | {"time_id": i} for i, row in enumerate(failing + passing)]
    violations_df = consistency.find_violations(
        make_input_table(spark, "staged_listings", rows),
        {name: CHECKS[name]},
        "time_id",
    )
    assert collect_sorted_rows(violations_df) == [
        (name, i) for i in range(len(failing))
    ]


def test_consistency_reports_return_keys_of_failing_rows(run):
    row = staging_row(
        time_id=7,
        is_winter=True,
        season="Winter",
        month_number=5,
        **discount(0, amount=3),
        **image_row(0, "x"),
    )
    product_sk = md5(b"u").hexdigest()
    assert run(queries.dq_calendar_consistency, row) == [
        ("season_matches_month", 20260105)
    ]
    assert run(queries.dq_clock_consistency, row) == [("one_part_of_day_flag", 7)]
    ((check, _, *key),) = run(queries.dq_discount_consistency, row)
    assert (check, key) == ("no_discount_is_zero", [product_sk, 20260105, 7])
    assert run(queries.dq_image_flag, row) == [(product_sk, "Rice", 0, "x")]
    assert (
        run(queries.dq_image_flag, row, staging_row(time_id=8, **image_row(1, "x")))
        == []
    )


def test_finds_orphan_foreign_keys_in_fact_table(spark):
    star = marts.build_star(make_input_table(spark, "staged_listings", [staging_row()]))
    new_rows = [
        staging_row(),
        staging_row("v", 5, date_id=20260106, product_seller="new"),
        staging_row("v"),
    ]
    stale_star = star | {
        "fact_product": marts.fact_product(
            make_input_table(spark, "staged_listings", new_rows)
        )
    }
    assert keys.find_orphan_keys(star).isEmpty()
    assert collect_sorted_rows(keys.find_orphan_keys(stale_star)) == [
        ("dim_date", "20260106", 1),
        ("dim_product", md5(b"v").hexdigest(), 2),
        ("dim_seller", md5(b"new").hexdigest(), 1),
        ("dim_time", "5", 1),
    ]


def test_duplicate_grain_reports_only_conflicting_rows(run):
    assert (
        run(
            queries.dq_duplicate_grain,
            staging_row(),
            staging_row(),
            staging_row(time_id=1),
        )
        == []
    )
    conflicting = (
        staging_row(),
        staging_row(product_seller="Shop"),
        staging_row(product_current_price=2),
    )
    assert run(queries.dq_duplicate_grain, *conflicting) == [
        ("staging_model", md5(b"u").hexdigest(), 20260105, 0, 3, 2)
    ]


def test_row_count_reconciliation_covers_all_source_observations(run):
    assert run(queries.dq_row_count_match) == [(0, 0, 0, 0, True)]
    assert run(
        queries.dq_row_count_match, staging_row(), staging_row(product_name=None)
    ) == [(1, 0, 0, 1, True)]
    with_nulls = (
        staging_row(),
        staging_row("v", product_category=None),
        staging_row(None),
        staging_row(time_id=None),
    )
    assert run(queries.dq_row_count_match, *with_nulls) == [(4, 1, 2, 1, False)]


def test_source_freshness_warns_after_three_days_and_errors_after_seven(run):
    rows = [
        staging_row(product_seller=str(age), scrape_date=date(2026, 9, 28 - age))
        for age in (-1, 3, 4, 7, 8)
    ]
    assert [(row[1], *row[3:]) for row in run(queries.dq_source_freshness, *rows)] == [
        *[
            ("-1", -1, "pass", 1),
            ("3", 3, "pass", 0),
            ("4", 4, "warn", 0),
            ("7", 7, "warn", 0),
            ("8", 8, "error", 0),
        ],
        (None, -1, "pass", 1),
    ]


def test_counts_urls_without_http_scheme(run):
    rows = (
        staging_row("https://a"),
        staging_row("a.example"),
        staging_row("a.example"),
        staging_row(None, product_image_url="ftp://b"),
    )
    assert run(queries.dq_valid_url, *rows) == [
        ("product_image_url", "ftp://b", 1),
        ("product_url", "a.example", 2),
    ]


def test_reports_count_column_test_failures(run):
    rows = (
        staging_row(date_id=None),
        staging_row("v", product_current_price=-1),
        staging_row("w", product_current_price=0),
    )
    source_failures = {
        (column, test): failures
        for column, test, failures in run(queries.dq_source_report, *rows)
    }
    assert (
        source_failures["date_id", "not_null"],
        source_failures["time_id", "not_null"],
    ) == (1, 0)
    mart_failures = {
        tuple(test): failures for *test, failures in run(queries.dq_mart_report, *rows)
    }
    assert mart_failures["fact_product", "product_current_price", "positive_value"] == 1
    assert mart_failures["dim_product", "product_sk", "unique"] == 0
