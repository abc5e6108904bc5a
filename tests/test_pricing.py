"""Tests for the price monitoring reports, using hand-written price histories and expected rows."""

from datetime import date, timedelta

import pytest
from pytest import approx

from shelfline.pricing import queries
from shelfline.warehouse.queries import product_attribute_history
from tests.support import write_data_folder, collect_sorted_rows

MONDAY = date(2026, 1, 5)
NAN = float("nan")


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def scrape(
    days: int, price: float | None = 1, time_id: int | None = 0, **product: object
) -> dict:
    """Build a staged row dated ``days`` after ``MONDAY``. Extra keyword arguments set its ``product_`` columns."""
    columns = {
        "seller": "shop",
        "url": "u",
        "name": "Rice",
        "category": "food",
        "subcategory": "grains",
    }
    columns |= {"current_price": price, "availability": 1} | product
    time_columns = {
        "scrape_date": day(days),
        "date_id": int(f"{day(days):%Y%m%d}"),
        "time_id": time_id,
    }
    return time_columns | {f"product_{name}": value for name, value in columns.items()}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        query, *scrapes, exclude=("product_seller", "product_url", "product_name")
    ):
        return collect_sorted_rows(
            query(spark, write_data_folder(tmp_path, staged_listings=scrapes)).drop(
                *exclude
            )
        )

    return run_query


def test_daily_price_uses_last_scrape_with_valid_price(run):
    first_day = [
        scrape(0, 9, None),
        scrape(0, 8, 10),
        scrape(0, 8, 10),
        scrape(0, 7, 10, old_price=12),
    ]
    invalid = [scrape(0, price, 20) for price in (0, -1, NAN, float("inf"), None)]
    assert run(
        queries.offer_daily_prices,
        *first_day,
        *invalid,
        scrape(2, 5, category=None),
        scrape(3, url=None),
    ) == [
        (day(0), 7, 12, 1, "food", 3),
        (day(2), 5, None, 1, None, 1),
    ]


def test_price_change_is_relative_to_previous_scrape_date(run):
    history = (
        scrape(40, 10),
        scrape(0, 10),
        scrape(1, 10),
        scrape(9, 8),
        scrape(5, 3, name="rice"),
    )
    assert run(queries.price_change_events, *history) == [
        (day(9), day(1), 10, 8, -20),
        (day(40), day(9), 8, 10, 25),
    ]


def test_price_spike_is_at_least_20x_previous_and_next_price(run):
    prices = [900, 4, 100, 5, 99.9, 5, 900]
    assert run(queries.price_spikes, *map(scrape, range(7), prices)) == [
        (day(2), 100, 4, 5, 20)
    ]


def test_stockout_ends_only_when_back_in_stock(run):
    flags = {0: 0, 1: None, 2: 7, 20: 0, 21: 1, 22: 1, 23: 0}
    assert run(
        queries.stockout_spells,
        *(scrape(days, availability=flag) for days, flag in flags.items()),
    ) == [
        (day(0), day(20), 2, day(21)),
        (day(23), day(23), 1, None),
    ]


def test_inflated_old_prices_use_30_day_lookback(run):
    history = scrape(0, 500), scrape(1, 10), scrape(30, 9), scrape(31, 8, old_price=16)
    not_inflated = scrape(32, 8, old_price=9)
    no_history = scrape(63, 8, old_price=99)
    assert run(queries.inflated_old_prices, *history, not_inflated, no_history) == [
        (day(31), 8, 16, 10, 2, 50, 20)
    ]


def test_price_index_chains_geometric_means_of_consecutive_weeks(run):
    first_offer = (
        scrape(0, 99),
        scrape(6, 1),
        scrape(7, 2),
        scrape(21, 10),
        scrape(28, 5),
    )
    second_offer = (
        scrape(0, 1, url="v"),
        scrape(13, 8, url="v"),
        scrape(14, 24, url="v", category=None),
    )
    assert run(queries.category_price_index, *first_offer, *second_offer) == [
        ("food", day(7), 2, approx(4), approx(400)),
        ("food", day(28), 1, approx(0.5), approx(200)),
        (None, day(14), 1, approx(3), approx(300)),
    ]


def test_relisted_offer_counts_as_added(run):
    weeks = {0: "aab", 7: "bc", 35: "ac"}
    assert run(
        queries.assortment_changes,
        *(scrape(days, url=url) for days in weeks for url in weeks[days]),
    ) == [
        (day(0), None, 2, 2, 0),
        (day(7), day(0), 2, 1, 1),
        (day(35), day(7), 2, 1, 1),
    ]


def test_sellers_are_compared_by_latest_lowest_price(run):
    shop = scrape(0, 1), scrape(5, 4), scrape(5, 6, url="v"), scrape(0, name="Tea")
    competitors = scrape(0, 4, seller="Zed", name="RICE!"), scrape(
        9, 10, seller="amp", availability=0
    )
    unnamed = [scrape(0, seller=seller, name="unknown_product") for seller in "ab"]
    assert run(queries.cross_seller_prices, *shop, *competitors, *unnamed) == [
        ("rice", 3, 4, 6, 10, "Zed")
    ]


def test_ranks_top_ten_active_discounts_per_category(run):
    def make_deal(url, percent, **product):
        return scrape(
            0, url=url, has_discount=1, discount_percentage=percent, **product
        )

    excluded = (
        make_deal("over", 90),
        scrape(1, url="over"),
        make_deal("gone", 80, availability=0),
        make_deal("odd", NAN),
    )
    deals = [make_deal(url, 30 if url == "k" else 10) for url in "abcdefghijk"]
    ranked = run(
        queries.top_discounts_per_category,
        *excluded,
        *deals,
        make_deal("z", 5, category=None),
        exclude=(),
    )
    assert [row[:3] for row in ranked] == [
        *(("food", n, url) for n, url in enumerate("kabcdefghi", 1)),
        (None, 1, "z"),
    ]
    assert ranked[0][3:] == ("Rice", 1, 30)


def test_unit_prices_are_per_kilogram_liter_or_piece(run):
    sizes = [
        ("Gram", 500),
        ("Kilogram", 2),
        ("Milliliter", 250),
        ("Piece", 0),
        ("gram", 1),
        ("Liter", 0),
    ]
    scrapes = [
        scrape(
            0,
            12,
            url=unit,
            brand="ACME" if unit == "Gram" else "Acme",
            measuring_unit=unit,
            weight=size,
            count=4,
        )
        for unit, size in sizes
    ]
    assert run(queries.unit_price_by_brand, *scrapes) == [
        ("grains", "acme", "kg", 2, 6, 15, 24),
        ("grains", "acme", "l", 1, 48, 48, 48),
        ("grains", "acme", "piece", 1, 3, 3, 3),
    ]


def test_reverting_attributes_creates_new_scd2_version(run):
    history = (
        scrape(0),
        scrape(1),
        scrape(1, 1, 5, brand="Acme"),
        scrape(1, 1, 5),
        scrape(2, brand="Acme"),
        scrape(3),
    )
    assert run(product_attribute_history, *history) == [
        (1, None, "food", "grains", 20260105, 0, 20260106, 5, False),
        (2, "Acme", "food", "grains", 20260106, 5, 20260108, 0, False),
        (3, None, "food", "grains", 20260108, 0, None, None, True),
    ]
