"""Tests for backfilling stored loads and exporting them to an external warehouse."""

from datetime import date
from pathlib import Path

import pytest

from shelfline.plans.backfill import backfill, with_backfill_outcome
from shelfline.plans.lake import Lake
from shelfline.plans.load_export import export_loads, with_stored_totals
from shelfline.schemas import PREDICTION_CACHE_SCHEMA, STAGING_SCHEMA, to_ddl
from shelfline.settings import SNAPSHOT
from shelfline.sources.export import ExternalTable
from shelfline.sources.tables import Table
from tests.support import make_df, make_registry, collect_sorted_rows

WEEK_1 = date(2026, 12, 21)
WEEK_2 = date(2026, 12, 28)
TARGETS = ("product_category", "product_subcategory", "product_brand")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture
def described(spark):
    schema = to_ddl(
        dict.fromkeys(("load_id", "product_name", "product_seller", *TARGETS), "string")
    )
    return lambda *rows: make_df(spark, schema, rows)


@pytest.fixture
def repair(spark, lake):
    rule = {
        "priority": 1,
        "rule_kind": "category",
        "regex_pattern": "rice",
        "target_value": "groceries",
    }
    cache_rows = [
        ("product_category", "rice", "toys"),
        ("product_brand", "rice", "acme"),
        ("product_subcategory", "tea 100 g", "tea"),
        ("product_category", "tea", "N/A"),
        ("product_category", "unknown_product", "toys"),
    ]
    rules = make_registry(spark, taxonomy_rules=[rule]).rules
    return lambda: backfill(
        lake.staging, rules, make_df(spark, to_ddl(PREDICTION_CACHE_SCHEMA), cache_rows)
    )


def test_backfill_applies_rules_before_cache_and_rewrites_only_affected_loads(
    lake, described, repair
):
    rice = ("a", "Rice", "shop", None, None, "unbranded")
    placeholder_name = ("b", "unknown_product", "shop", None, None, None)
    null_name = ("a", None, "shop", None, "-", "x")
    null_seller = ("a", "Rice!", None, None, None, "Own")
    lake.staging.append(
        described(
            rice,
            rice,
            placeholder_name,
            null_name,
            null_seller,
            ("b", "Rice", "shop", "food", "nan", "x"),
        )
    )
    lake.staging.streamed().table("2027-01-01").append(
        described(("stream_1", "Tea 2 kg", "shop", "-", None, None))
    )

    assert repair() == {"a", "stream_1"}
    source_columns = ("category_source", "subcategory_source", "brand_source")
    assert collect_sorted_rows(
        with_backfill_outcome(lake.staging.read()).select(
            "product_name", *TARGETS, *source_columns, "recovered"
        )
    ) == [
        ("Rice", "food", "nan", "x", "stored", "open", "stored", False),
        *[("Rice", "groceries", None, "acme", "rule", "open", "cache", True)] * 2,
        ("Rice!", "groceries", None, "Own", "rule", "open", "stored", False),
        ("Tea 2 kg", "-", "tea", None, "open", "cache", "open", False),
        ("unknown_product", None, None, None, "open", "open", "open", False),
        (None, None, "-", "x", "open", "open", "stored", False),
    ]
    assert lake.staging.streamed().read().count() == 1
    folders = lake.staging.current_folders()
    assert (repair(), lake.staging.current_folders()) == (set(), folders)


def test_interrupted_backfill_preserves_existing_rows(
    lake, described, repair, monkeypatch
):
    lake.staging.append(described(("a", "Rice", "shop", None, None, None)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_complete", lambda *_: 1 / 0)
        repair()
    assert collect_sorted_rows(lake.staging.read().select(*TARGETS)) == [
        (None, None, None)
    ]
    repair()
    assert collect_sorted_rows(lake.staging.read().select(*TARGETS)) == [
        ("groceries", None, "acme")
    ]


class PartiallyFailingTable(ExternalTable):
    """Writes the first ``options["rows"]`` rows and then fails, simulating a database that commits per task."""

    def write(self, df, now, replace=False):
        if row_limit := int(self.options["rows"]):
            super().write(
                df.orderBy("product_current_price").limit(row_limit), now, replace
            )
        raise ConnectionError("gone")


@pytest.fixture
def outside(lake):
    return ExternalTable("loads", "parquet", {"path": lake.folder("outside")})


def stage(lake, *rows):
    schema = "seller string, run_date date, product_current_price double"
    lake.staging.append(
        make_df(lake.spark, schema, rows).selectExpr("*", "'run' as load_id")
    )


def export(lake, target, overwrite=False):
    summary_df = export_loads(
        lake.staging.read(), target, lake.folder("exports"), SNAPSHOT.now, overwrite
    )
    return collect_sorted_rows(with_stored_totals(summary_df, target))


def test_each_load_is_exported_once_including_late_arrivals(
    spark, lake, outside, caplog
):
    assert export(lake, outside) == []
    stage(lake, ("a", WEEK_2, 1.0), ("a", WEEK_2, 2.0), ("a", None, 9.0))
    assert export(lake, outside) == [("a", WEEK_2, 2, 2, 3.0)]
    stage(lake, ("a", WEEK_1, None), ("A", WEEK_2, 4.0))
    assert export(lake, outside) == [
        ("A", WEEK_2, 1, 1, 4.0),
        ("a", WEEK_1, 1, 1, None),
        ("a", WEEK_2, 0, 2, 3.0),
    ]
    assert spark.read.parquet(lake.folder("outside")).columns == [
        "SELLER",
        "RUN_DATE",
        *map(str.upper, STAGING_SCHEMA),
    ]

    files = set(Path(lake.folder("outside")).iterdir())
    stage(lake, ("A", WEEK_2, 5.0))
    assert [exported_count for _, _, exported_count, *_ in export(lake, outside)] == [
        0,
        0,
        0,
    ]
    assert (
        set(Path(lake.folder("outside")).iterdir()) == files
        and "1 loads have changed" in caplog.text
    )
    assert [row[2:4] for row in export(lake, outside, overwrite=True)] == [
        (2, 2),
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(("arrived", "sent_later"), [(0, (1, 3)), (2, (0, 2))])
def test_interrupted_export_resumes_without_duplicates(
    lake, outside, arrived, sent_later
):
    stage(
        lake,
        ("a", WEEK_1, 1.0),
        ("b", WEEK_1, 2.0),
        ("b", WEEK_1, 2.0),
        ("b", WEEK_1, 3.0),
    )
    with pytest.raises(ConnectionError):
        export(
            lake,
            PartiallyFailingTable(
                outside.name,
                outside.connector,
                outside.options | {"rows": str(arrived)},
            ),
        )
    stage(lake, ("c", WEEK_1, 4.0))
    remaining_a, remaining_b = sent_later
    assert export(lake, outside) == [
        ("a", WEEK_1, remaining_a, 1, 1.0),
        ("b", WEEK_1, remaining_b, 3, 7.0),
        ("c", WEEK_1, 1, 1, 4.0),
    ]
