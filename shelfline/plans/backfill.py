"""Backfill missing categories and brands in earlier loads from the current rules and prediction cache.

Rules and cache lookups run once per product name. Only rows with missing values are shuffled, and only loads
that change are rewritten.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from shelfline.cleaning.rules import RuleSet
from shelfline.cleaning.steps import UNKNOWN_PRODUCT
from shelfline.cleaning.taxonomy import LEVELS
from shelfline.functions.text import is_missing, normal_form
from shelfline.imputation.filling import (
    SOURCE_COLUMNS,
    TARGET_DEFAULTS,
    fill_from_predictions,
)
from shelfline.operators.joins import salted_lookup
from shelfline.operators.layout import repartition_if_small, repartition_for_write
from shelfline.sources.workspace import scratch
from shelfline.warehouse.staging import Staging, is_usable


def backfill(
    staging: Staging, rules: RuleSet, cache: DataFrame, unicode: bool = False
) -> set[str]:
    """Fill missing values from product name rules, falling back to ``cache``, and return the changed load IDs.

    Each filled value is stored with its source, and rows newly eligible for the marts are marked ``recovered``.
    No rows are added or removed. Each load is replaced atomically, so an interrupted backfill is safe to
    rerun. No other job may replace loads concurrently.
    """
    with scratch(staging.spark, "backfill") as checkpoint:
        fillable_df = staging.read().filter(_can_be_filled())
        fill_values = checkpoint(
            _compute_fill_values(fillable_df, rules, cache, unicode)
        )
        changed_df = _apply_fill_values(fillable_df, fill_values).filter("_changed")
        load_ids = {
            row.load_id for row in changed_df.select("load_id").distinct().collect()
        }
        for table in staging.parts():
            if table_load_ids := load_ids & table.partitions():
                df = table.read(table_load_ids)
                filled_df = repartition_for_write(
                    _apply_fill_values(df.filter(_can_be_filled()), fill_values),
                    ["load_id"],
                    "product_name",
                )
                table.overwrite_partitions(
                    df.filter(~_can_be_filled()).union(filled_df.select(*df.columns))
                )
    return load_ids


def with_backfill_outcome(df: DataFrame) -> DataFrame:
    """Default null sources to ``open`` for missing values and ``stored`` otherwise, and ``recovered`` to false."""
    sources = {
        source: coalesce(source, when(_is_gap(target), "open").otherwise("stored"))
        for target, source in SOURCE_COLUMNS.items()
    }
    return df.withColumns(sources | {"recovered": col("recovered").eqNullSafe(True)})


def _is_gap(target: str) -> Column:
    return is_missing(target) | col(target).eqNullSafe(TARGET_DEFAULTS[target])


def _can_be_filled() -> Column:
    """Check whether a row has a known product name and at least one missing target value. Never null."""
    has_name = ~is_missing("product_name") & (col("product_name") != UNKNOWN_PRODUCT)
    return reduce(or_, map(_is_gap, TARGET_DEFAULTS)) & has_name


def _compute_fill_values(
    fillable_df: DataFrame, rules: RuleSet, cache: DataFrame, unicode: bool
) -> DataFrame:
    """Return each product name's ``listing_rows`` count and a nullable (value, source) struct per ``_<target>``."""
    name_counts = fillable_df.groupBy(col("product_name").alias("title")).agg(
        count("*").alias("listing_rows")
    )
    rule_exprs = {
        f"product_{level}": rules.first_target(level, "form") for level in LEVELS
    }
    normalized = repartition_if_small(name_counts, "title").withColumn(
        "form", normal_form("title", unicode)
    )
    categorized = normalized.withColumns(
        rule_exprs | {"product_brand": lit(None).cast("string")}
    )

    def build_fill_value(target: str) -> Column:
        value = col(target)
        source = col(SOURCE_COLUMNS[target])
        has_value = (source != "default") & ~is_missing(value)
        return when(
            has_value, struct(value.alias("value"), source.alias("source"))
        ).alias(f"_{target}")

    product_name = col("title").alias("product_name")
    return fill_from_predictions(categorized, cache).select(
        product_name, "listing_rows", *map(build_fill_value, TARGET_DEFAULTS)
    )


def _apply_fill_values(fillable_df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Fill missing values where possible and flag updated rows in ``_changed``."""
    scrape_hash = xxhash64("product_url", "date_id", "time_id")
    df = fillable_df.withColumns({"_scrape": scrape_hash, "_was_usable": is_usable()})
    joined = salted_lookup(
        df, fill_values, fill_values.select("product_name", "listing_rows"), "_scrape"
    )
    updates = {}
    for target, source in SOURCE_COLUMNS.items():
        fill_value = when(_is_gap(target), col(f"_{target}"))
        updates |= {
            target: coalesce(fill_value["value"], target),
            source: coalesce(fill_value["source"], source),
        }
    is_changed = reduce(
        or_, (~value.eqNullSafe(col(name)) for name, value in updates.items())
    )
    is_recovered = when(is_usable() & ~col("_was_usable"), True).otherwise(
        col("recovered")
    )
    return joined.withColumns(updates | {"_changed": is_changed}).withColumn(
        "recovered", is_recovered
    )
