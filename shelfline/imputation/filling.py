"""Fill missing values from cached predictions and find uncached product names.

Input rows have a ``title`` and the three target columns as produced by the taxonomy rules. Each row
represents ``listing_rows`` listings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from shelfline.functions.text import (
    has_name_key,
    name_key,
    default_if_missing,
    signature,
)
from shelfline.imputation.cache import (
    CACHE_KEY_COLUMNS,
    SIGNATURE_TARGETS,
    get_keyed_entries,
    with_cache_key,
)
from shelfline.operators.columns import with_sql_columns
from shelfline.operators.joins import MAX_BROADCAST_BYTES, estimated_bytes, lookup

# The target columns and their default values when no prediction is available.
TARGET_DEFAULTS = {
    "product_category": "unknown",
    "product_subcategory": "unknown",
    "product_brand": "unbranded",
}
SOURCE_COLUMNS = {
    target: f"{target.removeprefix('product_')}_source" for target in TARGET_DEFAULTS
}

MAX_PROBED_KEYS = 500_000


def fill_from_predictions(
    rows: DataFrame, cache: DataFrame, fresh: DataFrame | None = None
) -> DataFrame:
    """Fill each missing target from ``cache``, falling back to ``fresh`` predictions and then to its default.

    A source column per target records where the value came from: ``rule``, ``cache``, ``predicted`` or
    ``default``. Targets with the same join key are looked up in one join. The cache grows with the data, so it
    is never explicitly broadcast.
    """
    entries = get_keyed_entries(cache).withColumn("source", lit("cache"))
    if fresh is not None:
        entries = entries.unionByName(
            get_keyed_entries(fresh).withColumn("source", lit("predicted"))
        )
    entries = entries.filter("predicted_value is not null")

    filled = rows.withColumns(
        {target: default_if_missing(target) for target in TARGET_DEFAULTS}
    )
    filled = filled.withColumn(
        "_name_key", when(_any_target_null(*TARGET_DEFAULTS), name_key("title"))
    )
    # Give rows that need no lookup a salted, non-matching join key to avoid partition skew.
    salted_key = expr("'#' || hash(title)")
    for targets, key in (
        (SIGNATURE_TARGETS, signature("_name_key")),
        (("product_brand",), col("_name_key")),
    ):
        entries_by_key = entries.filter(col("target_column").isin(*targets)).groupBy(
            "cache_key"
        )
        keyed = filled.withColumn(
            "cache_key", when(_any_target_null(*targets), key).otherwise(salted_key)
        )
        filled = lookup(
            keyed, entries_by_key.agg(*map(_best_prediction, targets)), ["cache_key"]
        )

    columns = {}
    for target, default in TARGET_DEFAULTS.items():
        columns[target] = f"coalesce({target}, _{target}.predicted_value, '{default}')"
        columns[SOURCE_COLUMNS[target]] = (
            f"if({target} is not null, 'rule', coalesce(_{target}.source, 'default'))"
        )
    temp_columns = (
        "_name_key",
        "cache_key",
        *(f"_{target}" for target in TARGET_DEFAULTS),
    )
    return with_sql_columns(filled, columns).drop(*temp_columns)


def prune_cache_for_batch(rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Filter a large cache to the entries that may match a small batch's titles, without shuffling the cache.

    The cache is returned unchanged if it is small or the batch has more than ``MAX_PROBED_KEYS`` keys.
    """
    if estimated_bytes(cache) <= MAX_BROADCAST_BYTES:
        return cache
    names = rows.select(name_key("title").alias("name"))
    hashes = names.select(
        explode(array(xxhash64("name"), xxhash64(signature("name")))).alias("wanted")
    )
    if (
        len(distinct_hashes := hashes.distinct().limit(MAX_PROBED_KEYS + 1).toArrow())
        > MAX_PROBED_KEYS
    ):
        return cache
    broadcast_hashes = broadcast(cache.sparkSession.createDataFrame(distinct_hashes))
    return get_keyed_entries(cache).join(
        broadcast_hashes, xxhash64("cache_key") == col("wanted"), "left_semi"
    )


def count_target_values(rows: DataFrame) -> DataFrame:
    """Count listings (``listing_rows``) by ``title``, ``target_column`` and ``value``. Missing values become null."""
    unpivoted = rows.unpivot(
        ["title", "listing_rows"], list(TARGET_DEFAULTS), "target_column", "value"
    )
    return unpivoted.groupBy(
        "title", "target_column", default_if_missing("value").alias("value")
    ).agg(F.sum("listing_rows").alias("listing_rows"))


def unseen_titles(value_counts: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the rows of :func:`count_target_values` with a missing value and an uncached ``cache_key``."""
    return _filter_uncached(_get_titles_to_impute(value_counts), cache)


def unseen_keys(value_counts: DataFrame, cache: DataFrame) -> DataFrame:
    """Return one row per uncached target and key, with the number of listings to impute and an example title."""
    aggregations = F.sum("listing_rows").alias("listing_rows"), F.min("title").alias(
        "example_title"
    )
    return _filter_uncached(
        _get_titles_to_impute(value_counts)
        .groupBy(*CACHE_KEY_COLUMNS)
        .agg(*aggregations),
        cache,
    )


def _get_titles_to_impute(value_counts: DataFrame) -> DataFrame:
    return with_cache_key(
        value_counts.filter(isnull("value") & has_name_key("title")).drop("value"),
        "title",
    )


def _filter_uncached(rows: DataFrame, cache: DataFrame) -> DataFrame:
    return lookup(
        rows,
        get_keyed_entries(cache).select(*CACHE_KEY_COLUMNS).distinct(),
        CACHE_KEY_COLUMNS,
        how="left_anti",
    )


def _any_target_null(*targets: str) -> Column:
    return expr(" or ".join(f"{target} is null" for target in targets))


def _best_prediction(target: str) -> Column:
    """Select a prediction, preferring non-fallback ones, then cached over fresh, then the minimum value."""
    ranking_struct = "struct(guessed, source != 'cache', predicted_value, source)"
    return expr(
        f"min({ranking_struct}) filter (where target_column = '{target}') as _{target}"
    )
