"""Cache of model predictions, keyed by target column and product name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    isnull,
    lit,
    struct,
    when,
)

from shelfline.functions.text import (
    Text,
    fold,
    has_name_key,
    is_missing,
    name_key,
    signature,
)
from shelfline.operators.joins import broadcast_if_small, lookup
from shelfline.operators.layout import repartition_if_small
from shelfline.schemas import PREDICTION_CACHE_SCHEMA
from shelfline.sources.tables import Table

ENTRY_KEY_COLUMNS = ("target_column", "input_key")
CACHE_KEY_COLUMNS = ("target_column", "cache_key")

# These targets do not depend on product size, so all sizes share one prediction.
SIGNATURE_TARGETS = ("product_category", "product_subcategory")

ROWS_PER_FILE = 100_000

# Maps each taxonomy term kind to the target whose valid values it lists.
CANONICAL_LISTS = {
    "canonical_category": "product_category",
    "canonical_subcategory": "product_subcategory",
    "canonical_brand": "product_brand",
}


class PredictionCache:
    """Persistent prediction cache, partitioned by target. Reads as empty until the first write.

    Each row stores a precomputed ``cache_key``, so readers need not derive it, and a ``guessed`` flag that marks
    predictions from a local fallback predictor.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = PREDICTION_CACHE_SCHEMA | {
            "cache_key": "string",
            "guessed": "boolean",
        }
        self.table = Table(spark, path, columns, partition_by="target_column")

    def read(self) -> DataFrame:
        """Return the target, original product name and predicted value of each cached row."""
        return self.table.read().select(*PREDICTION_CACHE_SCHEMA)

    def append(
        self, predictions: DataFrame, tag: str | None = None, guessed: bool = False
    ) -> None:
        """Append predictions. Passing a ``tag`` makes the write idempotent."""
        self.table.append(
            _with_valid_cache_key(
                predictions.select(
                    *PREDICTION_CACHE_SCHEMA, lit(guessed).alias("guessed")
                )
            ),
            tag,
        )


def with_cache_key(df: DataFrame, name_col: Text) -> DataFrame:
    """Add ``cache_key``, derived from the product name according to each row's ``target_column``."""
    key = col("cache_key")
    target_key = when(
        col("target_column").isin(*SIGNATURE_TARGETS), signature(key)
    ).otherwise(key)
    return df.withColumn("cache_key", name_key(name_col)).withColumn(
        "cache_key", target_key
    )


def get_keyed_entries(cache: DataFrame) -> DataFrame:
    """Return rows with a valid key, adding ``cache_key`` and ``guessed`` if needed. Keys are not deduplicated."""
    if "cache_key" in cache.columns:
        return cache.filter("cache_key is not null")
    valid_entries = repartition_if_small(cache).filter(has_name_key("input_key"))
    return with_cache_key(valid_entries, "input_key").withColumn("guessed", lit(False))


def rekey(cache: DataFrame) -> DataFrame:
    """Aggregate to one row per target and cache key. Conflicts resolve deterministically to the minimum value."""
    value_counts = (
        get_keyed_entries(cache).groupBy(*CACHE_KEY_COLUMNS, "predicted_value").count()
    )
    return value_counts.groupBy(*CACHE_KEY_COLUMNS).agg(
        _min_prediction(),
        F.sum("count").alias("entries"),
        count("predicted_value").alias("distinct_values"),
    )


def deduplicate_entries(cache: DataFrame) -> DataFrame:
    """Deduplicate by target and input key, keeping the minimum predicted value."""
    return cache.groupBy(*ENTRY_KEY_COLUMNS).agg(_min_prediction())


def compact(cache: PredictionCache, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Deduplicate the stored cache and compact its files. Does nothing if the cache is empty."""
    if cache.table.partitions():
        entries = (
            cache.table.read()
            .groupBy(*ENTRY_KEY_COLUMNS, "cache_key")
            .agg(_best_cached_prediction().alias("best"))
        )
        deduplicated = entries.select(
            *ENTRY_KEY_COLUMNS, "cache_key", "best.predicted_value", "best.guessed"
        )
        cache.table.overwrite(
            deduplicated.hint("rebalance", "target_column"),
            maxRecordsPerFile=rows_per_file,
        )


def upsert_predictions(cache: PredictionCache, predictions: DataFrame) -> None:
    """Upsert the latest non-null prediction per entry, ordered by ``called_at``, ``call_id`` and ``entry_no``."""
    versioned_prediction = struct(
        "called_at", "call_id", "entry_no", "predicted_value"
    ).alias("answer")
    incoming = predictions.filter(col("predicted_value").isNotNull()).select(
        *ENTRY_KEY_COLUMNS, versioned_prediction
    )
    entries = (
        cache.table.read()
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*ENTRY_KEY_COLUMNS)
    )
    merged = entries.agg(
        F.max("answer").alias("new"), _best_cached_prediction().alias("old")
    ).selectExpr(
        *ENTRY_KEY_COLUMNS,
        "coalesce(new.predicted_value, old.predicted_value) as predicted_value",
        "new is null and old.guessed as guessed",
    )
    cache.table.overwrite(_with_valid_cache_key(merged))


def canonical_values(terms: DataFrame) -> dict[str, list[str]]:
    """Return the taxonomy's curated list of valid values for each target, in lower case."""
    canonical_terms = terms.filter(
        col("term_kind").isin(*CANONICAL_LISTS) & ~is_missing("term")
    )
    values_by_kind = (
        canonical_terms.groupBy("term_kind").agg(collect_set(fold("term"))).collect()
    )
    return {CANONICAL_LISTS[kind]: sorted(values) for kind, values in values_by_kind}


def validate(cache: DataFrame, terms: DataFrame) -> DataFrame:
    """Classify each distinct prediction as ``missing``, ``valid``, ``repairable`` (wrong case or spacing) or ``invalid``."""
    canonical = (
        terms.filter(col("term_kind").isin(*CANONICAL_LISTS))
        .replace(CANONICAL_LISTS, subset="term_kind")
        .groupBy(col("term_kind").alias("target_column"), fold("term").alias("folded"))
        .agg(collect_set("term").alias("spellings"))
    )
    value = col("predicted_value")
    spellings = col("spellings")
    missing = is_missing(value)
    exact_match = array_contains(spellings, value)
    status = (
        when(missing, "missing")
        .when(exact_match, "valid")
        .when(spellings.isNotNull(), "repairable")
    )
    value_counts = (
        cache.groupBy("target_column", value)
        .agg(count("*").alias("entries"))
        .withColumn("folded", fold(value))
    )
    return lookup(
        value_counts, broadcast_if_small(canonical), ["target_column", "folded"]
    ).select(
        "target_column",
        value,
        status.otherwise("invalid").alias("status"),
        when(missing, None)
        .when(exact_match, value)
        .otherwise(array_min(spellings))
        .alias("canonical_value"),
        "entries",
    )


def _min_prediction() -> Column:
    return F.min("predicted_value").alias("predicted_value")


def _best_cached_prediction() -> Column:
    """Select an entry's minimum non-null prediction, using a fallback prediction only if there is no other."""
    return F.min(struct(isnull("predicted_value"), "guessed", "predicted_value"))


def _with_valid_cache_key(entries: DataFrame) -> DataFrame:
    keyed = with_cache_key(entries, "input_key")
    return keyed.withColumn(
        "cache_key", when(has_name_key("input_key"), col("cache_key"))
    )
