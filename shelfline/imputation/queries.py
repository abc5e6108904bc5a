"""Queries that impute a data directory's listings and maintain its prediction cache.

The input cache is never modified. Jobs that write keep their own copy under ``output_dir``, which
defaults to a new directory in the cluster's shared storage.
"""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfline.cleaning.cleaner import Step
from shelfline.cleaning.queries import build_cleaner_without_cache
from shelfline.functions import redaction
from shelfline.functions.text import is_missing, name_key, signature
from shelfline.imputation import cache, chat, filling, requests
from shelfline.imputation.imputer import Imputer, Predictor, majority_vote
from shelfline.imputation.remote import (
    RemoteModel,
    get_configured_endpoints,
    open_call_log,
)
from shelfline.learning.training import learned_from_examples
from shelfline.operators.changes import with_merge_action
from shelfline.operators.joins import lookup
from shelfline.operators.layout import repartition_if_small
from shelfline.operators.similarity import find_best_matches
from shelfline.sources.inputs import read_input, read_listings
from shelfline.sources.tables import overwrite_table
from shelfline.sources.workspace import materialize, output_path

log = logging.getLogger(__name__)

_RULE_STEPS = ("categories", "brand")


def _get_rule_based_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_listings = read_input(spark, data_dir, "raw_listings")
    return filling.count_target_values(
        build_cleaner_without_cache(spark, data_dir).describe(
            raw_listings, *_RULE_STEPS
        )
    )


def _impute_listings(spark: SparkSession, data_dir: str, impute: Step) -> DataFrame:
    cleaner = replace(build_cleaner_without_cache(spark, data_dir), impute=impute)
    listings = cleaner.apply(
        read_input(spark, data_dir, "raw_listings"), *_RULE_STEPS, "impute"
    )
    return listings.select(
        "listing_id", *filling.TARGET_DEFAULTS, *filling.SOURCE_COLUMNS.values()
    )


def _read_prediction_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_cache")


def _read_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "model_calls"), "call_id")


def _init_stored_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> cache.PredictionCache:
    stored_cache = cache.PredictionCache(
        spark, output_path(spark, output_dir, "prediction_cache")
    )
    stored_cache.append(_read_prediction_cache(spark, data_dir), tag="initial")
    return stored_cache


def prediction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's two cache keys: the normalized title and its signature, which omits sizes."""
    keyed = read_listings(spark, data_dir).select(
        "listing_id", name_key("title").alias("name_key")
    )
    return keyed.withColumn("signature", signature("name_key"))


def rekey_prediction_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup cached predictions by the current cache keys, keeping one value per key and counting conflicts."""
    return cache.rekey(_read_prediction_cache(spark, data_dir))


def fill_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill category, subcategory and brand from rules, then the cache, then defaults, recording each value's source."""
    return _impute_listings(
        spark,
        data_dir,
        partial(
            filling.fill_from_predictions, cache=_read_prediction_cache(spark, data_dir)
        ),
    )


def unseen_prediction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncached keys that need a prediction from the model."""
    return filling.unseen_keys(
        _get_rule_based_values(spark, data_dir), _read_prediction_cache(spark, data_dir)
    )


def prediction_request_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write uncached names as JSON requests of at most 50 entries and return each name's request assignment."""
    uncached = filling.unseen_titles(
        _get_rule_based_values(spark, data_dir), _read_prediction_cache(spark, data_dir)
    )
    packed = requests.pack_requests(
        requests.assign_requests(materialize(uncached, "unseen-titles"))
    )
    return requests.unpack_requests(
        overwrite_table(packed, output_path(spark, output_dir, "prediction_requests"))
    )


def impute_missing_attributes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictor: Predictor = majority_vote,
    compact_afterwards: bool = False,
) -> DataFrame:
    """Like :func:`fill_from_cache`, but first call ``predictor`` for uncached keys and cache its predictions."""
    imputer = Imputer(
        _init_stored_cache(spark, data_dir, output_dir),
        predictor,
        compact_afterwards=compact_afterwards,
    )
    return _impute_listings(spark, data_dir, imputer)


def remote_model_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    send: chat.SendFn = chat.post_chat,
) -> DataFrame:
    """Impute with the language model named by the ``spark.shelfline.model.*`` settings, logging its calls.

    Where none is set, a word model trained on the labelled listings answers instead. The ``predictor``
    column says which of the two it was. The word model's answers are cached as guesses, so a later run with
    an endpoint asks about those names again.
    """
    if endpoints := get_configured_endpoints(spark):
        call_log = open_call_log(spark, output_path(spark, output_dir, "model_calls"))
        choices = cache.canonical_values(read_input(spark, data_dir, "taxonomy_terms"))
        predictor_name = "remote_model"
        predictor = RemoteModel(endpoints, choices, call_log=call_log, send=send)
    else:
        log.warning(
            "spark.shelfline.model.url is not set; predicting with the local word model"
        )
        predictor_name = "local_word_model"
        predictor = learned_from_examples
    return impute_missing_attributes(spark, data_dir, output_dir, predictor).withColumn(
        "predictor", lit(predictor_name)
    )


def nearest_cached_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each uncached key, return the closest cached key's prediction if their word similarity is at least 75%."""
    uncached = materialize(
        unseen_prediction_keys(spark, data_dir)
        .select(*cache.CACHE_KEY_COLUMNS)
        .toDF("scope", "key"),
        "unseen-keys",
    )
    cached = rekey_prediction_cache(spark, data_dir).filter(
        ~is_missing("predicted_value")
    )
    candidates = cached.select(*cache.CACHE_KEY_COLUMNS, "predicted_value").toDF(
        "scope", "key", "value"
    )
    matches = find_best_matches(uncached, materialize(candidates, "answered-keys"))
    return lookup(uncached, matches, ["scope", "key"]).toDF(
        *cache.CACHE_KEY_COLUMNS, "matched_key", "predicted_value", "similarity"
    )


def parse_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract predictions from logged model responses. Malformed responses are skipped and counted in a warning."""
    parsed = requests.with_reply_entries(_read_model_calls(spark, data_dir))
    responses = materialize(
        parsed.select("call_id", "target_column", "entries", "reply_status"), "replies"
    )
    if malformed_count := responses.filter("reply_status = 'unreadable'").count():
        log.warning(
            "%d model replies are unreadable; model_call_health shows when they came",
            malformed_count,
        )
    return requests.extract_predictions(responses, "call_id")


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and predictions by UTC day, target and outcome, to monitor throttling and malformed responses."""
    return requests.summarize_call_outcomes(_read_model_calls(spark, data_dir))


def merge_responses_into_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest logged predictions into the cache and return each entry with its merge action."""
    stored_cache = _init_stored_cache(spark, data_dir, output_dir)
    predictions = requests.parse_replies(
        _read_model_calls(spark, data_dir), "call_id", "called_at"
    )
    cache.upsert_predictions(stored_cache, predictions)
    return with_merge_action(
        stored_cache.read(),
        cache.deduplicate_entries(_read_prediction_cache(spark, data_dir)),
        cache.ENTRY_KEY_COLUMNS,
    )


def compact_prediction_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the append-only cache by key and compact its files."""
    stored_cache = _init_stored_cache(spark, data_dir, output_dir)
    cache.compact(stored_cache)
    return stored_cache.read()


def validate_cached_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate cached predictions against the canonical categories, subcategories and brands."""
    return cache.validate(
        _read_prediction_cache(spark, data_dir),
        read_input(spark, data_dir, "taxonomy_terms"),
    )


def redact_error_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make error messages from failed calls safe to share by masking API keys and tokens and truncating long text."""
    error = col("error_text")
    masked = col("masked_text")
    failed_calls = _read_model_calls(spark, data_dir).filter(error.isNotNull())
    return failed_calls.withColumn("masked_text", redaction.mask_secrets(error)).select(
        "call_id",
        redaction.truncate_text(masked).alias("safe_text"),
        (masked != error).alias("masked"),
        redaction.is_too_long(masked).alias("truncated"),
    )
