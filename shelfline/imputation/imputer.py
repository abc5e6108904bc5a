"""Impute missing values, calling a predictor on cache misses."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from shelfline.functions.redaction import redact_message
from shelfline.imputation.cache import (
    ENTRY_KEY_COLUMNS,
    CACHE_KEY_COLUMNS,
    PredictionCache,
    compact,
    with_cache_key,
)
from shelfline.imputation.chat import DAILY_QUOTA_WAIT_SECONDS, parse_retry_delay
from shelfline.imputation.filling import (
    prune_cache_for_batch,
    fill_from_predictions,
    count_target_values,
    unseen_titles,
)
from shelfline.imputation.requests import (
    REQUEST_SIZE,
    assign_requests,
    pack_requests,
    unpack_requests,
)
from shelfline.operators.joins import lookup
from shelfline.operators.ranking import mode_per_key
from shelfline.sources.workspace import Store, materialize, scratch

log = logging.getLogger(__name__)

# Takes the packed requests and the run's labelled examples (title, target_column, value, listing_rows).
# Returns target_column, input_key and predicted_value, omitting keys it cannot predict.
# Slow or paid predictors set a ``requests_per_wave`` attribute to limit the batch size.
Predictor = Callable[[DataFrame, DataFrame], DataFrame]


def guessing(predictor: Predictor) -> Predictor:
    """Mark a predictor as a fallback. Its predictions fill missing values but count as cache misses for a real model."""
    predictor.guesses = True
    return predictor


@guessing
def majority_vote(requests: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict the most frequent value among listings with the same key."""
    votes = with_cache_key(examples, "title").selectExpr(
        "target_column",
        "cache_key as input_key",
        "value as predicted_value",
        "listing_rows",
    )
    modes = mode_per_key(
        votes, ENTRY_KEY_COLUMNS, "predicted_value", weight=col("listing_rows")
    )
    return lookup(
        modes,
        unpack_requests(requests).select(*ENTRY_KEY_COLUMNS).distinct(),
        ENTRY_KEY_COLUMNS,
        how="left_semi",
    )


@dataclass(frozen=True)
class Imputer:
    """Cleaning step that calls ``predictor`` for uncached names, caches the predictions and fills missing values.

    Predictions are cached after each batch of requests, so an interrupted job repeats at most one batch. If the
    predictor raises an error that specifies a retry delay, the batch is retried after it, up to ``attempts`` tries
    in total. Otherwise the batch is bisected to isolate the failing requests. Only their names get the defaults,
    and they are requested again in the next run. Storage or cluster errors fail the step. Without a
    predictor, only the cache is used.
    """

    cache: PredictionCache
    predictor: Predictor | None = majority_vote
    request_size: int = REQUEST_SIZE
    compact_afterwards: bool = False
    attempts: int = 3

    def __call__(self, descriptions: DataFrame) -> DataFrame:
        table, fresh = self.cache.table, None
        cached = table.scan(initial_folders := table.current_folders())
        if self.predictor is not None:
            # Read twice: once to find the missing values and once to fill them.
            descriptions = materialize(descriptions, "descriptions")
        cached = prune_cache_for_batch(descriptions, cached)
        if self.predictor is not None:
            with scratch(descriptions.sparkSession, "imputation") as store:
                self._ask(
                    count_target_values(descriptions),
                    cached if self._guesses else cached.filter("not guessed"),
                    store,
                )
            fresh = table.scan(
                sorted(set(table.current_folders()).difference(initial_folders))
            )
        if self.compact_afterwards:
            compact(self.cache)
        return fill_from_predictions(descriptions, cached, fresh)

    @property
    def _guesses(self) -> bool:
        return getattr(self.predictor, "guesses", False)

    def _ask(self, value_counts: DataFrame, cached: DataFrame, store: Store) -> None:
        uncached = store(unseen_titles(value_counts, cached))
        title_counts = dict(sorted(uncached.groupBy("target_column").count().collect()))
        *offsets, total_requests = accumulate(
            (-(-count // self.request_size) for count in title_counts.values()),
            initial=0,
        )
        if not total_requests:
            return
        target_offset = map_from_arrays(lit(list(title_counts)), lit(offsets))[
            col("target_column")
        ]
        batch_size = getattr(self.predictor, "requests_per_wave", total_requests)
        requests = pack_requests(assign_requests(uncached, self.request_size))
        if batch_size < total_requests:
            requests = store(requests.sort("target_column", "request_no"))

        def send_batch(indices: range, attempt: int = 1) -> None:
            batch = requests.filter(
                (target_offset + col("request_no") - 1).between(indices[0], indices[-1])
            )
            titles = uncached.select(*CACHE_KEY_COLUMNS, "title")
            if len(indices) < total_requests:
                titles = (
                    unpack_requests(batch)
                    .select(*ENTRY_KEY_COLUMNS, "product_name")
                    .toDF(*titles.columns)
                )
            try:
                predictions = store(
                    _to_cache_rows(
                        self.predictor(batch, value_counts.filter("value is not null")),
                        titles,
                    )
                )
            except Exception as error:
                if not _is_predictor_error(error):
                    raise
                error_message = redact_message(str(error))
                throttled = _wait_for_retry(error)
            else:
                if not predictions.isEmpty():
                    self.cache.append(predictions, guessed=self._guesses)
                return
            if throttled and attempt < self.attempts:
                send_batch(indices, attempt + 1)
            elif len(indices) == 1:
                log.error(
                    "request %d of %d failed, so its names get the defaults: %s",
                    indices.stop,
                    total_requests,
                    error_message,
                )
            else:
                send_batch(indices[: len(indices) // 2])
                send_batch(indices[len(indices) // 2 :])

        for start in range(0, total_requests, batch_size):
            send_batch(range(start, min(start + batch_size, total_requests)))


def _to_cache_rows(predictions: DataFrame, titles: DataFrame) -> DataFrame:
    """Convert predictions to cache rows, dropping keys that were not requested.

    A title is stored as ``input_key`` because key derivation is not idempotent: applied to an existing key, it
    can produce a shorter one that no longer matches.
    """
    requested = titles.groupBy(*CACHE_KEY_COLUMNS).agg(F.min("title").alias("title"))
    matched = lookup(
        predictions,
        requested,
        dict(zip(CACHE_KEY_COLUMNS, ENTRY_KEY_COLUMNS, strict=True)),
        how="inner",
    )
    return matched.selectExpr("target_column", "title as input_key", "predicted_value")


def _wait_for_retry(error: Exception) -> bool:
    """Sleep for the error's retry delay. Return False instead if it has none or the delay implies an exhausted quota."""
    delay = parse_retry_delay("", str(error))
    if delay is None or delay > DAILY_QUOTA_WAIT_SECONDS:
        return False
    time.sleep(delay)
    return True


def _is_predictor_error(error: Exception) -> bool:
    """Return whether the error comes from the predictor's Python code or its ``raise_error`` rather than from Spark."""
    if isinstance(error, PySparkException):
        return (
            isinstance(error, PythonException)
            or error.getCondition() == "USER_RAISED_EXCEPTION"
        )
    return not isinstance(error, Py4JError)
