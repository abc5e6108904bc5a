"""Predictor that replays logged model responses to avoid paying for the same prediction twice."""

from pyspark.sql import DataFrame

from shelfline.imputation.cache import (
    ENTRY_KEY_COLUMNS,
    CACHE_KEY_COLUMNS,
    with_cache_key,
)
from shelfline.imputation.imputer import Predictor
from shelfline.imputation.requests import parse_replies, unpack_requests
from shelfline.operators.joins import lookup
from shelfline.operators.ranking import latest_per_key
from shelfline.schemas import PREDICTION_CACHE_SCHEMA

_RECENCY_COLUMNS = ("called_at", "call_id", "entry_no")


def make_replay_predictor(calls: DataFrame) -> Predictor:
    """Build a predictor that returns the latest non-null prediction in ``calls`` for each requested cache key."""

    def predict(requests: DataFrame, examples: DataFrame) -> DataFrame:
        predictions = parse_replies(calls, "called_at", "call_id").filter(
            "predicted_value is not null"
        )
        keyed = with_cache_key(predictions, "input_key").select(
            *CACHE_KEY_COLUMNS, *_RECENCY_COLUMNS, "predicted_value"
        )
        latest = latest_per_key(
            keyed, CACHE_KEY_COLUMNS, _RECENCY_COLUMNS
        ).withColumnRenamed("cache_key", "input_key")
        requested_keys = unpack_requests(requests).select(*ENTRY_KEY_COLUMNS).distinct()
        return lookup(
            latest, requested_keys, ENTRY_KEY_COLUMNS, how="left_semi"
        ).select(*PREDICTION_CACHE_SCHEMA)

    return predict
