"""Predictor backed by a remote language model. Executors send the requests with bounded concurrency."""

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from shelfline.functions.redaction import mask_secrets
from shelfline.functions.text import fold, is_missing
from shelfline.imputation import chat
from shelfline.imputation.cache import ENTRY_KEY_COLUMNS, SIGNATURE_TARGETS
from shelfline.imputation.requests import parse_replies
from shelfline.schemas import INPUT_TABLES, to_ddl
from shelfline.sources.tables import Table
from shelfline.sources.workspace import materialize

# Pickle the client module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(chat)

PROMPT = (
    "You label products for a price comparison. Their names are in Arabic, English or both. "
    "For each entry below, give the usual English value of %s.%s Reply with JSON only, in the form "
    '{"answers": [{"input_key": <copied from the entry>, "predicted_value": <your answer>}]}.\n%s'
)

# Limits how many responses a task loses if its executor fails.
REQUESTS_PER_TASK = 50


def open_call_log(spark: SparkSession, path: str) -> Table:
    """Open the table that logs each model call with its response or error."""
    return Table(spark, path, INPUT_TABLES["model_calls"])


def get_configured_endpoints(spark: SparkSession) -> list[chat.Endpoint]:
    """Every model in ``spark.shelfline.model.names`` with every key in ``.keyVariables``, at ``.url``."""
    url = spark.conf.get("spark.shelfline.model.url", None)
    if not url:
        return []
    models = spark.conf.get("spark.shelfline.model.names").split(",")
    key_variables = spark.conf.get("spark.shelfline.model.keyVariables", "").split(",")
    return [
        chat.Endpoint(url, model.strip(), env_var.strip() or None)
        for model, env_var in product(models, key_variables)
    ]


@dataclass(frozen=True)
class RemoteModel:
    """Predictor that calls remote endpoints. A request that fails on every endpoint yields no predictions.

    Attributes:
        choices: the valid lower-case values per target, listed in the prompt. Unlisted categories and
            subcategories are rejected. Any brand is accepted, since new brands appear frequently.
        concurrency: the maximum number of requests in flight, set to fit the service's rate limit.
        call_log: a table from :func:`open_call_log` to which every call is appended.
    """

    endpoints: Sequence[chat.Endpoint]
    choices: Mapping[str, Sequence[str]] = field(default_factory=dict)
    concurrency: int = 16
    attempts: int = 3
    call_log: Table | None = None
    send: chat.SendFn = chat.post_chat

    @property
    def requests_per_wave(self) -> int:
        """The number of requests to send between cache writes."""
        return self.concurrency * REQUESTS_PER_TASK

    def __call__(self, requests: DataFrame, examples: DataFrame) -> DataFrame:
        calls = materialize(self._call(requests), "model-calls")
        if self.call_log is not None:
            self.call_log.append(calls)
        predictions = parse_replies(calls).select(
            *ENTRY_KEY_COLUMNS, fold("predicted_value").alias("predicted_value")
        )
        for target in self.choices.keys() & SIGNATURE_TARGETS:
            is_valid = col("predicted_value").isin(*self.choices[target])
            predictions = predictions.where((col("target_column") != target) | is_valid)
        return predictions.where(~is_missing("predicted_value"))

    def _guidance(self) -> Column:
        """Build the prompt sentence that lists the valid values for a request's target."""
        sentences = []
        for target, values in self.choices.items():
            prefix = (
                "Choose only from"
                if target in SIGNATURE_TARGETS
                else "Where one fits, choose from"
            )
            sentences.append(
                when(col("target_column") == target, f" {prefix}: {', '.join(values)}.")
            )
        return coalesce(*sentences, lit(""))

    def _call(self, requests: DataFrame) -> DataFrame:
        client = chat.FailoverClient(self.endpoints, self.send, self.attempts)
        schema = {
            "target_column": "string",
            "seconds": "double",
            "response_text": "string",
            "error_text": "string",
        }

        def send_prompts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                calls = [
                    (target, time.time(), *client.ask(prompt))
                    for target, prompt in batch.itertuples(index=False)
                ]
                yield pd.DataFrame(calls, columns=list(schema))

        prompts = requests.repartition(
            self.concurrency, "target_column", "request_no"
        ).select(
            "target_column",
            format_string(
                PROMPT, "target_column", self._guidance(), "request_json"
            ).alias("prompt"),
        )
        calls = prompts.mapInPandas(send_prompts, to_ddl(schema))
        return calls.select(
            xxhash64(*calls.columns).alias("call_id"),
            timestamp_seconds("seconds").alias("called_at"),
            "target_column",
            "response_text",
            mask_secrets(col("error_text")).alias("error_text"),
        )
