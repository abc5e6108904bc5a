"""Tests for prediction requests, predictors and prediction cache maintenance."""

import io
import json
from collections import Counter
from http.client import IncompleteRead
from math import ceil
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from py4j.protocol import Py4JJavaError

from shelfline.imputation import cache, chat, filling
from shelfline.imputation.imputer import Imputer
from shelfline.imputation.queries import (
    prediction_request_batches,
    remote_model_imputation,
)
from shelfline.imputation.remote import RemoteModel, get_configured_endpoints
from shelfline.imputation.requests import unpack_requests
from shelfline.plans.lake import Lake
from shelfline.schemas import PREDICTION_CACHE_SCHEMA, to_ddl
from shelfline.sources.inputs import read_input
from shelfline.sources.tables import read_stored_table
from tests.support import (
    run_sql_definition,
    configured,
    data_dir,
    write_data_folder,
    make_df,
    collect_sorted_rows,
)

FIRST = chat.Endpoint("https://model.example", "first")
SECOND = chat.Endpoint("https://model.example", "second")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def descriptions(spark, *rows):
    """Build a DataFrame from (title, category, listing count) rows, with subcategory and brand already set."""
    df = make_df(
        spark, "title string, product_category string, listing_rows bigint", rows
    )
    return df.selectExpr("*", "'any' as product_subcategory", "'Any' as product_brand")


def categories(imputed_df):
    return [
        row[1:]
        for row in collect_sorted_rows(
            imputed_df.select("title", "product_category", "category_source")
        )
    ]


def test_request_batches_are_full_numbered_and_cover_all_uncached_titles(
    spark, tmp_path
):
    input_dir = data_dir("sf0.01")
    entries = collect_sorted_rows(
        prediction_request_batches(spark, input_dir, str(tmp_path))
    )
    assert [entry[:3] for entry in entries] == sorted(
        set(collect_sorted_rows(run_sql_definition("waiting_listings", input_dir)))
    )
    for target, total in Counter(entry[0] for entry in entries).items():
        batch_sizes, num_batches = Counter(
            entry[3:] for entry in entries if entry[0] == target
        ), ceil(total / 50)
        assert batch_sizes == {
            (i + 1, num_batches): min(50, total - 50 * i) for i in range(num_batches)
        }

    bodies = [
        row.request_json
        for row in read_stored_table(spark, f"{tmp_path}/prediction_requests").collect()
    ]
    assert {tuple(entry) for body in bodies for entry in json.loads(body)} == {
        ("input_key", "product_name")
    }
    assert any("أرز" in body for body in bodies)


def test_predictions_are_cached_and_rerun_appends_nothing(spark, lake):
    df = descriptions(
        spark,
        ("Pack 2 3 rice", "grains", 2),
        ("pack 4 5 Rice", "cakes", 1),
        ("Rice 1 kg", "n/a", 9),
        ("Tea", None, 1),
    )
    unchanged = [("grains", "rule"), ("unknown", "default"), ("cakes", "rule")]
    for source in ("predicted", "cache"):
        assert categories(Imputer(lake.prediction_cache)(df)) == [
            unchanged[0],
            ("grains", source),
            *unchanged[1:],
        ]
        assert collect_sorted_rows(lake.prediction_cache.read()) == [
            ("product_category", "Rice 1 kg", "grains")
        ]


def test_predictor_failure_is_logged_and_falls_back_to_defaults(spark, lake, caplog):
    def failing_predictor(requests, examples):
        return requests.selectExpr(
            "*",
            "'tea' as input_key",
            "string(raise_error('no quota')) as predicted_value",
        )

    imputed_df = Imputer(lake.prediction_cache, failing_predictor)(
        descriptions(spark, ("Tea", None, 1))
    )
    assert categories(imputed_df) == [("unknown", "default")]
    assert "no quota" in caplog.text and not lake.prediction_cache.table.partitions()


def test_missing_cache_reads_as_empty(spark, tmp_path):
    assert cache.rekey(read_input(spark, str(tmp_path), "prediction_cache")).isEmpty()


def test_remote_model_runs_on_executors_and_failed_requests_get_defaults(spark, lake):
    # The responses and the API key in the error are fake test data.
    def send(endpoint, prompt):
        (entry,) = json.loads(prompt.partition("\n")[2])
        if endpoint.model == "first" or entry["input_key"] == "tea":
            raise ValueError("invalid key gsk_" + "x" * 24)
        answers = [
            entry | {"predicted_value": "Grains"},
            {"input_key": "never asked", "predicted_value": "toys"},
        ]
        return f"```json\n{json.dumps({'answers': answers})}\n```"

    model = RemoteModel(
        [FIRST, SECOND], concurrency=2, call_log=lake.model_calls, send=send
    )
    imputer = Imputer(
        lake.prediction_cache, model, request_size=1, compact_afterwards=True
    )
    imputed_df = imputer(descriptions(spark, ("Tea", None, 1), ("أرز", None, 1)))
    assert categories(imputed_df) == [("unknown", "default"), ("grains", "predicted")]
    assert collect_sorted_rows(lake.prediction_cache.read()) == [
        ("product_category", "أرز", "grains")
    ]
    errors_df = lake.model_calls.read().select("error_text")
    assert collect_sorted_rows(errors_df) == [
        ("second: invalid key gsk_***REDACTED***",),
        (None,),
    ]


def test_word_model_imputes_only_missing_values_when_no_endpoint_is_configured(spark):
    input_dir = data_dir("sf0.01")
    imputed_rows = collect_sorted_rows(remote_model_imputation(spark, input_dir))
    cached_rows = collect_sorted_rows(run_sql_definition("fill_from_cache", input_dir))
    assert {row[-1] for row in imputed_rows} == {"local_word_model"}
    source_changes = {
        (before[target_idx + 3], after[target_idx + 3])
        for before, after in zip(cached_rows, imputed_rows, strict=True)
        for target_idx in (1, 2, 3)
        if before[target_idx] != after[target_idx]
    }
    assert source_changes == {("default", "predicted")}


def test_compaction_preserves_all_keys_and_limits_rows_per_file(spark, lake):
    prediction_cache = lake.prediction_cache
    cache.compact(prediction_cache)
    assert not prediction_cache.table.current_folders()

    target_expr = "if(id < 3, 'product_brand', 'product_category') as target_column"
    prediction_cache.append(
        spark.range(503).selectExpr(
            target_expr, "'k' || id % 250 as input_key", "string(id) as predicted_value"
        )
    )
    expected = collect_sorted_rows(
        cache.rekey(prediction_cache.read()).drop("entries", "distinct_values")
    )
    cache.compact(prediction_cache, rows_per_file=100)
    assert collect_sorted_rows(prediction_cache.read()) == expected
    assert [
        len(prediction_cache.table.read([partition]).inputFiles())
        for partition in ("product_brand", "product_category")
    ] == [1, 3]


def test_configured_endpoints_pair_every_model_with_every_api_key(spark):
    settings = {
        "url": FIRST.url,
        "names": "first, second",
        "keyVariables": "KEY_A,KEY_B",
    }
    with configured(
        spark,
        {f"spark.shelfline.model.{name}": value for name, value in settings.items()},
    ):
        pairs = [endpoint[1:] for endpoint in get_configured_endpoints(spark)]
    assert pairs == [
        ("first", "KEY_A"),
        ("first", "KEY_B"),
        ("second", "KEY_A"),
        ("second", "KEY_B"),
    ]


@pytest.fixture
def slept(monkeypatch):
    """Record the client's sleep durations using a fake clock that only advances on sleep."""
    durations = []
    monkeypatch.setattr(
        chat,
        "time",
        SimpleNamespace(sleep=durations.append, monotonic=lambda: sum(durations)),
    )
    return durations


def make_flaky_service(num_failures, status, headers=(), body=""):
    """Return a `send` stub that raises HTTPError for the first `num_failures` calls to the FIRST endpoint."""
    remaining_failures = iter(range(num_failures))

    def send(endpoint, prompt):
        if endpoint == FIRST and next(remaining_failures, None) is not None:
            raise HTTPError(
                endpoint.url,
                status,
                "refused",
                dict(headers),
                io.BytesIO(body.encode()),
            )
        return endpoint.model

    return send


@pytest.mark.parametrize(
    ("refusal", "waits"),
    [
        ((429, {"Retry-After": "7"}), [7, 7, 7]),
        ((429, {"Retry-After": "300.5"}), [300.5] * 3),
        ((429, {}, "Please try again in 1m2.5s."), [62.5] * 3),
        ((429, {}, '{"retryDelay": "250ms"}'), [0.25] * 3),
        ((503,), [2, 4, 8]),
    ],
)
def test_throttled_endpoint_serves_later_requests_after_backoff(slept, refusal, waits):
    client = chat.FailoverClient([FIRST], make_flaky_service(3, *refusal), attempts=3)
    assert [client.ask("rice")[0] for _ in range(1000)] == [None, *["first"] * 999]
    assert slept == waits


@pytest.mark.parametrize(
    ("refusal", "usable"),
    [
        ((429, {"Retry-After": "7"}), [FIRST, SECOND]),
        ((429, {"Retry-After": "86400"}), [SECOND]),
        ((429, {}, "Limit of tokens per day reached"), [SECOND]),
        ((503,), [FIRST, SECOND]),
        ((401,), [SECOND]),
        ((413,), [FIRST, SECOND]),
    ],
)
def test_failover_is_immediate_and_drops_only_unauthorized_or_out_of_quota_endpoints(
    slept, refusal, usable
):
    client = chat.FailoverClient(
        [FIRST, SECOND], make_flaky_service(1, *refusal), attempts=3
    )
    assert (client.ask("rice"), slept, client.usable) == (("second", None), [], usable)
    slept.append(10)
    assert client.ask("tea") == (usable[0].model, None)


@pytest.mark.parametrize(
    ("error", "wait"),
    [(IncompleteRead(b""), 2), (RuntimeError("busy, retry in 0.4s"), 0.4)],
)
def test_retries_truncated_responses_and_errors_with_a_retry_delay(slept, error, wait):
    client = chat.FailoverClient(
        [FIRST], Mock(side_effect=[error, "grains"]), attempts=3
    )
    assert (client.ask("rice"), slept) == (("grains", None), [wait])


@pytest.mark.parametrize(
    ("refusals", "waits", "outcome"),
    [
        (
            ["try again in 0.25s", "try again in 1m2.5s"],
            [0.25, 62.5],
            ("drinks", "predicted"),
        ),
        (["try again in 1s"] * 3, [1, 1, 1], ("unknown", "default")),
        (["try again in 20h"], [], ("unknown", "default")),
    ],
)
def test_imputer_retries_any_predictor_after_its_requested_delay(
    spark, lake, monkeypatch, refusals, waits, outcome
):
    def throttled_predictor(requests, examples):
        prediction_expr = (
            f"string(raise_error('{error}'))"
            if (error := next(remaining_errors, None))
            else "'drinks'"
        )
        return unpack_requests(requests).selectExpr(
            "*", f"{prediction_expr} as predicted_value"
        )

    remaining_errors = iter(refusals)
    actual_waits = []
    monkeypatch.setattr(
        "shelfline.imputation.imputer.time", SimpleNamespace(sleep=actual_waits.append)
    )
    imputed_df = Imputer(lake.prediction_cache, throttled_predictor)(
        descriptions(spark, ("Tea", None, 1))
    )
    assert (categories(imputed_df), actual_waits) == ([outcome], waits)


def unlabelled(spark, num_rows):
    return descriptions(spark, *((f"Item x{i}y", None, 1) for i in range(num_rows)))


def test_failed_request_does_not_affect_other_requests(spark, lake, caplog):
    def flaky_predictor(requests, examples):
        prediction_expr = (
            "if(request_no = 3, raise_error('down'), 'toys') as predicted_value"
        )
        return unpack_requests(requests).selectExpr("*", prediction_expr)

    imputed_df = Imputer(lake.prediction_cache, flaky_predictor)(unlabelled(spark, 200))
    assert Counter(categories(imputed_df)) == {
        ("toys", "predicted"): 150,
        ("unknown", "default"): 50,
    }
    assert "request 3 of 4 failed" in caplog.text


def test_storage_error_propagates_and_earlier_predictions_stay_cached(
    spark, lake, tmp_path
):
    # This file is intentionally corrupt.
    (corrupt_path := tmp_path / "broken.parquet").write_text("not a table")

    def predictor(requests, examples):
        predictions_df = unpack_requests(requests).selectExpr(
            *cache.ENTRY_KEY_COLUMNS, "'toys' as predicted_value"
        )
        is_first_wave = not lake.prediction_cache.table.partitions()
        return (
            predictions_df
            if is_first_wave
            else spark.read.schema(predictions_df.schema).parquet(str(corrupt_path))
        )

    predictor.requests_per_wave = 2
    with pytest.raises(Py4JJavaError, match="broken.parquet"):
        Imputer(lake.prediction_cache, predictor)(unlabelled(spark, 200))
    assert lake.prediction_cache.read().count() == 100


def test_remote_model_overrides_local_predictions_and_enforces_taxonomy(
    spark, tmp_path
):
    # The model responses are fake test data.
    def send(endpoint, prompt):
        instruction, _, entries_json = prompt.partition("\n")
        value = (
            " Bakery"
            if "Choose only from: bakery, groceries." in instruction
            else "Free Text"
        )
        return json.dumps(
            [entry | {"predicted_value": value} for entry in json.loads(entries_json)]
        )

    terms = [
        ("canonical_category", "Groceries"),
        ("canonical_category", "bakery"),
        ("canonical_subcategory", "rice"),
    ]
    input_dir = write_data_folder(
        tmp_path,
        raw_listings=[
            {"listing_id": 1, "title": "Basmati rice"},
            {"listing_id": 2, "title": "Basmati bread"},
        ],
        taxonomy_terms=[{"term_kind": kind, "term": term} for kind, term in terms],
        taxonomy_rules=[
            {
                "priority": 1,
                "rule_kind": "category",
                "regex_pattern": "rice",
                "target_value": "groceries",
            }
        ],
    )
    local_row = collect_sorted_rows(
        remote_model_imputation(spark, input_dir, f"{input_dir}/out")
    )[1]
    with configured(
        spark,
        {
            "spark.shelfline.model.url": FIRST.url,
            "spark.shelfline.model.names": "first",
        },
    ):
        remote_row = collect_sorted_rows(
            remote_model_imputation(spark, input_dir, f"{input_dir}/out", send)
        )[1]
    assert (*local_row[:4], local_row[-1]) == (
        2,
        "groceries",
        "unknown",
        "unbranded",
        "local_word_model",
    )
    assert (*remote_row[:4], remote_row[-1]) == (
        2,
        "bakery",
        "unknown",
        "free text",
        "remote_model",
    )


def test_large_cache_is_pruned_to_entries_matching_a_small_batch(
    spark, lake, monkeypatch
):
    entries = [
        ("product_category", "rice 2 kg", "grains"),
        ("product_brand", "RICE 1 kg", "acme"),
    ]
    lake.prediction_cache.append(
        make_df(
            spark,
            to_ddl(PREDICTION_CACHE_SCHEMA),
            [*entries, ("product_category", "tea", "drinks")],
        )
    )
    monkeypatch.setattr(filling, "MAX_BROADCAST_BYTES", 0)
    pruned_df = filling.prune_cache_for_batch(
        descriptions(spark, ("Rice 1 kg", None, 1)), lake.prediction_cache.table.read()
    )
    assert collect_sorted_rows(pruned_df.select(*PREDICTION_CACHE_SCHEMA)) == sorted(
        entries
    )


def test_api_key_is_read_from_environment(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "[]"}}]}')

    monkeypatch.setattr(chat.urllib.request, "urlopen", fake_urlopen)
    # The API key is fake test data.
    monkeypatch.setenv("MODEL_KEY", "not-a-key")
    assert chat.post_chat(FIRST._replace(key_variable="MODEL_KEY"), "rice") == "[]"
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(sent_requests[0].data)["model"] == "first"
