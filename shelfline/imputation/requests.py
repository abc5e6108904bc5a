"""Build predictor requests and parse the responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    isnull,
    json_object_keys,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from shelfline.functions.json import parse_value
from shelfline.functions.times import local_seconds_to_date, local_seconds
from shelfline.operators.columns import with_column_computed_once
from shelfline.operators.sequences import number_rows

REQUEST_SIZE = 50

# Error text patterns for each failure cause. The first match takes precedence.
FAILURE_PATTERNS = {
    "daily_quota": "per day|daily",
    "rate_limited": "^429|rate limit|too many requests",
    "access_denied": "^40[13]",
    "timeout": "timed out|timeout",
}

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def assign_requests(uncached: DataFrame, request_size: int = REQUEST_SIZE) -> DataFrame:
    """Assign each uncached title a ``request_no``. All but a target's last request have ``request_size`` entries."""
    entries = uncached.selectExpr(
        "target_column", "cache_key as input_key", "title as product_name"
    )
    return number_rows(entries, ["target_column"], ["product_name"]).selectExpr(
        *entries.columns,
        f"(row_no + {request_size - 1}) div {request_size} as request_no",
        f"(group_rows + {request_size - 1}) div {request_size} as target_requests",
    )


def pack_requests(entries: DataFrame) -> DataFrame:
    """Return one row per request, with its entries as a JSON array in ``request_json``. Arabic text is not escaped."""
    body = to_json(sort_array(collect_list(struct("input_key", "product_name"))))
    return entries.groupBy("target_column", "request_no", "target_requests").agg(
        body.alias("request_json")
    )


def unpack_requests(requests: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_requests` into one row per entry."""
    entries = from_json(
        "request_json", "array<struct<input_key: string, product_name: string>>"
    )
    return requests.select(
        "target_column", inline(entries), "request_no", "target_requests"
    )


def with_reply_entries(calls: DataFrame) -> DataFrame:
    """Add ``entries``, the array of predictions parsed from ``response_text``, and ``reply_status``.

    Models may wrap predictions in code fences or an object, or return a single prediction without an array.
    The status is ``failed`` for no response, ``unreadable`` for truncated or non-JSON text, and otherwise ``readable``.
    """
    text, response = col("_text"), col("_reply")
    first_field = try_element_at(
        response.try_cast("map<string, variant>"), get(json_object_keys(text), 0)
    )
    entries = when(
        text.startswith("{"),
        coalesce(first_field.try_cast("array<variant>"), array(response)),
    )
    status = (
        when(isnull("response_text"), "failed")
        .when(response.isNull(), "unreadable")
        .otherwise("readable")
    )
    stripped = calls.withColumn("_text", _strip_code_fences(col("response_text")))
    parsed = with_column_computed_once(
        stripped, "_reply", parse_value(calls.sparkSession, text)
    )
    columns = {
        "entries": entries.otherwise(response.try_cast("array<variant>")),
        "reply_status": status,
    }
    return parsed.withColumns(columns).drop("_text", "_reply")


def parse_replies(calls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per prediction with a non-null key: ``passthrough_cols``, ``entry_no`` and the three cache columns."""
    return extract_predictions(with_reply_entries(calls), *passthrough_cols)


def extract_predictions(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Like :func:`parse_replies`, for calls that already have an ``entries`` column."""
    fields = [
        try_variant_get("entry", f"$.{name}", "string").alias(name)
        for name in ("input_key", "predicted_value")
    ]
    return (
        responses.select(
            *passthrough_cols,
            "target_column",
            posexplode_outer("entries").alias("position", "entry"),
        )
        .select(
            *passthrough_cols,
            (col("position") + 1).alias("entry_no"),
            "target_column",
            *fields,
        )
        .filter(col("input_key").isNotNull())
    )


def summarize_call_outcomes(calls: DataFrame) -> DataFrame:
    """Count ``calls`` and response ``entries`` by UTC day, target and ``outcome`` (response status or failure cause)."""
    error = lower("error_text")
    causes = [
        when(error.rlike(pattern), cause) for cause, pattern in FAILURE_PATTERNS.items()
    ]
    outcome = coalesce(
        when(col("reply_status") == "failed", coalesce(*causes)), "reply_status"
    )
    call_date = local_seconds_to_date(local_seconds("called_at", "UTC"))
    return (
        with_reply_entries(calls)
        .groupBy(
            call_date.alias("call_date"), "target_column", outcome.alias("outcome")
        )
        .agg(
            count("*").alias("calls"),
            F.sum(coalesce(array_size("entries"), lit(0))).alias("entries"),
        )
    )


def _strip_code_fences(text: Column) -> Column:
    content = btrim(btrim(text, lit(_WHITE_SPACE)), lit("`"))
    return btrim(regexp_replace(content, "^json", ""), lit(_WHITE_SPACE))
