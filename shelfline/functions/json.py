"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is parsed as
the first element of an array whose second element is a sentinel. The sentinel appears at that index only if
the input is exactly one complete value. It is randomly generated, so the input cannot spoof it.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_END, _SECRET = "_end_of_text", uuid.uuid4().hex
_END_SENTINEL = f',{{"{_END}":"{_SECRET}"}}]'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse exactly one complete JSON object into a struct of the given string fields, or return null."""
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    schema = f"items array<struct<{fields_ddl}, {_END}: string>>, broken string"
    parsed = from_json(
        concat(lit('{"items":['), text, lit(_END_SENTINEL + "}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        items = wrapper["items"]
        return when(
            wrapper["broken"].isNull() & (get(items, 1)[_END] == _SECRET), get(items, 0)
        )

    return _evaluate_once(parsed, unwrap)


def parse_value(spark: SparkSession, text: Column) -> Column:
    """Parse exactly one complete JSON value into a variant, or return null. Duplicate keys keep the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = try_parse_json(concat(lit("["), text, lit(_END_SENTINEL)))

    def unwrap(wrapper: Column) -> Column:
        is_complete = try_variant_get(wrapper, f"$[1].{_END}", "string") == _SECRET
        return when(is_complete, try_variant_get(wrapper, "$[0]", "variant"))

    return _evaluate_once(parsed, unwrap)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda argument so it is evaluated once, however often ``func`` references it."""
    return transform(array(value), func)[0]
