"""Parse boolean flags and stock status from text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_substr,
    translate,
    when,
)

from shelfline.functions.text import Text, fold

# Truthy flag values in English and Arabic, matched against the full string.
YES_WORDS = (
    "true",
    "1",
    "yes",
    "y",
    "available",
    "in stock",
    "متوفر",
    "متاح",
    "موجود",
    "عندنا",
)

# Accepted boolean literals.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")

# Substrings of a stock status that mark the product as available.
IN_STOCK_KEYWORDS = ("in_stock", "true", "1", "available")

# Out-of-stock values, matched against the full string.
SOLD_OUT_WORDS = (
    "out of stock",
    "sold out",
    "unavailable",
    "not available",
    "غير متوفر",
    "غير متاح",
)


def flag_value(text: Text) -> Column:
    """Return 1 for a value in ``YES_WORDS``, the integer part of a number if it fits in 32 bits, otherwise 0."""
    normalized = fold(text)
    integer_part = regexp_substr(
        normalized, lit(r"^[+-]?[0-9]++(?=(?:\.[0-9]*+)?\z)")
    ).try_cast("int")
    return when(normalized.isin(*YES_WORDS), 1).otherwise(
        coalesce(integer_part, lit(0))
    )


def parse_boolean(text: Text) -> Column:
    """Parse a boolean literal, returning null for unrecognized values."""
    normalized = btrim(lower(text), lit(" \t\n\v\f\r"))
    return when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def contains_stock_keyword(text: Text) -> Column:
    """Check whether the text contains an in-stock keyword. Note that ``Unavailable`` also matches."""
    return lower(text).rlike("|".join(IN_STOCK_KEYWORDS))


def parse_stock_status(text: Text) -> Column:
    """Parse the full string as in stock (true) or out of stock (false), returning null if unrecognized."""
    normalized = translate(fold(text), "_-", "  ")
    return when(normalized.isin(*YES_WORDS), True).when(
        normalized.isin(*SOLD_OUT_WORDS, *FALSE_WORDS), False
    )
