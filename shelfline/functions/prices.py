"""Price parsing, three repair strategies for the old (strikethrough) price, and discount calculation."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    lower,
    regexp_substr,
    try_divide,
    when,
)

from shelfline.functions.text import Text

NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Keywords that mark a discount as a currency amount rather than a percentage.
CURRENCY_WORDS = ("egp", "pound", "جنيه")

# Spark's cast alone would also accept "NaN", "1d" and hexadecimal numbers.
_DECIMAL_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


class Prices(NamedTuple):
    """A product's current price and old (strikethrough) price."""

    current: Column
    old: Column


def is_finite(number: Column | str) -> Column:
    """Check whether the number is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_positive(column_name: str) -> Column:
    """Check whether the column value is finite and positive."""
    return (col(column_name) > 0) & (col(column_name) < float("inf"))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal number as a double. Return null for anything else, such as ``1,299`` or ``EGP 40``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def extract_first_number(text: Text, pattern: str = NUMBER_PATTERN) -> Column:
    """Return the first unsigned number in the text, or null if there is none."""
    return regexp_substr(text, lit(pattern)).cast("double")


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part, total) * 100


def _price_before_discount(current: Column, percent: Column) -> Column:
    return try_divide(current, 1 - percent / 100)


def swap_fix(prices: Prices) -> Prices:
    """Use the lower price as the current price, for sellers that swap the two."""
    current = when(prices.old < prices.current, prices.old).otherwise(
        coalesce(prices.current, lit(0.0))
    )
    return Prices(current, coalesce(greatest(prices.old, prices.current), lit(0.0)))


def rebuild_from_text(prices: Prices, discount: Column) -> Prices:
    """Derive a missing old price from the seller's discount text, such as ``Save 40 EGP`` or ``12.5%``."""
    discount_value = extract_first_number(discount)
    derived_old_price = when(
        lower(discount).rlike("|".join(CURRENCY_WORDS)), prices.current + discount_value
    ).when(
        discount.contains("%"), _price_before_discount(prices.current, discount_value)
    )
    current = coalesce(prices.current, lit(0.0))
    return Prices(current, coalesce(prices.old, derived_old_price, current))


def rebuild_from_percent(prices: Prices, discount: Column) -> Prices:
    """Derive a missing old price from an integer discount percentage. A 100% discount leaves it null."""
    current = coalesce(prices.current, lit(0.0))
    percent = coalesce(extract_first_number(discount, "[0-9]+"), lit(0.0))
    return Prices(
        current, coalesce(prices.old, _price_before_discount(current, percent))
    )


def discount_columns(prices: Prices) -> dict[str, Column]:
    """Return the discount amount, percentage and flag. All are zero unless the old price exceeds the current one."""
    is_discounted = prices.old > prices.current
    amount = prices.old - prices.current
    return {
        "product_discount_amount": when(is_discounted, amount).otherwise(0.0),
        "product_discount_percentage": when(
            is_discounted, percent_of(amount, prices.old)
        ).otherwise(0.0),
        "product_has_discount": when(is_discounted, 1).otherwise(0),
    }
