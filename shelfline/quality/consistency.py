"""Cross-column consistency checks. Each check is a SQL predicate that is true for failing rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shelfline.cleaning.steps import MISSING_IMAGE
from shelfline.functions.calendar import DAY_NAMES, DAY_PART_HOURS, SEASON_MONTHS

Checks = Mapping[str, str]

# Maximum allowed difference between a stored discount and the one derived from the prices.
AMOUNT_TOLERANCE = 0.01
PERCENTAGE_TOLERANCE = 0.5

_PRICE_DIFFERENCE = "(product_old_price - product_current_price)"


def _not_exactly_one(categories: Iterable[str]) -> str:
    return " + ".join(f"if(is_{name.lower()}, 1, 0)" for name in categories) + " != 1"


def calendar_checks(weekend_days: Iterable[int]) -> Checks:
    """Build the date dimension checks for a market with the given ISO weekend days."""
    season_cases = " ".join(
        f"when '{season}' then month_number not in {months}"
        for season, months in SEASON_MONTHS.items()
    )
    weekend_names = ", ".join(f"'{DAY_NAMES[day - 1]}'" for day in weekend_days)
    return {
        "season_matches_month": f"case season {season_cases} end",
        "quarter_matches_month": (
            "quarter_number between 1 and 4"
            " and month_number not between 3L * quarter_number - 2 and 3L * quarter_number"
        ),
        "weekend_matches_day": f"is_weekend != (day_name in ({weekend_names}))",
        "one_season_flag": _not_exactly_one(SEASON_MONTHS),
    }


CLOCK_CHECKS = {
    "am_pm": "is_am = is_pm or (meridiem = 'AM' and not is_am) or (meridiem = 'PM' and not is_pm)",
    "one_part_of_day_flag": _not_exactly_one(DAY_PART_HOURS),
}

DISCOUNT_CHECKS = {
    "amount_matches_prices": f"product_has_discount = 1 and abs(product_discount_amount - {_PRICE_DIFFERENCE}) > {AMOUNT_TOLERANCE}",
    "percentage_matches_prices": (
        "product_has_discount = 1 and product_old_price > 0"
        f" and abs(product_discount_percentage - try_divide({_PRICE_DIFFERENCE}, product_old_price) * 100) > {PERCENTAGE_TOLERANCE}"
    ),
    "flag_has_positive_values": (
        "product_has_discount = 1 and (product_discount_amount <= 0 or product_discount_percentage <= 0)"
    ),
    "no_discount_is_zero": (
        "product_has_discount = 0 and (product_discount_amount != 0 or product_discount_percentage != 0)"
    ),
}

IMAGE_CHECKS = {
    "image_flag_matches_url": f"product_has_image_url = int(lower(product_image_url) = '{MISSING_IMAGE}')",
}


def find_violations(df: DataFrame, checks: Checks, *output_columns: str) -> DataFrame:
    """Return ``check_name`` and ``output_columns`` for every check that each row fails, in a single scan."""
    check_exprs = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in checks.items()
    )
    return df.selectExpr(
        f"explode(array({check_exprs})) as check_name", *output_columns
    ).filter("check_name is not null")
