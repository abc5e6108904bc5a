"""Extract the unit of measure, weight or volume, and piece count from a size string or title."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, initcap, lit, lower, regexp_extract, when

from shelfline.functions.prices import NUMBER_PATTERN, extract_first_number
from shelfline.functions.text import Text, is_missing, default_if_missing

PIECE = "Piece"

# Unit codes used by sellers, keyed by canonical unit name.
UNIT_CODES = {
    "Kilogram": ("kg", "kilogram", "kilograms"),
    "Gram": ("g", "gm", "gram", "grams"),
    "Milliliter": ("m", "ml", "milliliter"),
    "Liter": ("l", "liter", "liters"),
    PIECE: ("pc", "pcs", "piece"),
}

_UNIT_CODE_PATTERN = "|".join(code for codes in UNIT_CODES.values() for code in codes)
_TITLE_SIZE_PATTERN = (
    rf"(?i)(?<![0-9]){NUMBER_PATTERN}\s*+(?:{_UNIT_CODE_PATTERN})(?![a-z0-9_])"
)


def extract_size_text(weight: Text, title: Text) -> Column:
    """Return the seller's size string, falling back to the first number with a unit code in the title."""
    return coalesce(
        default_if_missing(weight), regexp_extract(title, _TITLE_SIZE_PATTERN, 0)
    )


def extract_unit_code(size: Text) -> Column:
    """Extract the first sequence of letters from a size string and lowercase it."""
    return lower(regexp_extract(size, "[A-Za-z]+", 0))


def unit_name(code: Column) -> Column:
    """Map a unit code to its canonical name. Missing codes default to ``PIECE``; unknown codes are capitalized."""
    name = when(is_missing(code), PIECE)
    for unit, codes in UNIT_CODES.items():
        name = name.when(code.isin(*codes), unit)
    return name.otherwise(initcap(code))


def quantity_columns(size: Text, unit: Column) -> dict[str, Column]:
    """Parse the quantity as a count if the unit is ``PIECE``, otherwise as a weight. Units are not converted."""
    quantity = extract_first_number(size)
    return {
        "product_count": coalesce(when(unit == PIECE, quantity), lit(1.0)),
        "product_weight": coalesce(when(unit != PIECE, quantity), lit(0.0)),
    }
