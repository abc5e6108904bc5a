"""Missing-value detection, text normalization for taxonomy matching, and prediction cache keys."""

import re
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    trim,
    try_reflect,
    when,
)

Text = Column | str

# Placeholders that scrapers emit for missing values. Matching ignores case and surrounding spaces.
MISSING_WORDS = (
    "nan",
    "none",
    "null",
    "na",
    "n/a",
    "n\\a",
    "n.a",
    "undefined",
    "unknown",
    "not available",
    "-",
    "--",
)

# Size units and packaging terms, which carry no information about the product type.
SIZE_UNITS = ("kg", "g", "gm", "ml", "l", "m", "cm", "mm", "inch", "oz")
PACK_WORDS = ("pack", "set", "bundle", "box")

# Java regex uses a lookup table for enumerated characters, about three times as fast as testing the ranges a-z0-9.
_ALPHANUMERIC = ascii_lowercase + digits
_KEY_CHARACTERS = rf"{_ALPHANUMERIC}_&'\u0600-\u06ff"

# Anchored so the match fails fast on a real title, without lowercasing the entire string.
_MISSING_PATTERN = rf"(?i)^ *+(?:{'|'.join(map(re.escape, MISSING_WORDS))})? *+\z"
_MISSING_WORD_PATTERN = f"^(?:{'|'.join(word for word in MISSING_WORDS if word.replace(' ', '').isalpha())})$"

# Java's \b would also count Arabic letters as word characters.
_WORD_START = f"(?<![{_ALPHANUMERIC}_])"
_WORD_END = f"(?![{_ALPHANUMERIC}_])"

# A lookahead on the first character rejects most positions before the slower word-boundary check.
_SIZE_START = f"(?=[{digits}{''.join(word[0] for word in PACK_WORDS)}]){_WORD_START}"
_MEASURE_PATTERN = f"{_SIZE_START}[0-9]++ ?(?:{'|'.join(SIZE_UNITS)}){_WORD_END}"
_PACK_OR_NUMBER_PATTERN = (
    f"{_SIZE_START}(?:(?:{'|'.join(PACK_WORDS)}) *+(?:of)? *+)?[0-9]++{_WORD_END}"
)


def fold(text: Text) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def is_missing(text: Text) -> Column:
    """Check whether the text is null, blank or a placeholder such as ``N/A``. Never returns null."""
    return ~_as_column(text).rlike(_MISSING_PATTERN).eqNullSafe(False)


def default_if_missing(text: Text, default: str | None = None) -> Column:
    """Replace missing values with ``default``, leaving other values unchanged."""
    text = _as_column(text)
    return when(is_missing(text), default).otherwise(text)


def words(text: Text) -> Column:
    """Split the text on spaces into distinct, non-empty tokens."""
    return array_distinct(array_remove(split(text, " "), ""))


def normal_form(text: Text, unicode: bool = False) -> Column:
    """Normalize to lowercase, single-spaced words. Return null if empty or only a missing-value placeholder remains.

    Non-ASCII letters are removed unless ``unicode`` is set, because the taxonomy is written in English.
    """
    allowed_chars = r"\p{L}\p{N}" if unicode else _ALPHANUMERIC
    normalized = regexp_replace(
        _expand_symbols(fold(text), ampersand=" & "), f"[^{allowed_chars}&']+", " "
    )
    return _null_if_empty(trim(regexp_replace(normalized, _MISSING_WORD_PATTERN, "")))


def name_key(title: Text) -> Column:
    """Lowercase the title and strip punctuation, preserving Arabic. Return an empty string for a null title."""
    normalized = regexp_replace(
        _expand_symbols(lower(title), ampersand="&"), f"[^{_KEY_CHARACTERS}]+", " "
    )
    return coalesce(trim(normalized), lit(""))


def has_name_key(title: Text) -> Column:
    """Check whether the title's :func:`name_key` is non-empty. Much cheaper than computing the key."""
    return lower(title).rlike(f"[+{_KEY_CHARACTERS}]")


def signature(key: Text) -> Column:
    """Strip sizes, pack counts and numbers from a :func:`name_key` so all sizes of a product share one key."""
    stripped = key
    for pattern in (_MEASURE_PATTERN, _PACK_OR_NUMBER_PATTERN, "  +"):
        stripped = regexp_replace(stripped, pattern, " ")
    return coalesce(_null_if_empty(trim(stripped)), key)


def unescape_html(text: Text) -> Column:
    """Decode one level of HTML entities using the commons-text library that ships with Spark."""
    for named_entity, numeric_entity in (
        ("&apos;", "&#39;"),
        ("&AMP;", "&#38;"),
        ("&QUOT;", "&#34;"),
    ):
        text = replace(text, lit(named_entity), lit(numeric_entity))
    escape_utils_class = lit("org.apache.commons.text.StringEscapeUtils")
    return coalesce(try_reflect(escape_utils_class, lit("unescapeHtml4"), text), text)


def _as_column(text: Text) -> Column:
    return col(text) if isinstance(text, str) else text


def _expand_symbols(text: Column, ampersand: str) -> Column:
    return replace(
        regexp_replace(text, "&(?:amp;){0,2}", ampersand), lit("+"), lit(" plus ")
    )


def _null_if_empty(text: Column) -> Column:
    """Convert an empty string to null. Inside a ``when`` or a filter, ``nullif`` would evaluate the input twice."""
    return get(array_remove(array(text), ""), 0)
