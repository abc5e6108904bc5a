"""Redact and truncate error messages so they are safe to share."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    regexp_replace,
    substring,
    when,
)

MAX_CHARS = 1500
MASK = "***REDACTED***"

# Access keys and bearer tokens. The first capture group is left unmasked.
SECRET_PATTERNS = (
    r"(gsk_)[A-Za-z0-9]{20,}",
    r"(?i)(Bearer\s+)[A-Za-z0-9._-]{20,}",
)
_TRUNCATION_SUFFIX = "\n... [truncated — %d total chars]"


def mask_secrets(text: Column) -> Column:
    """Mask access keys and bearer tokens in the text."""
    for pattern in SECRET_PATTERNS:
        text = regexp_replace(text, pattern, f"$1{MASK}")
    return text


def is_too_long(text: Column) -> Column:
    """Check whether :func:`truncate_text` would truncate the text."""
    return length(text) > MAX_CHARS


def truncate_text(text: Column) -> Column:
    """Truncate long text and append its original length. Mask secrets first to avoid leaking part of one."""
    truncated = concat(
        substring(text, 1, MAX_CHARS), format_string(_TRUNCATION_SUFFIX, length(text))
    )
    return when(is_too_long(text), truncated).otherwise(text)


def redact_message(message: str) -> str:
    """Mask and truncate a single message, such as an exception message to be included in a report."""
    for pattern in SECRET_PATTERNS:
        message = re.sub(pattern, rf"\1{MASK}", message, flags=re.ASCII)
    return (
        message
        if len(message) <= MAX_CHARS
        else message[:MAX_CHARS] + _TRUNCATION_SUFFIX % len(message)
    )
