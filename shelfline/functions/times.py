"""Parse scrape timestamps. Time zones are always explicit, so results do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
)

from shelfline.functions.text import Text

SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
_EXTENDED_YEAR_PATTERN = r"^\d{4,5}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_instant(text: Text, zone: str = "UTC") -> Column:
    """Parse an ISO date or datetime as a timestamp, using ``zone`` if it has no offset. Return null if invalid."""
    trimmed = trim(text)
    has_offset = trimmed.endswith("Z") | substring(trimmed, -6, 1).isin("+", "-")
    suffix = (
        when(length(trimmed) == 10, f" 00:00:00 {zone}")
        .when(has_offset, "")
        .otherwise(f" {zone}")
    )
    return when(
        trimmed.rlike(_ISO_TIMESTAMP_PATTERN), concat(trimmed, suffix)
    ).try_cast("timestamp")


def parse_extended_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, accepting year 0000 and five-digit years from faulty clocks."""
    return when(text.rlike(_EXTENDED_YEAR_PATTERN), concat(text, lit("Z"))).try_cast(
        "timestamp"
    )


def event_time_columns(scraped_at: Column, now: datetime | Column) -> dict[str, Column]:
    """Return the event time and its status, replacing unparseable and future scrape timestamps with ``now``."""
    return {
        "event_time": least(scraped_at, lit(now)),
        "time_status": when(scraped_at.isNull(), "unreadable")
        .when(scraped_at > now, "future")
        .otherwise("ok"),
    }


def local_seconds(timestamp: Column | str, zone: str) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00 in the wall-clock time of ``zone``."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def local_seconds_to_date(seconds: Column) -> Column:
    """Convert a :func:`local_seconds` value to a date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def second_of_day_sql(seconds_col: str) -> str:
    """Return a SQL expression that converts a :func:`local_seconds` column to seconds since midnight."""
    return f"int(pmod({seconds_col}, {SECONDS_PER_DAY}))"


def format_local_seconds(seconds: Column) -> Column:
    """Format a :func:`local_seconds` value as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp_add("SECOND", seconds, expr("timestamp_ntz'1970-01-01'")).cast(
        "string"
    )


def slot_start(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(slot_seconds)))


def date_key_to_date(date_id: Column) -> Column:
    """Convert a yyyyMMdd date key to a date. Return null unless it is a valid eight-digit date."""
    iso_date = regexp_replace(date_id.cast("string"), "(....)(..)(..)", "$1-$2-$3")
    return when(date_id.between(10_000_101, 99_991_231), iso_date).try_cast("date")


def date_key_to_month(date_id: Column) -> Column:
    """Convert a yyyyMMdd date key to a yyyyMM month key."""
    return floor(date_id / 100)
