"""Guard writes against dates outside the range that warehouses support."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

# Inclusive bounds of the supported range. Casting to date or timestamp_ntz drops the unneeded components.
_MIN_TIMESTAMP = "0001-01-01 00:00:00Z"
_MAX_TIMESTAMP = "9999-12-31 23:59:59.999999Z"
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")


def is_date_out_of_range(value: Column, dtype: str) -> Column:
    """Return whether a value of the temporal type ``dtype`` is outside the years 1 to 9999. False for null."""
    return coalesce(
        ~value.between(
            lit(_MIN_TIMESTAMP).cast(dtype), lit(_MAX_TIMESTAMP).cast(dtype)
        ),
        lit(False),
    )


def clamp_dates(df: DataFrame, now: datetime) -> DataFrame:
    """Replace out-of-range values in all date and timestamp columns with ``now``."""
    replacement = lit(now.astimezone(UTC).isoformat())
    return df.withColumns(
        {
            name: when(
                is_date_out_of_range(df[name], dtype), replacement.cast(dtype)
            ).otherwise(df[name])
            for name, dtype in df.dtypes
            if dtype in _TEMPORAL_TYPES
        }
    )
