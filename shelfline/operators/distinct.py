"""Deduplication of wide tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr


def distinct_rows_with_counts(
    df: DataFrame, count_col: str, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows, with each row's number of occurrences in ``count_col``.

    Grouping by one struct hashes and compares a single byte sequence, which for 70 columns is about three
    times as fast as grouping by each column. Doubles are excluded, or Spark would rebuild the struct to normalize
    them. Columns that ``df`` is already ``partitioned_by`` are also excluded, to avoid another shuffle.
    """
    top_level_cols = [
        name for name, dtype in df.dtypes if dtype == "double" or name in partitioned_by
    ]
    struct_fields = ", ".join(
        f"`{name}`" for name in df.columns if name not in top_level_cols
    )
    select_exprs = [
        f"`{name}`" if name in top_level_cols else f"_others.`{name}`"
        for name in df.columns
    ]
    grouped = df.groupBy(*top_level_cols, expr(f"struct({struct_fields}) as _others"))
    return grouped.agg(count("*").alias(count_col)).selectExpr(*select_exprs, count_col)


def distinct_rows(df: DataFrame, partitioned_by: Sequence[str] = ()) -> DataFrame:
    """Return the same rows as ``df.distinct()``, using :func:`distinct_rows_with_counts`."""
    return distinct_rows_with_counts(df, "_copies", partitioned_by).drop("_copies")
