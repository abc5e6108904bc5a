"""Column expressions and DataFrame transformations shared by the corpus operators. None runs Python on executors."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    md5,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from shelfline.operators.columns import with_column_computed_once
from shelfline.operators.joins import broadcast_if_small


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of the text."""
    return unhex(md5(text_or_empty()))


def row_key(text_key: Column) -> Column:
    """Build a binary join key from ``text_key`` and ``doc_id``. IDs may be null or duplicated."""
    return concat(
        text_key, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace one column for each field of an expensive struct, evaluating the struct once per row."""
    name = unique_column_name(df, "fields")
    with_struct = with_column_computed_once(df, name, struct)
    return with_struct.withColumns(
        {field: col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``findings`` to ``docs`` as a nullable struct column, and return the result and the column's name.

    ``findings`` must be materialized, with at most one row per ``row_key``. If small, it is broadcast to avoid
    shuffling the texts. Otherwise they are shuffled once, without skew, because duplicate texts have different keys.
    """
    name = unique_column_name(docs, "finding")
    finding_structs = broadcast_if_small(findings).select(F.struct("*").alias(name))
    return (
        docs.join(
            finding_structs, row_key(text_digest()) == col(name)["row_key"], "left"
        ),
        name,
    )


def split_frequent(
    df: DataFrame, count_column: str, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` without sorting into at most ``limit`` top rows by ``count_column``, for broadcast, and the rest."""
    bit_length = length(F.bin(count_column))
    cumulative_rows = 0
    for bucket, row_count in sorted(
        df.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            return df.filter(bit_length > bucket), df.filter(bit_length <= bucket)
    return df, df.filter(lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's prefix scan (e.g. running sum or max) by doubling strides. Appending would be quadratic."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(
        values,
        lambda xs: aggregate(
            sequence(lit(0), length(F.bin(size(xs))) - 1), xs, apply_scan_step
        ),
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
