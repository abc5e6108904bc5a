"""Readers for sellers' CSV deliveries, which land under ``<folder>/seller=<name>/run_date=<yyyy-MM-dd>/``.

Files with the expected header use Spark's CSV reader. That reader applies one column order to all files,
so files with schema drift are read as whole text and parsed with column expressions instead.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    row_number,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from shelfline.errors import named_step
from shelfline.operators.joins import broadcast_if_small
from shelfline.schemas import RAW_FIELDS, to_ddl
from shelfline.sources.workspace import materialize

# Quotes inside quoted fields are escaped by doubling; leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_DELIVERY = {"seller": "string", "run_date": "date"}
_RECORD_NUMBER = "shiftleft(bigint(file_no - 1), 32) + line - header_line"

# Possessive quantifiers prevent recursion in Java's regex engine, regardless of field length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


class Deliveries(NamedTuple):
    """Raw ``listings`` from valid deliveries, and the ``seller``, ``run_date`` and bad ``file`` of rejected ones."""

    listings: DataFrame
    rejected: Sequence[Row] = ()


@named_step("read")
def read_deliveries(
    spark: SparkSession, folder: str, runs: Collection[date] = ()
) -> Deliveries:
    """Parse the files for ``runs`` (all runs by default) once, materializing the result in the shared folder.

    Each file has the 18 raw fields, optionally preceded by ``listing_id``. If that column is absent, IDs are
    generated per delivery in file name order. The entire delivery is rejected if any of its files has an
    unexpected header or a non-numeric ID, so a partial load never overwrites an earlier complete one.
    """
    cells = [f"cell_{index}" for index in range(len(RAW_FIELDS) + 1)]
    reader = spark.read.schema(to_ddl(dict.fromkeys(cells, "string") | _DELIVERY))
    lines = reader.options(**CSV_DIALECT | {"header": "false"}, multiLine="true").csv(
        folder
    )
    # Each file is read by a single task, so its line IDs are consecutive and the header has the lowest.
    file_lines = lines.withColumns(
        {"file": col("_metadata.file_path"), "seller": _seller_from_partition()}
    )
    file_lines = file_lines.filter(col("run_date").isin(*runs)) if runs else file_lines
    parsed = materialize(
        file_lines.withColumn("line", monotonically_increasing_id()), "deliveries"
    )

    def has_header(*names: str | None) -> Column:
        is_header = reduce(
            and_,
            (
                lower(cell).eqNullSafe(name)
                for cell, name in zip(cells, names, strict=True)
            ),
        )
        return F.min(when(is_header, col("line"))).eqNullSafe(F.min("line"))

    source_id = when(
        col(cells[0]).rlike("^-?[0-9]+$"), col(cells[0]).try_cast("bigint")
    )
    is_non_numeric = col(cells[0]).isNotNull() & source_id.isNull()
    files = parsed.groupBy(*_DELIVERY, "file").agg(
        F.min("line").alias("header_line"),
        (has_header("listing_id", *RAW_FIELDS) & (count_if(is_non_numeric) == 1)).alias(
            "has_ids"
        ),
        has_header(*RAW_FIELDS, None).alias("lacks_ids"),
    )
    delivery_window = Window.partitionBy(*_DELIVERY)
    bad_file = F.min(expr("if(has_ids or lacks_ids, null, file)")).over(delivery_window)
    checked_files = files.withColumns(
        {
            "bad_file": bad_file,
            "file_no": row_number().over(delivery_window.orderBy("file")),
        }
    )
    files = materialize(checked_files, "delivered-files")

    # Files are already unique, but without dropDuplicates the optimizer estimates the join size as a cross product.
    valid_files = (
        files.filter("bad_file is null")
        .select("file", "header_line", "has_ids", "file_no")
        .dropDuplicates(["file"])
    )
    records = parsed.join(broadcast_if_small(valid_files), "file").filter(
        "line > header_line"
    )
    listings = records.select(
        when(col("has_ids"), source_id)
        .otherwise(expr(_RECORD_NUMBER))
        .alias("listing_id"),
        *(
            expr(f"if(has_ids, cell_{index + 1}, cell_{index}) as {name}")
            for index, name in enumerate(RAW_FIELDS)
        ),
        *_DELIVERY,
    )
    rejected = files.filter("file = bad_file").selectExpr(
        *_DELIVERY, "substring_index(file, '/', -1) as file"
    )
    return Deliveries(listings, sorted(rejected.collect()))


@named_step("read")
def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's full text into one row. ``file_id`` is a hash of the seller, run date and file name."""
    files = spark.read.schema(to_ddl({"value": "string"} | _DELIVERY)).text(
        folder, wholetext=True
    )
    return files.select(
        xxhash64("seller", "run_date", "_metadata.file_name").alias("file_id"),
        _seller_from_partition().alias("seller"),
        "run_date",
        "_metadata.file_name",
        col("value").alias("csv_text"),
    )


def parse_file_headers(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``header`` (the file's column names) and ``records`` (its data record count)."""
    count = greatest(
        regexp_count(_csv_text_without_bom(), lit(_RECORD_PATTERN)) - 1, lit(0)
    )
    return files.withColumns(
        {"header": header(), "records": count.cast("bigint")}
    ).drop("csv_text")


def parse_file_records(files: DataFrame) -> DataFrame:
    """Return one row per data record with the file's other columns, ``record_no``, ``ragged`` and the 18 raw fields.

    Fields are resolved by header name in each file. Missing columns and empty fields are null. A record is
    ragged if its field count differs from the header's.
    """
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in RAW_FIELDS
    )
    return (
        files.withColumn("header", header())
        .withColumns(
            {"width": size("header"), "positions": expr(f"array({positions})")}
        )
        .select(
            "*",
            posexplode(
                regexp_extract_all(_csv_text_without_bom(), lit(_RECORD_PATTERN), 0)
            ).alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .withColumn("fields", _split_fields(col("record")))
        .selectExpr(
            *passthrough_columns,
            "bigint(record_no) as record_no",
            "size(fields) != width as ragged",
            *(
                f"nullif(get(fields, positions[{index}]), '') as {name}"
                for index, name in enumerate(RAW_FIELDS)
            ),
        )
    )


def header() -> Column:
    """Parse the column names from ``csv_text``, returning an empty array for a file without records."""
    return coalesce(
        _split_fields(regexp_substr(_csv_text_without_bom(), lit(_RECORD_PATTERN))),
        array(),
    )


def _csv_text_without_bom() -> Column:
    return regexp_replace("csv_text", "^\ufeff", "")


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)

    tokens = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(tokens, unquote)).otherwise(
        split(record, ",")
    )


def _seller_from_partition() -> Column:
    """Return the ``seller`` partition value, restoring the empty string that Spark reads as null."""
    return coalesce("seller", lit(""))
