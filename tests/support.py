"""Helpers shared by the tests."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.cleaning.registry import Registry
from shelfline.definitions import SqlDefinitions
from shelfline.schemas import INPUT_TABLES, to_ddl
from shelfline.sources.csv_files import CSV_DIALECT


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_in_duckdb(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the input tables in ``folder`` registered as views."""
    # Import locally: a module-level reference would outlive Spark's callback threads, which DuckDB reports as a leak on exit.
    import duckdb

    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            connection.sql(
                f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, folder: str) -> pa.Table:
    """Run the named SQL definition against the tables in ``folder``."""
    return run_in_duckdb(SqlDefinitions().statement(name), folder)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so using it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    dtype: str = "string",
) -> dict:
    """Apply a column function to each input value and return a mapping from input to result."""
    input_df = make_df(spark, f"value {dtype}", [(value,) for value in inputs])
    return dict(
        collect_sorted_rows(
            input_df.select("value", function(col("value")).alias("result"))
        )
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_input_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling omitted columns with null."""
    columns = INPUT_TABLES[name]
    return make_df(
        spark, to_ddl(columns), [tuple(map(row.get, columns)) for row in rows]
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write every input table to ``folder`` with the given rows; unspecified tables are empty."""
    for name, columns in INPUT_TABLES.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), arrow_schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_csv_deliveries(raw_df: DataFrame, folder: Path) -> None:
    """Write raw listings as the CSV deliveries that the batch load reads."""
    raw_df.write.mode("append").options(**CSV_DIALECT).partitionBy(
        "seller", "run_date"
    ).csv(str(folder))


def make_registry(
    spark: SparkSession, **tables: Iterable[Mapping[str, object]]
) -> Registry:
    """Create a registry with the given rows per table; unspecified tables are empty."""
    return Registry(lambda name: make_input_table(spark, name, tables.get(name, [])))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_timestamp(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _normalize_timestamp(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    ]


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
