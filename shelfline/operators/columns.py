"""Helpers for adding columns to wide or expensive query plans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Predicate pushdown through a projection inlines the expression into the filter, which evaluates it twice.
    Spark cannot push the filter below a generator.
    """
    return df.withColumn(name, explode(array(value)))
