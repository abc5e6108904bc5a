"""Readers for a data folder's input tables, each stored as ``<name>.parquet`` (a single file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.layout import repartition_if_small
from shelfline.schemas import INPUT_TABLES, to_ddl
from shelfline.sources.folders import Folder
from shelfline.sources.tables import empty_table
from shelfline.sources.topic import FILE_EXPIRY_DISABLED_OPTIONS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job.

    A missing prediction cache is read as an empty table.
    """
    if (
        name == "prediction_cache"
        and f"{name}.parquet" not in Folder(spark, data_dir).names()
    ):
        return empty_table(spark, INPUT_TABLES[name])
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings, repartitioning small inputs to parallelize expensive per-row processing."""
    return repartition_if_small(
        read_input(spark, data_dir, "raw_listings"), "listing_id"
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a message table as a stream, starting from the beginning."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name])).options(
        **FILE_EXPIRY_DISABLED_OPTIONS
    )
    # The braces turn the path into a glob, which is the only way the file source accepts a single file.
    messages = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return repartition_if_small(
        messages, "message_id", sized_like=read_input(spark, data_dir, name)
    )
