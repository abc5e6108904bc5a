"""Streaming load: ingest one topic into the bronze and staging tables through independent sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from shelfline.cleaning.cleaner import Cleaner
from shelfline.plans.lake import Lake
from shelfline.settings import Clock
from shelfline.streaming.ingest import bronze_sink, silver_sink
from shelfline.streaming.runner import drain


def load_stream(
    decoded_df: DataFrame,
    lake: Lake,
    cleaner: Cleaner,
    runner: Callable[..., None] = drain,
    clock: Clock | None = None,
) -> DataFrame:
    """Write the stream to both tables and return a per-seller summary of their contents.

    ``runner`` determines when to stop: :func:`drain` or :func:`run_until_idle`. Both sinks checkpoint to
    the lake, so the next run resumes from there. With a ``clock``, ``now`` is evaluated per micro-batch.
    """
    bronze = bronze_sink(decoded_df, lake.folder("bronze"))
    silver = silver_sink(
        decoded_df, lake.folder("silver"), lake.staging, cleaner, clock
    )
    runner(bronze, silver)
    bronze_df = bronze.read().select("seller", "decoded", "broker_time")
    combined_df = bronze_df.unionByName(
        silver.read().select("seller"), allowMissingColumns=True
    )
    return combined_df.groupBy("seller").agg(
        count("decoded").alias("bronze_rows"),
        count_if(~col("decoded")).alias("undecoded_rows"),
        count_if(isnull("decoded")).alias("silver_rows"),
        F.max("broker_time").alias("last_broker_time"),
    )
