"""Exact medians that, unlike ``percentile``, avoid collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, rint

from shelfline.operators.joins import lookup

# Values within about 0.4 percent of each other share a bucket.
_BUCKETS_PER_E = 256


def exact_median(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute ``rows``, ``minimum``, ``median`` and ``maximum`` of a non-negative, non-null value per key.

    A log-scale histogram locates the median ranks. Only the distinct values in the one or
    two buckets containing those ranks are then sorted.
    """
    value_counts = df.groupBy(*keys, value.alias("value")).count()
    value_counts = value_counts.withColumn(
        "bucket", rint(log("value") * _BUCKETS_PER_E)
    )
    count = col("count")
    key_window = Window.partitionBy(*keys)
    contains_median_rank = (
        "before < rows div 2 + 1 and before + count >= (rows + 1) div 2"
    )

    histogram = value_counts.groupBy(*keys, "bucket").agg(
        F.sum(count).alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window_stats = {
        "before": F.sum(count).over(key_window.orderBy("bucket")) - count,
        "rows": F.sum(count).over(key_window),
        "minimum": F.min("low").over(key_window),
        "maximum": F.max("high").over(key_window),
    }
    median_buckets = (
        histogram.withColumns(window_stats)
        .filter(contains_median_rank)
        .select(*keys, "bucket", *window_stats)
    )

    cumulative_count = F.sum(count).over(
        Window.partitionBy(*keys, "bucket").orderBy("value")
    )
    return (
        lookup(value_counts, median_buckets, [*keys, "bucket"], how="inner")
        .withColumn("before", col("before") + cumulative_count - count)
        .filter(contains_median_rank)
        .groupBy(*keys, "rows", "minimum", "maximum")
        .agg(avg("value").alias("median"))
    )
