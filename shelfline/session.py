"""SparkSession configuration tuned for these jobs. They also run on any other Spark 4 session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The cleaning pipeline generates more classes than the default codegen cache holds, and artifact isolation
    # gives each streaming query its own cache. Either would force every batch to recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "shelfline", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or start a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's to set."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | dict(overrides or {}))
        .getOrCreate()
    )
