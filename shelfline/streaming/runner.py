"""Helpers for starting and stopping streaming queries."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TRIGGER_INTERVAL = timedelta(minutes=3)
IDLE_TIMEOUT = timedelta(minutes=10)
POLL_INTERVAL = timedelta(seconds=30)

# These jobs accept arbitrarily late messages, so their state never expires and must be kept off the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """A streaming query that is ready to start, paired with a reader for its output table.

    Each sink has its own checkpoint location, so it resumes independently. ``defaults`` are Spark
    configs applied to the query unless they are already set on the session.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    defaults: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query. It copies the session config at startup, so the defaults are only set temporarily."""
        unset_keys = [
            key for key in self.defaults if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, self.defaults[key])
            return self.writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


def checkpointed_writer(
    stream: DataFrame, folder: str, mode: str = "append"
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``folder``."""
    return stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/progress"
    )


def file_sink(
    stream: DataFrame, folder: str, *partition_by: str, file_format: str = "parquet"
) -> Sink:
    """Append to ``<folder>/table`` using Spark's file sink, whose metadata log provides exactly-once output."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    writer = (
        checkpointed_writer(stream, folder)
        .format(file_format)
        .partitionBy(*partition_by)
        .option("path", path)
    )

    def read() -> DataFrame:
        return (
            spark.read.schema(stream.schema)
            .load(path, file_format)
            .selectExpr(*stream.columns)
        )

    return Sink(spark, writer, read)


@contextmanager
def reusable(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a stateless micro-batch for multiple actions and enable adaptive query execution, as in a batch job."""
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _running_queries(
    sinks: Sequence[Sink], **trigger: str | bool
) -> Iterator[list[StreamingQuery]]:
    with ExitStack() as stack:
        queries = []
        for sink in sinks:
            queries.append(sink.start(**trigger))
            stack.callback(queries[-1].stop)
        yield queries


def drain(*sinks: Sink) -> None:
    """Process all available messages, then stop. A failed batch raises and is retried on the next start."""
    with _running_queries(sinks, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


def run_until_idle(
    *sinks: Sink,
    every: timedelta = TRIGGER_INTERVAL,
    idle: timedelta = IDLE_TIMEOUT,
    poll: timedelta = POLL_INTERVAL,
) -> None:
    """Run the queries with trigger interval ``every`` until all have been inactive for the ``idle`` timeout."""
    with _running_queries(
        sinks, processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    ) as queries:
        last_offsets, idle_since = None, time.monotonic()
        while time.monotonic() - idle_since < idle.total_seconds():
            time.sleep(poll.total_seconds())
            for query in queries:
                if error := query.exception():
                    raise error
            offsets = [
                query.lastProgress and query.lastProgress.sources[0].endOffset
                for query in queries
            ]
            if offsets != last_offsets or any(
                query.status["isDataAvailable"] for query in queries
            ):
                last_offsets, idle_since = offsets, time.monotonic()
