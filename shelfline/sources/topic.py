"""The listing topic. A message has ``message_id``, ``message_key`` (the seller), ``payload`` and ``broker_time``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.functions.json import parse_object
from shelfline.operators.columns import with_column_computed_once
from shelfline.schemas import INPUT_TABLES, RAW_FIELDS, to_ddl
from shelfline.sources import avro

ENCODINGS = ("json", "avro")

# Split a large backlog into batches of this size, so a failure reprocesses only one batch.
MESSAGES_PER_BATCH = 100_000_000

# A high-volume seller skews one Kafka partition, which must be split across multiple tasks.
MESSAGES_PER_TASK = 200_000

# By default, the file source silently skips files modified more than a week before the newest file.
FILE_EXPIRY_DISABLED_OPTIONS = {"maxFileAge": "3650000d"}

# Maximum number of Kafka partitions that message ids can encode.
_MAX_PARTITIONS = 1 << 16


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe from the earliest offset. Requires Spark's Kafka connector; pass SASL settings in ``options``."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
        "maxRecordsPerPartition": MESSAGES_PER_TASK,
    }
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**defaults | dict(options or {}))
        .load()
    )


def read_message_files(
    spark: SparkSession,
    folder: str,
    encoding: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a folder, such as a topic archive."""
    columns = INPUT_TABLES[
        "avro_messages" if encoding == "avro" else "listing_messages"
    ]
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(**FILE_EXPIRY_DISABLED_OPTIONS | dict(options or {}))
        .parquet(folder)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to messages. A seller's messages share a partition, so their ids increase in arrival order."""
    return records.selectExpr(
        f"`offset` * {_MAX_PARTITIONS} + `partition` as message_id",
        "`key` as message_key",
        "`value` as payload",
        "`timestamp` as broker_time",
    )


def decode(messages: DataFrame, encoding: str = "json") -> DataFrame:
    """Decode messages into the bronze schema: id, ``seller``, broker time, ``decoded`` and the 18 raw fields.

    If a payload cannot be decoded, all raw fields are null and the payload is preserved in ``rejected_payload``.
    """
    if encoding not in ENCODINGS:
        raise ValueError(
            f"unknown encoding {encoding!r}; choose from {', '.join(ENCODINGS)}"
        )
    payload = col("payload")
    if encoding == "avro":
        record = avro.parse_record(payload, RAW_FIELDS)
    else:
        record = parse_object(payload.cast("string"), RAW_FIELDS)
    return with_column_computed_once(messages, "record", record).selectExpr(
        "message_id",
        "string(message_key) as seller",
        "broker_time",
        "record is not null as decoded",
        *(f"record.{name}" for name in RAW_FIELDS),
        "if(record is null, payload, null) as rejected_payload",
    )


def usable(decoded: DataFrame) -> DataFrame:
    """Filter to messages that can be cleaned: successfully decoded, with a non-null, non-empty seller."""
    return decoded.filter("decoded and seller != ''").drop(
        "decoded", "rejected_payload"
    )
