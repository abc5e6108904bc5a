"""Run NumPy and Arrow code on DataFrame batches with bounded memory.

A batch function takes one Arrow array per input column and returns one array or list per output column.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.columns import with_struct_fields

type BatchFunction = Callable[..., Sequence]
type PartitionFunction = Callable[[Iterator[list[pa.Array]]], Iterator[Sequence]]

# Tokenization uses about 20x the text size in memory, so limit batches by bytes as well as by row count.
BATCH_BYTES = 4 << 20


def map_batches(df: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply ``function`` to each batch of ``df``. It may return any number of rows."""
    return map_partitions(df, lambda batches: starmap(function, batches), schema)


def map_partitions(
    df: DataFrame, function: PartitionFunction, schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but ``function`` iterates over all batches in a partition, so it can keep state."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batch.columns for batch in batches):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.toDF(*(f"input_{index}" for index in range(len(df.columns)))).mapInArrow(
        process_partition, schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], function: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``function`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _to_record_batch(
                function(*(column.combine_chunks() for column in group.columns)),
                arrow_schema,
            )
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_batch_columns(
    df: DataFrame, inputs: Sequence[Column], function: BatchFunction, schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``function`` to ``inputs``, one output row per input row."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    @arrow_udf(schema)
    def process_batch(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(function(*columns), arrow_schema).to_struct_array()

    return with_struct_fields(df, process_batch(*inputs))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    arrow_schema = _prepare_arrow_schema(spark, schema)
    columns = [[row[index] for row in rows] for index in range(len(arrow_schema))]
    return spark.createDataFrame(
        pa.table(_to_record_batch(columns, arrow_schema)), schema
    )


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
