"""Decoder for raw Avro binary records whose fields are all ``["null", "string"]`` unions.

Avoids the optional package that Spark's ``from_avro`` requires. NumPy computes the field offsets one Arrow
batch at a time and the JVM extracts the substrings, so no string data is serialized back from Python.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct, substr, when

_NULL_BRANCH, _STRING_BRANCH = 0, 1


def parse_record(payload: Column, fields: Sequence[str]) -> Column:
    """Decode ``payload`` into a struct of ``fields``, or null if any is malformed. Trailing bytes are ignored."""

    @arrow_udf("array<int>")
    def locate(payloads: pa.Array) -> pa.Array:
        return locate_fields(payloads, len(fields))

    spans = locate(payload)
    field_columns = [
        make_valid_utf8(
            substr(payload, spans[2 * index], spans[2 * index + 1]).cast("string")
        ).alias(name)
        for index, name in enumerate(fields)
    ]
    return when(spans.isNotNull(), struct(*field_columns))


def locate_fields(payloads: pa.Array, field_count: int) -> pa.Array:
    """Return a flat list per payload of each field's 1-based start and length. Null fields have a null length.

    The whole list is null if the payload is truncated, or has an invalid union branch index or a negative length.
    """
    filled = payloads.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)
    begin, end = offsets[:-1], offsets[1:]
    cursor, is_valid = begin.copy(), np.ones(len(filled), bool)

    def read_longs(row_mask: np.ndarray) -> np.ndarray:
        """Read one zigzag varint per row selected by ``row_mask``. Unselected and truncated rows get -1."""
        values = np.zeros(len(filled), np.uint64)
        complete = np.zeros(len(filled), bool)
        rows = np.flatnonzero(row_mask)
        for shift in range(0, 64, 7):
            rows = rows[cursor[rows] < end[rows]]
            octets = data[cursor[rows]]
            cursor[rows] += 1
            values[rows] |= (octets & 0x7F).astype(np.uint64) << shift
            complete[rows[octets < 0x80]] = True
            rows = rows[octets >= 0x80]
        return np.where(
            complete & (values % 2 == 0), (values >> 1).astype(np.int64), -1
        )

    spans = np.empty((len(filled), field_count, 2), np.int32)
    for field in range(field_count):
        branch = read_longs(is_valid)
        length = read_longs(branch == _STRING_BRANCH)
        is_string = (length >= 0) & (length <= end - cursor)
        is_valid &= is_string | (branch == _NULL_BRANCH)
        spans[:, field, 0], spans[:, field, 1] = cursor - begin + 1, np.where(
            is_string, length, -1
        )
        cursor += np.where(is_string, length, 0)

    flat = spans.ravel()
    row_starts = np.arange(len(filled) + 1, dtype=np.int32) * 2 * field_count
    return pa.ListArray.from_arrays(
        row_starts, pa.array(flat, mask=flat < 0), mask=pa.array(~is_valid)
    )


# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
