"""Tests for CSV and Avro round trips and malformed record detection."""

import csv
import io
import random
from datetime import UTC, datetime

import pytest

from shelfline.schemas import RAW_FIELDS
from shelfline.sources import csv_files, topic
from shelfline.sources.inputs import read_input
from shelfline.streaming.queries import stream_decode_avro
from tests.odd_rows import TEXTS
from tests.support import data_dir, make_df, collect_sorted_rows, make_input_table


def test_csv_fields_are_mapped_by_header_name(spark):
    rng, files, expected = random.Random(3), [], []
    for file_id in range(40):
        header = rng.sample([*RAW_FIELDS, "", "colour"], rng.randint(2, 20))
        records = [
            rng.choices(
                [*TEXTS, '"', "a\r\nb"], k=len(header) + rng.choice([0, 0, -1, 2])
            )
            for _ in range(5)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows([header, [], *records])
        files.append((file_id, rng.choice(["", "\ufeff"]) + buffer.getvalue()))
        for record_no, record in enumerate(records, start=1):
            fields = dict(zip(header, record, strict=False))
            expected.append(
                (
                    file_id,
                    record_no,
                    len(record) != len(header),
                    *(fields.get(n) or None for n in RAW_FIELDS),
                )
            )
    assert (
        collect_sorted_rows(
            csv_files.parse_file_records(
                make_df(spark, "file_id bigint, csv_text string", files)
            )
        )
        == expected
    )


def test_large_csv_field_is_not_truncated(spark):
    title = 'a "b",\n' * 150_000
    files = make_df(
        spark, "csv_text string", [('title\n"' + title.replace('"', '""') + '"',)]
    )
    assert csv_files.parse_file_records(files).first().title == title


def avro_long(value: int) -> bytes:
    remaining = (value << 1) ^ (value >> 63)
    octets = []
    while remaining >= 0x80:
        remaining, low_bits = divmod(remaining, 0x80)
        octets.append(low_bits | 0x80)
    return bytes([*octets, remaining])


def avro_record(values) -> bytes:
    fields = [None if value is None else value.encode() for value in values]
    return b"".join(
        avro_long(0) if field is None else avro_long(1) + avro_long(len(field)) + field
        for field in fields
    )


def decoded_avro(spark, payloads):
    messages = [
        {"message_id": index, "payload": payload}
        for index, payload in enumerate(payloads)
    ]
    decoded_df = topic.decode(
        make_input_table(spark, "avro_messages", messages), "avro"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            decoded_df.select("message_id", "decoded", "rejected_payload", *RAW_FIELDS)
        )
    ]


def test_avro_records_round_trip(spark):
    rng = random.Random(5)
    records = [rng.choices([*TEXTS, None, "x" * 20_000], k=18) for _ in range(200)] + [
        [None] * 18
    ]
    payloads = [
        avro_record(record) + rng.choice([b"", b"\xfftrailing"]) for record in records
    ]
    assert decoded_avro(spark, payloads) == [
        (True, None, *record) for record in records
    ]


def test_malformed_avro_payloads_are_quarantined(spark):
    # Deliberately corrupt: truncation at every offset, invalid union index, negative and huge lengths, unterminated varint.
    valid_payload = avro_record(["rice" * 40, *[None] * 16, "5"])
    null_fields = avro_record([None] * 17)
    payloads = [
        None,
        *(valid_payload[:length] for length in range(len(valid_payload))),
        avro_long(2) + null_fields,
        b"\xff" * 40,
    ]
    payloads += [
        avro_long(1) + avro_long(length) + null_fields for length in (-1, 2**62)
    ]
    assert decoded_avro(spark, payloads) == [
        (False, payload, *[None] * 18) for payload in payloads
    ]


def test_decoded_avro_stream_reencodes_to_original_payloads(spark):
    folder = data_dir("sf0.01")
    messages_by_id = {
        row.message_id: row
        for row in read_input(spark, folder, "avro_messages").collect()
    }
    bronze_rows = stream_decode_avro(spark, folder).collect()
    assert sorted(row.message_id for row in bronze_rows) == sorted(messages_by_id)
    assert (
        0.95 * len(messages_by_id)
        < sum(row.decoded for row in bronze_rows)
        < len(messages_by_id)
    )
    for row in bronze_rows:
        message = messages_by_id[row.message_id]
        assert row.seller == (
            None if message.message_key is None else message.message_key.decode()
        )
        assert not row.decoded or message.payload.startswith(
            avro_record(row[name] for name in RAW_FIELDS)
        )


def test_kafka_message_ids_are_unique_and_increasing_within_partition(spark):
    arrival_time = datetime(2027, 1, 1, tzinfo=UTC)
    partition_offsets = [(0, 7), (1, 7), (0, 8)]
    records = [
        ("متجر".encode(), b'{"title": "%d"}' % title, *partition_offset, arrival_time)
        for title, partition_offset in enumerate(partition_offsets)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    decoded_df = topic.decode(topic.from_kafka_records(make_df(spark, schema, records)))
    sorted_rows = [
        row[1:]
        for row in collect_sorted_rows(
            decoded_df.select("message_id", "seller", "title")
        )
    ]
    assert sorted_rows == [("متجر", "0"), ("متجر", "1"), ("متجر", "2")]
    assert decoded_df.select("message_id").distinct().count() == 3


def test_decode_rejects_unknown_encoding(spark):
    with pytest.raises(ValueError, match="unknown encoding"):
        topic.decode(make_input_table(spark, "listing_messages", []), "xml")
