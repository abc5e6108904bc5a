"""Tests for partitioning documents into shards balanced by byte size."""

import zlib
from collections import defaultdict

import pytest

from shelfline.llm import queries
from shelfline.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import data_dir, collect_sorted_rows


def shard_sizes(sharded_df) -> dict[int, int]:
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in collect_sorted_rows(
        sharded_df.select("shard", "slot", "size")
    ):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    return {shard: sum(doc_sizes) for shard, doc_sizes in sizes_by_shard.items()}


def test_splits_sample_documents_into_forty_balanced_shards(spark):
    sharded_df = queries.document_shards(spark, data_dir("sf0.1"))
    texts = [
        (doc_id, text.encode())
        for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.1")
    ]
    expected = sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == expected
    sizes = shard_sizes(sharded_df)
    mean_size = sum(sizes.values()) / 40
    max_doc_size = max(row[1] for row in expected)
    assert list(sizes) == list(range(40)) and all(
        abs(size - mean_size) <= max_doc_size for size in sizes.values()
    )


@pytest.mark.parametrize("samples_per_range", [1, 16])
def test_shards_stay_balanced_with_many_duplicates_and_sparse_sampling(
    spark, samples_per_range
):
    docs = spark.range(30_000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, repeat('x', 90), repeat(id, id % 9)) as text"
    )
    sharded_df = shard_documents(
        docs, 7, ranges_per_shard=40, samples_per_range=samples_per_range
    )
    sizes = shard_sizes(sharded_df)
    assert all(
        size == pytest.approx(sum(sizes.values()) / 7, rel=2 / 40)
        for size in sizes.values()
    )
    assert collect_sorted_rows(
        shard_documents(docs.repartition(5), 7, 40, samples_per_range)
    ) == collect_sorted_rows(sharded_df)


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    write_shards(shard_documents(docs, 40), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert shard_sizes(written_df).keys() <= set(range(40))
    assert collect_sorted_rows(
        written_df.drop("size", "shard", "slot")
    ) == collect_sorted_rows(docs)


def test_handles_empty_and_single_row_inputs(spark):
    assert shard_documents(documents(spark, []), 3).isEmpty()
    assert shard_sizes(shard_documents(documents(spark, [(None, None)]), 1)) == {0: 16}
