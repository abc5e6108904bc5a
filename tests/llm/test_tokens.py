"""Tests for token counting and sequence packing, using the tokenizer library on full texts as the reference."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from shelfline.llm import queries
from shelfline.llm.packing import assemble_sequences, tokenize_and_split, pack
from shelfline.llm.packing_plan import combinations, plan_sequences, solve_repeats
from shelfline.llm.queries import COUNTING_TOKENIZER, END_ID, PACKING_TOKENIZER
from shelfline.llm.token_counts import count_tokens
from shelfline.llm.tokenizer import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import data_dir, make_df, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0.,!'sAz1é",
    *map(chr, (0x301, 0x180E, 0x2003, 0x2028, 0x3000)),
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(library(name).to_str())


def reference_token_ids(text: str | None, name: str) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    ids, counts = encoder(name).encode_texts(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_encoder_rejects_unsupported_pre_tokenizer():
    tokenizer = Tokenizer.from_str(library(COUNTING_TOKENIZER).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="does not cut"):
        Encoder(tokenizer.to_str())


@pytest.mark.parametrize("max_broadcast", [0, 50, 10**6])
def test_token_counts_are_independent_of_broadcast_limit(spark, max_broadcast):
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
        COUNTING_TOKENIZER,
        max_broadcast,
    )
    expected = [
        (
            id_,
            len((text or "").encode()),
            len(reference_token_ids(text, COUNTING_TOKENIZER)),
        )
        for id_, text in EDGE_CASE_ROWS
    ]
    assert Counter(collect_sorted_rows(counts_df)) == Counter(expected)


def test_sample_document_token_counts_match_reference(spark):
    texts = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    expected = [
        (id_, len(text.encode()), len(reference_token_ids(text, COUNTING_TOKENIZER)))
        for id_, text in texts
    ]
    counts_df = queries.document_token_counts(spark, data_dir("sf0.001"))
    assert (
        counts_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (*row, row[2] > 512) for row in expected
    )


def test_enumerates_all_combinations_up_to_max_depth():
    assert list(combinations(6, 3)) == [
        (0, 0, 6),
        (0, 1, 5),
        (0, 2, 4),
        (0, 3, 3),
        (1, 1, 4),
        (1, 2, 3),
        (2, 2, 2),
    ]


def test_solve_repeats_satisfies_least_squares_optimality_conditions():
    candidates = np.array(list(combinations(24, 3)))
    demand = np.r_[0, np.random.default_rng(1).integers(0, 900, 24)]
    repeats = solve_repeats(candidates, demand.astype(float))
    matrix = np.array(
        [np.bincount(candidate, minlength=25)[1:] for candidate in candidates]
    )
    neg_gradient = matrix @ (demand[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )


def test_least_squares_finds_perfect_packing_missed_by_greedy_step():
    solved, residual = plan_sequences({4: 1000, 3: 2000}, window=10)
    assert (solved, residual) == ([({3: 2, 4: 1}, 1000)], [])


@pytest.mark.parametrize("window", [1, 7, 100, 1000])
def test_plan_uses_each_piece_exactly_once(window):
    rng = random.Random(window)
    histogram = {rng.randint(1, window): rng.choice([1, 3, 10**10]) for _ in range(60)}
    planned_counts = Counter()
    for pieces, repeats in sum(plan_sequences(histogram, window), []):
        assert repeats > 0 and sum(pieces.elements()) <= window
        planned_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert planned_counts == histogram


def packed_sequence_lengths(placements: list[tuple], window: int) -> list[int]:
    """Return each sequence's length from (sequence_id, offset, length) placements, asserting they are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return list(sequence_lengths.values())


def test_sample_documents_are_packed_losslessly_with_high_utilization(spark):
    packed = queries.packed_pieces(spark, data_dir("sf0.01")).toArrow()
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        ids = np.array([*reference_token_ids(text, PACKING_TOKENIZER), END_ID], "<u4")
        for start in range(0, len(ids), 4096):
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece := ids[start : start + 4096]),
                    zlib.crc32(piece),
                    len(ids),
                )
            )
    assert collect_sorted_rows(packed.select(range(5))) == sorted(expected)
    assert (
        np.mean(
            packed_sequence_lengths(
                collect_sorted_rows(packed.select(["sequence_id", "offset", "length"])),
                4096,
            )
        )
        > 0.99 * 4096
    )


def test_edge_case_documents_round_trip_through_assembled_sequences(spark):
    window, pad_id = 512, 2**32 - 1
    pieces = tokenize_and_split(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
        PACKING_TOKENIZER,
        END_ID,
        window,
    )
    actual = Counter()
    for _, data, doc_ids, lengths in assemble_sequences(
        pack(pieces, window), pad_id, window
    ).collect():
        *parts, padding = np.split(np.frombuffer(data, "<u4"), np.cumsum(lengths))
        assert padding.tolist() == [pad_id] * (window - sum(lengths))
        actual.update(
            zip(doc_ids, (tuple(part.tolist()) for part in parts), strict=True)
        )
    tokenized = [
        (doc_id, (*reference_token_ids(text, PACKING_TOKENIZER), END_ID))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (id_, ids[start : start + window])
        for id_, ids in tokenized
        for start in range(0, len(ids), window)
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = with_clashing_columns(spark.range(9000)).drop("length")
    pieces = pieces.selectExpr("*", "if(id % 3 = 0, 21, 1 + id % 64) as length")
    columns = "sequence_id", "offset", "length", "id"
    baseline, repartitioned = (
        collect_sorted_rows(pack(pieces.repartition(count), 64).select(*columns))
        for count in (1, 5)
    )
    assert baseline == repartitioned
    assert sum(packed_sequence_lengths([row[:3] for row in baseline], 64)) == sum(
        row[2] for row in baseline
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length of 1 to 8"):
        pack(make_df(spark, "length long", [(length,)]), window=8)


def test_empty_input_produces_no_counts_or_pieces(spark):
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, COUNTING_TOKENIZER).isEmpty()
    assert pack(tokenize_and_split(empty_df, PACKING_TOKENIZER, END_ID)).isEmpty()
