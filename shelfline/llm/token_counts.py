"""Count tokens from the piece count of each distinct pre-token, without encoding whole documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
)

from shelfline.llm.arrays import index_in, segment_offsets, segment_ids, segment_sums
from shelfline.llm.batches import map_batches
from shelfline.llm.columns import split_frequent, text_or_empty
from shelfline.llm.tokenizer import SharedEncoder, pre_tokens
from shelfline.sources.workspace import materialize

_PARTIAL_COUNT_SCHEMA = (
    "doc_id long, n_bytes long, common_tokens long, rare map<string, int>"
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_broadcast: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using the given ``tokenizers`` file.

    Pieces are counted once for each distinct pre-token of the corpus, joined to the documents' pre-token
    frequencies and summed. Up to ``max_broadcast`` of the most frequent pre-tokens are broadcast and joined map-side.
    They are the hot keys and most of the rows, so the shuffle join on the rest is small and not skewed.

    Null texts are treated as empty: no bytes and no tokens. Rows with a null or duplicate ``doc_id`` are counted
    independently, other columns are ignored, and an empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    vocabulary = materialize(piece_counts(texts, tokenizer_file), "piece-counts")
    common, rare = split_frequent(vocabulary, "frequency", max_broadcast)
    partial_counts = materialize(
        _compute_partial_counts(texts, common).withColumn(
            "row", monotonically_increasing_id()
        ),
        "pre-tokens",
    )

    rare_counts = partial_counts.select(
        "row", explode("rare").alias("pre_token", "uses")
    )
    rare_totals = (
        rare_counts.join(rare, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("uses") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return partial_counts.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def piece_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct ``pre_token`` in the texts, with its ``frequency`` and its number of ``pieces``."""
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)

    def count_pieces(words: pa.Array, frequencies: pa.Array) -> tuple:
        return words, frequencies, encoder.get().encode_words(words)[1]

    counts = map_batches(
        docs.select(text_or_empty()),
        lambda texts: pre_tokens(texts).frequencies(),
        "word string, n long",
    )
    return map_batches(
        counts.groupBy("word").sum("n"),
        count_pieces,
        "pre_token string, frequency long, pieces long",
    )


def _compute_partial_counts(texts: DataFrame, common: DataFrame) -> DataFrame:
    """For each text, compute the token count of its common pre-tokens and the frequencies of its rare ones."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        common.select("pre_token", "pieces").toArrow().combine_chunks()
    )

    def count_batch(doc_ids: pa.Array, batch: pa.Array) -> tuple:
        words, (common_words, common_pieces) = (
            pre_tokens(batch),
            broadcast.value.columns,
        )
        indices = index_in(words.vocabulary, common_words.combine_chunks())[words.codes]
        common_tokens = segment_sums(
            np.append(common_pieces.to_numpy(), 0)[indices], words.counts
        )
        pairs, counts = np.unique(
            (segment_ids(words.counts) << 32 | words.codes)[indices < 0],
            return_counts=True,
        )
        offsets = segment_offsets(np.bincount(pairs >> 32, minlength=len(batch)))
        rare = pa.MapArray.from_arrays(
            offsets, words.vocabulary.take(pairs & 0xFFFFFFFF), counts.astype(np.int32)
        )
        return doc_ids, pc.binary_length(batch), common_tokens, rare

    return map_batches(texts, count_batch, _PARTIAL_COUNT_SCHEMA)
