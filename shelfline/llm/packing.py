"""Pack tokenized documents into training sequences with little padding.

:func:`tokenize_and_split` splits documents into tokenized pieces, :func:`pack` assigns each piece a sequence and
offset, and :func:`assemble_sequences` concatenates the pieces into sequences. Token IDs are stored as binary arrays
of little-endian uint32 values, the layout that data loaders memory-map.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sqrt,
    struct,
    xxhash64,
)

from shelfline.llm.arrays import (
    segment_offsets,
    segment_positions,
    segment_ids,
    from_byte_buffers,
)
from shelfline.llm.batches import map_batches, create_local_dataframe
from shelfline.llm.columns import text_or_empty
from shelfline.llm.packing_plan import PackingPattern, plan_sequences
from shelfline.llm.tokenizer import ID_TYPE, SharedEncoder
from shelfline.sources.workspace import materialize

CONTEXT_LENGTH = 4096

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split every ``window`` tokens. Shorter texts are not split.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and ``ids``.
    Null or empty text yields one piece containing only ``eos_id``. Rows with a null or duplicate ``doc_id`` each
    yield their own pieces. Other columns are ignored.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        token_ids, token_counts = encoder.get().encode_texts(texts)
        token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id)
        doc_lengths = token_counts + 1
        piece_counts = -(-doc_lengths // window)
        rows = segment_ids(piece_counts)
        starts = segment_positions(piece_counts) * window
        lengths = np.minimum(window, doc_lengths[rows] - starts)
        return (
            doc_ids.take(rows),
            starts,
            lengths,
            doc_lengths[rows],
            from_byte_buffers(token_ids, segment_offsets(lengths)),
        )

    return map_batches(
        docs.select("doc_id", text_or_empty()), tokenize_batch, _PIECE_SCHEMA
    )


def pack(pieces: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 3) -> DataFrame:
    """Pack rows by ``length``, adding or replacing ``sequence_id`` and ``offset`` (both contiguous from 0).

    Non-negative least squares determines how many sequences use each combination of up to ``depth`` lengths, and
    pieces left over after rounding are packed greedily. Only the length histogram is collected to the driver; both
    it and the broadcast plan are bounded in size by ``window``. Ties are broken by row hash, so the result does not
    depend on input order or partitioning. Duplicate rows each get their own slot, and empty input returns no rows.
    Raises ``ValueError`` if any length is null or outside the range 1 to ``window``.
    """
    spark = pieces.sparkSession
    wrapped = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("piece")
    )
    materialized = materialize(wrapped.withColumn("tie", xxhash64("piece")), "pieces")
    histogram = dict(materialized.groupBy("length").count().collect())
    if not all(length in range(1, window + 1) for length in histogram):
        raise ValueError(f"every piece must have a length of 1 to {window}")

    nnls_patterns, residual_patterns = plan_sequences(histogram, window, depth)
    slots = broadcast(
        create_local_dataframe(
            spark,
            list(_allocate_slots([*nnls_patterns, *residual_patterns])),
            _SLOT_SCHEMA,
        )
    )
    length_counts = broadcast(
        create_local_dataframe(
            spark, list(histogram.items()), "length long, total long"
        )
    )
    assigned = (
        _rank_pieces(materialized.join(length_counts, "length"))
        .join(slots, "length")
        .filter("rank between first_rank and last_rank")
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length as offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``window`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids, window * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", padded_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id as doc_ids", "pieces.length as lengths"
    )


def _allocate_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple]:
    """Allocate consecutive rank ranges per length to each pattern, yielding rows that match ``_SLOT_SCHEMA``."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in pieces.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * repeats
            yield length, first_rank, next_rank[length] - 1, count, sequence_id, offset
            offset += length * count
        sequence_id += repeats


def _rank_pieces(pieces: DataFrame) -> DataFrame:
    """Rank the n pieces of each length from 0, salting them into about sqrt(n) window partitions to limit skew."""
    salted = pieces.withColumn("lane", pmod("tie", ceil(sqrt("total"))))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    partition_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("tie")) - 1
    )
    return salted.join(partition_offsets, ["length", "lane"]).withColumn(
        "rank", col("earlier") + local_rank
    )
