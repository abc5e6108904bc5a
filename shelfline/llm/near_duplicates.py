"""Near-duplicate document detection using ProbMinHash, LSH banding and exact verification.

1. Identical texts are collapsed into one ``node``, whose signature assigns it to one bucket per band.
2. The most central node of a bucket is its ``hub``, and all buckets with the same hub form a *candidate cluster*.
   Every candidate pair falls in some cluster, so a text is shuffled to a few clusters rather than once per pair.
3. Each cluster is verified in blocks of bounded size. A block emits one row per node rather than per pair. Nearly
   all clusters fit in a single block and need no further processing.
4. In larger clusters, nodes with too many unique shingles to reach the similarity threshold are pruned. The rest
   are verified in blocks that each include the hub and the most representative node, the ``anchor``.
5. Nodes still not linked to the anchor are unresolved and are compared against all other blocks of the cluster.

Bucket sizes are not capped, and a candidate is dropped only when a similarity bound rules it out. Step 4 runs in
linear time for large groups of near-duplicates and for passages quoted by many otherwise different texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shelfline.llm.arrays import segment_offsets, segment_sums
from shelfline.llm.batches import map_batches, map_groups
from shelfline.llm.columns import join_findings, row_key, text_digest, text_or_empty
from shelfline.llm.probminhash import (
    FLOAT_TOLERANCE,
    compute_band_keys,
    compute_signatures,
    group_similar_texts,
    extract_weighted_shingles,
)
from shelfline.operators.graph import connected_components
from shelfline.operators.joins import broadcast_if_small, lookup
from shelfline.sources.workspace import Store, materialize, scratch

# Each text counts as at least 1 / _TEXTS_PER_BLOCK of a block, which bounds the number of texts per block.
_TEXTS_PER_BLOCK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingles have a probability Jaccard similarity of at least ``threshold``.

    With the defaults, the LSH false negative rate is 3 in a million at the threshold and below 1 in a trillion at
    similarity 0.9. ``block_bytes`` sets how much text a task verifies at once and does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    block_bytes: int = 1 << 20


def assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add or replace ``class_id`` (the smallest ``doc_id`` in the duplicate class) and ``class_size`` on every row.

    A class is a connected component of the similarity graph. Matching ignores case and whitespace type. Texts shorter
    than a shingle must match in full. Null, empty and blank texts form one class. Duplicate rows count like any
    other duplicates. ``class_id`` is null only if every ``doc_id`` in the class is null. Empty input returns no rows.
    """
    joined, match_col = join_findings(docs, _find_duplicates(docs, similarity))
    class_id = col(match_col)["class_id"]
    class_size = col(match_col)["class_size"]
    columns = {
        "class_id": coalesce(class_id, "doc_id"),
        "class_size": coalesce(class_size, lit(1)),
    }
    return joined.withColumns(columns).drop(match_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` (nulls last) from each duplicate class, unchanged.

    Ties on ``doc_id`` are broken by text hash. Among rows with the same ID and text, an arbitrary one is kept.
    See :func:`assign_duplicate_classes` for how classes are defined.
    """
    duplicates = _find_duplicates(docs, similarity)
    joined, match_col = join_findings(docs, duplicates)
    is_canonical = col(match_col)["stays"]
    row_count = col(match_col)["repeats"]
    deduplicated = joined.filter(
        col(match_col).isNull() | (is_canonical & (row_count == 1))
    )
    if not duplicates.filter("stays and repeats > 1").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(is_canonical & (row_count > 1)).dropDuplicates([match_col])
        )
    return deduplicated.drop(match_col)


def _find_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each ``row_key`` in a class of two or more rows, with ``stays`` marking the canonical one."""
    with scratch(docs.sparkSession, "near-duplicates") as store:
        bucketed = store(_compute_lsh_buckets(docs, similarity))
        text_aggs = first("bytes").alias("bytes"), first("buckets").alias("buckets")
        nodes = store(
            bucketed.groupBy("node").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *text_aggs
            )
        )
        clusters = store(_build_candidate_clusters(nodes, store))
        candidate_keys = nodes.join(clusters, "node", "semi").select(
            row_key(col("node")).alias("row_key"), "node"
        )
        keyed_texts = docs.select(
            row_key(text_digest()).alias("row_key"), text_or_empty().alias("text")
        )
        texts = store(
            keyed_texts.join(broadcast_if_small(store(candidate_keys)), "row_key")
            .select("node", "text")
            .distinct()
        )
        components = connected_components(
            store(_link_similar_nodes(clusters, texts, similarity, store))
        )

        duplicate_nodes = (
            nodes.drop("buckets")
            .join(components, "node", "left")
            .filter("copies > 1 or component is not null")
        )
        members = store(
            duplicate_nodes.selectExpr(
                "node", "doc_id", "copies", "coalesce(component, node) as component"
            )
        )
        canonical_doc = F.min(struct(isnull("doc_id"), "doc_id", "node")).alias("first")
        classes = members.groupBy("component").agg(
            canonical_doc, F.sum("copies").alias("class_size")
        )
        node_classes = lookup(
            members.select("node", "component"), classes, ["component"]
        )
        row_counts = bucketed.groupBy("node", "doc_id").agg(count("*").alias("repeats"))
        row_classes = lookup(
            row_counts, node_classes, ["node"], how="inner"
        ).withColumn("row_key", row_key(col("node")))
        is_canonical = "node = first.node and doc_id <=> first.doc_id as stays"
        result = row_classes.selectExpr(
            "row_key", "first.doc_id as class_id", "class_size", "repeats", is_canonical
        )
        return materialize(result, "duplicates")


def _compute_lsh_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(doc_ids: pa.Array, digests: pa.Array, texts: pa.Array) -> tuple:
        encoded = texts.dictionary_encode()
        shingles = extract_weighted_shingles(
            encoded.dictionary, similarity.shingle_words
        )
        buckets = compute_band_keys(
            compute_signatures(shingles, similarity.bands * similarity.band_registers),
            similarity.bands,
        )
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets[encoded.indices.to_numpy()].ravel(), similarity.bands
        )
        return doc_ids, digests, pc.binary_length(texts), bucket_lists

    inputs = docs.select("doc_id", text_digest(), text_or_empty())
    return map_batches(
        inputs, hash_batch, "doc_id long, node binary, bytes long, buckets array<long>"
    )


def _build_candidate_clusters(nodes: DataFrame, store: Store) -> DataFrame:
    """Return ``hub``, ``node`` and ``bytes`` per cluster member. Centrality is the sum of a node's shared bucket sizes."""
    entries = nodes.select("node", "bytes", explode("buckets").alias("bucket"))
    shared_buckets = store(entries.groupBy("bucket").count().filter("count > 1"))
    members = store(entries.join(broadcast_if_small(shared_buckets), "bucket"))
    scored = members.join(
        members.groupBy("node").agg(F.sum("count").alias("centrality")), "node"
    )
    hubs = scored.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub")
    )
    return lookup(members, hubs, ["bucket"]).select("hub", "node", "bytes").distinct()


def _link_similar_nodes(
    clusters: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return (``node``, ``group``) edges, where all nodes in a group are verified to be in the same duplicate class."""
    large_clusters = store(
        clusters.groupBy("hub")
        .agg(_block_count(lit(True), similarity).alias("blocks"))
        .filter("blocks > 1")
    )
    tiles = clusters.join(broadcast_if_small(large_clusters), "hub", "anti").selectExpr(
        "hub", "node", "0L tile", "false anchor"
    )
    if large_clusters.isEmpty():
        return _verified(tiles, texts, similarity).select("node", "group")

    candidates = store(
        _prune_by_shingle_overlap(
            clusters.join(broadcast_if_small(large_clusters), "hub", "semi"),
            texts,
            similarity,
            store,
        )
    )
    anchor = F.max(struct("typicality", "node"))["node"].alias("typical")
    cluster_stats = store(
        candidates.groupBy("hub").agg(
            _block_count(lit(True), similarity).alias("blocks"), anchor
        )
    )
    block_ids_expr = "if(node in (hub, typical), sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    with_stats = candidates.join(broadcast_if_small(cluster_stats), "hub")
    tiles = tiles.union(
        with_stats.selectExpr(
            "hub", "node", f"explode({block_ids_expr})", "node = typical"
        )
    )
    groups = store(_verified(tiles, texts, similarity))
    cross_block_groups = _verified(
        _build_unresolved_block_pairs(candidates, groups, similarity, store),
        texts,
        similarity,
    )
    return groups.union(cross_block_groups).select("node", "group")


def _block_count(condition: Column, similarity: SimilarityConfig) -> Column:
    """Build an aggregate expression for the number of blocks needed by the nodes matching ``condition``."""
    block_bytes = similarity.block_bytes
    clamped_bytes = least(
        greatest("bytes", lit(max(1, block_bytes // _TEXTS_PER_BLOCK))),
        lit(block_bytes),
    )
    return ceil(F.sum(when(condition, clamped_bytes).otherwise(0)) / block_bytes)


def _verified(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` with a verified match in its ``tile``, its ``group``, and whether that group has the anchor."""

    def verify_tile(
        hubs: pa.Array,
        _: pa.Array,
        nodes: pa.Array,
        is_anchor: pa.Array,
        tile_texts: pa.Array,
    ) -> tuple:
        roots = group_similar_texts(
            extract_weighted_shingles(tile_texts, similarity.shingle_words),
            similarity.threshold,
        )
        matched = np.flatnonzero(np.bincount(roots)[roots] > 1)
        has_anchor = np.isin(
            roots[matched], roots[is_anchor.to_numpy(zero_copy_only=False)]
        )
        return (
            hubs.take(matched),
            nodes.take(matched),
            nodes.take(roots[matched]),
            has_anchor,
        )

    inputs = tiles.join(texts, "node").select("hub", "tile", "node", "anchor", "text")
    return map_groups(
        inputs,
        ["hub", "tile"],
        verify_tile,
        "hub binary, node binary, group binary, anchored boolean",
    )


def _build_unresolved_block_pairs(
    candidates: DataFrame, groups: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Build tiles that pair each block of unresolved nodes with itself and every other block in its cluster."""
    resolved = (
        groups.filter("anchored")
        .select("hub", "node", lit(False).alias("open"))
        .distinct()
    )
    node_states = store(
        candidates.join(resolved, ["hub", "node"], "left").fillna(True, ["open"])
    )
    unresolved_blocks = _block_count(col("open"), similarity)
    resolved_blocks = _block_count(~col("open"), similarity)
    block_counts = store(
        node_states.groupBy("hub")
        .agg(unresolved_blocks.alias("opened"), resolved_blocks.alias("shut"))
        .filter("opened > 0")
    )
    block_pairs = node_states.join(broadcast_if_small(block_counts), "hub").selectExpr(
        "hub",
        "node",
        "if(open, pmod(xxhash64(node), opened), opened + pmod(xxhash64(node), shut)) as own",
        "explode(sequence(0, if(open, opened + shut, opened) - 1)) as other",
    )
    tile_expr = "shiftleft(least(own, other), 32) + greatest(own, other) as tile"
    return block_pairs.selectExpr("hub", "node", tile_expr, "false as anchor")


def _prune_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Drop cluster members whose shingle counts rule out a match with any other member.

    The overlap of two texts cannot exceed either text's count of non-unique shingles. Each non-overlapping shingle
    has weight at least 1, and the similarity is at most ``1 / (1 + r1 + r2)``, where ``r1`` and ``r2`` are the two
    texts' ratios of non-overlapping to overlapping weight.
    """

    def shingle_batch(nodes: pa.Array, batch_texts: pa.Array) -> tuple:
        rows, hashes, weights = extract_weighted_shingles(
            batch_texts, similarity.shingle_words
        )
        sizes = np.bincount(rows)
        shingle_lists = pa.ListArray.from_arrays(
            segment_offsets(sizes), hashes.view(np.int64)
        )
        return nodes, sizes, segment_sums(weights, sizes) - sizes, shingle_lists

    schema = "node binary, size long, repeats long, shingles array<long>"
    shingled = map_batches(texts.join(members, "node", "semi"), shingle_batch, schema)
    indexed = store(shingled.withColumn("number", monotonically_increasing_id()))
    occurrences = indexed.select("number", explode("shingles").alias("shingle"))
    doc_frequencies = occurrences.groupBy("shingle").agg(
        F.min("number").alias("number"), count("*").alias("texts")
    )
    unique_counts = doc_frequencies.filter("texts = 1").groupBy("number").count()
    shingle_counts = indexed.join(unique_counts, "number", "left").withColumn(
        "shared", expr("size - nvl(count, 0)")
    )
    member_stats = store(
        members.join(shingle_counts.select("node", "size", "repeats", "shared"), "node")
    )

    # Keep only the upper bounds for each cluster and size, so this table does not grow with the member count.
    upper_bounds = member_stats.groupBy("hub", "size").agg(
        F.max("repeats"), F.max("shared")
    )
    other_bounds = upper_bounds.toDF(
        "other_hub", "other_size", "other_repeats", "other_shared"
    )
    max_overlap = "least(shared, other_shared)"
    ratios = " + ".join(
        f"try_divide({prefix}size - {max_overlap}, {max_overlap} + {prefix}repeats)"
        for prefix in ("", "other_")
    )
    can_match = expr(
        f"hub <=> other_hub and 1 / (1 + {ratios}) >= {similarity.threshold - FLOAT_TOLERANCE}"
    )
    candidates = member_stats.join(other_bounds, can_match, "semi")
    return candidates.selectExpr(
        "hub", "node", "bytes", "2 * shared - size as typicality"
    )
