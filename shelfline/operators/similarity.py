"""Exact nearest-neighbour matching of keys by word-level Jaccard similarity."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    getbit,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from shelfline.functions.text import words
from shelfline.operators.joins import lookup
from shelfline.operators.layout import repartition_if_small
from shelfline.sources.workspace import materialize

THRESHOLD = Fraction(3, 4)

# A key with up to this many words has at most 67 subsets large enough to meet the threshold.
SHORT_WORDS = 11

KEYS_PER_BLOCK = 256


def find_best_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the best candidate in the same ``scope`` for each query ``key``, if it meets the threshold.

    Candidates have ``scope``, ``key`` and ``value``. The result has ``scope``, ``key``, ``matched_key``,
    ``value`` and ``similarity``; ties resolve to the smallest key. Both inputs are scanned several times.

    Short keys are joined on shared word subsets, without enumerating pairs. Pairs involving a long
    key are found by prefix filtering. Neither method produces false negatives.
    """
    sorted_words = array_sort(words("key")).alias("words")
    queries = repartition_if_small(queries).select("scope", "key", sorted_words)
    candidates = repartition_if_small(candidates).select(
        "scope", "key", "value", sorted_words
    )
    pairs = _match_short_keys(queries, candidates).unionByName(
        _match_long_keys(queries, candidates)
    )

    query_words = words("key")
    matched_words = words("matched_key")
    similarity = try_divide(
        F.size(array_intersect(query_words, matched_words)),
        F.size(array_union(query_words, matched_words)),
    )
    best_match = F.min(
        struct((-similarity).alias("distance"), "matched_key", "value")
    ).alias("best")
    return (
        pairs.groupBy("scope", "key")
        .agg(best_match)
        .selectExpr(
            "scope",
            "key",
            "best.matched_key",
            "best.value",
            "-best.distance as similarity",
        )
        .filter(col("similarity") >= float(THRESHOLD))
    )


def _match_short_keys(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join on every subset of words that could be the intersection of two similar keys.

    Among the candidates that contain a subset, the one with the fewest words is the most similar.
    Keeping only that candidate makes the join many-to-one, regardless of the number of near-duplicate keys.
    """
    shortest = F.min(
        struct(F.size("words"), col("key").alias("matched_key"), "value")
    ).alias("best")
    best_per_subset = (
        _explode_word_subsets(candidates).groupBy("scope", "subset").agg(shortest)
    )
    # Force a sort-merge join: the optimizer's size estimates ignore the explode, so it would broadcast one side.
    matches = lookup(
        _explode_word_subsets(queries),
        best_per_subset.hint("merge"),
        ["scope", "subset"],
        how="inner",
    )
    return matches.select("scope", "key", "best.matched_key", "best.value")


def _explode_word_subsets(keys: DataFrame) -> DataFrame:
    masks_by_size = [
        [mask for mask in range(1 << size) if mask.bit_count() >= THRESHOLD * size]
        for size in range(SHORT_WORDS + 1)
    ]
    masks = get(
        from_json(lit(str(masks_by_size)), "array<array<int>>"), F.size("words")
    )
    subset = array_join(
        F.filter("words", lambda _, index: getbit("mask", index) == 1), " "
    )
    return keys.withColumn("mask", explode(masks)).withColumn("subset", subset)


def _match_long_keys(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the best match for each query among the pairs involving a long key.

    Keys with the same word count that differ only in words absent from the other side have identical
    similarity scores. They are grouped into a family, which is joined once regardless of its number of keys.
    """
    family_cols = ["scope", "shared", "size"]
    keys = materialize(_with_shared_words(queries, candidates), "long-keys")
    representative = F.min(struct(col("key").alias("matched_key"), "value")).alias(
        "first"
    )
    grouped = keys.groupBy("is_query", *family_cols).agg(representative)
    families = materialize(
        grouped.withColumn("id", monotonically_increasing_id()), "families"
    )
    query_families = families.filter("is_query").drop("first")
    candidate_families = families.filter("not is_query")

    aliased_candidates = candidate_families.selectExpr(
        "id as other_id", "shared as other_shared", "size as other_size", "first"
    )
    pairs = lookup(
        lookup(
            candidate_pairs(query_families, candidate_families),
            aliased_candidates,
            ["other_id"],
        ),
        query_families,
        ["id"],
    )
    overlap = F.size(array_intersect("shared", "other_shared"))
    distance = -overlap / (col("size") + col("other_size") - overlap)
    nearest = pairs.groupBy(*family_cols).agg(
        F.min(struct(distance, "first"))["first"].alias("first")
    )
    return lookup(keys.filter("is_query"), nearest, family_cols, how="inner").select(
        "scope", "key", "first.*"
    )


def candidate_pairs(asking: DataFrame, offered: DataFrame) -> DataFrame:
    """Return ``id`` and ``other_id`` for potentially similar families, at least one of which has long keys.

    Similar keys share two of their rarest words (Wang, Li and Feng, SIGMOD 2012), and enough words must follow
    those two in both (Xiao et al., WWW 2008). Candidates sharing a frequent word pair are hashed into blocks.
    """
    probes = _generate_prefix_pairs(asking)
    index = _generate_prefix_pairs(offered)
    join_keys = ["pair", "is_long"]
    probes = probes.withColumn(
        "is_long", explode(array_distinct(array(lit(True), ~col("is_long"))))
    )
    block_counts = (
        index.groupBy(*join_keys)
        .agg(F.ceil(count("*") / KEYS_PER_BLOCK).alias("blocks"))
        .hint("merge")
    )
    probes = lookup(probes, block_counts, join_keys, how="inner").withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    index = lookup(index, block_counts, join_keys).selectExpr(
        *join_keys,
        "pmod(hash(id), blocks) as block",
        "id as other_id",
        "size as other_size",
        "rest as other_rest",
    )
    max_overlap = 2 + least("rest", "other_rest")
    can_meet_threshold = (
        max_overlap * THRESHOLD.denominator
        >= (col("size") + col("other_size") - max_overlap) * THRESHOLD.numerator
    )
    return (
        probes.join(index.hint("merge"), [*join_keys, "block"])
        .filter(can_meet_threshold)
        .select("id", "other_id")
        .distinct()
    )


def _generate_prefix_pairs(families: DataFrame) -> DataFrame:
    """Emit each word ``pair`` that could start an overlap with another family; ``rest`` counts the words after it."""
    prefix_length = F.size("shared") - _min_overlap(col("size")) + 2
    with_second_index = families.withColumn(
        "second", explode(sequence(lit(1), prefix_length - 1))
    )
    return with_second_index.selectExpr(
        "id",
        "size",
        f"size > {SHORT_WORDS} as is_long",
        "size(shared) - second - 1 as rest",
        "explode(transform(slice(shared, 1, second), word -> xxhash64(scope, word, shared[second]))) as pair",
    )


def _with_shared_words(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the keys that could match a long key, each with its words that occur on both sides, rarest first."""
    occurrences = (
        queries.withColumn("is_query", lit(True))
        .unionByName(
            candidates.withColumn("is_query", lit(False)), allowMissingColumns=True
        )
        .withColumn("size", F.size("words"))
        .filter(col("size") >= ceil(THRESHOLD * (SHORT_WORDS + 1)))
        .select(
            "is_query", "scope", "key", "value", "size", explode("words").alias("word")
        )
    )
    word_counts = occurrences.groupBy("scope", "word").agg(
        count("*").alias("uses"), count_if("is_query").alias("asked")
    )
    return (
        lookup(
            occurrences,
            word_counts.filter("asked between 1 and uses - 1"),
            ["scope", "word"],
            how="inner",
        )
        .groupBy("is_query", "scope", "key", "value", "size")
        .agg(sort_array(collect_list(struct("uses", "word")))["word"].alias("shared"))
        .filter(F.size("shared") >= _min_overlap(col("size")))
    )


def _min_overlap(size: Column) -> Column:
    return F.ceil(size * THRESHOLD.numerator / THRESHOLD.denominator).cast("int")
