"""Tests comparing the skew-safe operators with brute-force implementations on data with nulls, ties and a hot key."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql.functions import col, upper

from shelfline.operators import joins
from shelfline.operators.changes import with_merge_action
from shelfline.operators.concurrency import run_in_parallel
from shelfline.operators.graph import connected_components, find_nearest_labels
from shelfline.operators.quantiles import exact_median
from shelfline.operators.ranking import mode_per_key, first_per_key
from shelfline.operators.sequences import number_rows, with_previous
from shelfline.operators.similarity import find_best_matches
from tests.support import assert_same_table, make_df, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(11)


def skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(count // 4)}"])
        for _ in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_first_per_key_orders_by_latest_then_smallest_with_nulls_last(spark, rng):
    days = [None, -(2**63), 0, 2**63 - 1]
    names = [None, "", "B", "a", "\uff5e", "\U0001f525"]
    rows = [(key, rng.choice(days), rng.choice(names)) for key in skewed_keys(rng, 600)]

    def sort_key(row):
        day, name = row
        return day is None, -(day or 0), name is None, name or ""

    result_df = first_per_key(
        make_df(spark, "key string, day bigint, name string", rows),
        ["key"],
        latest=["day"],
    )
    assert group_by_key(collect_sorted_rows(result_df)) == {
        key: [min(group, key=sort_key)] for key, group in group_by_key(rows).items()
    }


def test_mode_per_key_applies_weights_and_ignores_nulls(spark):
    rows = [
        ("a", "y", 2),
        ("a", "x", 1),
        ("a", "x", 1),
        ("a", None, 9),
        ("b", None, 1),
        ("c", "y", 3),
        ("c", "x", 2),
    ]
    modes_df = mode_per_key(
        make_df(spark, "key string, value string, n bigint", rows),
        ["key"],
        "value",
        col("n"),
    )
    assert collect_sorted_rows(modes_df) == [("a", "x"), ("b", None), ("c", "y")]


def test_rows_are_numbered_without_gaps(spark, rng):
    keys = skewed_keys(rng, 20_000)
    numbered_df = number_rows(
        make_df(spark, "id int, key string", enumerate(keys)), ["key"], ["id"]
    )
    expected = {
        key: [(i + 1, size) for i in range(size)] for key, size in Counter(keys).items()
    }
    assert (
        group_by_key(
            collect_sorted_rows(numbered_df.select("key", "row_no", "group_rows"))
        )
        == expected
    )


def test_with_previous_spans_block_boundaries_with_bursty_and_tied_timestamps(
    spark, rng
):
    def random_timestamp():
        return rng.choice([500.0, 500 + rng.random() / 1000, rng.uniform(0, 1e6)])

    rows = [
        (key, random_timestamp(), i, rng.random())
        for i, key in enumerate(skewed_keys(rng, 9000))
    ]
    df = make_df(spark, "key string, moment double, number int, price double", rows)
    lagged_df = with_previous(df, ["key"], ("moment", "number"), "price", "previous")
    expected = {
        key: [
            (*row, prev_row[-1])
            for prev_row, row in pairwise([(None,), *sorted(group)])
        ]
        for key, group in group_by_key(rows).items()
    }
    assert group_by_key(collect_sorted_rows(lagged_df)) == expected


def test_medians_are_exact(spark, rng):
    def random_price():
        return rng.choice([0.0, 5.0, 5 + rng.random() / 100, rng.lognormvariate(0, 9)])

    rows = [(key, random_price()) for key in skewed_keys(rng, 2000)]
    result_df = exact_median(
        make_df(spark, "key string, price double", rows), ["key"], col("price")
    )
    prices = {
        key: [price for (price,) in group] for key, group in group_by_key(rows).items()
    }
    expected = {
        key: [(len(group), min(group), median(group), max(group))]
        for key, group in prices.items()
    }
    assert (
        group_by_key(
            collect_sorted_rows(
                result_df.select("key", "rows", "minimum", "median", "maximum")
            )
        )
        == expected
    )


def test_salted_lookup_preserves_all_rows_when_hot_keys_exceed_limit(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(joins, "SALTED_KEYS", 1)
    monkeypatch.setattr(joins, "HOT_ROWS", 2)
    df = make_df(spark, "id int, key string", enumerate(skewed_keys(rng, 600)))
    key_counts_df = df.groupBy("key").count()
    lookup_df = key_counts_df.filter("key is distinct from 'k7'").selectExpr(
        "*", "count * 2 as doubled"
    )
    expected_df = joins.lookup(df, lookup_df, ["key"]).drop("count")
    assert_same_table(
        joins.salted_lookup(df, lookup_df, key_counts_df, "id"), expected_df
    )


def test_merge_actions_use_null_safe_comparison(spark):
    before_df = make_df(
        spark,
        "key string, value string",
        [("same", None), ("filled", None), (None, "a")],
    )
    after_df = make_df(
        spark,
        "key string, value string",
        [("same", None), ("filled", "a"), (None, "a"), ("new", None)],
    )
    actions = dict(
        collect_sorted_rows(
            with_merge_action(after_df, before_df, ["key"]).drop("value")
        )
    )
    assert actions == {
        "same": "unchanged",
        "filled": "updated",
        None: "unchanged",
        "new": "inserted",
    }


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def memberships(rng, chain_length):
    """Generate (node, group) edges: a chain, one hot group with about a third of the nodes, and random small groups."""
    chain = rng.sample(range(1000), chain_length)
    return {
        *(
            (f"c{node}", f"link{position + offset}")
            for position, node in enumerate(chain)
            for offset in (0, 1)
        ),
        *((f"h{node}", "hot") for node in range(150)),
        *((f"s{rng.randrange(200)}", f"g{rng.randrange(260)}") for _ in range(190)),
    }


def distances_from(start, edges):
    distances, frontier = {}, {start}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        groups = {group for node, group in edges if node in frontier}
        frontier = {node for node, group in edges if group in groups} - distances.keys()
    return distances


def test_connected_components_handles_long_chains(spark, rng):
    edges = memberships(rng, chain_length=120)
    reachable_by_node = {node: distances_from(node, edges) for node, _ in edges}
    components_df = connected_components(
        make_df(spark, "node string, group string", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(reachable), len(reachable))
        for node, reachable in reachable_by_node.items()
    )


def test_find_nearest_labels_breaks_ties_by_smallest_label(spark, rng):
    edges = memberships(rng, chain_length=12)
    nodes = sorted({node for node, _ in edges})
    labels = {
        node: rng.choice("xyz") for node in [nodes[0], *rng.sample(nodes[12:], 25)]
    }

    def get_nearest_label(node):
        candidates = [
            (hops, labels[other])
            for other, hops in distances_from(node, edges).items()
            if other in labels
        ]
        return min(candidates, default=(None, None))[::-1]

    labels_df = make_df(spark, "node string, label string", labels.items())
    result_df = find_nearest_labels(
        make_df(spark, "node string, group string", edges), labels_df
    )
    assert collect_sorted_rows(result_df) == [
        (node, *get_nearest_label(node)) for node in nodes
    ]


def test_find_best_matches_has_full_recall_across_key_lengths(spark, rng):
    vocabulary = [f"w{i}" for i in range(45)]
    base_token_lists = [
        rng.sample(vocabulary, size) for size in (1, 3, 4, 7, 9, 10, 11, 12, 13, 16, 30)
    ]

    def make_variant(unique_token):
        base_tokens = rng.choice(base_token_lists)
        sampled_tokens = rng.sample(
            base_tokens, max(1, len(base_tokens) - rng.randrange(3))
        )
        return rng.choice("ab"), " ".join(
            sampled_tokens
            + rng.sample([*vocabulary[:4], unique_token], rng.randrange(3))
        )

    queries = {make_variant(f"q{i}") for i in range(500)}
    candidates = {make_variant(f"c{i}") for i in range(500)}

    expected = []
    for scope, key in sorted(queries):
        query_tokens = set(key.split())
        candidate_tokens = {
            candidate: set(candidate.split())
            for candidate_scope, candidate in candidates
            if candidate_scope == scope
        }
        neg_jaccard, best_match = min(
            (
                -Fraction(len(query_tokens & tokens), len(query_tokens | tokens)),
                candidate,
            )
            for candidate, tokens in candidate_tokens.items()
        )
        if -neg_jaccard >= 0.75:
            expected.append(
                (scope, key, best_match, best_match.upper(), float(-neg_jaccard))
            )

    candidates_df = make_df(spark, "scope string, key string", candidates).withColumn(
        "value", upper("key")
    )
    assert (
        collect_sorted_rows(
            find_best_matches(
                make_df(spark, "scope string, key string", queries), candidates_df
            )
        )
        == expected
    )
