"""Graph algorithms on memberships: rows of ``node`` and ``group``, where nodes that share a group are adjacent.

Pairs within a group are never enumerated, so cost is linear in group size.
Each iteration is materialized to shared storage, which truncates lineage and survives executor loss.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from shelfline.operators.joins import broadcast_if_small, lookup
from shelfline.sources.workspace import materialize, new_folder, scratch

HOPS_PER_PASS = 4


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component`` (identified by its smallest node) and ``component_size``.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into the neighbour
    with the smallest hash. Each iteration removes a constant fraction of the nodes, so even a chain of n nodes
    takes about log n iterations, each on a smaller graph.
    """
    hubs = memberships.groupBy("group").agg(F.min("node").alias("other"))
    hub_pairs = lookup(memberships, hubs, ["group"])
    nodes = memberships.select("node").distinct().withColumn("parent", col("node"))
    with scratch(memberships.sparkSession, "components") as checkpoint:
        edges, parent_mappings = (
            checkpoint(_build_edges(hub_pairs, "node", "other")),
            [],
        )
        while not edges.isEmpty():
            parents = broadcast_if_small(
                checkpoint(_find_min_neighbours(edges, seed=len(parent_mappings)))
            )
            parent_mappings.append(parents)
            other_parents = parents.selectExpr(
                "node as other", "parent as other_parent"
            )
            edges_with_parents = lookup(
                lookup(edges, parents, ["node"]), other_parents, ["other"]
            )
            edges = checkpoint(
                _build_edges(edges_with_parents, "parent", "other_parent")
            )
        node_roots = materialize(
            reduce(_resolve_parents, reversed([nodes, *parent_mappings])),
            "component-roots",
        )
    components = node_roots.groupBy("parent").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(node_roots, components, ["parent"]).drop("parent")


def _build_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.filter(col(src_col) != col(dst_col)).select(
        least(src_col, dst_col), greatest(src_col, dst_col)
    )
    return edges.toDF("node", "other").distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``parent`` to the node with the smallest hash among itself and its neighbours.

    The first iteration compares node values instead of hashes. Each group's hub is its smallest node, so even
    the largest group contracts in one iteration.
    """
    hashes = {
        endpoint: xxhash64(lit(seed), endpoint) if seed else lit(0)
        for endpoint in ("node", "other")
    }
    sort_keys = [
        struct(node_hash, col(endpoint).alias("parent"))
        for endpoint, node_hash in hashes.items()
    ]
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"), least(*sort_keys).alias("least")
    )
    return endpoints.groupBy("node").agg(F.min("least")["parent"].alias("parent"))


def _resolve_parents(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve the parents from an earlier iteration to their roots in the later iterations."""
    joined = lookup(
        earlier, later.selectExpr("node as parent", "parent as root"), ["parent"]
    )
    return joined.select("node", coalesce("root", "parent").alias("parent"))


def find_nearest_labels(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest ``label`` among its nearest labelled nodes and the distance in ``hops``.

    Both are null if no label is reachable. Uses multi-source breadth-first search. Memberships are
    materialized once, and each pass covers several hops and writes only newly visited nodes, so
    components without a label are never rewritten.
    """
    spark = memberships.sparkSession
    members = materialize(lookup(memberships, labels, ["node"]), "memberships")
    labelled = members.filter("label is not null")
    unlabelled = members.filter("label is null").drop("label")
    initial_labels = members.select(
        "node", "label", when(col("label").isNotNull(), 0).alias("hops")
    )
    folder = new_folder(spark, "reached")
    recent_passes = []
    frontier = labelled
    for completed_hops in count(0, HOPS_PER_PASS):
        reached = _expand_frontier(frontier, unlabelled, completed_hops)
        # A pass can revisit nodes, but only those reached in the previous two passes.
        for visited in recent_passes:
            reached = reached.join(visited, "node", "left_anti")
        reached.write.parquet(f"{folder}/{completed_hops}")
        recent_passes = [
            *recent_passes[-1:],
            spark.read.schema(initial_labels.schema).parquet(
                f"{folder}/{completed_hops}"
            ),
        ]
        farthest = recent_passes[-1].filter(
            col("hops") == completed_hops + HOPS_PER_PASS
        )
        if farthest.isEmpty():
            break
        frontier = unlabelled.join(broadcast_if_small(farthest), "node")
    all_labels = initial_labels.union(
        spark.read.schema(initial_labels.schema).parquet(f"{folder}/*")
    )
    return all_labels.groupBy("node").agg(
        F.min("label").alias("label"), F.min("hops").alias("hops")
    )


def _expand_frontier(
    frontier: DataFrame, unlabelled: DataFrame, done: int
) -> DataFrame:
    """Return the nodes within one pass of the frontier, with the ``label`` and ``hops`` of their first visit."""
    visits = []
    for hops in range(done + 1, done + HOPS_PER_PASS + 1):
        group_labels = frontier.groupBy("group").agg(F.min("label").alias("label"))
        node_labels = (
            lookup(unlabelled, group_labels, ["group"], how="inner")
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        visits.append(node_labels.withColumn("hops", lit(hops)))
        frontier = unlabelled.join(node_labels, "node")
    visits_by_node = reduce(DataFrame.union, visits).groupBy("node")
    return visits_by_node.agg(
        min_by("label", "hops").alias("label"), F.min("hops").alias("hops")
    )
