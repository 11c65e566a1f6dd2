"""Connected components of the bipartite user-item rating graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.randomness import random_bits
from tastegrid.functions.sides import ITEM, USER, filter_side, explode_sides
from tastegrid.kernels.contraction import local_roots
from tastegrid.plans.joins import HotKeys, attach, lookup_join
from tastegrid.plans.scratch import Scratch, materialize

EDGE_ENDPOINTS = ("near", "far")


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return the component id (its smallest user id) and size for each ``side`` and ``id``.

    Each user is first merged into one of its items, leaving a smaller item-only graph.
    """
    with Scratch(ratings.sparkSession) as scratch:
        vertices = scratch.table(
            explode_sides(ratings, "item_id")
            .groupBy("side", "id")
            .agg(F.min("item_id").alias("node"))
        )
        edges = attach(ratings, USER, filter_side(vertices, USER)).selectExpr(
            "item_id AS near_id", "user_node AS far_id"
        )
        vertices = materialize(merge_connected_nodes(vertices, edges, scratch))

    components = vertices.groupBy("node").agg(
        F.min(F.when(F.col("side") == USER, F.col("id"))).alias("component_id"),
        F.count_if(F.col("side") == USER).alias("n_users"),
        F.count_if(F.col("side") == ITEM).alias("n_items"),
    )
    return lookup_join(vertices, components, "node").drop("node")


def merge_connected_nodes(
    vertices: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace each ``node`` in ``vertices`` with the representative of its connected component.

    ``edges`` has ``near_id`` and ``far_id``. The graph is contracted iteratively: each node merges
    into the node with the lowest random priority reachable within any single batch of edges. Even
    if a batch contained only a node's neighbours, a long chain would shrink by a constant factor
    per iteration (Boegeholz, Brand and Todor, ICDE 2020). The result depends on tables in
    ``scratch``.
    """
    merge_mappings = []
    for iteration in count():
        edges = scratch.table(_to_undirected_edges(edges))
        if edges.isEmpty():
            break
        merge_mappings.append(scratch.table(_choose_merge_targets(edges, iteration)))
        edges = _contract_edges(edges, merge_mappings[-1])

    roots = None
    for mapping in reversed(merge_mappings):
        roots = (
            mapping if roots is None else scratch.table(_remap_nodes(mapping, roots))
        )
    return vertices if roots is None else _remap_nodes(vertices, roots)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("near_id") != F.col("far_id"))
        .selectExpr(
            "least(near_id, far_id) AS near_id", "greatest(near_id, far_id) AS far_id"
        )
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each endpoint ``id`` to the ``node`` it merges into. Priorities are unique per id."""
    priorities = {
        f"{end}_priority": random_bits("merge", iteration, f"{end}_id")
        for end in EDGE_ENDPOINTS
    }
    return (
        edges.withColumns(priorities)
        .mapInArrow(local_roots, "id bigint, node bigint, priority bigint")
        .groupBy("id")
        .agg(F.min_by("node", "priority").alias("node"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    hot_keys = HotKeys(edges, "near_id", "far_id")
    for end in EDGE_ENDPOINTS:
        edges = attach(edges, end, targets, hot=hot_keys)
    return edges.selectExpr("near_node AS near_id", "far_node AS far_id")


def _remap_nodes(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each ``node`` with its merge target, if it has one."""
    return (
        lookup_join(
            df, targets.selectExpr("id AS node", "node AS target"), "node", "left"
        )
        .withColumn("node", F.coalesce("target", "node"))
        .select(df.columns)
    )
