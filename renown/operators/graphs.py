"""Iterative graph traversal to arbitrary depth.

Each iteration runs a few joins and materializes the result in shared scratch space. This keeps
query plans short, and losing an executor costs at most the current iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    least,
    lit,
    posexplode,
    when,
)

from renown.operators.joins import lookup_join
from renown.sources.scratch import materialize

_STEPS_PER_MERGE = 8


def find_reachable_nodes(
    start_nodes: DataFrame,
    adjacency: DataFrame,
    group_keys: Sequence[str],
    hops_per_step: int = 6,
) -> DataFrame:
    """Run a breadth-first search per group, returning each reachable ``node``'s minimum ``hops``.

    ``start_nodes`` has the ``group_keys`` columns and ``node``. ``adjacency`` has one row per
    ``node`` with an array of its ``targets``, and should be materialized because every hop reads
    it. All groups are searched together. Only the frontier is expanded, and it is anti-joined
    against all visited nodes once per step.
    """
    node_key = [*group_keys, "node"]
    frontier = start_nodes.select(*node_key, lit(0).alias("hops"))
    visited = None
    for step in count(1):
        depth = step * hops_per_step
        for hops in range(depth - hops_per_step, depth):
            frontier = _expand_frontier(frontier, adjacency, group_keys, hops)
        unvisited = (
            frontier
            if visited is None
            else frontier.join(visited, node_key, "left_anti")
        )
        new_nodes = materialize(unvisited, "hops")
        visited = new_nodes if visited is None else visited.unionByName(new_nodes)
        frontier = new_nodes.filter(col("hops") == depth)
        if frontier.isEmpty():
            break
        if step % _STEPS_PER_MERGE == 0:
            visited = materialize(visited, "visited")
    return visited


def _expand_frontier(
    nodes: DataFrame, adjacency: DataFrame, group_keys: Sequence[str], hops: int
) -> DataFrame:
    """Return ``nodes`` plus the targets of those at distance ``hops``."""
    frontier_targets = when(col("hops") == hops, col("targets"))
    node_and_targets = concat(array("node"), coalesce(frontier_targets, array()))
    return (
        lookup_join(nodes, adjacency, ["node"], "left")
        .select(*group_keys, "hops", posexplode(node_and_targets).alias("pos", "node"))
        .groupBy(*group_keys, "node")
        .agg(F.min(col("hops") + least("pos", lit(1))).alias("hops"))
    )


def follow_pointers(
    start_nodes: DataFrame, pointers: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Follow each group's chain until it ends or cycles, returning each ``node`` and its ``hops``.

    ``start_nodes`` has one ``node`` per group, and ``pointers`` has at most one ``target`` per
    group and ``node``. Uses pointer doubling, so a chain of n nodes takes log2(n) steps.
    """
    node_key = [*group_keys, "node"]
    visited = start_nodes.select(*node_key, lit(0).cast("bigint").alias("hops"))
    stride = 1
    while True:
        successors = (
            visited.join(pointers, node_key)
            .groupBy(*group_keys, col("target").alias("node"))
            .agg((F.min("hops") + stride).alias("hops"))
        )
        new_nodes = materialize(
            successors.join(visited, node_key, "left_anti"), "chain"
        )
        if new_nodes.isEmpty():
            return visited
        visited = visited.unionByName(new_nodes)
        active_pointers = lookup_join(
            pointers, new_nodes.select(*group_keys).distinct(), group_keys, "left_semi"
        )
        incoming_edges = active_pointers.withColumnRenamed("target", "via")
        outgoing_edges = pointers.withColumnRenamed("node", "via")
        doubled_pointers = lookup_join(
            incoming_edges, outgoing_edges, [*group_keys, "via"]
        ).drop("via")
        pointers = materialize(doubled_pointers, "pointers")
        stride *= 2
