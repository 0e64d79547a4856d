"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Adjacency lists are never
collected: each step is a minimum with map-side partial aggregation and a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, struct, when

from renown.operators.joins import lookup_join
from renown.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has columns ``high`` and ``low``, with ``high > low``. The number of iterations is
    logarithmic in the component size, and each iteration is materialized to shared storage.
    """
    edges = materialize(edges, "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)), "links")
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _neighbour_range(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct(col("high").alias("node"), col("low").alias("other")),
        struct(col("low").alias("node"), col("high").alias("other")),
    )
    directed_edges = edges.select(inline(both_directions))
    return directed_edges.groupBy("node").agg(
        F.min("other").alias("least"), F.max("other").alias("most")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    not_converged = (col("least") < col("node")) & (col("least") != col("most"))
    return _neighbour_range(edges).filter(not_converged).isEmpty()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = _neighbour_range(edges).select(
        col("node").alias("low"), least("node", "least").alias("least")
    )
    return (
        lookup_join(edges, min_nodes, ["low"])
        .select("high", col("least").alias("low"))
        .distinct()
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges_with_min = lookup_join(edges, min_nodes, ["high"])
    return edges_with_min.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()
