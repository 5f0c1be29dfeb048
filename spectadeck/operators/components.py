"""Connected components, computed by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
It converges in few iterations even on long chains, and the edge count never grows. Both steps join
a per-node minimum back to the edges, so no adjacency list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from spectadeck.operators.joins import join_null_safe
from spectadeck.sources.scratch import ScratchDir


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edge_list` holds undirected edges in two columns. Roots get no output row of their own.
    """
    src, dst = edge_list.columns
    # Orient every edge from the larger node to the smaller one.
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    scratch = ScratchDir(edge_list.sparkSession)
    edges = scratch.save(edges.where("node != root").distinct())
    while not _has_converged(edges):
        with scratch:
            scratch = ScratchDir(edge_list.sparkSession)
            edges = scratch.save(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_null_safe(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_null_safe(edges, _get_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_larger)")
    node_status = endpoints.groupBy("id").agg(
        expr("any(is_larger) AND count(*) > 1").alias("tangled")
    )
    return node_status.where("tangled").isEmpty()
