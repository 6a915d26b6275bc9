"""Connected components of a graph given as an edge list.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Long chains shrink geometrically, the edge count never grows, and
high-degree nodes are handled only by aggregations and joins, never by collecting their neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from tallyhouse.operators.joins import skew_join
from tallyhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges(node, neighbour)`` with the smallest node in its component.

    Returns ``node, component, size``. Self-loops are ignored, so components have at least two nodes.
    """
    canonical_edges = edges.filter("node != neighbour").select(
        greatest("node", "neighbour").alias("node"),
        least("node", "neighbour").alias("neighbour"),
    )
    current_edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))

    leaves = current_edges.withColumnRenamed("neighbour", "component")
    sizes = leaves.groupBy("component").agg((count("*") + 1).alias("size"))
    roots = sizes.select(col("component").alias("node"), "component", "size")
    return roots.unionByName(skew_join(leaves, sizes, ["component"]))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("neighbour AS node", "node AS neighbour"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    return node_stats.filter("lowest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = skew_join(edges, min_neighbours, ["neighbour"], "left")
    return joined.select("node", coalesce("lowest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = expr("IF(neighbour = lowest, node, neighbour)")
    joined = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("neighbour")
    ).distinct()
