"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from firmlake.operators.skew import salted_join
from firmlake.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the (``node``, ``neighbor``) edges to its component's minimum, ``least``.

    The minimum node has no row of its own. Applies the large-star and small-star steps from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component is
    a star centered on its minimum node. Each iteration is materialized to shared storage, so only
    the current one is recomputed after executor loss.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("neighbor", "least")


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Return (node, least, size) for each ``connected_components`` row and each minimum node."""
    sizes = components.groupBy("least").agg((count("*") + 1).alias("size"))
    members = salted_join(components, sizes, ["least"]).select("node", "least", "size")
    return members.union(sizes.select("least", "least", "size"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = edges.columns
    return (
        edges.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("neighbor")
        )
        .filter(col("node") != col("neighbor"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbor", "node"))


def _with_min_neighbor(edges: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    min_neighbors = neighborhoods.groupBy("node").agg(
        F.min(least("node", "neighbor")).alias("least")
    )
    return salted_join(edges, min_neighbors, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    reversed_edges = edges.select("neighbor", "node").toDF("node", "neighbor")
    return _canonicalize_edges(
        _with_min_neighbor(reversed_edges, _symmetrize_edges(edges)).select(
            "neighbor", "least"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    endpoints = explode(array("node", "neighbor"))
    return _canonicalize_edges(
        _with_min_neighbor(edges, edges).select(endpoints, "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbor").alias("least"))
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
