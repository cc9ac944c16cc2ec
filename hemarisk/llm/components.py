"""Connected components via alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import materialize, materialize_as_parquet
from hemarisk.operators.lookup import join_skewed_lookup


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("other AS node", "node AS other"))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add `least` to each edge: the minimum of its node and that node's neighbors."""
    min_neighbors = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least"), F.count("*").alias("n_uses")
    )
    return join_skewed_lookup(
        edges, materialize(min_neighbors), ["node"], salt_by="other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    return (
        nodes.agg(F.expr("count(*) > 1 AND any(other < node) AS inner"))
        .where("inner")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two columns of the same orderable type, `node` and `other`. The iteration count
    grows with the logarithm of the component size, and no task has to hold an entire component or
    adjacency list.
    """
    orient_exprs = ("greatest(node, other) AS node", "least(node, other) AS other")
    # A checkpoint retains its size estimate, whose digit count multiplies with every self-join
    # until query planning stalls. Writing to Parquet resets the estimate to the actual size.
    edges = materialize_as_parquet(
        edges.where("node != other").selectExpr(*orient_exprs).distinct()
    )
    while not _is_star_forest(edges):
        larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).where(
            "other > node"
        )
        edges = materialize(
            larger_neighbors.selectExpr("other AS node", "least AS other").distinct()
        )
        endpoints = _with_min_neighbor(edges).selectExpr(
            "explode(array(node, other)) AS end", "least"
        )
        edges = materialize_as_parquet(
            endpoints.where("end != least").toDF("node", "other").distinct()
        )
    return edges.withColumnRenamed("other", "root")
