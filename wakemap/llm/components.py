"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wakemap.llm.scratch import Scratch, prepare_for_skew_join


def connected_components(id_pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the minimum id in its component. Root nodes are omitted.

    Each step is an aggregation and a join, so no task has to hold all the edges of a high-degree node.
    """
    edges = (
        id_pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = scratch.store(edges.distinct())
    while not _is_star_forest(edges):
        parents = _min_root_per_node(edges).toDF("root", "least")
        large_star = edges.join(parents, "root", "left").selectExpr(
            "node", "nvl(least, root) AS root"
        )
        small_star = large_star.join(_min_root_per_node(large_star), "node").selectExpr(
            "explode(array(node, root)) AS node", "least"
        )
        previous_edges = edges
        edges = scratch.store(
            small_star.toDF("node", "root").filter("node != root").distinct()
        )
        scratch.release(previous_edges)
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has a single root and that no root points to another node."""
    endpoints = edges.selectExpr(
        "posexplode(array(root, node)) AS (is_node, id)"
    ).groupBy("id")
    return (
        endpoints.agg(expr("max(is_node) = 1 AND count(*) > 1").alias("loose"))
        .filter("loose")
        .isEmpty()
    )
