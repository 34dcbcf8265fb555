"""Connected components by alternating small-star and large-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.skew import skew_aware_join
from offerlens.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for each non-root node in `input_edges` (node, other).

    `component` is the root, the smallest reachable node. The number of passes is logarithmic in
    the component size. Each pass is materialized in the shared scratch directory, and none
    increases the edge count or collects a node's adjacency list.
    """
    edges = input_edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_aware_join(edges, _find_min_parents(edges), ["node"])
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined = skew_aware_join(
        edges, _find_min_parents(edges).toDF("parent", "lowest"), ["parent"], "left"
    )
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_status = endpoints.groupBy("node").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("bad")
    )
    return node_status.filter("bad").isEmpty()
