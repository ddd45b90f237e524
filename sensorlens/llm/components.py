"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.session import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    # Materialize the aggregate so that Spark can apply skew join handling to high-degree nodes.
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    is_child = F.bool_or("is_child").alias("is_child")
    degrees = endpoints.groupBy("node").agg(is_child, F.count("*").alias("n"))
    return degrees.where("is_child AND n > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute connected components from edges between numeric node ids `a` and `b`.

    Returns each `node` with its `component`, the smallest node id reachable from it. The smallest
    node of each component is omitted.
    """
    edges = pairs.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")
