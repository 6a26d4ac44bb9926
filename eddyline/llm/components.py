"""Distributed connected components over an edge table, without grouping rows by component."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddyline.llm.tables import Store


def _with_parents(edges: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller node, deduplicate, and add the minimum neighbour as parent."""
    oriented = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other", "moved"
    )
    deduped = (
        oriented.repartition("node")
        .groupBy("node", "other")
        .agg(F.max("moved").alias("moved"))
    )
    min_neighbour = F.first("other").over(Window.partitionBy("node").orderBy("other"))
    return deduped.withColumn("parent", min_neighbour)


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Compute the connected components of ``edges`` (``node``, ``other``). Return one row per
    non-root node, with the root (the smallest node in its component) as ``other``.

    Each iteration shortcuts a node's parent edge to its grandparent and moves its other edges to
    the parents of both endpoints (Liu and Tarjan, 2019). The edge count never grows, and long paths
    halve in every iteration. Edges are grouped only by their larger endpoint, so the root of a large
    component causes no aggregation skew; Spark splits the one join in which it is a hot key.
    Each iteration is materialized with ``store``.
    """
    edges = store(_with_parents(edges.withColumn("moved", F.lit(True))))
    while not edges.filter("moved").isEmpty():
        parents = edges.filter("other = parent").selectExpr(
            "node AS other", "parent AS above"
        )
        updated_edges = edges.join(parents, "other", "left").selectExpr(
            "if(other = parent, node, parent) AS node",
            "coalesce(above, other) AS other",
            "other != parent OR above IS NOT NULL AS moved",
        )
        edges = store(_with_parents(updated_edges))
    return edges.select("node", "other")
