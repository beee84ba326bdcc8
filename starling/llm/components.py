"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself:
    the larger neighbours (large), or the smaller ones and the node itself."""
    if large:
        near = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = near.join(least, "a")
    if large:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, whose two columns hold its ends.

    The component is its smallest node. Large-star and small-star steps alternate
    until the edges no longer change, which takes about log(n) rounds; the edge
    count never grows, and the edges never leave the cluster. Edges with a null
    end and loops are ignored.
    """
    edges = cut_lineage(edges.toDF("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        edges = cut_lineage(_star(_star(edges, large=True), large=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
