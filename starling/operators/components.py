"""Connected components of a graph whose links are given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (two columns): the smallest node that links reach.

    Each round, a node takes the smallest root among its neighbours, and then that root's
    own root, so that long chains shorten by half or more. Links never leave the cluster.
    """
    a, b = links.columns
    both = links.toDF("node", "other").union(links.select(b, a)).distinct()
    both = cut_lineage(both.where("node is not null and other is not null"))
    roots = cut_lineage(both.groupBy("node").agg(F.min(F.least("node", "other")).alias("root")))
    while True:
        near = both.join(roots.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        moved = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        jumps = moved.select(F.col("node").alias("next"), F.col("next").alias("jump"))
        moved = cut_lineage(moved.join(jumps, "next").select("node", F.least("next", "jump").alias("next"), "root"))
        roots = moved.select("node", F.col("next").alias("root"))
        if not moved.where("next <> root").take(1):
            return roots
