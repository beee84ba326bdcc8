"""Artist transition graph and its PageRank.

Edges come from consecutive plays within a (listener, session): a window over
each session (sessions are short, so no window partition grows with the log),
then edge weights are summed with map-side partial aggregation. PageRank runs
as repeated distributed joins of the rank vector with the transition table;
the transition table is cached once, partitioned by source, each iteration
is a single action, and the rank lineage is cut with a reliable checkpoint
every few iterations. Ranks meet the transitions in a sort-merge join: a broadcast would
send all of them through the driver in every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.calendar import week_monday
from starling.operators.lineage import cut_lineage


def weekly_transitions(songplays: DataFrame) -> DataFrame:
    """(week, from_artist_id, to_artist_id, weight): changes of artist between consecutive plays of
    a session, in the week, named by its Monday, of the later play."""
    w = Window.partitionBy("user_id", "session_id").orderBy("start_time", "artist_id")
    steps = songplays.where(F.col("artist_id").isNotNull()).select(
        week_monday("start_time").alias("week"), F.lag("artist_id").over(w).alias("from_artist_id"),
        F.col("artist_id").alias("to_artist_id"))
    return (steps.where(F.col("from_artist_id") != F.col("to_artist_id"))
            .groupBy("week", "from_artist_id", "to_artist_id").agg(F.count(F.lit(1)).alias("weight")))


def transition_edges(songplays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct artist ids of resolved plays, and weighted edges
    src -> dst counting consecutive plays with different artists in a session,
    ordered by start_time then artist_id."""
    p = songplays.where(F.col("artist_id").isNotNull()).select("user_id", "session_id", "start_time", "artist_id")
    w = Window.partitionBy("user_id", "session_id").orderBy("start_time", "artist_id")
    steps = p.select(F.col("artist_id").alias("src"), F.lead("artist_id").over(w).alias("dst"))
    edges = (steps.where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))
    nodes = p.select(F.col("artist_id").alias("id")).distinct()
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, checkpoint_every: int = 10) -> DataFrame:
    """Stationary PageRank (id, rank): each node passes `damping` of its rank
    along out-edges in proportion to weight; nodes without out-edges spread it
    evenly over all nodes; every node also receives (1 - damping) / N.
    Iterates until the L1 change is below `tol`.

    Each iteration is one action: the same aggregation yields the L1 change and
    the next rank mass held by nodes without out-edges.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = (edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
             .repartition("src").cache())
    flagged = (nodes.join(out_w.select(F.col("src").alias("id"), F.lit(True).alias("_has_out")), "id", "left")
               .select("id", F.coalesce("_has_out", F.lit(False)).alias("has_out")))
    flagged = cut_lineage(flagged)
    ranks = flagged.select("id", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        contrib = (trans.join(ranks.select(F.col("id").alias("src"), "rank").hint("merge"), "src")
                   .groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("_c")))
        new = (flagged.join(contrib.withColumnRenamed("dst", "id").hint("merge"), "id", "left")
               .select("id", "has_out", (F.lit(base + damping * dangling / n)
                                         + F.lit(damping) * F.coalesce(F.col("_c"), F.lit(0.0))).alias("rank")))
        new = cut_lineage(new) if i % checkpoint_every == 0 else new.cache()
        delta, dangling = (new.join(ranks.select("id", F.col("rank").alias("_old")).hint("merge"), "id")
                           .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))),
                                F.sum(F.when(~F.col("has_out"), F.col("rank")))).first())
        dangling = dangling or 0.0
        ranks.unpersist()
        ranks = new
        if delta is not None and delta < tol:
            break
    trans.unpersist()
    return ranks.select("id", "rank")


def artist_transition_rank(songplays: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of artists over consecutive-play transitions, with out_weight."""
    nodes, edges = transition_edges(songplays)
    edges = cut_lineage(edges)
    ranks = pagerank(nodes, edges, damping, tol)
    out_w = edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("out_weight"))
    return ranks.join(out_w, "id", "left").select(
        F.col("id").alias("artist_id"), "rank", F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"))

