"""PageRank over artist transitions against a brute-force power iteration."""

from __future__ import annotations

import numpy as np

from starling import jobs
from starling.plans import graph


def test_pagerank_matches_dense_power_iteration(spark, sf001):
    sp = jobs.songplay_rows(spark, sf001)
    nodes, edges = graph.transition_edges(sp)
    ids = sorted(r.id for r in nodes.collect())
    index = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for r in edges.collect():
        m[index[r.src], index[r.dst]] += r.weight
    out = m.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ m[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    got = {r.artist_id: (r.rank, r.out_weight) for r in graph.artist_transition_rank(sp).collect()}
    assert set(got) == set(ids)
    for a in ids:
        assert abs(got[a][0] - rank[index[a]]) < 1e-8
        assert got[a][1] == int(out[index[a]])
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-8


def test_ranks_are_not_sent_to_the_driver(spark):
    nodes = spark.range(4).selectExpr("string(id) id")
    edges = spark.range(3).selectExpr("string(id) src", "string(id + 1) dst", "1 weight")
    ranks = graph.pagerank(nodes, edges, max_iter=1)
    assert ranks.count() == 4
    plan = ranks._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan.split("SortMergeJoin")[1]
