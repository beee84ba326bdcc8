"""Sketch-based queries stay within their stated error bounds of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starling import jobs
from starling.plans import activity


def test_daily_active_estimates(spark, sf001):
    ev = jobs.log_events(spark, sf001)
    est = {r.activity_date: r.active_users_estimate for r in activity.approx_daily_active_users(ev).collect()}
    exact = {r.activity_date: r.active_users for r in activity.daily_active_users(ev).collect()}
    assert set(est) == set(exact)
    assert all(est[d] >= 1 and abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_length_quantiles_rank_error(spark, sf001):
    ev = jobs.log_events(spark, sf001)
    values = sorted(r.length for r in activity.distinct_events(ev.where(F.col("page") == "NextSong"))
                    .where(F.col("length").isNotNull()).select("length").collect())
    n = len(values)
    for r in activity.play_length_quantiles(ev).collect():
        below = sum(1 for v in values if v < r.length_estimate)
        at_most = sum(1 for v in values if v <= r.length_estimate)
        assert r.length_estimate in values
        assert below <= (r.quantile + 0.01) * n and at_most >= (r.quantile - 0.01) * n
