"""Whole jobs through the table store."""

from __future__ import annotations

import pytest
from starling import jobs
from starling.plans import pipeline, star
from starling.schemas import STAR_BUILD_ORDER


def test_restart_after_a_stop_at_any_table_equals_one_run(spark, sf0001):
    ev, cat = jobs.events(spark, sf0001), jobs.song_records(spark, sf0001)

    def stored(store):
        return {name: sorted(map(repr, store.table(name).collect())) for name in STAR_BUILD_ORDER}

    clean = jobs.new_store(spark)
    counts = pipeline.build_star(clean, ev, cat).collect()
    want = stored(clean)
    for last in STAR_BUILD_ORDER:
        store = jobs.new_store(spark)

        def stop(name, last=last):
            if name == last:
                raise jobs.StopAfter(name)

        with pytest.raises(jobs.StopAfter):
            pipeline.build_star(store, ev, cat, after_write=stop)
        pipeline.build_star(store, ev, cat)
        assert stored(store) == want, last
    assert jobs.restart_etl_after_stop(spark, sf0001).collect() == counts


def test_refresh_dashboard_stores_ordered_reports(spark, sf001):
    store = jobs.new_store(spark)
    counts = {r.report_name: r.row_count for r in
              pipeline.refresh_dashboard(store, jobs.events(spark, sf001), jobs.song_records(spark, sf001)).collect()}
    assert set(counts) == set(pipeline.DASHBOARD_REPORTS)
    hours = [r.hour for r in store.table("plays_by_hour").collect()]
    assert hours == sorted(hours) and len(hours) == counts["plays_by_hour"]
