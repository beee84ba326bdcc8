"""Jobs from raw JSON to the checked star, and the reports on staged and built rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starling import jobs
from starling.plans import activity, pipeline, star
from test_golden import CATALOGUE, EVENTS, catalogue_frame, events_frame


def as_json(rows, place: str, text: str):
    """The rows as JSON texts with a number each."""
    texts = [r[0] for r in rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()]
    return rows.sparkSession.createDataFrame([(f"file-{i}", i, t) for i, t in enumerate(texts)], f"{place} string, line_no int, {text} string")


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    """Log lines, the mapping of their columns, and catalogue documents."""
    docs = as_json(catalogue_frame(spark), "path", "doc").drop("line_no")
    return as_json(events_frame(spark), "log_file", "line"), jobs.log_paths(spark, sf0001), docs


def cut_off(spark):
    """A damaged log line, made up for the test."""
    return spark.createDataFrame([("late", 1, '{"ts": 1')], "log_file string, line_no int, line string")


def test_staging_holds_every_row(spark, raw):
    store = jobs.new_store(spark)
    assert {tuple(r) for r in pipeline.load_staging(store, *raw).collect()} == {("events_data", len(EVENTS)), ("song_data", len(CATALOGUE))}
    for table, rows in (("events_data", events_frame(spark)), ("song_data", catalogue_frame(spark))):
        assert sorted(map(repr, store.table(table).collect())) == sorted(map(repr, rows.collect()))


def test_whole_job_from_raw_json(spark, raw):
    store = jobs.new_store(spark)
    assert [r.passed for r in pipeline.run_etl(store, *raw).collect()] == [True] * 15
    assert {t: store.row_count(t) for t in ("users", "songs", "artists", "songplays", "time")} == \
        {"users": 2, "songs": 4, "artists": 3, "songplays": 6, "time": 5}


def test_a_damaged_line_stops_the_job_or_is_set_aside(spark, raw):
    lines, paths, docs = raw
    lines, store = lines.unionByName(cut_off(spark)), jobs.new_store(spark)
    with pytest.raises(PySparkException, match="malformed"):
        pipeline.run_etl(store, lines, paths, docs)
    assert store.row_count("songplays") == store.row_count("users") == 0
    assert [r.passed for r in pipeline.run_etl_quarantined(store, lines, paths, docs).collect()] == [True] * 15
    assert store.row_count("songplays") == 6
    assert [r.log_file for r in store.table(pipeline.LOG_QUARANTINE).collect()] == ["late"]


def test_profile_of_the_staged_log(spark):
    log = events_frame(spark).withColumn("location", F.lit("")).withColumn("log_file", F.lit("f"))
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values, r.empty_strings) for r in activity.profile_staged_log(log).collect()}
    assert got.keys() == set(log.columns)
    assert got["userId"] == (9, 1, 3, 0) and got["lastName"] == (9, 4, 2, 0) and got["length"] == (9, 3, 5, 0)
    assert got["location"] == (9, 0, 1, 9) and got["log_file"] == (9, 0, 1, 0)


def test_sql_over_the_stored_star(spark, sf0001):
    plays = jobs.songplay_rows(spark, sf0001)
    by_level = {tuple(r) for r in jobs.ad_hoc_sql(spark, sf0001, "SELECT level, count(*) AS n FROM songplays GROUP BY level").collect()}
    assert by_level == {tuple(r) for r in plays.groupBy("level").count().collect()}
    by_year = jobs.ad_hoc_sql(spark, sf0001)
    assert by_year.columns == ["year", "plays"]
    assert by_year.agg(F.sum("plays")).first()[0] == plays.where("song_id IS NOT NULL").count()
