"""Stored tables: guarded writes, atomic replacement and appends."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starling.operators.lineage import scratch_dir
from starling.schemas import ARTISTS, USERS
from starling.sources import store as stored
from starling.sources.store import TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, scratch_dir(spark, "test-store"), database=f"t_{uuid.uuid4().hex[:8]}")


def users(spark, rows):
    return spark.createDataFrame(rows, USERS.schema)


def test_overwrite_and_append(spark, store):
    assert store.write(users(spark, [(1, "a", "b", "F", "free")]), "users") == 1
    assert store.write(users(spark, [(2, "c", "d", "M", "paid")]), "users", "append") == 1
    assert sorted(r.user_id for r in store.table("users").collect()) == [1, 2]
    store.write(users(spark, [(3, "e", "f", "M", "paid")]), "users")
    assert [r.user_id for r in store.table("users").collect()] == [3]


@pytest.mark.parametrize("row,match", [
    ((None, "a", "b", "F", "free"), "required"),
    ((1, "a", "b", "F", "x" * 11), "longer than 10"),
])
def test_guard_fails_write_and_keeps_previous_table(spark, store, row, match):
    store.write(users(spark, [(1, "a", "b", "F", "free")]), "users")
    with pytest.raises(PySparkException, match=match):
        store.write(users(spark, [row]), "users")
    assert [r.user_id for r in store.table("users").collect()] == [1]


def test_coordinate_overflow_fails(spark, store):
    df = spark.createDataFrame([("A1", "n", "l", 1000.0, 0.0)],
                               "artist_id string, name string, location string, latitude double, longitude double")
    with pytest.raises(Exception):
        store.write(df, "artists", spec=ARTISTS)
    assert not store.exists("artists")


def test_reset_creates_empty_tables(spark, store):
    store.reset()
    for name in ["events_data", "song_data", "users", "songs", "artists", "songplays", "time"]:
        assert store.exists(name) and store.table(name).count() == 0


def test_sql_over_stored_tables(spark, store):
    store.write(users(spark, [(1, "a", "b", "F", "free"), (2, "c", None, "M", "free")]), "users")
    out = store.sql("SELECT level, COUNT(*) AS n FROM users GROUP BY level").collect()
    assert [(r.level, r.n) for r in out] == [("free", 2)]
    assert store.table("users").where(F.col("last_name").isNull()).count() == 1


def test_layout_co_locates_fact_and_users(spark, sf001):
    from starling import jobs
    from starling.plans import pipeline

    store = jobs.new_store(spark)
    counts = {r.table_name: r.row_count for r in pipeline.layout_star_tables(
        store, jobs.events(spark, sf001), jobs.song_records(spark, sf001)).collect()}
    assert counts["songplays"] == jobs.songplay_rows(spark, sf001).count()
    assert len(store.table("songplays").inputFiles()) <= store.buckets
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store.table("songplays").join(store.table("users"), "user_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == counts["songplays"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_sql_beside_an_unrelated_temp_view(spark, store):
    spark.range(3).createOrReplaceTempView("unrelated_numbers")
    store.write(users(spark, [(1, "a", "b", "F", "free")]), "users")
    assert store.sql("SELECT count(*) AS n FROM users").first().n == 1
    spark.catalog.dropTempView("unrelated_numbers")


def test_extending_by_one_batch_broadcasts_nothing(spark, store, monkeypatch):
    monkeypatch.setattr(stored, "in_even_files", None)  # which broadcasts the size of each part
    for batch in range(2):
        store.extend(spark.range(250_000).selectExpr("id", f"{batch}L batch"), "lines", "batch")
    files = store.table("lines").groupBy("batch", F.input_file_name()).count().collect()
    assert len(files) == 6 and all(80_000 < r["count"] < 87_000 for r in files)
