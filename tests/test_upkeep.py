"""A stored star that is kept up to date equals one built at once from the same input."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling import jobs
from starling.plans import star, upkeep
from starling.sources import dated
from starling.sources.dated import DAY, DatedStore, in_even_files, stored_files, with_day


@pytest.fixture()
def store(spark):
    return DatedStore(spark, f"t_{uuid.uuid4().hex[:8]}", rows_per_file=2000)


def bag(df):
    return Counter(map(str, df.collect()))


def assert_star_equals_build(store, events, catalogue):
    sp = star.songplay_rows(events, catalogue)
    want = {"users": star.build_users(events), "songs": star.build_songs(catalogue),
            "artists": star.build_artists(catalogue), "songplays": sp, "time": star.build_time(sp)}
    for name, built in want.items():
        assert bag(store.table(name).select(*built.columns)) == bag(built), name
    ids = store.table("songplays").agg(F.count("songplay_id"), F.count_distinct("songplay_id")).first()
    assert ids[0] == ids[1]


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    lines = jobs.log_lines(spark, sf0001).where(F.col("log_file").rlike("2024-12-0[1-6]"))
    return lines.cache(), jobs.log_paths(spark, sf0001), jobs.song_docs(spark, sf0001).cache()


class Stopped(Exception):
    """Raised in place of a power cut."""


def test_a_document_resolves_plays_stored_before(spark, store, raw):
    lines, paths, docs = raw
    upkeep.load_new_files(store, lines, paths, docs.limit(0))
    assert store.table("songplays").where("song_id is not null").count() == 0
    upkeep.load_new_files(store, lines, paths, docs)
    assert store.table("songplays").where("song_id is not null").count() > 0


def test_erased_listeners_are_in_no_stored_file(spark, store, sf0001):
    log, catalogue = jobs.log_events(spark, sf0001), jobs.song_records(spark, sf0001)
    upkeep.store_star(store, log, catalogue)
    ids = {tuple(r) for r in store.table("songplays").select("songplay_id", "user_id", "start_time").collect()}
    gone = [1000, log.where("page = 'NextSong' and userId <> 1000").agg(F.min("userId")).first()[0], -5]
    removed = {r.table_name: (r.rows_before, r.rows_removed) for r in upkeep.erase_listeners(store, gone).collect()}
    left = log.where(F.col("userId").isNull() | ~F.col("userId").isin(gone))
    assert removed["events_data"] == (log.count(), log.count() - left.count())
    assert removed["users"][1] == 2 and removed["songs"][1] == removed["artists"][1] == 0
    assert bag(store.table("events_data").select(*log.columns)) == bag(left)
    assert_star_equals_build(store, left, catalogue)
    assert {tuple(r) for r in store.table("songplays").select("songplay_id", "user_id", "start_time").collect()} == \
        {r for r in ids if r[1] not in gone}
    for table, column in (("events_data", "userId"), ("songplays", "user_id"), ("users", "user_id"), ("listener_days", "user_id")):
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{store.root}/{table}")
        assert files.where(F.col(column).isin(gone)).count() == 0
    assert {r.rows_removed for r in upkeep.erase_listeners(store, gone).collect()} == {0}


def test_a_crowded_date_is_spread_over_files(spark, store):
    day = 86_400_000
    log = spark.range(21_000).selectExpr("if(id < 20000, 0, id % 40) * {0}L + id ts".format(day), "'f' log_file")
    for name in store.schema("events_data").names:
        if name not in ("ts", "log_file", DAY):
            log = log.withColumn(name, F.lit(None).cast(store.schema("events_data")[name].dataType))
    for _ in range(2):
        store.write(with_day(log), "events_data")
        rows = {r[DAY]: r for r in stored_files(store.read("events_data")).collect()}
        assert sum(r.rows for r in rows.values()) == 21_000 and len(rows) == 40
        assert all(-(-r.rows // 2000) <= r.files <= 2 * -(-r.rows // 2000) for r in rows.values())
    assert max(r.files for r in rows.values()) >= 10


def test_plays_are_looked_up_once_to_number_them(spark, sf0001):
    built = star.build_songplays(jobs.events(spark, sf0001), jobs.song_records(spark, sf0001), materialize=False)
    assert built.count() == built.select("songplay_id").distinct().count() > 0
    built.collect()
    assert "ReusedExchange" in built._jdf.queryExecution().executedPlan().toString()


def test_erasing_deals_only_times_out_again(spark, sf0001, store, monkeypatch):
    upkeep.store_star(store, jobs.log_events(spark, sf0001), jobs.song_records(spark, sf0001))
    dealt = []

    def deal(rows, parts, *args):
        dealt.append(rows.columns)
        return in_even_files(rows, parts, *args)
    monkeypatch.setattr(dated, "in_even_files", deal)
    files = stored_files(store.read("events_data")).agg(F.sum("files")).first()[0]
    upkeep.erase_listeners(store, [1000])
    assert dealt == [store.read("time").columns]
    assert stored_files(store.read("events_data")).agg(F.sum("files")).first()[0] <= 2 * files


def test_parts_can_be_sized_by_other_rows(spark):
    rows = spark.range(1000).selectExpr("id", "id div 500 part")
    got = in_even_files(rows, ["part"], 100, like=rows.where("part = 0"))
    assert sorted(got.collect()) == sorted(rows.collect())  # also of the part that `like` lacks
