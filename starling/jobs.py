"""Runnable jobs: each takes a SparkSession and a folder of input tables.

The folder holds the staged inputs as Parquet tables named `log_events`
(activity log with its delivery file), `song_catalogue` (catalogue records
with their source file), and the raw inputs `log_lines`, `song_docs` and
`log_json_paths`. Every job returns a DataFrame; jobs that store tables write
them through a TableStore in a fresh folder under the session's checkpoint
folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.lineage import scratch_dir
from starling.plans import activity, catalogue, matching, pipeline, plays, quality, reports, star, upkeep
from starling.schemas import STAR_BUILD_ORDER
from starling.sources.dated import DatedStore, stored_files, with_day
from starling.sources.log_json import (
    classify_lines,
    load_log_json as _load_log_json,
    load_log_json_quarantine as _load_log_json_quarantine,
    paths_from_mapping,
)
from starling.sources.song_json import (
    load_song_json as _load_song_json,
    load_song_json_quarantine as _load_song_json_quarantine,
    song_doc_errors as _song_doc_errors,
    song_doc_unknown_keys as _song_doc_unknown_keys,
)
from starling.sources.staged import staged_catalogue, staged_log
from starling.sources.store import TableStore


# -- inputs ---------------------------------------------------------------------

def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def log_events(spark: SparkSession, d: str) -> DataFrame:
    """The activity log with its delivery file (19 columns)."""
    return read(spark, d, "log_events")


def events(spark: SparkSession, d: str) -> DataFrame:
    """The staged activity log (18 event columns)."""
    return staged_log(log_events(spark, d))


def song_records(spark: SparkSession, d: str) -> DataFrame:
    """The staged catalogue (10 columns)."""
    return staged_catalogue(read(spark, d, "song_catalogue"))


def log_lines(spark: SparkSession, d: str) -> DataFrame:
    return read(spark, d, "log_lines")


def log_paths(spark: SparkSession, d: str) -> list[str]:
    return paths_from_mapping(read(spark, d, "log_json_paths"))


def song_docs(spark: SparkSession, d: str) -> DataFrame:
    return read(spark, d, "song_docs")


def new_store(spark: SparkSession) -> TableStore:
    """A fresh table store under the session's shared checkpoint folder."""
    return TableStore(spark, scratch_dir(spark, "store"), database=f"starling_{uuid.uuid4().hex[:12]}")


def songplay_rows(spark: SparkSession, d: str) -> DataFrame:
    """The distinct play fact rows (no surrogate key needed for analytics)."""
    return star.songplay_rows(events(spark, d), song_records(spark, d))


def star_frames(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    """Lazily built star tables for reports (fact rows without surrogate keys)."""
    ev, cat = events(spark, d), song_records(spark, d)
    sp = star.songplay_rows(ev, cat)
    return {
        "users": star.build_users(ev),
        "songs": star.build_songs(cat),
        "artists": star.build_artists(cat),
        "songplays": sp,
        "time": star.build_time(sp),
    }


# -- loads --------------------------------------------------------------------

def load_log_json(spark: SparkSession, d: str) -> DataFrame:
    return _load_log_json(log_lines(spark, d), log_paths(spark, d))


def load_log_json_quarantine(spark: SparkSession, d: str) -> DataFrame:
    store = new_store(spark)
    good, bad = _load_log_json_quarantine(log_lines(spark, d), log_paths(spark, d), materialize=True)
    store.write(good.drop("log_file", "line_no"), "events_data")
    store.write(bad, pipeline.LOG_QUARANTINE)
    return good


def log_line_errors(spark: SparkSession, d: str) -> DataFrame:
    judged = classify_lines(log_lines(spark, d), log_paths(spark, d))
    return judged.where(F.col("reason").isNotNull()).select("log_file", "line_no", "reason", "line")


def load_song_json(spark: SparkSession, d: str) -> DataFrame:
    return _load_song_json(song_docs(spark, d))


def load_song_json_quarantine(spark: SparkSession, d: str) -> DataFrame:
    store = new_store(spark)
    good, bad = _load_song_json_quarantine(song_docs(spark, d), materialize=True)
    store.write(good.drop("path"), "song_data")
    store.write(bad, pipeline.SONG_QUARANTINE)
    return good


def song_doc_errors(spark: SparkSession, d: str) -> DataFrame:
    return _song_doc_errors(song_docs(spark, d))


def song_doc_unknown_keys(spark: SparkSession, d: str) -> DataFrame:
    return _song_doc_unknown_keys(song_docs(spark, d))


def load_staging(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.load_staging(new_store(spark), log_lines(spark, d), log_paths(spark, d), song_docs(spark, d))


# -- star builds ----------------------------------------------------------------

def song_lookup(spark: SparkSession, d: str) -> DataFrame:
    return star.song_lookup(events(spark, d), song_records(spark, d)).select(
        "ts", "userId", "sessionId", "itemInSession", "song", "artist", "length", "song_id", "artist_id")


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    store = new_store(spark)
    store.write(df, name)
    return store.table(name)


def build_users(spark: SparkSession, d: str) -> DataFrame:
    return _stored(spark, "users", star.build_users(events(spark, d)))


def build_songs(spark: SparkSession, d: str) -> DataFrame:
    return _stored(spark, "songs", star.build_songs(song_records(spark, d)))


def build_artists(spark: SparkSession, d: str) -> DataFrame:
    return _stored(spark, "artists", star.build_artists(song_records(spark, d)))


def build_songplays(spark: SparkSession, d: str) -> DataFrame:
    return _stored(spark, "songplays", star.build_songplays(events(spark, d), song_records(spark, d)))


def build_time(spark: SparkSession, d: str) -> DataFrame:
    store = new_store(spark)
    store.write(star.build_songplays(events(spark, d), song_records(spark, d)), "songplays")
    store.write(star.build_time(store.table("songplays")), "time")
    return store.table("time")


def build_star(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.build_star(new_store(spark), events(spark, d), song_records(spark, d))


def layout_star_tables(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.layout_star_tables(new_store(spark), events(spark, d), song_records(spark, d))


def write_guard_violations(spark: SparkSession, d: str) -> DataFrame:
    ev, cat = events(spark, d), song_records(spark, d)
    sp = star.build_songplays(ev, cat)
    return quality.write_guard_violations(
        star.build_users(ev), star.songs_source(cat), star.artists_source(cat), sp, star.build_time(sp))


# -- whole jobs -----------------------------------------------------------------

def run_etl(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.run_etl(new_store(spark), log_lines(spark, d), log_paths(spark, d), song_docs(spark, d))


def run_etl_quarantined(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.run_etl_quarantined(new_store(spark), log_lines(spark, d), log_paths(spark, d),
                                        song_docs(spark, d))


def run_etl_staged(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.run_etl_staged(new_store(spark), events(spark, d), song_records(spark, d))


def rerun_etl_append(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.rerun_etl_append(new_store(spark), events(spark, d), song_records(spark, d))


class StopAfter(RuntimeError):
    """Raised to stop a job part way through (after a given table write)."""


def restart_etl_after_stop(spark: SparkSession, d: str, stop_after: str = "artists") -> DataFrame:
    """Stop the staged transform after one table write, start it again with the
    same inputs, and report the stored row counts of the completed run."""
    store = new_store(spark)
    ev, cat = events(spark, d), song_records(spark, d)

    def stop(name: str) -> None:
        if name == stop_after:
            raise StopAfter(name)

    try:
        pipeline.build_star(store, ev, cat, after_write=stop)
    except StopAfter:
        pass
    return pipeline.build_star(store, ev, cat)


def quality_gate(spark: SparkSession, d: str) -> DataFrame:
    """Build and store the star, then run the 15 checks on the stored tables."""
    store = new_store(spark)
    pipeline.build_star(store, events(spark, d), song_records(spark, d))
    return pipeline.validate(store)


def songs_without_artist(spark: SparkSession, d: str) -> DataFrame:
    cat = song_records(spark, d)
    return quality.songs_without_artist(star.build_songs(cat), star.build_artists(cat))


def extended_quality_checks(spark: SparkSession, d: str, as_of: dt.date = dt.date(2025, 2, 1)) -> DataFrame:
    """Report missing keys, values out of range and the age of the newest play in the star's tables."""
    fact = star.build_songplays(events(spark, d), song_records(spark, d))
    return quality.value_report({**star_frames(spark, d), "songplays": fact, "time": star.build_time(fact)}, as_of)


def refresh_dashboard(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.refresh_dashboard(new_store(spark), events(spark, d), song_records(spark, d))


def ad_hoc_sql(spark: SparkSession, d: str, statement: str | None = None) -> DataFrame:
    """Run SQL over the stored star tables (default: plays by release year of the song)."""
    store = new_store(spark)
    pipeline.build_star(store, events(spark, d), song_records(spark, d))
    statement = statement or (
        "SELECT year, sum(plays) AS plays FROM (SELECT song_id, count(*) AS plays FROM songplays GROUP BY song_id) "
        "JOIN songs USING (song_id) GROUP BY year")
    return store.sql(statement)


def dashboard_from_store(spark: SparkSession, d: str, name: str | None = None) -> DataFrame:
    """Store the star under a name (a new one by default), then serve the dashboard from that name alone."""
    name = name or f"star_{uuid.uuid4().hex[:12]}"
    upkeep.store_star(DatedStore(spark, name), log_events(spark, d), song_records(spark, d))
    return serve_dashboard(spark, name)


def serve_dashboard(spark: SparkSession, name: str) -> DataFrame:
    """All rows of the five labelled reports, from the star stored under `name`."""
    store = DatedStore(spark, name)
    return reports.labelled_dashboard({t: store.table(t) for t in STAR_BUILD_ORDER})


def erase_listeners(spark: SparkSession, d: str, user_ids: Sequence[int] = (1000,)) -> DataFrame:
    """Store log and star, then erase the given listeners from both."""
    store = DatedStore(spark, f"star_{uuid.uuid4().hex[:12]}")
    upkeep.store_star(store, log_events(spark, d), song_records(spark, d))
    return upkeep.erase_listeners(store, user_ids)


def reload_log_dates(spark: SparkSession, d: str, first_date: str = "2025-01-01", last_date: str = "2025-01-31") -> DataFrame:
    """Store log and star, then load the files of some dates again from the raw lines."""
    store = DatedStore(spark, f"star_{uuid.uuid4().hex[:12]}")
    upkeep.store_star(store, log_events(spark, d), song_records(spark, d))
    return upkeep.reload_log_dates(store, log_lines(spark, d), log_paths(spark, d), first_date, last_date)


def store_log_by_date(spark: SparkSession, d: str, rows_per_file: int = 100_000) -> DataFrame:
    """Store the log by event date, and report the rows and files of each date."""
    store = DatedStore(spark, f"log_{uuid.uuid4().hex[:12]}", rows_per_file)
    store.write(with_day(log_events(spark, d)).withColumn("load", F.lit(0).cast("long")), "events_data")
    return stored_files(store.read("events_data"))


# -- dashboard reports ------------------------------------------------------------

def top_songs(spark: SparkSession, d: str) -> DataFrame:
    s = star_frames(spark, d)
    return reports.top_songs(s["songplays"], s["songs"], s["artists"])


def plays_by_hour(spark: SparkSession, d: str) -> DataFrame:
    s = star_frames(spark, d)
    return reports.plays_by_hour(s["songplays"], s["time"])


def plays_by_level(spark: SparkSession, d: str) -> DataFrame:
    return reports.plays_by_level(songplay_rows(spark, d))


def top_users(spark: SparkSession, d: str) -> DataFrame:
    s = star_frames(spark, d)
    return reports.top_users(s["songplays"], s["users"])


def plays_by_weekday(spark: SparkSession, d: str) -> DataFrame:
    s = star_frames(spark, d)
    return reports.plays_by_weekday(s["songplays"], s["time"])


def top_artists(spark: SparkSession, d: str) -> DataFrame:
    s = star_frames(spark, d)
    return reports.top_artists(s["songplays"], s["artists"])


# -- play analytics ---------------------------------------------------------------

def plays_by_day(spark, d):
    return plays.plays_by_day(songplay_rows(spark, d))


def plays_by_week(spark, d):
    return plays.plays_by_week(songplay_rows(spark, d))


def plays_by_hour_and_level(spark, d):
    return plays.plays_by_hour_and_level(songplay_rows(spark, d))


def plays_by_location(spark, d):
    return plays.plays_by_location(songplay_rows(spark, d))


def new_listeners_by_day(spark, d):
    return plays.new_listeners_by_day(songplay_rows(spark, d))


def retention_cohorts(spark, d):
    return plays.retention_cohorts(songplay_rows(spark, d))


def artist_monthly_listeners(spark, d):
    return plays.artist_monthly_listeners(songplay_rows(spark, d))


def match_rate_by_day(spark, d):
    return plays.match_rate_by_day(songplay_rows(spark, d))


def top_songs_by_week(spark, d):
    return plays.top_songs_by_week(songplay_rows(spark, d))


def approx_listeners_per_song(spark, d):
    return plays.approx_listeners_per_song(songplay_rows(spark, d))


def heavy_hitter_songs(spark, d):
    return plays.heavy_hitter_songs(songplay_rows(spark, d))


def listener_year_review(spark, d):
    return plays.listener_year_review(songplay_rows(spark, d))


def split_artist_royalties(spark, d):
    return plays.split_artist_royalties(songplay_rows(spark, d))


def listening_cube(spark, d):
    return plays.listening_cube(songplay_rows(spark, d))


def sample_plays(spark, d, fraction: float = 0.01, seed: int = 42):
    return plays.sample_plays(star.build_songplays(events(spark, d), song_records(spark, d)), fraction, seed)


# -- log analytics ------------------------------------------------------------------

def daily_active_users(spark, d):
    return activity.daily_active_users(log_events(spark, d))


def approx_daily_active_users(spark, d):
    return activity.approx_daily_active_users(log_events(spark, d))


def play_length_quantiles(spark, d):
    return activity.play_length_quantiles(log_events(spark, d))


def session_summary(spark, d):
    return activity.session_summary(log_events(spark, d))


def listening_time_by_user(spark, d):
    return activity.listening_time_by_user(log_events(spark, d))


def late_arrivals(spark, d):
    return activity.late_arrivals(log_events(spark, d))


def duplicate_events_report(spark, d):
    return activity.duplicate_events_report(log_events(spark, d))


def concurrent_sessions(spark, d):
    return activity.concurrent_sessions(log_events(spark, d))


def page_counts(spark, d):
    return activity.page_counts(log_events(spark, d))


def error_rate_by_day(spark, d):
    return activity.error_rate_by_day(log_events(spark, d))


def tier_conversion(spark, d):
    return activity.tier_conversion(log_events(spark, d))


def registration_lag(spark, d):
    return activity.registration_lag(log_events(spark, d))


def user_level_history(spark, d):
    return activity.user_level_history(log_events(spark, d))


def track_feedback(spark, d):
    return activity.track_feedback(log_events(spark, d))


def profile_staged_log(spark, d):
    return activity.profile_staged_log(log_events(spark, d))


# -- catalogue analytics --------------------------------------------------------------

def catalogue_conflicts(spark, d):
    return catalogue.catalogue_conflicts(song_records(spark, d))


def artist_name_variants(spark, d):
    return catalogue.artist_name_variants(song_records(spark, d))


def shared_recordings(spark, d):
    return catalogue.shared_recordings(song_records(spark, d))


def unmatched_tracks(spark, d):
    return catalogue.unmatched_tracks(events(spark, d), song_records(spark, d))


def suggest_track_matches(spark, d):
    return matching.suggest_track_matches(events(spark, d), song_records(spark, d))


def merge_duplicate_songs(spark, d):
    return matching.merge_duplicate_songs(songplay_rows(spark, d), song_records(spark, d))


def merge_song_records(spark, d):
    return pipeline.merge_song_records(new_store(spark), song_records(spark, d), song_docs(spark, d))


# -- graph and learned models --------------------------------------------------------

def artist_transition_rank(spark, d):
    from starling.plans import graph
    return graph.artist_transition_rank(songplay_rows(spark, d))


def artist_sessions_graph(spark, d):
    from starling.plans import graph
    return graph.weekly_transitions(songplay_rows(spark, d))


def recommend_songs(spark, d):
    from starling.plans import learning
    return learning.recommend_songs(songplay_rows(spark, d))


def predict_upgrade(spark, d):
    from starling.plans import learning
    return learning.predict_upgrade(log_events(spark, d))


def listener_segments(spark, d):
    from starling.plans import learning
    return learning.listener_segments(log_events(spark, d))


def similar_songs(spark, d):
    from starling.plans import similarity
    return similarity.similar_songs(songplay_rows(spark, d))
