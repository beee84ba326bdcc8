"""End-to-end batch jobs: stage, build the star, validate, report.

Every job writes through a TableStore, so each table is published atomically
and a failed or stopped job leaves earlier tables as they were. Rerunning a
stopped job with the same inputs redoes the overwrites and ends with the same
tables as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.dedup import keep_first
from starling.plans import quality, reports, star
from starling.schemas import STAR_BUILD_ORDER, STAR_TABLES
from starling.sources.log_json import load_log_json, load_log_json_quarantine
from starling.sources.song_json import load_song_json, load_song_json_quarantine
from starling.sources.store import TableStore

# Tables written by the quarantining load, besides the two staging tables.
LOG_QUARANTINE = "events_quarantine"
SONG_QUARANTINE = "song_quarantine"
QUALITY_REPORT = "quality_report"
DASHBOARD_REPORTS = ("top_songs", "plays_by_hour", "plays_by_level", "top_users", "plays_by_weekday")


def _counts(spark: SparkSession, pairs: Sequence[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(list(pairs), f"{name_col} string, row_count bigint")


def reset_schema(store: TableStore) -> None:
    """Drop, then recreate all staging and star tables empty."""
    store.reset()


def load_staging(store: TableStore, lines: DataFrame, paths: Sequence[str], docs: DataFrame) -> DataFrame:
    """Strictly load the log into events_data, then the catalogue into song_data.

    Each table is committed on its own: if the catalogue load fails, events_data
    stays written. Rows are replaced on each run.
    """
    n_events = store.write(load_log_json(lines, paths), "events_data", "overwrite")
    n_songs = store.write(load_song_json(docs), "song_data", "overwrite")
    return _counts(store.spark, [("events_data", n_events), ("song_data", n_songs)], "table_name")


def load_staging_quarantined(store: TableStore, lines: DataFrame, paths: Sequence[str],
                             docs: DataFrame) -> DataFrame:
    """Load good lines and documents to staging and bad ones to quarantine tables."""
    good_lines, bad_lines = load_log_json_quarantine(lines, paths, materialize=True)
    good_docs, bad_docs = load_song_json_quarantine(docs, materialize=True)
    counts = [
        ("events_data", store.write(good_lines.drop("log_file", "line_no"), "events_data")),
        (LOG_QUARANTINE, store.write(bad_lines, LOG_QUARANTINE)),
        ("song_data", store.write(good_docs.drop("path"), "song_data")),
        (SONG_QUARANTINE, store.write(bad_docs, SONG_QUARANTINE)),
    ]
    return _counts(store.spark, counts, "table_name")


def _next_songplay_id(store: TableStore, mode: str) -> int:
    if mode != "append" or not store.exists("songplays"):
        return 0
    top = store.table("songplays").agg(F.max("songplay_id")).collect()[0][0]
    return 0 if top is None else int(top) + 1


def build_star(store: TableStore, events: DataFrame, catalogue: DataFrame, mode: str = "overwrite",
               layout: bool = False,
               after_write: Callable[[str], None] | None = None) -> DataFrame:
    """Build and store users, songs, artists, songplays, then time from the
    stored songplays. Returns (table_name, row_count) of what each write stored.

    In append mode new songplay ids continue above the stored maximum.
    `after_write` is called with each table name once it is published.
    """
    counts = []
    builders = {
        "users": lambda: star.build_users(events),
        "songs": lambda: star.build_songs(catalogue),
        "artists": lambda: star.build_artists(catalogue),
        "songplays": lambda: star.build_songplays(events, catalogue, start_id=_next_songplay_id(store, mode)),
        "time": lambda: star.build_time(store.table("songplays")),
    }
    for name in STAR_BUILD_ORDER:
        store.write(builders[name](), name, mode, STAR_TABLES[name], layout=layout, count=False)
        if after_write:
            after_write(name)
    for name in STAR_BUILD_ORDER:
        counts.append((name, store.row_count(name)))
    return _counts(store.spark, counts, "table_name")


def star_tables(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.table(name) for name in STAR_BUILD_ORDER}


def validate(store: TableStore, raise_on_failure: bool = True) -> DataFrame:
    """Run the 15 checks on the stored star, store the report, then fail if any failed."""
    report = quality.run_quality_checks(star_tables(store), raise_on_failure=False)
    store.write(report, QUALITY_REPORT, "overwrite")
    rows = store.table(QUALITY_REPORT).orderBy("check_id")
    if raise_on_failure:
        quality.enforce(rows.collect())
    return rows


def run_etl_staged(store: TableStore, events: DataFrame, catalogue: DataFrame, mode: str = "overwrite",
                   raise_on_failure: bool = True) -> DataFrame:
    """Build and store the star from staged rows, then run the quality gate."""
    build_star(store, events, catalogue, mode)
    return validate(store, raise_on_failure)


def run_etl(store: TableStore, lines: DataFrame, paths: Sequence[str], docs: DataFrame,
            raise_on_failure: bool = True) -> DataFrame:
    """Strict whole job from raw JSON: reset, load, build, validate.

    A bad line or document fails the load before any star table is written.
    """
    reset_schema(store)
    load_staging(store, lines, paths, docs)
    return run_etl_staged(store, store.table("events_data"), store.table("song_data"),
                          raise_on_failure=raise_on_failure)


def run_etl_quarantined(store: TableStore, lines: DataFrame, paths: Sequence[str], docs: DataFrame,
                        raise_on_failure: bool = True) -> DataFrame:
    """Whole job from raw JSON that sets bad input aside instead of failing."""
    reset_schema(store)
    load_staging_quarantined(store, lines, paths, docs)
    return run_etl_staged(store, store.table("events_data"), store.table("song_data"),
                          raise_on_failure=raise_on_failure)


def rerun_etl_append(store: TableStore, events: DataFrame, catalogue: DataFrame,
                     raise_on_failure: bool = True) -> DataFrame:
    """Run the staged transform twice, appending, with no reset in between."""
    run_etl_staged(store, events, catalogue, mode="append", raise_on_failure=False)
    return run_etl_staged(store, events, catalogue, mode="append", raise_on_failure=raise_on_failure)


def dashboard(star_frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dashboard reports over star tables."""
    sp, t = star_frames["songplays"], star_frames["time"]
    return {
        "top_songs": reports.top_songs(sp, star_frames["songs"], star_frames["artists"]),
        "plays_by_hour": reports.plays_by_hour(sp, t),
        "plays_by_level": reports.plays_by_level(sp),
        "top_users": reports.top_users(sp, star_frames["users"]),
        "plays_by_weekday": reports.plays_by_weekday(sp, t),
    }


def refresh_dashboard(store: TableStore, events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the star from staged rows and store the five dashboard reports.

    Ordered reports are stored as one sorted file so they read back in order.
    """
    build_star(store, events, catalogue)
    counts = []
    for name, df in dashboard(star_tables(store)).items():
        counts.append((name, store.write(df.coalesce(1), name)))
    return _counts(store.spark, counts, "report_name")


def layout_star_tables(store: TableStore, events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Store the star with its physical layout: fact and users bucketed alike by
    user_id, every table sorted on its sort key."""
    return build_star(store, events, catalogue, layout=True)


def merge_song_records(store: TableStore, catalogue: DataFrame, docs: DataFrame) -> DataFrame:
    """Build songs from the staged catalogue, then upsert the accepted records of
    newly delivered documents: a new song id is inserted, a present one is
    replaced when the new record wins the build order (highest year, NULL
    highest). Bad documents go to the catalogue quarantine."""
    store.write(star.build_songs(catalogue), "songs")
    good, bad = load_song_json_quarantine(docs, materialize=True)
    store.write(bad, SONG_QUARANTINE, "append")
    incoming = star.build_songs(good.drop("path"))
    current = store.table("songs").join(incoming.select("song_id"), "song_id", "left_semi")
    order = [F.col("year").desc_nulls_first(), F.col("title").asc_nulls_last(),
             F.col("artist_id").asc_nulls_last(), F.col("duration").asc_nulls_last()]
    winners = keep_first(current.unionByName(incoming), ["song_id"], order)
    store.upsert(winners, "songs", ["song_id"])
    return store.table("songs")
