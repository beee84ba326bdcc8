"""Keep a stored star up to date: new files, corrected files, and listeners to erase.

The play fact of a date depends on the log rows of that date and on the catalogue. So each
job finds the dates that its change touches and builds their rows anew from the stored
log; all other dates stay as they are. The same goes for time and for each listener's
latest play of a date, from which the listener table is put together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starling.operators.dedup import keep_first
from starling.operators.lookup import catalogue_keys
from starling.plans import quality, star
from starling.schemas import SONGPLAYS, STAR_BUILD_ORDER, STAR_TABLES, USERS
from starling.sources.dated import DAY, PARTS, DatedStore, on_days, with_day
from starling.sources.log_json import load_log_json_quarantine
from starling.sources.song_json import load_song_json_quarantine
from starling.sources.store import guarded

def _latest_first() -> list[Column]:
    return [F.col("ts").desc_nulls_first(), *(F.col(c).asc_nulls_last() for c in ("first_name", "last_name", "gender", "level"))]


def _listener_days(events: DataFrame) -> DataFrame:
    """The latest play of each listener on each date."""
    plays = star.plays(events).where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", "ts", DAY)
    return keep_first(plays, ["user_id", DAY], _latest_first())


def _songplays(events: DataFrame, catalogue: DataFrame, start_id: int) -> DataFrame:
    built = star.build_songplays(events, catalogue, start_id, materialize=False)
    return guarded(built, SONGPLAYS).withColumn(DAY, F.to_date("start_time"))


def _time(songplays: DataFrame) -> DataFrame:
    return star.build_time(songplays).withColumn(DAY, F.to_date("start_time"))


def _next_id(store: DatedStore, days: Sequence[Row] | None = None) -> int:
    plays = store.read("songplays") if days is None else on_days(store.read("songplays"), days)
    top = plays.agg(F.max("songplay_id")).first()[0]
    return 0 if top is None else top + 1


def store_star(store: DatedStore, log: DataFrame, catalogue: DataFrame) -> None:
    """Store a log (with log_file), its catalogue and their star, in place of what the store held."""
    store.write(with_day(log).withColumn("load", F.lit(0).cast("long")), "events_data")
    store.write(catalogue.withColumn("load", F.lit(0).cast("long")), "song_data")
    events = store.read("events_data")
    store.write(_listener_days(events), "listener_days")
    store.write(_songplays(events, store.table("song_data"), 0), "songplays", like=star.plays(events))
    store.write(_time(store.read("songplays")), "time")
    _write_dimensions(store)


def _write_dimensions(store: DatedStore, catalogue_too: bool = True) -> None:
    users = keep_first(store.table("listener_days"), ["user_id"], _latest_first())
    store.write(guarded(users, USERS), "users")
    if catalogue_too:
        store.write(guarded(star.build_songs(store.table("song_data")), STAR_TABLES["songs"]), "songs")
        store.write(guarded(star.build_artists(store.table("song_data")), STAR_TABLES["artists"]), "artists")


def rebuild_days(store: DatedStore, days: Sequence[Row], start_id: int, catalogue_too: bool = False) -> None:
    """Build the star rows of some dates anew from the stored log and catalogue, with play ids from `start_id`."""
    events = on_days(store.read("events_data"), days)
    store.write_parts(_listener_days(events), "listener_days", days)
    store.write_parts(_songplays(events, store.table("song_data"), start_id), "songplays", days)
    store.write_parts(_time(on_days(store.read("songplays"), days)), "time", days)
    _write_dimensions(store, catalogue_too)


def _changed_days(store: DatedStore, is_new: Column) -> set:
    """The dates with new plays, and with stored plays that a new catalogue record matches."""
    events, records = store.read("events_data"), store.read("song_data").where(is_new)
    days = star.plays(events).where(is_new).select(DAY)
    if records.take(1):
        days = days.union(_days_with_tracks(events, records))
    return {r[DAY] for r in days.distinct().collect()}


def _days_with_tracks(events: DataFrame, records: DataFrame) -> DataFrame:
    """The dates with plays that one of the catalogue records matches."""
    keys = catalogue_keys(records).select("_title", "_artist_name", "_duration").distinct()
    tracks = star.plays(events).select("song", "artist", "length", DAY).distinct()
    return tracks.join(keys, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name"))
                       & (F.col("length") == F.col("_duration")), "left_semi").select(DAY)


def load_new_files(store: DatedStore, lines: DataFrame, paths: Sequence[str], docs: DataFrame) -> DataFrame:
    """Load the log files and documents not loaded before, bring the star up to date, and return its plays.

    `lines` and `docs` hold whole files, old ones included. Bad ones go to the quarantine tables. A document
    may match plays stored long ago: their dates are built anew. The 15 check results of each load
    are stored, not raised. Files count as loaded once all this is done: a load that was
    stopped is done again under its number, and replaces what it had written.
    """
    done = store.read("loads")
    state = done.agg(F.max("load").alias("load"), F.max("next_id").alias("next_id")).first()
    load, start_id = (state.load or 0) + 1, state.next_id or 0
    new_lines = lines.join(done.where("kind = 'log'").select(F.col("file").alias("log_file")), "log_file", "left_anti")
    new_docs = docs.join(done.where("kind = 'document'").select(F.col("file").alias("path")), "path", "left_anti")
    events, bad_lines = load_log_json_quarantine(new_lines, paths, materialize=True)
    records, bad_docs = load_song_json_quarantine(new_docs, materialize=True)
    is_new = F.col("load") == load
    left_over = _changed_days(store, is_new)  # by a load that was stopped, and may have had other files
    store.write_load(with_day(events), "events_data", load)
    store.write_load(bad_lines, "events_quarantine", load)
    store.write_load(records, "song_data", load)
    store.write_load(bad_docs, "song_quarantine", load)

    days = [Row(**{DAY: d}) for d in left_over | _changed_days(store, is_new)]
    rebuild_days(store, days, start_id, catalogue_too=True)
    report = quality.run_quality_checks({t: store.table(t) for t in STAR_BUILD_ORDER}, raise_on_failure=False)
    store.write_load(report, "quality_report", load)
    next_id = max(start_id, _next_id(store, days)) if days else start_id
    files = (new_lines.select(F.lit("log").alias("kind"), F.col("log_file").alias("file"))
             .union(new_docs.select(F.lit("document"), "path")).distinct().withColumn("next_id", F.lit(next_id).cast("long")))
    store.write_load(files, "loads", load)
    return store.table("songplays")


def reload_log_dates(store: DatedStore, lines: DataFrame, paths: Sequence[str], first_date: str, last_date: str) -> DataFrame:
    """Replace the log rows of all files dated within the range by those of `lines`, and return the plays.

    A file's date is the one in its name; its rows may lie on other dates. Bad lines go to the quarantine.
    Files of `lines` dated outside the range are ignored.
    """
    within = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1).between(first_date, last_date)
    stored = store.read("events_data")
    good, bad = load_log_json_quarantine(lines.where(within), paths, materialize=True)
    fresh = with_day(good).withColumn("load", F.lit(0).cast("long")).select(*stored.columns)
    parts = stored.where(within).select("load", DAY).union(fresh.select("load", DAY)).distinct().collect()
    start_id, days = _next_id(store), [Row(**{DAY: d}) for d in {p[DAY] for p in parts}]
    touched = on_days(stored, days).where(F.col("load").isin([p["load"] for p in parts])).where(~F.coalesce(within, F.lit(False)))
    touched_parts = set(map(tuple, parts)) | set(map(tuple, touched.select("load", DAY).distinct().collect()))
    store.write_parts(touched.union(fresh), "events_data", [Row(load=a, **{DAY: b}) for a, b in touched_parts])
    store.write_load(bad, "events_quarantine", 0)
    rebuild_days(store, days, start_id)
    return store.table("songplays")


def erase_listeners(store: DatedStore, user_ids: Sequence[int]) -> DataFrame:
    """Remove all rows of some listeners from the stored log and star; (table_name, rows_before, rows_removed).

    Only dates that hold their rows are written again, without them, and Spark removes the old files. What is
    left equals a star of the remaining log, with the same play ids. Lines in the quarantine
    are raw text and stay. An erasure that was stopped is finished by running it again.
    """
    tables, ids = ("events_data", *STAR_BUILD_ORDER), list(user_ids)
    before = {t: store.read(t).count() for t in tables}

    def split(table: str, column: str) -> tuple[DataFrame, list[Row], list[Row]]:
        """The rows to keep on all dates with rows to erase, the parts that hold those, and the dates."""
        rows, erased = store.read(table), F.coalesce(F.col(column).isin(ids), F.lit(False))
        parts = rows.where(erased).select(*PARTS[table]).distinct().collect()
        days = [Row(**{DAY: d}) for d in {p[DAY] for p in parts}]
        return on_days(rows, days).where(~erased), parts, days

    kept, parts, _ = split("events_data", "userId")
    store.write_parts(kept, "events_data", parts, dealt=True)
    kept, parts, days = split("songplays", "user_id")
    store.write_parts(_time(kept), "time", days)  # before the plays, which tell a repeated run what is left to do
    store.write_parts(kept, "songplays", parts, dealt=True)
    kept, parts, _ = split("listener_days", "user_id")
    store.write_parts(kept, "listener_days", parts, dealt=True)
    if store.table("users").where(F.col("user_id").isin(ids)).take(1):
        _write_dimensions(store, catalogue_too=False)
    counts = [(t, before[t], before[t] - store.read(t).count()) for t in tables]
    return store.spark.createDataFrame(counts, "table_name string, rows_before long, rows_removed long")
