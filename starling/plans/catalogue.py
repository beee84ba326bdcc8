"""Catalogue profiling: conflicting records, name variants, shared recordings
and catalogue gaps seen from the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.lookup import catalogue_keys
from starling.schemas import SONG_DATA

PLAY_PAGE = "NextSong"


def catalogue_conflicts(catalogue: DataFrame) -> DataFrame:
    """Song ids with more than one distinct record version (all ten columns, NULLs equal)."""
    src = catalogue.where(F.col("song_id").isNotNull())
    version = F.struct(*[F.col(c) for c in SONG_DATA.columns])
    agg = src.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("year").alias("years"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("artist_name").alias("artist_names"),
    )
    return agg.where(F.col("versions") > 1)


def artist_name_variants(catalogue: DataFrame) -> DataFrame:
    """Artist ids recorded under two or more exact spellings, all spellings sorted."""
    src = catalogue.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    names = src.select("artist_id", "artist_name").distinct()
    agg = names.groupBy("artist_id").agg(F.array_sort(F.collect_list("artist_name")).alias("names"))
    return agg.select("artist_id", F.size("names").cast("bigint").alias("variant_count"), "names").where(
        F.col("variant_count") >= 2)


def shared_recordings(catalogue: DataFrame) -> DataFrame:
    """(title, artist name, duration) recordings listed under two or more song ids."""
    src = catalogue.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()
                          & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
    ids = src.select("title", "artist_name", "duration", "song_id").distinct()
    agg = ids.groupBy("title", "artist_name", "duration").agg(F.array_sort(F.collect_list("song_id")).alias("song_ids"))
    return agg.select("title", "artist_name", "duration", F.size("song_ids").cast("bigint").alias("id_count"),
                      "song_ids").where(F.col("id_count") >= 2)


def unmatched_tracks(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Played (song, artist) pairs whose plays match no catalogue record exactly."""
    p = events.where(F.col("page") == PLAY_PAGE).select("song", "artist", "length", "userId")
    keys = catalogue_keys(catalogue).select("_title", "_artist_name", "_duration").distinct()
    cond = ((p["song"] == keys["_title"]) & (p["artist"] == keys["_artist_name"])
            & (p["length"] == keys["_duration"]))
    missing = p.join(keys, cond, "left_anti")
    return missing.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        F.count_distinct("length").alias("lengths"),
    )


# Reference SQL (DuckDB) over the catalogue and activity log.
CATALOGUE_CONFLICTS_SQL = """
SELECT song_id, COUNT(*) AS records,
       COUNT(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                       artist_name, song_id, title, duration, year)) AS versions,
       COUNT(DISTINCT year) AS years, COUNT(DISTINCT title) AS titles,
       COUNT(DISTINCT artist_name) AS artist_names
FROM song_catalogue WHERE song_id IS NOT NULL GROUP BY song_id
HAVING COUNT(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                       artist_name, song_id, title, duration, year)) > 1"""

ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, CAST(COUNT(DISTINCT artist_name) AS BIGINT) AS variant_count,
       list_sort(list(DISTINCT artist_name)) AS names
FROM song_catalogue WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id HAVING COUNT(DISTINCT artist_name) >= 2"""

SHARED_RECORDINGS_SQL = """
SELECT title, artist_name, duration, CAST(COUNT(DISTINCT song_id) AS BIGINT) AS id_count,
       list_sort(list(DISTINCT song_id)) AS song_ids
FROM song_catalogue
WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
GROUP BY title, artist_name, duration HAVING COUNT(DISTINCT song_id) >= 2"""

UNMATCHED_TRACKS_SQL = """
SELECT song, artist, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners, COUNT(DISTINCT length) AS lengths
FROM log_events e
WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_catalogue c
    WHERE e.song = c.title AND e.artist = c.artist_name AND e.length = c.duration)
GROUP BY song, artist"""
