"""Catalogue matching beyond the exact lookup: likely songs for unmatched tracks, and song
ids that stand for one recording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.components import smallest_reachable
from starling.operators.lookup import catalogue_keys
from starling.plans.star import plays

MAX_LENGTH_GAP = 1.0


def plain_text(text: Column | str) -> Column:
    """Upper case, with single blanks between words and none around them."""
    return F.upper(F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def _continues(longer: str, shorter: str) -> Column:
    return F.startswith(F.col(longer), F.concat(F.col(shorter), F.lit(" ")))


def suggest_track_matches(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(song, artist, length, song_id, length_gap, plays) for played tracks without an exact catalogue record.

    A record fits when the titles are alike, the artists are alike or one name continues the other ("feat."),
    and the lengths differ by a second at most. Such pairs agree in title and in the artist's first
    word, and their lengths lie in neighbouring seconds; they are joined on these three.
    """
    keys = catalogue_keys(catalogue)
    tracks = plays(events).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    tracks = tracks.join(keys, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name"))
                         & (F.col("length") == F.col("_duration")), "left_anti")

    def blocks(rows: DataFrame, title: str, artist: str, second: Column, prefix: str) -> DataFrame:
        named = rows.withColumn(f"{prefix}_artist", plain_text(artist)).withColumn("title", plain_text(title))
        return named.withColumns({"first_word": F.substring_index(f"{prefix}_artist", " ", 1), "second": second})

    near = F.explode(F.array(*[F.floor("length") + i for i in (-1, 0, 1)]))
    songs = keys.where(F.col("song_id").isNotNull()).select("_title", "_artist_name", "_duration", "song_id").distinct()
    pairs = (blocks(tracks, "song", "artist", near, "own")
             .join(blocks(songs, "_title", "_artist_name", F.floor("_duration"), "song"), ["title", "first_word", "second"]))
    gap = F.abs(F.col("length") - F.col("_duration"))
    fits = ((F.col("own_artist") == F.col("song_artist")) | _continues("own_artist", "song_artist")
            | _continues("song_artist", "own_artist")) & (gap <= MAX_LENGTH_GAP)
    return pairs.where(fits).groupBy("song", "artist", "length", "song_id").agg(
        F.min(gap).alias("length_gap"), F.first("plays").alias("plays"))


def merged_song_ids(catalogue: DataFrame) -> DataFrame:
    """(song_id, merged_song_id) for every song id: the smallest id that shared recordings link it to.

    Ids are linked when records of both have the same title, artist name and duration.
    """
    recording = ["_title", "_artist_name", "_duration"]
    ids = catalogue_keys(catalogue).where(F.col("song_id").isNotNull()).select(*recording, "song_id").distinct()
    least = ids.groupBy(*recording).agg(F.min("song_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = ids.join(least, recording).where("song_id <> least").select("song_id", "least").distinct()
    every = catalogue.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    merged = smallest_reachable(links).toDF("song_id", "merged_song_id")
    return every.join(merged, "song_id", "left").withColumn("merged_song_id", F.coalesce("merged_song_id", "song_id"))


def merge_duplicate_songs(songplays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(merged_song_id, song_ids, fact_rows, plays): each song with all its ids, and its plays counted once.

    A play that matches several ids of a song has as many rows in the fact, but is one play.
    """
    members = merged_song_ids(catalogue)
    play = ["start_time", "user_id", "level", "session_id", "location", "user_agent"]
    counts = (songplays.join(members, "song_id").groupBy("merged_song_id", *play).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("merged_song_id").agg(F.sum("n").alias("fact_rows"), F.count(F.lit(1)).alias("plays")))
    songs = members.groupBy("merged_song_id").agg(F.array_sort(F.collect_list("song_id")).alias("song_ids"))
    return songs.join(counts, "merged_song_id", "left").fillna(0, ["fact_rows", "plays"])
