"""Resolve plays to catalogue ids by exact title, artist name and duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalogue_keys(catalogue: DataFrame) -> DataFrame:
    """The catalogue columns a lookup needs; records that can never match are dropped.

    Every record counts, duplicates included: a record repeated in the
    catalogue multiplies the plays it matches, exactly as a plain join would.
    """
    return catalogue.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col("duration").alias("_duration"),
        "song_id",
        "artist_id",
    ).where(
        F.col("_title").isNotNull() & F.col("_artist_name").isNotNull() & F.col("_duration").isNotNull()
    )


def catalogue_lookup(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left outer equi-join of plays to catalogue records on (song, artist, length).

    Text compares by code point (case and white space significant), the length by
    double value. Unmatched plays survive with NULL ids; a play matching k
    records appears k times. The planner chooses broadcast or sort-merge from the
    measured catalogue size (adaptive execution), and a hit song's hot key is
    split by the adaptive skew-join handling rather than landing in one task.
    """
    keys = catalogue_keys(catalogue)
    cond = (
        (plays["song"] == keys["_title"])
        & (plays["artist"] == keys["_artist_name"])
        & (plays["length"] == keys["_duration"])
    )
    return plays.join(keys, cond, "left").drop("_title", "_artist_name", "_duration")
