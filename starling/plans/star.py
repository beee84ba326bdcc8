"""Star-schema transforms: users, songs, artists, songplays and time.

Every function is DataFrame -> DataFrame over the staged log (`events`, the 18
typed columns of the activity log) and the staged catalogue (`catalogue`, the 10
catalogue columns). Ties are broken by the full orders below, so every build is
repeatable; any of them is a valid winner for the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.calendar import epoch_ms_to_second, time_parts
from starling.functions.numbers import round_half_up_decimal
from starling.operators.dedup import keep_first
from starling.operators.keys import with_surrogate_key
from starling.operators.lookup import catalogue_lookup

PLAY_PAGE = "NextSong"

# The eight columns whose distinct combinations form the play fact.
SONGPLAY_COLUMNS = (
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
)


def plays(events: DataFrame) -> DataFrame:
    """Rows whose page is exactly 'NextSong' (a NULL page is not a play)."""
    return events.where(F.col("page") == PLAY_PAGE)


def build_users(events: DataFrame) -> DataFrame:
    """One row per listener with a play, from their latest play (largest ts).

    Non-play pages never create or update a listener. Ties at the same ts fall to
    the smallest (first_name, last_name, gender, level), NULLs last.
    """
    src = plays(events).where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
    )
    order = [
        F.col("ts").desc_nulls_first(),
        F.col("first_name").asc_nulls_last(),
        F.col("last_name").asc_nulls_last(),
        F.col("gender").asc_nulls_last(),
        F.col("level").asc_nulls_last(),
    ]
    return keep_first(src, ["user_id"], order).drop("ts")


def songs_source(catalogue: DataFrame) -> DataFrame:
    """Song winners before narrowing: per song id, the record with the highest
    year; year 0 is an ordinary value and a NULL year ranks above every number.
    Ties fall to the smallest (title, artist_id, duration), NULLs last."""
    src = catalogue.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration"
    )
    order = [
        F.col("year").desc_nulls_first(),
        F.col("title").asc_nulls_last(),
        F.col("artist_id").asc_nulls_last(),
        F.col("duration").asc_nulls_last(),
    ]
    return keep_first(src, ["song_id"], order)


def build_songs(catalogue: DataFrame) -> DataFrame:
    """One row per catalogue song id; duration narrowed to DECIMAL(10,5), halves
    away from zero."""
    return songs_source(catalogue).select(
        "song_id", "title", "artist_id", "year",
        round_half_up_decimal("duration", 10, 5).alias("duration"),
    )


def artists_source(catalogue: DataFrame) -> DataFrame:
    """Artist winners before narrowing: one record per artist id, whose name sorts
    first by code point (NULL names last); ties fall to the smallest location and
    coordinates, NULLs last. Values stay as doubles."""
    src = catalogue.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    order = [
        F.col("name").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
    ]
    return keep_first(src, ["artist_id"], order)


def build_artists(catalogue: DataFrame) -> DataFrame:
    """One row per catalogue artist id; coordinates as DECIMAL(9,6)."""
    return artists_source(catalogue).select(
        "artist_id", "name", "location",
        round_half_up_decimal("latitude", 9, 6).alias("latitude"),
        round_half_up_decimal("longitude", 9, 6).alias("longitude"),
    )


def song_lookup(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every play, once per matching catalogue record, with the record's ids
    (both NULL when nothing matches). Repeated plays are kept."""
    p = plays(events).select(
        "ts", "userId", "sessionId", "itemInSession", "song", "artist", "length",
        "level", "location", "userAgent",
    )
    return catalogue_lookup(p, catalogue)


def _songplay_projection(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    looked_up = song_lookup(events, catalogue)
    return looked_up.select(
        epoch_ms_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplay_rows(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The distinct play fact rows, without the surrogate key.

    Time is truncated to the second before the distinct, which ignores the item
    index and the title, so same-second repeats collapse into one play.
    """
    return _songplay_projection(events, catalogue).distinct()


def build_songplays(events: DataFrame, catalogue: DataFrame, start_id: int = 0,
                    materialize: bool = True) -> DataFrame:
    """The play fact with a dense 64-bit `songplay_id` from `start_id`.

    The distinct runs inside the numbering's hash buckets, so building the
    keyed fact shuffles the looked-up plays once.
    """
    rows = _songplay_projection(events, catalogue)
    keyed = with_surrogate_key(rows, "songplay_id", SONGPLAY_COLUMNS, start=start_id,
                               materialize=materialize, dedupe=True)
    return keyed.select("songplay_id", *SONGPLAY_COLUMNS)


def build_time(songplays: DataFrame) -> DataFrame:
    """One row per distinct play second with its calendar parts (not a dense calendar)."""
    return songplays.select("start_time").distinct().select("start_time", *time_parts("start_time"))
