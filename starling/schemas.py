"""Table specifications for the staging and star tables.

Each spec carries the Spark schema, the required (NOT NULL) columns, the declared
text lengths and numeric ranges that a write must respect, the key that the
quality gate checks, and the physical layout used when the table is stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    # Storage layout: hash-distribute on `distribute_by` (None = small, read by
    # broadcast), and sort each stored file on `sort_by`.
    distribute_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Staged activity log, in the column order used by the path-mapped JSON load.
EVENTS_DATA = TableSpec(
    "events_data",
    _struct(
        ("artist", T.StringType()),
        ("auth", T.StringType()),
        ("firstName", T.StringType()),
        ("gender", T.StringType()),
        ("itemInSession", T.ShortType()),
        ("lastName", T.StringType()),
        ("length", T.DoubleType()),
        ("level", T.StringType()),
        ("location", T.StringType()),
        ("method", T.StringType()),
        ("page", T.StringType()),
        ("registration", T.DoubleType()),
        ("sessionId", T.IntegerType()),
        ("song", T.StringType()),
        ("status", T.ShortType()),
        ("ts", T.LongType()),
        ("userAgent", T.StringType()),
        ("userId", T.IntegerType()),
    ),
)

# Staged catalogue, in the column order of the catalogue JSON documents.
SONG_DATA = TableSpec(
    "song_data",
    _struct(
        ("num_songs", T.IntegerType()),
        ("artist_id", T.StringType()),
        ("artist_latitude", T.DoubleType()),
        ("artist_longitude", T.DoubleType()),
        ("artist_location", T.StringType()),
        ("artist_name", T.StringType()),
        ("song_id", T.StringType()),
        ("title", T.StringType()),
        ("duration", T.DoubleType()),
        ("year", T.ShortType()),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct(
        ("songplay_id", T.LongType()),
        ("start_time", T.TimestampNTZType()),
        ("user_id", T.IntegerType()),
        ("level", T.StringType()),
        ("song_id", T.StringType()),
        ("artist_id", T.StringType()),
        ("session_id", T.IntegerType()),
        ("location", T.StringType()),
        ("user_agent", T.StringType()),
    ),
    required=("songplay_id", "start_time", "user_id"),
    max_lengths={"level": 10},
    key=("songplay_id",),
    distribute_by="user_id",
    sort_by=("start_time",),
)

USERS = TableSpec(
    "users",
    _struct(
        ("user_id", T.IntegerType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("gender", T.StringType()),
        ("level", T.StringType()),
    ),
    required=("user_id",),
    max_lengths={"first_name": 100, "last_name": 100, "gender": 10, "level": 10},
    key=("user_id",),
    distribute_by="user_id",
    sort_by=("user_id",),
)

SONGS = TableSpec(
    "songs",
    _struct(
        ("song_id", T.StringType()),
        ("title", T.StringType()),
        ("artist_id", T.StringType()),
        ("year", T.ShortType()),
        ("duration", T.DecimalType(10, 5)),
    ),
    required=("song_id",),
    key=("song_id",),
    sort_by=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    _struct(
        ("artist_id", T.StringType()),
        ("name", T.StringType()),
        ("location", T.StringType()),
        ("latitude", T.DecimalType(9, 6)),
        ("longitude", T.DecimalType(9, 6)),
    ),
    required=("artist_id",),
    max_lengths={"name": 255},
    key=("artist_id",),
    sort_by=("artist_id",),
)

TIME = TableSpec(
    "time",
    _struct(
        ("start_time", T.TimestampNTZType()),
        ("hour", T.ShortType()),
        ("day", T.ShortType()),
        ("week", T.ShortType()),
        ("month", T.ShortType()),
        ("year", T.ShortType()),
        ("weekday", T.ShortType()),
    ),
    required=("start_time",),
    key=("start_time",),
    sort_by=("start_time",),
)

STAR_TABLES: dict[str, TableSpec] = {s.name: s for s in (USERS, SONGS, ARTISTS, SONGPLAYS, TIME)}
STAGING_TABLES: dict[str, TableSpec] = {s.name: s for s in (EVENTS_DATA, SONG_DATA)}
ALL_TABLES: dict[str, TableSpec] = {**STAGING_TABLES, **STAR_TABLES}

# Build order of the star: dimensions first, then the fact, then time, which is
# derived from the stored fact.
STAR_BUILD_ORDER = ("users", "songs", "artists", "songplays", "time")
