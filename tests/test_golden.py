"""A small hand-built log and catalogue whose star, checks and reports were
worked out by hand; every row here is made up for the test.

The rows cover: same-second repeats, one play matching two song ids, non-play
pages that must not create or update listeners, matching on the raw double
length, an artist id without a song id, a NULL last name, and 2023-01-01 (a
Sunday in ISO week 52).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling.plans import  star
from starling.schemas import EVENTS_DATA, SONG_DATA

T = dt.datetime

EVENTS = [
    # ts, userId, firstName, lastName, gender, level, page, sessionId, song, artist, length
    (1672531200100, 1, "Ada", "Lane", "F", "free", "NextSong", 10, "Alpha", "Ann Band", 200.123456),
    (1672531200900, 1, "Ada", "Lane", "F", "free", "NextSong", 10, "Alpha", "Ann Band", 200.123456),
    (1672534800000, 1, "Ada", "Lane", "F", "paid", "NextSong", 10, "Beta", "Zed", 180.5),
    (1672538400000, 1, "Ada", "Lane", "F", "free", "Home", 10, None, None, None),
    (1672617600000, 2, "Bo", None, "M", "free", "NextSong", 20, "Alpha", "Ann Band", 200.12346),
    (1672621200000, 2, "Bo", None, "M", "free", "NextSong", 20, "Gamma", "Ann Band feat. Bo", 99.0),
    (1672621260000, 2, "Bo", None, "M", "free", "NextSong", 20, "Delta", "Cy", 50.0),
    (1672621300000, None, None, None, None, "free", "Home", 30, None, None, None),
    (1672621400000, 3, "Di", "Moss", "F", "paid", "Home", 40, None, None, None),
]

CATALOGUE = [
    # song_id, title, artist_id, artist_name, artist_location, lat, lon, duration, year
    ("S1", "Alpha", "A1", "Ann Band", "Oslo", 59.9138688, 10.7522454, 200.123456, 2001),
    ("S1", "Alpha", "A1", "Ann Band", "Oslo", 59.9138688, 10.7522454, 200.123456, 2005),
    ("S2", "Beta", "A2", "Zed", None, None, None, 180.5, 0),
    ("S3", "Beta", "A2", "Zed", None, None, None, 180.5, 1999),
    ("S4", "Gamma", "A1", "Ann Band feat. Bo", "Bergen", None, None, 99.0, 2010),
    (None, "Delta", "A3", "Cy", None, None, None, 50.0, 2000),
]


def events_frame(spark, rows=EVENTS):
    full = [dict(artist=r[9], auth="Logged In", firstName=r[2], gender=r[4], itemInSession=0,
                 lastName=r[3], length=r[10], level=r[5], location=None, method="PUT", page=r[6],
                 registration=None, sessionId=r[7], song=r[8], status=200, ts=r[0], userAgent=None,
                 userId=r[1]) for r in rows]
    return spark.createDataFrame([tuple(d[c] for c in EVENTS_DATA.columns) for d in full], EVENTS_DATA.schema)


def catalogue_frame(spark, rows=CATALOGUE):
    full = [dict(num_songs=1, artist_id=r[2], artist_latitude=r[5], artist_longitude=r[6],
                 artist_location=r[4], artist_name=r[3], song_id=r[0], title=r[1], duration=r[7],
                 year=r[8]) for r in rows]
    return spark.createDataFrame([tuple(d[c] for c in SONG_DATA.columns) for d in full], SONG_DATA.schema)


@pytest.fixture(scope="module", params=["UTC", "America/New_York"])
def golden(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    ev, cat = events_frame(spark), catalogue_frame(spark)
    sp = star.build_songplays(ev, cat)
    tables = {"users": star.build_users(ev), "songs": star.build_songs(cat),
              "artists": star.build_artists(cat), "songplays": sp, "time": star.build_time(sp)}
    yield tables
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_users(golden):
    assert rows(golden["users"], "user_id") == [(1, "Ada", "Lane", "F", "paid"), (2, "Bo", None, "M", "free")]


def test_songs(golden):
    assert rows(golden["songs"], "song_id") == [
        ("S1", "Alpha", "A1", 2005, Decimal("200.12346")),
        ("S2", "Beta", "A2", 0, Decimal("180.50000")),
        ("S3", "Beta", "A2", 1999, Decimal("180.50000")),
        ("S4", "Gamma", "A1", 2010, Decimal("99.00000")),
    ]


def test_artists(golden):
    assert rows(golden["artists"], "artist_id") == [
        ("A1", "Ann Band", "Oslo", Decimal("59.913869"), Decimal("10.752245")),
        ("A2", "Zed", None, None, None),
        ("A3", "Cy", None, None, None),
    ]


def test_songplays(golden):
    got = rows(golden["songplays"].drop("songplay_id"), "start_time", "song_id")
    assert got == [
        (T(2023, 1, 1, 0, 0), 1, "free", "S1", "A1", 10, None, None),
        (T(2023, 1, 1, 1, 0), 1, "paid", "S2", "A2", 10, None, None),
        (T(2023, 1, 1, 1, 0), 1, "paid", "S3", "A2", 10, None, None),
        (T(2023, 1, 2, 0, 0), 2, "free", None, None, 20, None, None),
        (T(2023, 1, 2, 1, 0), 2, "free", "S4", "A1", 20, None, None),
        (T(2023, 1, 2, 1, 1), 2, "free", None, "A3", 20, None, None),
    ]
    ids = sorted(r[0] for r in golden["songplays"].select("songplay_id").collect())
    assert ids == list(range(6))


def test_time(golden):
    assert rows(golden["time"], "start_time") == [
        (T(2023, 1, 1, 0, 0), 0, 1, 52, 1, 2023, 0),
        (T(2023, 1, 1, 1, 0), 1, 1, 52, 1, 2023, 0),
        (T(2023, 1, 2, 0, 0), 0, 2, 1, 1, 2023, 1),
        (T(2023, 1, 2, 1, 0), 1, 2, 1, 1, 2023, 1),
        (T(2023, 1, 2, 1, 1), 1, 2, 1, 1, 2023, 1),
    ]


def test_null_year_wins_and_null_name_loses(spark):
    cat = catalogue_frame(spark, CATALOGUE + [
        ("S1", "Alpha (new)", "A1", None, "Oslo", None, None, 200.0, None),
    ])
    songs = {r["song_id"]: r for r in star.build_songs(cat).collect()}
    assert songs["S1"]["year"] is None and songs["S1"]["title"] == "Alpha (new)"
    artists = {r["artist_id"]: r for r in star.build_artists(cat).collect()}
    assert artists["A1"]["name"] == "Ann Band"
