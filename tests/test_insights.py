"""Track feedback, the listening cube and the value checks, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from compare import data_dir
from starling import jobs
from starling.plans import activity
from starling.schemas import EVENTS_DATA

DAY = 86_400_000

# Made-up actions: ts, userId, sessionId, page, song, artist.
ACTIONS = [
    (5, 1, 1, "Thumbs Up", None, None),  # before the first play
    (10, 1, 1, "NextSong", "A", "X"),
    (10, 1, 1, "Thumbs Up", None, None),
    (10, 1, 1, "Thumbs Up", None, None),  # a repeated row
    (20, 1, 2, "NextSong", "B", None),  # another session
    (30, 1, 1, "Thumbs Down", None, None),
    (40, 1, 1, "NextSong", "B", None),
    (40, 1, 1, "NextSong", "C", "Y"),
    (3 * DAY, 1, 1, "Add to Playlist", None, None),  # days later, for both tracks
    (3 * DAY, None, 1, "Thumbs Up", None, None),
    (3 * DAY + 1, 1, 1, "NextSong", "A", "X"),
    (4 * DAY, 1, 1, "Home", None, None),
    (5 * DAY, 1, 1, "Thumbs Up", None, None),
]


def log(spark, actions):
    names = ["ts", "userId", "sessionId", "page", "song", "artist"]
    rows = [dict(zip(names, a, strict=True)) for a in actions]
    return spark.createDataFrame([tuple(r.get(c) for c in EVENTS_DATA.columns) for r in rows], EVENTS_DATA.schema)


def test_feedback_counts_for_the_track_that_was_playing(spark):
    got = {tuple(r) for r in activity.track_feedback(log(spark, ACTIONS)).collect()}
    assert got == {("A", "X", 2, 2, 1, 0), ("B", None, 2, 0, 0, 1), ("C", "Y", 1, 0, 0, 1)}
    assert activity.track_feedback(log(spark, [])).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feedback_equals_a_walk_through_every_session(spark, tables):
    folder = data_dir(tables)
    pages = activity.FEEDBACK_PAGES
    rows = activity.distinct_events(jobs.events(spark, folder)).where("userId is not null").collect()
    sessions, want = defaultdict(list), defaultdict(Counter)
    for r in rows:
        sessions[r.userId, r.sessionId].append(r)
    for steps in sessions.values():
        playing, since = set(), None
        for r in sorted(steps, key=lambda r: (r.ts, r.page != "NextSong")):
            if r.page == "NextSong":
                playing = {(r.song, r.artist)} | (playing if since == r.ts else set())
                since = r.ts
                want[r.song, r.artist]["plays"] += 1
            elif r.page in pages:
                for track in playing:
                    want[track][pages[r.page]] += 1
    got = {(r.song, r.artist): (r.plays, r.thumbs_up, r.thumbs_down, r.playlist_adds)
           for r in jobs.track_feedback(spark, folder).collect()}
    assert got == {track: tuple(n[c] for c in ("plays", *pages.values())) for track, n in want.items()}
