"""Track suggestions and merged songs against brute force, and listener reports by hand."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from starling import jobs
from starling.operators.components import smallest_reachable
from starling.plans import matching
from test_golden import catalogue_frame, events_frame

PLAYS = "start_time timestamp_ntz, user_id int, level string, artist_id string, session_id int"


def plain(text):
    return re.sub(r"\s+", " ", text.strip()).upper()


def test_suggestions_equal_brute_force(spark, sf001):
    events, catalogue = jobs.events(spark, sf001), jobs.song_records(spark, sf001)
    made_up = [("Straße ", "ann", 100.0), ("STRASSE", "Ann  feat. Bo", 101.0), ("Strasse", "Annabel", 100.0), ("Strasse", "Ann Bo", 102.5)]
    events = events.unionByName(events_frame(spark, [(9, 5, None, None, None, "free", "NextSong", 1, *t) for t in made_up]))
    catalogue = catalogue.unionByName(catalogue_frame(spark, [("S1", "strasse", "A", "ANN", None, None, None, 100.0, 0),
                                                              (None, "strasse", "A", "ANN", None, None, None, 100.5, 0)]))
    records = {(r.title, r.artist_name, r.duration, r.song_id) for r in catalogue.collect()}
    exact = {r[:3] for r in records}
    tracks = Counter((r.song, r.artist, r.length) for r in events.where("page = 'NextSong'").collect())
    titles = defaultdict(list)
    for title, artist, duration, song_id in records:
        if title and artist and song_id:
            titles[plain(title)].append((plain(artist), duration, song_id))
    want = {}
    for (song, artist, length), n in tracks.items():
        if (song, artist, length) in exact or not song or not artist or length is None:
            continue
        own = plain(artist)
        for other, duration, song_id in titles[plain(song)]:
            if abs(duration - length) <= 1 and (own == other or own.startswith(other + " ") or other.startswith(own + " ")):
                key = song, artist, length, song_id
                want[key] = min(want.get(key, (9, 0))[0], abs(duration - length)), n
    got = matching.suggest_track_matches(events, catalogue)
    assert {tuple(r[:4]): (r.length_gap, r.plays) for r in got.collect()} == want
    assert len(want) > 5 and sum(k[3] == "S1" for k in want) == 2
    assert "Cartesian" not in (plan := got._jdf.queryExecution().toString()) and "NestedLoop" not in plan


def test_components_of_chains_rings_and_odd_links(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)]
    links = [*chain[::-1], ("x", "y"), ("y", "z"), ("z", "x"), ("k", "k"), (None, "a"), ("b", None)]
    got = dict(smallest_reachable(spark.createDataFrame(links, "a string, b string")).collect())
    assert got == {f"n{i:03}": "n000" for i in range(61)} | dict.fromkeys("xyz", "x") | {"k": "k"}


def test_a_play_of_a_merged_song_counts_once(spark):
    record = [("S3", "Alpha", 1.0), ("S2", "Alpha", 1.0), ("S2", "Beta", 2.0), ("S1", "Beta", 2.0), ("S4", "Gamma", 3.0), ("S5", None, 3.0)]
    catalogue = catalogue_frame(spark, [(s, t, "A", "Ann", None, None, None, d, 0) for s, t, d in [*record, record[0]]])
    log = [(ts, user, None, None, None, "free", "NextSong", 1, title, "Ann", length)
           for ts, user, title, length in [(1000, 1, "Alpha", 1.0), (5000, 1, "Beta", 2.0), (5000, 2, "Beta", 2.0), (9000, 2, "Gamma", 3.0)]]
    events = events_frame(spark, log)
    got = matching.merge_duplicate_songs(jobs.star.songplay_rows(events, catalogue), catalogue)
    assert sorted(map(tuple, got.collect())) == [("S1", ["S1", "S2", "S3"], 6, 3), ("S4", ["S4"], 1, 1), ("S5", ["S5"], 0, 0)]
