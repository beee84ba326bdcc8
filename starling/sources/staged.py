"""Readers for already staged (typed) inputs stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starling.schemas import EVENTS_DATA, SONG_DATA


def staged_log(log_events: DataFrame) -> DataFrame:
    """The staged activity log in staging-table form: the 18 typed columns."""
    return log_events.select(*EVENTS_DATA.columns)


def staged_catalogue(song_catalogue: DataFrame) -> DataFrame:
    """The staged catalogue in staging-table form: the 10 typed columns."""
    return song_catalogue.select(*SONG_DATA.columns)
