"""Column expressions shared by the transforms and reports (all JVM-side built-ins)."""

from starling.functions.calendar import (
    epoch_ms_to_date,
    epoch_ms_to_second,
    hour_start,
    iso_week,
    iso_week_year,
    time_parts,
    weekday_sunday0,
    week_monday,
)
from starling.functions.numbers import round_half_up_decimal, share_pct

__all__ = [
    "epoch_ms_to_date",
    "epoch_ms_to_second",
    "hour_start",
    "iso_week",
    "iso_week_year",
    "time_parts",
    "weekday_sunday0",
    "week_monday",
    "round_half_up_decimal",
    "share_pct",
]
