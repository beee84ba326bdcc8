"""Time expressions.

Event times arrive as epoch milliseconds. Every derived value is computed on a
zone-less timestamp (TIMESTAMP_NTZ) so results never depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch plus floor(ms / 1000) whole seconds, as TIMESTAMP_NTZ.

    Integer floor division drops the milliseconds (also for negative inputs), and
    adding seconds to a zone-less epoch literal keeps the session zone out of it.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    seconds = F.floor(ms / F.lit(1000)).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_second(ms))


def weekday_sunday0(ts: Column | str) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("smallint")


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number (1-53)."""
    return F.weekofyear(ts)


def iso_week_year(ts: Column | str) -> Column:
    """ISO-8601 week-numbering year: the calendar year of the week's Thursday."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    d = F.to_date(ts)
    # Monday-based weekday 0..6, then move to the Thursday of the same ISO week.
    monday_based = F.pmod(F.dayofweek(d) + 5, F.lit(7))
    return F.year(F.date_add(d, F.lit(3) - monday_based))


def week_monday(ts: Column | str) -> Column:
    """Date of the Monday that starts the week containing `ts` (date arithmetic,
    so no time zone is involved)."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def hour_start(ts: Column | str) -> Column:
    """`ts` truncated to the whole hour, as TIMESTAMP_NTZ.

    Built from its calendar parts: `date_trunc` would return a zoned timestamp
    and move the hour with the session time zone.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def seconds_since_epoch(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, zone-free."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), t)


def time_parts(start_time: Column | str) -> list[Column]:
    """The six calendar columns of the time dimension, as SMALLINT."""
    st = F.col(start_time) if isinstance(start_time, str) else start_time
    return [
        F.hour(st).cast("smallint").alias("hour"),
        F.dayofmonth(st).cast("smallint").alias("day"),
        F.weekofyear(st).cast("smallint").alias("week"),
        F.month(st).cast("smallint").alias("month"),
        F.year(st).cast("smallint").alias("year"),
        weekday_sunday0(st).alias("weekday"),
    ]
