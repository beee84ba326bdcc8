"""Time expressions give the same answers in any session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling.functions.calendar import (
    epoch_ms_to_date,
    epoch_ms_to_second,
    hour_start,
    iso_week,
    iso_week_year,
    seconds_since_epoch,
    week_monday,
    weekday_sunday0,
)

# 2023-01-01 00:00:00.500 (Sunday, ISO week 52 of 2022), 2024-12-30 23:59:59 (Monday,
# ISO week 1 of 2025), 2024-03-10 10:30:00 (a daylight-saving change day in the US),
# and 1969-12-31 23:59:59.500 (before the epoch: floor, not truncation).
TIMES = [1672531200500, 1735603199000, 1710066600000, -500]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_time_parts_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TIMES], "ts long").select(epoch_ms_to_second("ts").alias("t"), "ts")
        rows = df.select(
            F.col("t").cast("string"), hour_start("t").cast("string"), week_monday("t").cast("string"),
            iso_week_year("t"), iso_week("t"), weekday_sunday0("t"), seconds_since_epoch("t"),
            epoch_ms_to_date("ts").cast("string"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [
        ("2023-01-01 00:00:00", "2023-01-01 00:00:00", "2022-12-26", 2022, 52, 0, 1672531200, "2023-01-01"),
        ("2024-12-30 23:59:59", "2024-12-30 23:00:00", "2024-12-30", 2025, 1, 1, 1735603199, "2024-12-30"),
        ("2024-03-10 10:30:00", "2024-03-10 10:00:00", "2024-03-04", 2024, 10, 0, 1710066600, "2024-03-10"),
        ("1969-12-31 23:59:59", "1969-12-31 23:00:00", "1969-12-29", 1970, 1, 3, -1, "1969-12-31"),
    ]
    assert dt.date(2022, 12, 26).weekday() == 0
