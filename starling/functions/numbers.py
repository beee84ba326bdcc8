"""Numeric expressions: decimal narrowing and percentage shares."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def round_half_up_decimal(value: Column | str, precision: int, scale: int) -> Column:
    """Round to `scale` decimals with halves away from zero and cast to DECIMAL.

    Spark converts a double through its shortest decimal text and rounds half up,
    so 59.9138688 becomes 59.913869 as written. Under ANSI mode a value that does
    not fit the target precision raises, which fails the write.
    """
    v = F.col(value) if isinstance(value, str) else value
    return v.cast(f"decimal({precision},{scale})")


def share_pct(count: Column | str, decimals: int = 1) -> Column:
    """100 * count / total over all rows of an aggregated frame, rounded half to even.

    Meant for small aggregated frames (one row per group): the empty window puts
    those rows in one partition.
    """
    c = F.col(count) if isinstance(count, str) else count
    total = F.sum(c).over(Window.partitionBy())
    return F.bround(F.lit(100.0) * c / total, decimals)
