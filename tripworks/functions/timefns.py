"""Time buckets, durations and rounding.

These rely on the session zone being UTC (see ``tripworks.session``), which
makes minute and month arithmetic on zone-less timestamps exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duration_minutes(start: Column, end: Column) -> Column:
    """Signed count of minute boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the minute first, so 10:00:59 to 10:01:01 is 1.
    NULL when either end is NULL.
    """
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end)).cast(T.LongType())


def month_start(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(ts, "month")


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def round_to(col: Column, places: int = 2) -> Column:
    """Round half away from zero on the exact decimal value, then return a double."""
    return F.round(col.cast(T.DecimalType(38, 10)), places).cast(T.DoubleType())
