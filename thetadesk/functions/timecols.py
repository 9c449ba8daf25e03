"""Wall-time helpers for TIMESTAMP_NTZ columns (exchange local time, no zone).

Times of day are handled as microseconds since midnight, so no session time zone takes
part in the arithmetic.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros_of(t: time) -> int:
    return ((t.hour * 60 + t.minute) * 60 + t.second) * MICROS_PER_SECOND + t.microsecond


def midnight(ts: Column) -> Column:
    """Start of the day of a TIMESTAMP_NTZ column, as TIMESTAMP_NTZ."""
    return F.to_date(ts).cast("timestamp_ntz")


def time_of_day_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", midnight(ts), ts)


def at_time(day: Column, t: time) -> Column:
    """TIMESTAMP_NTZ of a DATE column at a wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.lit(micros_of(t)), day.cast("timestamp_ntz"))


def add_micros(ts: Column, micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, ts)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 wall time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def yymmdd(day: Column) -> Column:
    return F.date_format(day, "yyMMdd")


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday (dayofweek: 1 = Sunday, 7 = Saturday)."""
    return F.dayofweek(day).isin(1, 7)
