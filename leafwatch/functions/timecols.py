"""Time arithmetic on instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds (BIGINT)."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def plus_seconds(ts: Column, seconds: float | Column) -> Column:
    """``ts`` shifted by a number of seconds."""
    shift = (seconds * MICROS_PER_SECOND) if isinstance(seconds, Column) \
        else F.lit(int(seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(F.unix_micros(ts) + shift.cast("bigint"))


def plus_millis(ts: Column, millis: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + millis * 1000)


def plus_micros(ts: Column, micros: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding towards minus infinity."""
    return F.floor(numerator / F.lit(denominator)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and a trailing Z."""
    as_utc_wall_clock = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(as_utc_wall_clock, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
