"""Numeric helpers: elapsed time, clipping and half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_SECOND = 1_000_000.0


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp (independent of session zone)."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes from ``start`` to ``end``, keeping fractions; negative if end is earlier."""
    return (micros(end) - micros(start)) / MICROS_PER_MINUTE


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end``, keeping fractions."""
    return (micros(end) - micros(start)) / MICROS_PER_SECOND


def floor_zero(x: Column) -> Column:
    """Clip negatives to 0.0 while keeping null as null (``greatest`` would turn null into 0)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round half to even to ``digits`` decimals, as NumPy and Python do.

    The value is first snapped to 9 decimals so that binary noise such as
    ``1015.2349999999999`` rounds like the decimal it stands for; a microsecond
    is more than that even in minutes.
    """
    snapped = F.rint(x * 1e9) / 1e9
    scale = float(10**digits)
    return F.rint(snapped * scale) / scale
