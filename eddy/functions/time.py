"""Time Column expressions: epoch milliseconds, floor division and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report format for instants: yyyy-MM-dd HH:mm:ss.SSS, rendered in UTC.
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounded toward negative infinity, exact for longs."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor)).cast("long")


def epoch_ms(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp, rounded down."""
    return floor_div(F.unix_micros(_col(ts)), 1000)


def diff_ms(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down."""
    return floor_div(F.unix_micros(_col(later)) - F.unix_micros(_col(earlier)), 1000)


def shift_ms(ts: Column | str, ms: int) -> Column:
    """A timestamp moved by ``ms`` milliseconds (negative moves back)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(ms * 1000))


def duration_us(duration: str | int) -> int:
    """Microseconds of ``"10 seconds"``-style durations, or of a millisecond int."""
    if isinstance(duration, int):
        return duration * 1000
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
    }[unit]
    return int(float(amount) * scale)


def time_bucket(ts: Column | str, width: str) -> Column:
    """Epoch-aligned bucket number of a timestamp for a given width."""
    return floor_div(F.unix_micros(_col(ts)), duration_us(width))


def format_utc(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, whatever the session zone.

    The instant is turned into the session's wall-clock time, moved to UTC wall
    clock, and formatted without a zone.
    """
    local = _col(ts).cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local), REPORT_TIME_FORMAT)
