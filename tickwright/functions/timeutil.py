"""Time helpers that do not depend on the session time zone.

Wire timestamps carry no zone and are read as UTC. Every helper here works on
microseconds since the epoch, so days, hours and buckets come out the same
whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# ISO time with an optional fraction of up to six digits and no zone, e.g. 2026-03-04T09:30:00.123456
ISO_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}


def duration_micros(duration: str | int | float) -> int:
    """Length of a duration such as ``"30 seconds"`` or ``"1 hour"`` in microseconds.

    A bare number is taken as seconds.
    """
    if isinstance(duration, (int, float)):
        return int(duration * MICROS_PER_SECOND)
    total = 0
    parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-zA-Z]+)", duration)
    if not parts:
        raise ValueError(f"cannot read duration {duration!r}")
    for amount, unit in parts:
        unit = unit.lower().rstrip("s")
        if unit not in _UNITS:
            raise ValueError(f"unknown time unit {unit!r} in {duration!r}")
        total += int(float(amount) * _UNITS[unit])
    return total


def floor_div(value: Column, step: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    return ((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("long")


def utc_floor(ts: Column, step_micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``step_micros`` since the epoch."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return utc_floor(ts, _UNITS["hour"])


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` as a UTC timestamp; anything else gives null."""
    return F.when(text.rlike(ISO_LOCAL_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO time that carries its own zone, such as ``2026-03-04T00:40:42.792Z``."""
    return text.try_cast("timestamp")
