"""Column-level helpers: time, money and ratios, all built from Spark's own functions."""
from tickwright.functions.ratios import ratio_or_null, ratio_or_zero
from tickwright.functions.timeutil import (
    duration_micros,
    floor_div,
    parse_local_time,
    parse_zoned_time,
    seconds_between,
    utc_day,
    utc_floor,
    utc_hour,
)

__all__ = [
    "duration_micros",
    "floor_div",
    "parse_local_time",
    "parse_zoned_time",
    "ratio_or_null",
    "ratio_or_zero",
    "seconds_between",
    "utc_day",
    "utc_floor",
    "utc_hour",
]
