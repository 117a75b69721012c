"""Column-level helpers built only from Spark's built-in expressions."""

from feedpulse.functions.numeric import pct_change, round_half_even, trunc2
from feedpulse.functions.timefn import (
    cutoff_of,
    day_range,
    days_filter,
    hour_floor,
    month_ago,
    seconds_between,
    time_of_day,
    ts_literal,
)

__all__ = [
    "cutoff_of",
    "day_range",
    "days_filter",
    "hour_floor",
    "month_ago",
    "pct_change",
    "round_half_even",
    "seconds_between",
    "time_of_day",
    "trunc2",
    "ts_literal",
]
