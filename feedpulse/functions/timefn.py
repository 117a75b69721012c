"""Time helpers for timestamps without time zone (``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.config import CUTOFF_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal; a date becomes its midnight."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_floor(ts: Column | str) -> Column:
    """The timestamp floored to its clock hour, staying ``timestamp_ntz``.

    ``date_trunc`` would convert to a zoned timestamp and could shift hours
    across a daylight-saving gap; building the value from its fields cannot.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def time_of_day(ts: Column | str) -> Column:
    """Clock time as 'HH:mm:ss', from the fields alone.

    ``date_format`` would convert to a zoned timestamp, and the session's time
    zone may skip that hour.
    """
    t = _col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with fractions.

    ``timestamp_diff`` would go through the session's time zone and lose or add
    an hour where its clocks change.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")


def month_ago(day: Column | str) -> Column:
    """Same day number one calendar month earlier, clamped to the month's end."""
    return F.add_months(_col(day), -1)


def cutoff_of(report_date: Column | str) -> Column:
    """The default cut-off of a report date column: the next day at 11:00."""
    d = F.date_add(_col(report_date), 1)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(CUTOFF_HOUR), F.lit(0), F.lit(0)
    )


def day_range(ts: Column | str, start: dt.date, end_exclusive: dt.datetime | dt.date) -> Column:
    """start <= ts < end as a half-open range, which parquet filters can use."""
    t = _col(ts)
    return (t >= ts_literal(start)) & (t < ts_literal(end_exclusive))


def days_filter(ts: Column | str, days: Iterable[dt.date]) -> Column:
    """ts falls on one of the given days, as ORed half-open ranges.

    ``to_date(ts).isin(...)`` would not reach the parquet reader; ranges do.
    """
    ranges = [day_range(ts, d, d + dt.timedelta(days=1)) for d in sorted(set(days))]
    if not ranges:
        return F.lit(False)
    return reduce(lambda a, b: a | b, ranges)


def python_month_ago(day: dt.date) -> dt.date:
    """Driver-side twin of :func:`month_ago` for literal parameters."""
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (first_next - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))
