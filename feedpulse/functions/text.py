"""Formatting of report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def two_decimals(x: Column | str) -> Column:
    """A number with exactly two decimals and no sign; NULL prints 'n/a'."""
    v = _col(x)
    return F.when(v.isNull(), F.lit("n/a")).otherwise(F.format_string("%.2f", F.abs(v) + F.lit(0.0)))


def direction(x: Column | str) -> Column:
    """'more', 'less', 'unchanged' or 'not available' for a signed change."""
    v = _col(x)
    return (
        F.when(v.isNull(), F.lit("not available"))
        .when(v > 0, F.lit("more"))
        .when(v < 0, F.lit("less"))
        .otherwise(F.lit("unchanged"))
    )


def percent_label(rate: Column | str) -> Column:
    """rate * 100 with one decimal and a percent sign; '' for NULL."""
    r = _col(rate)
    return F.when(r.isNull(), F.lit("")).otherwise(F.format_string("%.1f%%", r * F.lit(100.0)))
