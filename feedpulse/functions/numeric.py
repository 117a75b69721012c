"""Numeric rules of the report.

* Ratios are truncated, not rounded, to two decimals: 2/3 is 0.66 and 29/100
  is 0.28.  A zero denominator gives NULL instead of an error.
* Means and changes are rounded half to even on the double value scaled by
  10**n, which is what NumPy's ``round`` does; Spark's ``round`` (half up) and
  ``bround`` (half even on the decimal expansion) differ from it on values
  such as 1.015 and 8.345.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc2(numerator: Column | str, denominator: Column | str) -> Column:
    """floor(a / b * 100) / 100 in double precision; NULL when b is 0 or NULL."""
    q = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return (F.floor(q * F.lit(100.0)) / F.lit(100.0)).cast("double")


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Nearest integer to x * 10**digits, ties to even, divided by 10**digits.

    Adding 0.0 turns a negative zero into a positive one.
    """
    scale = float(10**digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct_change(current: Column | str, base: Column | str, digits: int = 2) -> Column:
    """(current - base) / base * 100 rounded half to even; NULL on a 0 or NULL base."""
    cur = _col(current).cast("double")
    b = _col(base).cast("double")
    return round_half_even(F.try_divide(cur - b, b) * F.lit(100.0), digits)


def sum_of_hundredths(x: Column | str) -> Column:
    """Sum of a two-decimal value as exact integer hundredths.

    Summing ``rint(v * 100)`` as a long makes the sum independent of the order
    in which partitions are combined, so a later tie-to-even cannot flip.
    """
    return F.sum(F.rint(_col(x).cast("double") * F.lit(100.0)).cast("long"))
