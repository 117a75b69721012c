"""Aligning a report date with a week and a month earlier, by hour of day.

A report date D is compared with D - 7 days (the same weekday) and with the
same day of the previous calendar month, clamped to that month's end.  The
alignment is written for any number of report dates at once: a small table
of (report_date, period, day) is joined to the hourly summary on the day,
then one conditional aggregation per (report_date, hour) turns the three
periods into columns.  The hourly summary is therefore computed once for all
days needed, however many report dates share them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timefn import month_ago, python_month_ago

PERIODS = ("current", "week", "month")

FEED_PANEL = ["feed_users", "senders", "likes_per_user", "views_per_user", "ctr"]
MESSENGER_PANEL = ["senders", "messages_per_sender", "receivers_per_sender"]
ALL_PANEL = [
    "feed_users",
    "senders",
    "likes_per_user",
    "views_per_user",
    "ctr",
    "messages_per_sender",
    "receivers_per_sender",
]


def report_dates_frame(spark: SparkSession, dates: Iterable[dt.date]) -> DataFrame:
    """A small DataFrame with one report_date per given date."""
    return spark.createDataFrame([(d,) for d in dates], "report_date date")


def compared_days(report_date: dt.date) -> list[dt.date]:
    """The three days a single report date compares (for literal filters)."""
    return [report_date, report_date - dt.timedelta(days=7), python_month_ago(report_date)]


def comparison_days(report_dates: DataFrame) -> DataFrame:
    """(report_date, period, day) for every report date: current, week, month."""
    d = F.col("report_date")
    periods = F.array(
        F.struct(F.lit("current").alias("period"), d.alias("day")),
        F.struct(F.lit("week").alias("period"), F.date_sub(d, 7).alias("day")),
        F.struct(F.lit("month").alias("period"), month_ago(d).alias("day")),
    )
    return report_dates.select(d, F.explode(periods).alias("p")).select(
        "report_date", "p.period", "p.day"
    )


def align_periods(
    summary: DataFrame,
    report_dates: DataFrame,
    metrics: list[str],
    require_all_periods: bool = True,
) -> DataFrame:
    """One row per (report_date, hour) with <metric>_<period> columns.

    With ``require_all_periods`` an hour must be present on all three days,
    otherwise it is dropped; without it every hour present on any day is kept
    and missing periods are NULL.  Metric NULLs are kept either way: each
    (report_date, hour, period) holds at most one summary row, so ``max``
    over the matching row returns its value, NULL included.  A summary with a
    report_date of its own serves that date only.
    """
    days = comparison_days(report_dates)
    keys = [c for c in ("report_date", "day") if c == "day" or c in summary.columns]
    rows = summary.withColumn("day", F.to_date("hour_start")).join(days, keys)
    period = F.col("period")
    present = [F.count(F.when(period == p, F.lit(1))).alias(f"_n_{p}") for p in PERIODS]
    values = [
        F.max(F.when(period == p, F.col(m))).alias(f"{m}_{p}") for m in metrics for p in PERIODS
    ]
    aligned = rows.groupBy("report_date", "hour").agg(*present, *values)
    if require_all_periods:
        aligned = aligned.where(
            (F.col("_n_current") > 0) & (F.col("_n_week") > 0) & (F.col("_n_month") > 0)
        )
    columns = [f"{m}_{p}" for m in metrics for p in PERIODS]
    return aligned.select("report_date", F.col("hour").cast("int"), *columns)


def compare_feed(summary: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Feed panel metrics aligned over hours active in both products on all days."""
    return align_periods(summary, report_dates, FEED_PANEL)


def compare_messenger(summary: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Messenger metrics aligned over the same hours as :func:`compare_feed`."""
    return align_periods(summary, report_dates, MESSENGER_PANEL)


def compare_all_hours(outer_summary: DataFrame, report_dates: DataFrame) -> DataFrame:
    """All panel metrics for every hour active on any of the three days."""
    return align_periods(outer_summary, report_dates, ALL_PANEL, require_all_periods=False)


CHART_PANELS = {
    "feed": ["feed_users", "likes_per_user", "views_per_user", "ctr"],
    "messenger": ["senders", "messages_per_sender", "receivers_per_sender"],
}


def chart_points(compare: DataFrame, product: str) -> DataFrame:
    """The plotted points of one product's panels as a long table."""
    points = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(p).alias("series"),
                F.col(f"{m}_{p}").cast("double").alias("value"),
            )
            for m in CHART_PANELS[product]
            for p in PERIODS
        ]
    )
    return compare.select("report_date", "hour", F.explode(points).alias("pt")).select(
        "report_date",
        F.lit(product).alias("product"),
        "pt.metric",
        "pt.series",
        "hour",
        "pt.value",
    )


def chart_series(feed_compare: DataFrame, messenger_compare: DataFrame) -> DataFrame:
    """Points of both products' hourly comparison charts."""
    return chart_points(feed_compare, "feed").unionByName(
        chart_points(messenger_compare, "messenger")
    )
