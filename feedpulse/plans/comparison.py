"""Comparison, KPI, text and chart jobs for one report date or many."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import as_date, materialize
from feedpulse.operators import compare, hourly, kpis
from feedpulse.operators.runs import resolve_report_runs
from feedpulse.plans import sql_text as _s
from feedpulse.sources.tables import EventTables, on_days, read_tables, valid


def summary_for_dates(t: EventTables, report_date: dt.date, how: str = "inner") -> DataFrame:
    """The hourly summary of the three days one report date compares.

    One scan per table covers all three days through ORed time ranges.
    """
    days = compare.compared_days(report_date)
    feed = on_days(valid(t.feed), days)
    messages = on_days(valid(t.messages), days)
    return hourly.hourly_summary(feed, messages, how)


def summary_for_report_dates(t: EventTables, report_dates: DataFrame, how: str = "inner") -> DataFrame:
    """The hourly summary of every day that any of many report dates compares.

    Events are kept by a semi-join on their day against the small table of
    compared days, which Spark runs as a broadcast hash join when that table
    is small; on a date-partitioned table it also prunes partitions.
    """
    needed = compare.comparison_days(report_dates).select("day").distinct()

    def keep(df: DataFrame) -> DataFrame:
        # On a date-partitioned table the join key is the partition column, so
        # dynamic partition pruning skips the dates no report compares.
        key = df["event_date"] if "event_date" in df.columns else F.to_date(df["time"])
        return valid(df).join(needed, key == needed["day"], "left_semi")

    return hourly.hourly_summary(keep(t.feed), keep(t.messages), how)


def _single(spark: SparkSession, report_date) -> DataFrame:
    return compare.report_dates_frame(spark, [as_date(report_date)])


def compare_feed(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Feed panel metrics of D, D - 7 and a month earlier, by aligned hour."""
    t, d = read_tables(spark, data_dir), as_date(report_date)
    return compare.compare_feed(summary_for_dates(t, d), _single(spark, d))


def compare_messenger(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Messenger metrics of D, D - 7 and a month earlier, by aligned hour."""
    t, d = read_tables(spark, data_dir), as_date(report_date)
    return compare.compare_messenger(summary_for_dates(t, d), _single(spark, d))


def compare_all_hours(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """All panel metrics for every hour active on any of the three days."""
    t, d = read_tables(spark, data_dir), as_date(report_date)
    return compare.compare_all_hours(summary_for_dates(t, d, how="full"), _single(spark, d))


def kpi_rows(summary: DataFrame, report_dates: DataFrame, round_current: bool = True) -> DataFrame:
    """KPI rows of both products (with an ordering column) from one summary."""
    f = kpis.kpis(compare.compare_feed(summary, report_dates), report_dates, "feed", round_current)
    m = kpis.kpis(
        compare.compare_messenger(summary, report_dates), report_dates, "messenger", round_current
    )
    return f.unionByName(m)


def feed_kpis(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Feed KPI means over aligned hours with week and month changes."""
    t, d = read_tables(spark, data_dir), as_date(report_date)
    dates = _single(spark, d)
    rows = kpis.kpis(compare.compare_feed(summary_for_dates(t, d), dates), dates, "feed")
    return kpis.kpi_table(rows)


def messenger_kpis(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Messenger KPI means over aligned hours with week and month changes."""
    t, d = read_tables(spark, data_dir), as_date(report_date)
    dates = _single(spark, d)
    rows = kpis.kpis(compare.compare_messenger(summary_for_dates(t, d), dates), dates, "messenger")
    return kpis.kpi_table(rows)


def kpi_changes_unrounded(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """KPIs of both products where the current mean is not rounded first."""
    t, d = read_tables(spark, data_dir), as_date(report_date)
    summary = materialize(summary_for_dates(t, d))
    return kpis.kpi_table(kpi_rows(summary, _single(spark, d), round_current=False))


def kpi_text(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """One summary message per product for the report date."""
    t, d = read_tables(spark, data_dir), as_date(report_date)
    return kpis.kpi_text(kpi_rows(materialize(summary_for_dates(t, d)), _single(spark, d)))


def chart_series(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Points of the hourly comparison charts of both products."""
    t, d = read_tables(spark, data_dir), as_date(report_date)
    summary, dates = materialize(summary_for_dates(t, d)), _single(spark, d)
    return compare.chart_series(
        compare.compare_feed(summary, dates), compare.compare_messenger(summary, dates)
    )


def kpi_comparison_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI rows of both products for every date requested in report_runs."""
    t = read_tables(spark, data_dir)
    dates = materialize(resolve_report_runs(t.runs).select("report_date"))
    return kpis.kpi_table(kpi_rows(materialize(summary_for_report_dates(t, dates)), dates))


# Result SQL (DuckDB) of the jobs above with their default parameters.

_PANEL = {
    "feed": ["feed_users", "likes_per_user", "views_per_user", "ctr"],
    "messenger": ["senders", "messages_per_sender", "receivers_per_sender"],
}
_ALL = ["feed_users", "senders", "likes_per_user", "views_per_user", "ctr", "messages_per_sender",
        "receivers_per_sender"]

COMPARE_FEED_SQL = f"SELECT * FROM {_s.aligned_sql(_s.COMPARE_METRICS['feed'])} t"
COMPARE_MESSENGER_SQL = f"SELECT * FROM {_s.aligned_sql(_s.COMPARE_METRICS['messenger'])} t"


def _all_hours_sql() -> str:
    cur, week, month = _s.compared_days()
    parts = {"current": _s.summary_sql(_s.on_day(cur), "FULL JOIN"),
             "week": _s.summary_sql(_s.on_day(week), "FULL JOIN"),
             "month": _s.summary_sql(_s.on_day(month), "FULL JOIN")}
    alias = {"current": "cu", "week": "we", "month": "mo"}
    hours = " UNION ".join(f"SELECT hour FROM {q} x" for q in parts.values())
    cols = ", ".join(f"{alias[p]}.{m} AS {m}_{p}" for m in _ALL for p in ("current", "week", "month"))
    joins = " ".join(f"LEFT JOIN {parts[p]} {alias[p]} ON h.hour = {alias[p]}.hour" for p in alias)
    return f"SELECT {_s.date_sql(_s.D)} AS report_date, h.hour, {cols} FROM ({hours}) h {joins}"


COMPARE_ALL_HOURS_SQL = _all_hours_sql()
_KPI_COLS = "report_date, product, metric, aligned_hours, value, week_value, month_value, pct_week, pct_month"
FEED_KPIS_SQL = f"SELECT {_KPI_COLS} FROM {_s.kpis_sql('feed')} t"
MESSENGER_KPIS_SQL = f"SELECT {_KPI_COLS} FROM {_s.kpis_sql('messenger')} t"
KPI_CHANGES_UNROUNDED_SQL = (
    f"SELECT {_KPI_COLS} FROM {_s.kpis_sql('feed', round_current=False)} a UNION ALL "
    f"SELECT {_KPI_COLS} FROM {_s.kpis_sql('messenger', round_current=False)} b"
)

_LABELS = {
    "feed_users": "Feed users per hour", "likes_per_user": "Likes per user",
    "views_per_user": "Views per user", "ctr": "CTR", "senders": "Senders per hour",
    "messages_per_sender": "Messages per sender", "receivers_per_sender": "Receivers per sender",
}


def _num(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE printf('%.2f', abs({x})) END"


def _dir(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'not available' WHEN {x} > 0 THEN 'more' "
            f"WHEN {x} < 0 THEN 'less' ELSE 'unchanged' END")


def _text_sql() -> str:
    label = "CASE metric " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _LABELS.items()) + " END"
    rows = f"(SELECT * FROM {_s.kpis_sql('feed')} a UNION ALL SELECT * FROM {_s.kpis_sql('messenger')} b)"
    sentence = (f"{label} || ': ' || {_num('value')} || '; ' || {_num('pct_week')} || '% ' || "
                f"{_dir('pct_week')} || ' than a week ago, ' || {_num('pct_month')} || '% ' || "
                f"{_dir('pct_month')} || ' than a month ago.'")
    return (f"SELECT report_date, product, string_agg({sentence}, ' ' ORDER BY position) AS text "
            f"FROM {rows} k GROUP BY report_date, product")


KPI_TEXT_SQL = _text_sql()


def _chart_sql() -> str:
    parts = []
    for product, metrics in _PANEL.items():
        src = _s.aligned_sql(_s.COMPARE_METRICS[product])
        for m in metrics:
            for p in ("current", "week", "month"):
                parts.append(f"SELECT report_date, '{product}' AS product, '{m}' AS metric, '{p}' AS series, "
                             f"hour, CAST({m}_{p} AS DOUBLE) AS value FROM {src} t")
    return " UNION ALL ".join(parts)


CHART_SERIES_SQL = _chart_sql()

KPI_COMPARISON_RANGE_SQL = (
    f"SELECT {_KPI_COLS} FROM {_s.kpis_sql('feed', over_runs=True)} a UNION ALL "
    f"SELECT {_KPI_COLS} FROM {_s.kpis_sql('messenger', over_runs=True)} b"
)
