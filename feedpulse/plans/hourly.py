"""Hourly metrics jobs for one day, for every hour of the history, and as loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import as_date, as_timestamp, default_cutoff
from feedpulse.functions.timefn import python_month_ago, ts_literal
from feedpulse.operators import audits, hourly
from feedpulse.plans import sql_text as _s
from feedpulse.sources.tables import on_days, read_tables, valid


def _day_rows(df: DataFrame, day: dt.date) -> DataFrame:
    return on_days(valid(df), [day])


def feed_user_hours(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Likes and views per user and clock hour of one day (default 2026-10-31)."""
    t = read_tables(spark, data_dir)
    return hourly.feed_user_hours(_day_rows(t.feed, as_date(day)))


def feed_hourly(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Feed users, likes, views, CTR and per-user ratios per hour of one day."""
    t = read_tables(spark, data_dir)
    return hourly.feed_hourly(_day_rows(t.feed, as_date(day)))


def message_user_hours(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Messages and distinct receivers per sender and hour of one day."""
    t = read_tables(spark, data_dir)
    return hourly.message_user_hours(_day_rows(t.messages, as_date(day)))


def message_hourly(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Senders, messages, pairs and per-sender ratios per hour of one day."""
    t = read_tables(spark, data_dir)
    return hourly.message_hourly(_day_rows(t.messages, as_date(day)))


def summary_for_day(spark: SparkSession, data_dir: str, day: dt.date, how: str = "inner",
                    loaded_before: dt.datetime | None = None) -> DataFrame:
    """The hourly summary of one day, optionally from rows loaded before a time."""
    t = read_tables(spark, data_dir)
    feed, messages = _day_rows(t.feed, day), _day_rows(t.messages, day)
    if loaded_before is not None:
        feed = feed.where(F.col("loaded_at") < ts_literal(loaded_before))
        messages = messages.where(F.col("loaded_at") < ts_literal(loaded_before))
    return hourly.hourly_summary(feed, messages, how)


def hourly_summary_yesterday(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Both products per hour of the report date, hours active in both."""
    return summary_for_day(spark, data_dir, as_date(report_date))


def hourly_summary_week_ago(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """The hourly summary of the same weekday one week before the report date."""
    return summary_for_day(spark, data_dir, as_date(report_date) - dt.timedelta(days=7))


def hourly_summary_month_ago(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """The hourly summary of the same day one calendar month earlier, clamped."""
    return summary_for_day(spark, data_dir, python_month_ago(as_date(report_date)))


def hourly_summary_outer(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The hourly summary of one day keeping hours active in either product."""
    return summary_for_day(spark, data_dir, as_date(day), how="full")


def feed_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed hourly metrics for every hour of the whole history."""
    return hourly.feed_hourly(valid(read_tables(spark, data_dir).feed))


def message_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messenger hourly metrics for every hour with sending activity."""
    return hourly.message_hourly(valid(read_tables(spark, data_dir).messages))


def hourly_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary for every hour of the history active in both products."""
    t = read_tables(spark, data_dir)
    return hourly.hourly_summary(valid(t.feed), valid(t.messages))


def hourly_summary_as_loaded(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """The report date's summary from rows loaded before the cut-off only."""
    d = as_date(report_date)
    cutoff = as_timestamp(as_of, default_cutoff(d))
    return summary_for_day(spark, data_dir, d, loaded_before=cutoff)


def hourly_restatement(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Hourly counts as first loaded against the final counts, with a change flag."""
    d = as_date(report_date)
    cutoff = as_timestamp(as_of, default_cutoff(d))
    t = read_tables(spark, data_dir)
    return audits.restatement_in_one_pass(_day_rows(t.feed, d), _day_rows(t.messages, d), ts_literal(cutoff))


# Result SQL (DuckDB) of the jobs above with their default parameters.

_D = _s.D
_HOURLY_COLS = "hour_start, hour, time_of_day, feed_users, likes, views, ctr, likes_per_user, views_per_user, senders, messages, pairs, messages_per_sender, receivers_per_sender"

FEED_USER_HOURS_SQL = f"""
SELECT date_trunc('hour', time) AS hour_start, user_id,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
FROM feed_actions WHERE {_s.VALID} AND {_s.on_day(_D)} GROUP BY 1, 2"""

FEED_HOURLY_SQL = f"SELECT * FROM {_s.feed_hourly_sql(_s.on_day(_D))} t"

MESSAGE_USER_HOURS_SQL = f"""
SELECT date_trunc('hour', time) AS hour_start, user_id,
       CAST(count(receiver_id) AS BIGINT) AS messages,
       CAST(count(DISTINCT receiver_id) AS BIGINT) AS receivers
FROM message_actions WHERE {_s.VALID} AND {_s.on_day(_D)} GROUP BY 1, 2"""

MESSAGE_HOURLY_SQL = f"SELECT * FROM {_s.message_hourly_sql(_s.on_day(_D))} t"

HOURLY_SUMMARY_YESTERDAY_SQL = f"SELECT * FROM {_s.summary_sql(_s.on_day(_D))} t"
HOURLY_SUMMARY_WEEK_AGO_SQL = f"SELECT * FROM {_s.summary_sql(_s.on_day(_s.compared_days()[1]))} t"
HOURLY_SUMMARY_MONTH_AGO_SQL = f"SELECT * FROM {_s.summary_sql(_s.on_day(_s.compared_days()[2]))} t"
HOURLY_SUMMARY_OUTER_SQL = f"SELECT * FROM {_s.summary_sql(_s.on_day(_D), 'FULL JOIN')} t"
HOURLY_SUMMARY_HISTORY_SQL = f"SELECT * FROM {_s.summary_sql()} t"
FEED_HOURLY_HISTORY_SQL = f"SELECT * FROM {_s.feed_hourly_sql()} t"
MESSAGE_HOURLY_HISTORY_SQL = f"SELECT * FROM {_s.message_hourly_sql()} t"

_LOADED = f"{_s.on_day(_D)} AND loaded_at < {_s.ts_sql(_s.AS_OF)}"
HOURLY_SUMMARY_AS_LOADED_SQL = f"SELECT * FROM {_s.summary_sql(_LOADED)} t"

_RESTATED = ["feed_users", "views", "likes", "senders", "messages"]
HOURLY_RESTATEMENT_SQL = f"""
SELECT COALESCE(a.hour_start, b.hour_start) AS hour_start,
       {", ".join(f"a.{m} AS {m}_as_loaded, b.{m} AS {m}_final" for m in _RESTATED)},
       ({" OR ".join(f"a.{m} IS DISTINCT FROM b.{m}" for m in _RESTATED)}) AS changed
FROM {_s.summary_sql(_LOADED)} a FULL JOIN {_s.summary_sql(_s.on_day(_D))} b
  ON a.hour_start = b.hour_start"""
