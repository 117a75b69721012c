"""Audience jobs: active users, weekly flow and users of any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.config import as_date, scratch_path
from feedpulse.operators import audience, overlap
from feedpulse.sources.tables import between_times, read_tables, read_written, valid

FIRST_DAY, LAST_DAY = dt.date(2026, 8, 3), dt.date(2026, 11, 1)


def active_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users of the whole app, and where they were active."""
    t = read_tables(spark, data_dir)
    return audience.active_audience(audience.user_days(valid(t.feed), valid(t.messages)))


def audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returned and gone users per week, for feed, messenger and the whole app."""
    t = read_tables(spark, data_dir)
    return audience.audience_flow(valid(t.feed), valid(t.messages))


SUMMARY_SCHEMA = "product string, day date, next_day date, users long"


def write_period_summary(spark: SparkSession, data_dir: str, path: str, first=None, last=None) -> None:
    """Store how long users stay away after each active day, from events of ``first`` to ``last``."""
    t, first, last = read_tables(spark, data_dir), as_date(first, FIRST_DAY), as_date(last, LAST_DAY)
    within = lambda events: between_times(valid(events), first, last + dt.timedelta(days=1))
    summary = audience.next_active_days(audience.user_days(within(t.feed), within(t.messages)))
    summary.coalesce(1).write.mode("overwrite").parquet(path)


def period_audience(spark: SparkSession, data_dir: str, first=None, last=None, out_dir: str | None = None) -> DataFrame:
    """Distinct users of every period between two days, read from the stored summary."""
    path, first, last = out_dir or scratch_path(spark, "period_audience"), as_date(first, FIRST_DAY), as_date(last, LAST_DAY)
    write_period_summary(spark, data_dir, path, first, last)
    return audience.period_audience(spark.read.schema(SUMMARY_SCHEMA).parquet(path), first, last)


SKETCH_SCHEMA = "product string, os string, source string, users binary, day date"


def write_audience_sketches(spark: SparkSession, data_dir: str, path: str, first=None, last=None) -> None:
    """Store user sketches of each day and segment, for all days or those from ``first`` to ``last``.

    A day that is written again replaces its earlier sketches; other days stay.
    """
    t = read_tables(spark, data_dir)
    feed, messages = valid(t.feed), valid(t.messages)
    if first is not None and last is not None:
        until = as_date(last) + dt.timedelta(days=1)
        feed, messages = (between_times(events, as_date(first), until) for events in (feed, messages))
    sketches = overlap.daily_sketches(feed, messages).repartition("day")
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def audience_overlap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users that feed and messenger share each week, by platform and traffic source, from stored sketches."""
    path = out_dir or scratch_path(spark, "audience_overlap")
    write_audience_sketches(spark, data_dir, path)
    return overlap.weekly_overlap(read_written(spark, path, SKETCH_SCHEMA))


# Result SQL (DuckDB) of the jobs above with their default parameters.
_DAYS = """
SELECT 'feed' AS product, user_id, CAST(time AS DATE) AS day FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
UNION SELECT 'messenger', user_id, CAST(time AS DATE) FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL"""
ACTIVE_AUDIENCE_SQL = f"""
WITH a AS ({_DAYS}),
u AS (SELECT user_id, day, bool_or(product = 'feed') AS f, bool_or(product = 'messenger') AS m FROM a GROUP BY ALL),
d AS (SELECT day, count(*) AS dau, count(*) FILTER (WHERE NOT m) AS feed_only, count(*) FILTER (WHERE NOT f) AS messenger_only,
             count(*) FILTER (WHERE f AND m) AS both_products FROM u GROUP BY day),
w AS (SELECT d.day, count(DISTINCT u.user_id) FILTER (WHERE u.day > d.day - 7) AS wau, count(DISTINCT u.user_id) AS mau
      FROM d JOIN u ON u.day BETWEEN d.day - 29 AND d.day GROUP BY d.day)
SELECT d.*, wau, mau, dau / mau AS stickiness FROM d JOIN w USING (day)"""
AUDIENCE_FLOW_SQL = f"""
WITH a AS ({_DAYS}),
u AS (SELECT DISTINCT product, user_id, CAST(date_trunc('week', day) AS DATE) AS week
      FROM (SELECT * FROM a UNION ALL SELECT 'app', user_id, day FROM a) x),
s AS (SELECT u.*, EXISTS (FROM u b WHERE b.product = u.product AND b.user_id = u.user_id AND b.week = u.week - 7) AS stayed,
             EXISTS (FROM u b WHERE b.product = u.product AND b.user_id = u.user_id AND b.week < u.week) AS known FROM u)
SELECT product, week AS week_start, count(*) AS active_users, count(*) FILTER (WHERE NOT known) AS new_users,
       count(*) FILTER (WHERE stayed) AS retained_users, count(*) FILTER (WHERE known AND NOT stayed) AS returned_users,
       (SELECT count(*) FROM u b WHERE b.product = s.product AND b.week = s.week - 7 AND NOT EXISTS
          (FROM u c WHERE c.product = b.product AND c.user_id = b.user_id AND c.week = s.week)) AS gone_users
FROM s GROUP BY product, week"""
PERIOD_AUDIENCE_SQL = f"""
WITH a AS (SELECT * FROM ({_DAYS}) x WHERE day BETWEEN DATE '2026-08-03' AND DATE '2026-11-01'),
u AS (SELECT * FROM a UNION SELECT 'app', user_id, day FROM a),
c AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-08-03', DATE '2026-11-02', INTERVAL 1 DAY) t(d))
SELECT p.product, f.day AS first_day, l.day AS last_day, count(DISTINCT u.user_id) AS users
FROM (SELECT unnest(['feed', 'messenger', 'app']) AS product) p CROSS JOIN c f JOIN c l ON f.day <= l.day
LEFT JOIN u ON u.product = p.product AND u.day BETWEEN f.day AND l.day GROUP BY ALL"""
