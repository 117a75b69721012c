"""Alerts on the hourly KPIs of both products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.config import as_date
from feedpulse.operators import alerts, hourly
from feedpulse.sources.tables import between_times, read_tables, valid

FIRST_DAY = dt.date(2026, 8, 31)
BASELINE_DAYS = 28


def kpi_alerts(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Every hour and metric outside its usual range, outages included."""
    t, first, last = read_tables(spark, data_dir), as_date(first_day, FIRST_DAY), as_date(last_day)
    start = first - dt.timedelta(days=BASELINE_DAYS)
    within = lambda events: between_times(valid(events), start, last + dt.timedelta(days=1))
    hours = alerts.complete_hours(hourly.feed_hourly(within(t.feed)), hourly.message_hourly(within(t.messages)), start, last)
    return alerts.unusual_hours(hours, first, BASELINE_DAYS)


# Result SQL (DuckDB) with the default parameters.
KPI_ALERTS_SQL = """
WITH f AS (SELECT date_trunc('hour', time) AS h, count(DISTINCT user_id) AS feed_users, count(*) FILTER (WHERE action = 'view') AS views,
                  count(*) FILTER (WHERE action = 'like') AS likes FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1),
m AS (SELECT date_trunc('hour', time) AS h, count(DISTINCT user_id) AS senders, count(receiver_id) AS messages
      FROM message_actions WHERE user_id IS NOT NULL GROUP BY 1),
g AS (SELECT t.h, coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
             coalesce(senders, 0) AS senders, coalesce(messages, 0) AS messages
      FROM range(TIMESTAMP '2026-08-03', TIMESTAMP '2026-11-01', INTERVAL 1 HOUR) t(h) LEFT JOIN f ON f.h = t.h LEFT JOIN m ON m.h = t.h),
v AS (UNPIVOT g ON feed_users, views, likes, senders, messages INTO NAME metric VALUE value),
b AS (SELECT v.h, v.metric, v.value, sum(e.value) AS s, sum(e.value * e.value) AS q, avg(e.value) AS expected, stddev_samp(e.value) AS spread
      FROM v JOIN v e ON e.metric = v.metric AND hour(e.h) = hour(v.h) AND e.h < v.h AND e.h >= v.h - INTERVAL 28 DAY
      WHERE v.h >= TIMESTAMP '2026-08-31' GROUP BY ALL)
SELECT h AS hour_start, metric, CAST(value AS BIGINT) AS value, expected, spread, CASE WHEN 28 * value > s THEN 'above' ELSE 'below' END AS direction
FROM b WHERE (28 * value - s) * (28 * value - s) * 27 > 252 * (28 * q - s * s)"""
