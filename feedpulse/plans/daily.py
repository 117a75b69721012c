"""Daily KPI jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.config import as_date
from feedpulse.operators import daily
from feedpulse.sources.tables import between_times, read_tables, valid


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily active users, views, likes and CTR for every day."""
    return daily.daily_kpis(valid(read_tables(spark, data_dir).feed))


def approx_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs with estimated active users (about 1.15% standard error)."""
    return daily.approx_daily_kpis(valid(read_tables(spark, data_dir).feed))


def daily_kpis_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed KPIs per operating system and traffic source."""
    return daily.daily_kpis_by_segment(valid(read_tables(spark, data_dir).feed))


def messenger_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily senders, messages, pairs and per-sender ratios of the messenger."""
    return daily.messenger_daily_kpis(valid(read_tables(spark, data_dir).messages))


def kpi_trend(spark: SparkSession, data_dir: str, report_date=None, days: int = 7) -> DataFrame:
    """Daily KPIs of the seven days ending on the report date, empty days filled."""
    d = as_date(report_date)
    start = d - dt.timedelta(days=days - 1)
    feed = between_times(valid(read_tables(spark, data_dir).feed), start, d + dt.timedelta(days=1))
    return daily.kpi_trend(daily.daily_kpis(feed), d, days)


# Result SQL (DuckDB) of the exact jobs above with their default parameters.
_DAILY = """
SELECT CAST(time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       floor(CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE action = 'view'), 0) * 100) / 100 AS ctr
FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1"""
DAILY_KPIS_SQL = _DAILY
KPI_TREND_SQL = f"""
SELECT CAST(c.day AS DATE) AS day, CAST(coalesce(k.dau, 0) AS BIGINT) AS dau,
       CAST(coalesce(k.views, 0) AS BIGINT) AS views, CAST(coalesce(k.likes, 0) AS BIGINT) AS likes, k.ctr
FROM (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-25', DATE '2026-11-01', INTERVAL 1 DAY) t(d)) c
LEFT JOIN ({_DAILY}) k ON k.day = c.day"""
DAILY_KPIS_BY_SEGMENT_SQL = """
SELECT CAST(time AS DATE) AS day, os, source, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       floor(CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE action = 'view'), 0) * 100) / 100 AS ctr
FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2, 3"""
MESSENGER_DAILY_KPIS_SQL = """
SELECT CAST(time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
       CAST(count(receiver_id) AS BIGINT) AS messages,
       CAST(count(DISTINCT CASE WHEN receiver_id IS NOT NULL THEN (user_id, receiver_id) END) AS BIGINT) AS pairs,
       floor(CAST(count(receiver_id) AS DOUBLE) / count(DISTINCT user_id) * 100) / 100 AS messages_per_sender,
       floor(CAST(count(DISTINCT CASE WHEN receiver_id IS NOT NULL THEN (user_id, receiver_id) END) AS DOUBLE)
             / count(DISTINCT user_id) * 100) / 100 AS receivers_per_sender
FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1"""
