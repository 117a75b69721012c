"""Running SQL text against the event tables.

Analysts often keep a report query as SQL text.  Registering the tables of a
data folder as temporary views and running Spark SQL over them gives such a
query the same optimizer, pushdown and partial aggregation as the DataFrame
jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.plans.hourly import HOURLY_SUMMARY_YESTERDAY_SQL
from feedpulse.sources.query_source import sql_source
from feedpulse.sources.tables import read_tables

# The report date's hourly summary of both products in Spark SQL, written the
# way an analyst writes it: per-user counts per hour, rolled up, then joined.
HOURLY_SUMMARY_QUERY = """
WITH feed AS (
  SELECT hour_start, count(*) AS feed_users, sum(likes) AS likes, sum(views) AS views
  FROM (
    SELECT make_timestamp_ntz(year(time), month(time), day(time), hour(time), 0, 0) AS hour_start, user_id,
           count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time >= TIMESTAMP_NTZ '{day} 00:00:00'
      AND time < TIMESTAMP_NTZ '{day} 00:00:00' + INTERVAL 1 DAY
    GROUP BY 1, 2) u
  GROUP BY hour_start),
msg AS (
  SELECT hour_start, count(*) AS senders, sum(messages) AS messages, sum(receivers) AS pairs
  FROM (
    SELECT make_timestamp_ntz(year(time), month(time), day(time), hour(time), 0, 0) AS hour_start, user_id,
           count(receiver_id) AS messages, count(DISTINCT receiver_id) AS receivers
    FROM message_actions
    WHERE user_id IS NOT NULL AND time >= TIMESTAMP_NTZ '{day} 00:00:00'
      AND time < TIMESTAMP_NTZ '{day} 00:00:00' + INTERVAL 1 DAY
    GROUP BY 1, 2) s
  GROUP BY hour_start)
SELECT f.hour_start, CAST(hour(f.hour_start) AS INT) AS hour, format_string('%02d:00:00', hour(f.hour_start)) AS time_of_day,
       f.feed_users, CAST(f.likes AS BIGINT) AS likes, CAST(f.views AS BIGINT) AS views,
       floor(try_divide(CAST(f.likes AS DOUBLE), f.views) * 100) / 100 AS ctr,
       floor(try_divide(CAST(f.likes AS DOUBLE), f.feed_users) * 100) / 100 AS likes_per_user,
       floor(try_divide(CAST(f.views AS DOUBLE), f.feed_users) * 100) / 100 AS views_per_user,
       m.senders, CAST(m.messages AS BIGINT) AS messages, CAST(m.pairs AS BIGINT) AS pairs,
       floor(try_divide(CAST(m.messages AS DOUBLE), m.senders) * 100) / 100 AS messages_per_sender,
       floor(try_divide(CAST(m.pairs AS DOUBLE), m.senders) * 100) / 100 AS receivers_per_sender
FROM feed f JOIN msg m ON f.hour_start = m.hour_start
"""


def query_source(spark: SparkSession, data_dir: str, query: str | None = None, day: str = "2026-10-31") -> DataFrame:
    """Run Spark SQL over the folder's tables (default: the day's hourly summary)."""
    t = read_tables(spark, data_dir)
    views = {"feed_actions": t.feed, "message_actions": t.messages, "report_runs": t.runs}
    return sql_source(spark, query or HOURLY_SUMMARY_QUERY.format(day=day), views)


# Result SQL (DuckDB): the same rows as the hourly summary of the day.
QUERY_SOURCE_SQL = HOURLY_SUMMARY_YESTERDAY_SQL
