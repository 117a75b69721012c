"""Data-quality jobs over the raw event tables and the report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import audits
from feedpulse.operators.runs import resolve_report_runs as resolve
from feedpulse.plans import sql_text as _s
from feedpulse.sources.tables import read_tables, valid

def action_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per raw action value that is not exactly 'view' or 'like'."""
    return audits.action_value_audit(valid(read_tables(spark, data_dir).feed))

def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies and reloads per product and event date."""
    t = read_tables(spark, data_dir)
    return audits.duplicate_event_audit(t.feed, t.messages)

def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded after their day's cut-off, and the longest delay, per day."""
    t = read_tables(spark, data_dir)
    return audits.late_arrivals(valid(t.feed), valid(t.messages))

def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows lacking user_id or time, with the reason."""
    t = read_tables(spark, data_dir)
    return audits.rejected_events(t.feed, t.messages)

def resolve_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One effective request per report date, with its cut-off and compared days."""
    return resolve(read_tables(spark, data_dir).runs)

def stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each requested report could not see, and whether it needs a rerun."""
    t = read_tables(spark, data_dir)
    return audits.stale_reports(t.feed, t.messages, resolve(t.runs))

# Result SQL (DuckDB) of the jobs above.
_VALID = "user_id IS NOT NULL AND time IS NOT NULL"

ACTION_VALUE_AUDIT_SQL = f"""
SELECT action, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       min(time) AS first_time, max(time) AS last_time
FROM feed_actions WHERE {_VALID} AND (action IS NULL OR action NOT IN ('view', 'like')) GROUP BY action"""

def _dups(table: str, product: str, cols: str, no_load: str) -> str:
    return f"""(
WITH t AS (SELECT {cols}, CAST(time AS DATE) AS event_date FROM {table}),
a AS (SELECT event_date, count(*) AS n FROM t GROUP BY 1),
b AS (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT * FROM t) x GROUP BY 1),
c AS (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT {no_load}, event_date FROM t) x GROUP BY 1)
SELECT '{product}' AS product, a.event_date, CAST(a.n AS BIGINT) AS rows,
       CAST(a.n - b.n AS BIGINT) AS exact_copies, CAST(b.n - c.n AS BIGINT) AS reloads
FROM a JOIN b ON a.event_date IS NOT DISTINCT FROM b.event_date
JOIN c ON a.event_date IS NOT DISTINCT FROM c.event_date)"""

DUPLICATE_EVENT_AUDIT_SQL = "SELECT * FROM " + (
    _dups("feed_actions", "feed", "user_id, post_id, action, time, os, source, loaded_at",
          "user_id, post_id, action, time, os, source")
    + " x UNION ALL SELECT * FROM "
    + _dups("message_actions", "messenger", "user_id, receiver_id, time, os, source, loaded_at",
            "user_id, receiver_id, time, os, source")
) + " y"

def _late(table: str, product: str) -> str:
    return f"""
SELECT '{product}' AS product, CAST(time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE time > loaded_at) AS BIGINT) AS future_rows,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR) AS BIGINT) AS late_rows,
       CAST(max(floor(epoch_us(loaded_at) / 1e6 - epoch_us(time) / 1e6)) FILTER (WHERE time <= loaded_at) AS BIGINT) AS max_delay_seconds
FROM {table} WHERE {_VALID} GROUP BY 2"""

LATE_ARRIVALS_SQL = _late("feed_actions", "feed") + " UNION ALL " + _late("message_actions", "messenger")

_REASON = ("CASE WHEN user_id IS NULL AND time IS NULL THEN 'null user_id and time' "
           "WHEN user_id IS NULL THEN 'null user_id' ELSE 'null time' END")
REJECTED_EVENTS_SQL = f"""
SELECT 'feed' AS product, {_REASON} AS reason, user_id, CAST(NULL AS BIGINT) AS receiver_id, action, time, loaded_at
FROM feed_actions WHERE user_id IS NULL OR time IS NULL
UNION ALL
SELECT 'messenger' AS product, {_REASON} AS reason, user_id, receiver_id, CAST(NULL AS VARCHAR) AS action, time, loaded_at
FROM message_actions WHERE user_id IS NULL OR time IS NULL"""

RESOLVE_REPORT_RUNS_SQL = f"SELECT * FROM {_s.RESOLVED_RUNS} r"

def _stale(table: str) -> str:
    return f"""(
SELECT r.report_date, count(e.time) AS n FROM {_s.RESOLVED_RUNS} r
LEFT JOIN {table} e ON e.user_id IS NOT NULL AND e.time IS NOT NULL AND e.loaded_at >= r.as_of
  AND (CAST(e.time AS DATE) IN (r.report_date, r.week_day, r.month_day)
       OR (e.time >= CAST(r.report_date - 6 AS TIMESTAMP) AND e.time < r.as_of))
GROUP BY r.report_date)"""

STALE_REPORTS_SQL = f"""
SELECT r.report_date, r.as_of, CAST(f.n AS BIGINT) AS late_feed_rows, CAST(m.n AS BIGINT) AS late_message_rows,
       (f.n > 0 OR m.n > 0) AS needs_rerun
FROM {_s.RESOLVED_RUNS} r JOIN {_stale('feed_actions')} f USING (report_date)
JOIN {_stale('message_actions')} m USING (report_date)"""
