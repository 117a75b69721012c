"""Cohort, retention and per-user activity jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.config import DEFAULT_HISTORY_AS_OF, as_date, as_timestamp, default_cutoff, materialize
from feedpulse.operators import cohorts
from feedpulse.operators.runs import resolve_report_runs
from feedpulse.plans import sql_text as _s
from feedpulse.sources.tables import EventTables, between_times, read_tables, valid

ACTIVITY = {
    "feed": lambda t: cohorts.feed_activity(t.feed),
    "messenger": lambda t: cohorts.sender_activity(t.messages),
    "messenger_participants": lambda t: cohorts.participant_activity(t.messages),
}


def _params(report_date, as_of) -> tuple[dt.date, dt.datetime]:
    d = as_date(report_date)
    return d, as_timestamp(as_of, default_cutoff(d))


def runs_frame(spark: SparkSession, report_date: dt.date, as_of: dt.datetime) -> DataFrame:
    """A one-row (report_date, as_of) table for a single report."""
    return spark.createDataFrame([(report_date, as_of)], "report_date date, as_of timestamp_ntz")


def cohorts_for_date(t: EventTables, spark: SparkSession, product: str, d: dt.date,
                     cutoff: dt.datetime, first_seen: DataFrame | None = None) -> DataFrame:
    """Cohort rows of one product for one report date and cut-off.

    The first-seen minimum reads the whole history before the cut-off (two
    columns); active days read only the rows from D - 6 on.  A maintained
    table of (user_id, first_time) or (user_id, first_day) over all loaded
    rows -- for instance the streaming first-seen sink of this product -- may
    be passed as ``first_seen`` to skip the history scan.
    """
    before = EventTables(between_times(valid(t.feed), end=cutoff),
                         between_times(valid(t.messages), end=cutoff), t.runs)
    start = d - dt.timedelta(days=6)
    since = EventTables(between_times(before.feed, start=start),
                        between_times(before.messages, start=start), t.runs)
    activity = ACTIVITY[product](before)
    recent = ACTIVITY[product](since)
    return cohorts.cohort_counts(
        activity,
        runs_frame(spark, d, cutoff),
        product,
        days_activity=recent,
        cohort_window=(d - dt.timedelta(days=6), d),
        first=first_seen,
    )


def cohorts_for_runs(t: EventTables, product: str, runs: DataFrame) -> DataFrame:
    """Cohort rows of one product for many (report_date, as_of) pairs at once."""
    t = EventTables(valid(t.feed), valid(t.messages), t.runs)
    return cohorts.cohort_counts(ACTIVITY[product](t), runs, product)


def _cohort_job(product: str):
    def job(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
        d, cutoff = _params(report_date, as_of)
        return cohorts_for_date(read_tables(spark, data_dir), spark, product, d, cutoff)

    return job


def feed_cohorts(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Active feed users per first-seen day and day, cohorts D - 6 .. D."""
    return _cohort_job("feed")(spark, data_dir, report_date, as_of)


def messenger_cohorts(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Active senders per first-send day and day, sorted; receiving does not count."""
    return _cohort_job("messenger")(spark, data_dir, report_date, as_of).orderBy("cohort_day", "day")


def participant_cohorts(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Messenger cohorts where sending and receiving both make a user active."""
    return _cohort_job("messenger_participants")(spark, data_dir, report_date, as_of)


def both_cohorts(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Feed and messenger (sender) cohort rows of one report date."""
    d, cutoff = _params(report_date, as_of)
    t = read_tables(spark, data_dir)
    return cohorts_for_date(t, spark, "feed", d, cutoff).unionByName(
        cohorts_for_date(t, spark, "messenger", d, cutoff)
    )


def retention(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Retention rate per cohort and day for feed and messenger."""
    return cohorts.retention(both_cohorts(spark, data_dir, report_date, as_of))


def retention_matrix(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Cohort by period matrix of retention rates, p0 .. p7."""
    return cohorts.retention_matrix(retention(spark, data_dir, report_date, as_of), "rate", "double")


def retention_matrix_users(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Cohort by period matrix of active user counts, p0 .. p7."""
    return cohorts.retention_matrix(both_cohorts(spark, data_dir, report_date, as_of), "users", "long")


def heatmap_cells(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """Rate, percent label and colour intensity of every heatmap cell."""
    return cohorts.heatmap_cells(materialize(retention(spark, data_dir, report_date, as_of)))


def cohort_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention rows of every requested report date with its effective cut-off."""
    t = read_tables(spark, data_dir)
    runs = materialize(resolve_report_runs(t.runs).select("report_date", "as_of"))
    rows = cohorts_for_runs(t, "feed", runs).unionByName(cohorts_for_runs(t, "messenger", runs))
    return cohorts.retention(rows)


def _product_activity(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    t = read_tables(spark, data_dir)
    cutoff = as_timestamp(as_of, DEFAULT_HISTORY_AS_OF)
    return cohorts.product_activity(
        between_times(valid(t.feed), end=cutoff), between_times(valid(t.messages), end=cutoff)
    )


def user_active_days(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Events per product, user and active day before the cut-off."""
    return cohorts.user_active_days(_product_activity(spark, data_dir, as_of))


def user_first_seen(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """First and last active day and active-day count per product and user."""
    return cohorts.user_first_seen(_product_activity(spark, data_dir, as_of))


# Result SQL (DuckDB) of the jobs above with their default parameters.
FEED_COHORTS_SQL = f"SELECT * FROM {_s.first_seen_cohorts_sql(_s.FEED_ACTIVITY, 'feed')} t"
MESSENGER_COHORTS_SQL = f"SELECT * FROM {_s.first_seen_cohorts_sql(_s.SENDER_ACTIVITY, 'messenger')} t"
PARTICIPANT_COHORTS_SQL = (
    f"SELECT * FROM {_s.first_seen_cohorts_sql(_s.PARTICIPANT_ACTIVITY, 'messenger_participants')} t"
)
RETENTION_SQL = f"SELECT * FROM {_s.retention_sql(_s.BOTH_COHORTS)} t"


def _matrix_sql(value: str, cast: str, source: str) -> str:
    cols = ", ".join(f"CAST(max(CASE WHEN period = {p} THEN {value} END) AS {cast}) AS p{p}" for p in range(8))
    return f"SELECT report_date, product, cohort_day, {cols} FROM {source} t GROUP BY 1, 2, 3"


RETENTION_MATRIX_SQL = _matrix_sql("rate", "DOUBLE", _s.retention_sql(_s.BOTH_COHORTS))
RETENTION_MATRIX_USERS_SQL = _matrix_sql("users", "BIGINT", _s.BOTH_COHORTS)

HEATMAP_CELLS_SQL = f"""
WITH r AS {_s.retention_sql(_s.BOTH_COHORTS)},
g AS (SELECT DISTINCT report_date, product, cohort_day FROM r),
cells AS (SELECT g.report_date, g.product, g.cohort_day, CAST(p.period AS INTEGER) AS period, r.rate
          FROM g CROSS JOIN range(0, 8) p(period)
          LEFT JOIN r ON r.report_date = g.report_date AND r.product = g.product
                     AND r.cohort_day = g.cohort_day AND r.period = p.period),
s AS (SELECT *, min(rate) OVER w AS lo, max(rate) OVER w AS hi FROM cells
      WINDOW w AS (PARTITION BY report_date, product, period))
SELECT report_date, product, cohort_day, period, rate,
       CASE WHEN rate IS NULL THEN '' ELSE printf('%.1f', rate * 100) || '%' END AS label,
       CASE WHEN rate IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (rate - lo) / (hi - lo) END AS intensity
FROM s"""


def _cohort_range_sql() -> str:
    def per_run(activity: str, product: str) -> str:
        return f"""(
WITH runs AS (SELECT report_date, as_of FROM {_s.RESOLVED_RUNS} r),
a AS ({activity}),
first AS (SELECT r.report_date, a.user_id, min(CAST(a.time AS DATE)) AS cohort_day
          FROM runs r JOIN a ON a.time < r.as_of GROUP BY 1, 2),
days AS (SELECT DISTINCT r.report_date, a.user_id, CAST(a.time AS DATE) AS day
         FROM runs r JOIN a ON a.time < r.as_of AND a.time >= CAST(r.report_date - 6 AS TIMESTAMP))
SELECT f.report_date, '{product}' AS product, f.cohort_day, d.day,
       CAST(date_diff('day', f.cohort_day, d.day) AS INTEGER) AS period, CAST(count(*) AS BIGINT) AS users
FROM first f JOIN days d ON f.report_date = d.report_date AND f.user_id = d.user_id
WHERE f.cohort_day > f.report_date - 7 AND f.cohort_day <= f.report_date
GROUP BY 1, 3, 4)"""

    both = (f"(SELECT * FROM {per_run(_s.FEED_ACTIVITY, 'feed')} a UNION ALL "
            f"SELECT * FROM {per_run(_s.SENDER_ACTIVITY, 'messenger')} b)")
    return f"SELECT * FROM {_s.retention_sql(both)} t"


COHORT_RANGE_SQL = _cohort_range_sql()

_PRODUCT_ACTIVITY = (
    f"SELECT 'feed' AS product, user_id, time FROM feed_actions WHERE {_s.VALID} "
    f"AND time < TIMESTAMP '2026-11-01 11:00:00' UNION ALL "
    f"SELECT 'messenger' AS product, user_id, time FROM message_actions WHERE {_s.VALID} "
    f"AND time < TIMESTAMP '2026-11-01 11:00:00'"
)
USER_ACTIVE_DAYS_SQL = f"""
SELECT product, user_id, CAST(time AS DATE) AS day, CAST(count(*) AS BIGINT) AS events
FROM ({_PRODUCT_ACTIVITY}) a GROUP BY 1, 2, 3"""
USER_FIRST_SEEN_SQL = f"""
SELECT product, user_id, min(CAST(time AS DATE)) AS first_day, max(CAST(time AS DATE)) AS last_day,
       CAST(count(DISTINCT CAST(time AS DATE)) AS BIGINT) AS active_days
FROM ({_PRODUCT_ACTIVITY}) a GROUP BY 1, 2"""
