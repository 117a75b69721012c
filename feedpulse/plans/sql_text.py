"""Building blocks of the DuckDB result SQL used to test the jobs.

The result SQL states each job's result in the plainest relational form
(self-joins for cohorts, a three-way join for the comparison) over views named
feed_actions, message_actions and report_runs, with the jobs' default
parameters.  It is independent of the Spark plans it checks.
"""

from __future__ import annotations

import datetime as dt

from feedpulse.config import DEFAULT_REPORT_DATE, default_cutoff
from feedpulse.functions.timefn import python_month_ago

D = DEFAULT_REPORT_DATE
AS_OF = default_cutoff(D)
VALID = "user_id IS NOT NULL AND time IS NOT NULL"


def date_sql(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def ts_sql(t: dt.datetime) -> str:
    return f"TIMESTAMP '{t.isoformat(sep=' ')}'"


def on_day(d: dt.date) -> str:
    return f"CAST(time AS DATE) = {date_sql(d)}"


def trunc2_sql(a: str, b: str) -> str:
    return f"floor(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0) * 100) / 100"


def round2_sql(x: str, digits: int = 2) -> str:
    scale = 10**digits
    return f"(round_even(CAST({x} AS DOUBLE) * {scale}, 0) / {scale} + 0.0)"


def feed_hourly_sql(where: str = "TRUE") -> str:
    return f"""(
WITH uh AS (
  SELECT date_trunc('hour', time) AS hour_start, user_id,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE {VALID} AND ({where}) GROUP BY 1, 2)
SELECT hour_start, CAST(count(*) AS BIGINT) AS feed_users,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       {trunc2_sql('sum(likes)', 'sum(views)')} AS ctr,
       {trunc2_sql('sum(likes)', 'count(*)')} AS likes_per_user,
       {trunc2_sql('sum(views)', 'count(*)')} AS views_per_user
FROM uh GROUP BY hour_start)"""


def message_hourly_sql(where: str = "TRUE") -> str:
    return f"""(
WITH su AS (
  SELECT date_trunc('hour', time) AS hour_start, user_id,
         count(receiver_id) AS messages, count(DISTINCT receiver_id) AS receivers
  FROM message_actions WHERE {VALID} AND ({where}) GROUP BY 1, 2)
SELECT hour_start, CAST(count(*) AS BIGINT) AS senders,
       CAST(sum(messages) AS BIGINT) AS messages, CAST(sum(receivers) AS BIGINT) AS pairs,
       {trunc2_sql('sum(messages)', 'count(*)')} AS messages_per_sender,
       {trunc2_sql('sum(receivers)', 'count(*)')} AS receivers_per_sender
FROM su GROUP BY hour_start)"""


def summary_sql(where: str = "TRUE", join: str = "JOIN") -> str:
    hs = "COALESCE(f.hour_start, m.hour_start)"
    return f"""(
SELECT {hs} AS hour_start, CAST(hour({hs}) AS INTEGER) AS hour,
       strftime({hs}, '%H:%M:%S') AS time_of_day,
       f.feed_users, f.likes, f.views, f.ctr, f.likes_per_user, f.views_per_user,
       m.senders, m.messages, m.pairs, m.messages_per_sender, m.receivers_per_sender
FROM {feed_hourly_sql(where)} f {join} {message_hourly_sql(where)} m ON f.hour_start = m.hour_start)"""


def compared_days(d: dt.date = D) -> tuple[dt.date, dt.date, dt.date]:
    return d, d - dt.timedelta(days=7), python_month_ago(d)


def aligned_sql(metrics: list[str], d: dt.date = D) -> str:
    cur, week, month = compared_days(d)
    cols = ", ".join(
        f"y.{m} AS {m}_current, w.{m} AS {m}_week, mo.{m} AS {m}_month" for m in metrics
    )
    return f"""(
SELECT {date_sql(d)} AS report_date, y.hour, {cols}
FROM {summary_sql(on_day(cur))} y
JOIN {summary_sql(on_day(week))} w ON y.hour = w.hour
JOIN {summary_sql(on_day(month))} mo ON y.hour = mo.hour)"""


KPI_METRICS = {
    "feed": ["feed_users", "likes_per_user", "views_per_user", "ctr"],
    "messenger": ["senders", "messages_per_sender", "receivers_per_sender"],
}
COMPARE_METRICS = {
    "feed": ["feed_users", "senders", "likes_per_user", "views_per_user", "ctr"],
    "messenger": ["senders", "messages_per_sender", "receivers_per_sender"],
}


def aligned_range_sql(metrics: list[str]) -> str:
    """The three-way hourly alignment for every distinct requested report date."""
    s = summary_sql()
    cols = ", ".join(
        f"y.{m} AS {m}_current, w.{m} AS {m}_week, mo.{m} AS {m}_month" for m in metrics
    )
    return f"""(
WITH dates AS (SELECT DISTINCT report_date FROM report_runs),
s AS {s},
y AS (SELECT d.report_date, s.* FROM dates d JOIN s ON CAST(s.hour_start AS DATE) = d.report_date),
w AS (SELECT d.report_date, s.* FROM dates d JOIN s ON CAST(s.hour_start AS DATE) = d.report_date - 7),
mo AS (SELECT d.report_date, s.* FROM dates d
       JOIN s ON CAST(s.hour_start AS DATE) = CAST(d.report_date - INTERVAL 1 MONTH AS DATE))
SELECT y.report_date, y.hour, {cols}
FROM y JOIN w ON y.report_date = w.report_date AND y.hour = w.hour
JOIN mo ON y.report_date = mo.report_date AND y.hour = mo.hour)"""


def kpis_sql(product: str, d: dt.date = D, round_current: bool = True, over_runs: bool = False) -> str:
    metrics = KPI_METRICS[product]
    if over_runs:
        compare = aligned_range_sql(COMPARE_METRICS[product])
        dates = "(SELECT DISTINCT report_date FROM report_runs)"
    else:
        compare = aligned_sql(COMPARE_METRICS[product], d)
        dates = f"(SELECT {date_sql(d)} AS report_date)"
    long = " UNION ALL ".join(
        f"SELECT report_date, '{m}' AS metric, CAST({m}_current AS DOUBLE) AS cur, "
        f"CAST({m}_week AS DOUBLE) AS wk, CAST({m}_month AS DOUBLE) AS mo FROM c"
        for m in metrics
    )
    names = ", ".join(f"({i}, '{m}')" for i, m in enumerate(metrics))
    value = round2_sql("a.cur") if round_current else "a.cur"
    pct_w = f"(({value}) - a.wk) / nullif(a.wk, 0) * 100"
    pct_m = f"(({value}) - a.mo) / nullif(a.mo, 0) * 100"
    return f"""(
WITH c AS {compare},
l AS ({long}),
h AS (SELECT report_date, metric, count(*) AS n,
             sum(CAST(round(cur * 100) AS BIGINT)) AS sc, count(cur) AS nc,
             sum(CAST(round(wk * 100) AS BIGINT)) AS sw, count(wk) AS nw,
             sum(CAST(round(mo * 100) AS BIGINT)) AS sm, count(mo) AS nm
      FROM l GROUP BY report_date, metric),
a AS (SELECT report_date, metric, n, CAST(sc AS DOUBLE) / nullif(nc * 100.0, 0) AS cur,
             CAST(sw AS DOUBLE) / nullif(nw * 100.0, 0) AS wk,
             CAST(sm AS DOUBLE) / nullif(nm * 100.0, 0) AS mo FROM h),
k AS (SELECT dd.report_date, t.position, t.metric FROM {dates} dd, (VALUES {names}) t(position, metric))
SELECT k.report_date, '{product}' AS product, k.metric, k.position,
       CAST(coalesce(a.n, 0) AS BIGINT) AS aligned_hours,
       {value} AS value, a.wk AS week_value, a.mo AS month_value,
       {round2_sql(pct_w)} AS pct_week, {round2_sql(pct_m)} AS pct_month
FROM k LEFT JOIN a ON k.metric = a.metric AND k.report_date = a.report_date)"""


def first_seen_cohorts_sql(activity: str, product: str, d: dt.date = D,
                           as_of: dt.datetime | None = None) -> str:
    """Cohorts by the join form: first day per user joined to distinct user-days."""
    as_of = as_of or default_cutoff(d)
    return f"""(
WITH a AS (SELECT user_id, time FROM ({activity}) x WHERE time < {ts_sql(as_of)}),
first AS (SELECT user_id, min(CAST(time AS DATE)) AS cohort_day FROM a GROUP BY user_id),
days AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM a)
SELECT {date_sql(d)} AS report_date, '{product}' AS product, cohort_day, day,
       CAST(date_diff('day', cohort_day, day) AS INTEGER) AS period,
       CAST(count(*) AS BIGINT) AS users
FROM first JOIN days USING (user_id)
WHERE cohort_day > {date_sql(d)} - 7 AND cohort_day <= {date_sql(d)}
GROUP BY cohort_day, day)"""


FEED_ACTIVITY = f"SELECT user_id, time FROM feed_actions WHERE {VALID}"
SENDER_ACTIVITY = f"SELECT user_id, time FROM message_actions WHERE {VALID}"
PARTICIPANT_ACTIVITY = (
    f"SELECT user_id, time FROM message_actions WHERE {VALID} UNION ALL "
    f"SELECT receiver_id AS user_id, time FROM message_actions WHERE {VALID} AND receiver_id IS NOT NULL"
)


def retention_sql(cohorts: str) -> str:
    return f"""(
SELECT *, CAST(max(CASE WHEN period = 0 THEN users END)
                   OVER (PARTITION BY report_date, product, cohort_day) AS BIGINT) AS cohort_size,
       {round2_sql('users / max(CASE WHEN period = 0 THEN users END) OVER (PARTITION BY report_date, product, cohort_day)', 3)} AS rate
FROM {cohorts} c)"""


BOTH_COHORTS = (
    f"(SELECT * FROM {first_seen_cohorts_sql(FEED_ACTIVITY, 'feed')} "
    f"UNION ALL SELECT * FROM {first_seen_cohorts_sql(SENDER_ACTIVITY, 'messenger')})"
)

RESOLVED_RUNS = """(
SELECT report_date, run_id, COALESCE(as_of, CAST(report_date + 1 AS TIMESTAMP) + INTERVAL 11 HOUR) AS as_of,
       CAST(requests AS BIGINT) AS requests, CAST(report_date - 7 AS DATE) AS week_day,
       CAST(report_date - INTERVAL 1 MONTH AS DATE) AS month_day
FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY requested_at DESC, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY report_date) AS requests
  FROM report_runs) r
WHERE rn = 1)"""
