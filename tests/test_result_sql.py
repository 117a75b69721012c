"""Every job with result SQL gives the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from feedpulse.plans import alerts, audience, audits, cohorts, comparison, conversion, daily, hourly, loading, result_sql, sql_jobs
from tests.conftest import rows_equal

JOBS = {
    **{n: getattr(hourly, n) for n in [
        "feed_user_hours", "feed_hourly", "message_user_hours", "message_hourly",
        "hourly_summary_yesterday", "hourly_summary_week_ago", "hourly_summary_month_ago",
        "hourly_summary_outer", "hourly_summary_history", "feed_hourly_history",
        "message_hourly_history", "hourly_summary_as_loaded", "hourly_restatement"]},
    **{n: getattr(comparison, n) for n in [
        "compare_feed", "compare_messenger", "compare_all_hours", "feed_kpis", "messenger_kpis",
        "kpi_changes_unrounded", "kpi_text", "chart_series", "kpi_comparison_range"]},
    **{n: getattr(cohorts, n) for n in [
        "feed_cohorts", "messenger_cohorts", "participant_cohorts", "retention", "retention_matrix",
        "retention_matrix_users", "heatmap_cells", "cohort_range", "user_active_days", "user_first_seen"]},
    **{n: getattr(daily, n) for n in ["daily_kpis", "kpi_trend", "daily_kpis_by_segment", "messenger_daily_kpis"]},
    "query_source": sql_jobs.query_source,
    **{n: getattr(audits, n) for n in [
        "action_value_audit", "duplicate_event_audit", "late_arrivals", "rejected_events",
        "resolve_report_runs", "stale_reports"]},
    **{n: getattr(loading, n) for n in [
        "load_feed_actions", "load_message_actions", "incremental_event_load", "deduplicated_events",
        "tsv_round_trip", "tsv_round_trip_cohorts"]},
    **{n: getattr(audience, n) for n in ["active_audience", "audience_flow", "period_audience"]},
    "kpi_alerts": alerts.kpi_alerts,
    "like_conversion": conversion.like_conversion,
}

SQL = result_sql()


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in ("feed_actions", "message_actions", "report_runs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_result_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    cols, want = duck(sf001, SQL[name])
    assert df.columns == cols, f"{df.columns} != {cols}"
    rows_equal([tuple(r) for r in df.collect()], want)


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)
