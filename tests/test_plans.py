"""Plan shape: filters reach the scan, no Python and no unbounded joins."""

from __future__ import annotations

import pytest

from feedpulse.plans import cohorts, comparison, daily, hourly


def physical(df) -> str:
    """The formatted physical plan, with every scan's pushed filters in full."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


DAY_JOBS = [
    hourly.feed_hourly, hourly.message_hourly, hourly.hourly_summary_yesterday,
    hourly.hourly_summary_month_ago, comparison.compare_feed, comparison.feed_kpis, daily.kpi_trend,
]


@pytest.mark.parametrize("job", DAY_JOBS, ids=lambda j: j.__name__)
def test_day_filters_reach_the_scan(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThanOrEqual(time" in line and "LessThan(time" in line for line in pushed)


def test_cohort_days_scan_is_pruned_and_history_reads_two_columns(spark, sf0001):
    plan = physical(cohorts.feed_cohorts(spark, sf0001))
    assert "GreaterThanOrEqual(time,2026-10-25" in plan
    assert "ReadSchema: struct<user_id:bigint,time:timestamp_ntz>" in plan


ALL_JOBS = [
    hourly.hourly_summary_history, comparison.kpi_text, comparison.kpi_comparison_range,
    cohorts.heatmap_cells, cohorts.cohort_range, cohorts.user_first_seen, daily.daily_kpis,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_unbounded_joins(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    for node in ("EvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_hourly_metrics_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = physical(hourly.feed_hourly(spark, sf0001))
    assert plan.count("partial_count") >= 1
    assert "hashpartitioning(_groupingexpression" in plan and "user_id" in plan


@pytest.mark.parametrize("job", [cohorts.retention, cohorts.heatmap_cells, cohorts.cohort_range],
                         ids=lambda j: j.__name__)
def test_every_window_is_partitioned(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # A window line ends with its partition and order specs: "..., [partition], [order]".
    assert all("], [], [" not in line and not line.rstrip().endswith("], []") for line in windows)


def test_operators_keep_rows_in_spark():
    from pathlib import Path

    root = Path(__file__).resolve().parent.parent / "feedpulse"
    for folder in ("operators", "functions"):
        for path in (root / folder).glob("*.py"):
            text = path.read_text()
            for banned in (".collect()", "toPandas(", "udf(", "localCheckpoint", ".rdd."):
                assert banned not in text, f"{path.name} uses {banned}"
