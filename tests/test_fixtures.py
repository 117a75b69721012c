"""Hand-made cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.numeric import round_half_even, trunc2
from feedpulse.plans import cohorts, comparison, daily, hourly
from feedpulse.sources.query_source import sql_source
from tests import fixtures
from tests.fixtures import D


@pytest.fixture(scope="module")
def hourly_dir(spark):
    feed, messages = fixtures.hourly_tables()
    return fixtures.write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), feed, messages)


@pytest.fixture(scope="module")
def cohort_dir(spark):
    return fixtures.write_tables(
        spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), fixtures.cohort_feed(), fixtures.cohort_messages()
    )


def test_numeric_rules(spark):
    df = spark.createDataFrame(
        [(2, 3, 0.125, 1.015, 8.345), (29, 100, 0.0, 0.0, 0.0), (1, 0, -0.001, 0.0, 0.0)],
        "a long, b long, x double, y double, z double",
    )
    got = df.select(
        trunc2("a", "b").alias("t"),
        round_half_even("x", 2).alias("rx"),
        round_half_even("y", 2).alias("ry"),
        round_half_even("z", 2).alias("rz"),
    ).collect()
    assert [r.t for r in got] == [0.66, 0.28, None]
    assert (got[0].rx, got[0].ry, got[0].rz) == (0.12, 1.01, 8.35)
    # A negative value that rounds to zero is a positive zero.
    assert str(got[2].rx) == "0.0"


def test_hourly_summary_drops_hours_of_one_product(spark, hourly_dir):
    rows = hourly.hourly_summary_yesterday(spark, hourly_dir, D).orderBy("hour").collect()
    assert [r.hour for r in rows] == [9, 10, 12]
    h9, h10, h12 = rows
    assert (h9.feed_users, h9.likes, h9.views, h9.ctr, h9.likes_per_user, h9.views_per_user) == (3, 2, 3, 0.66, 0.66, 1.0)
    assert (h9.senders, h9.messages, h9.pairs, h9.messages_per_sender, h9.receivers_per_sender) == (2, 4, 3, 2.0, 1.5)
    assert (h10.views, h10.ctr, h10.senders, h10.messages, h10.pairs) == (0, None, 2, 1, 1)
    assert (h10.messages_per_sender, h10.receivers_per_sender) == (0.5, 0.5)
    assert (h12.ctr, h12.likes_per_user, h12.views_per_user) == (0.28, 29.0, 100.0)
    assert h9.time_of_day == "09:00:00"


def test_outer_summary_keeps_single_product_hours(spark, hourly_dir):
    rows = {r.hour: r for r in hourly.hourly_summary_outer(spark, hourly_dir, D).collect()}
    assert sorted(rows) == [9, 10, 11, 12, 13]
    assert rows[11].senders is None and rows[11].feed_users == 1
    assert rows[13].feed_users is None and rows[13].senders == 1


def test_month_ago_clamps_to_month_end(spark, hourly_dir):
    rows = hourly.hourly_summary_month_ago(spark, hourly_dir, D).collect()
    assert sorted(r.hour for r in rows) == [9, 10, 12]
    assert {r.hour_start.date() for r in rows} == {dt.date(2024, 2, 29)}


EXPECTED_KPIS = {
    "feed_users": (2.0, 1.5, 33.33, 3.0, -33.33),
    "likes_per_user": (14.83, 0.75, 1877.33, 0.5, 2866.0),
    "views_per_user": (50.5, 3.0, 1583.33, 1.5, 3266.67),
    "ctr": (0.47, 0.25, 88.0, 0.375, 25.33),
    "senders": (1.5, 1.0, 50.0, 1.5, 0.0),
    "messages_per_sender": (1.5, 2.0, -25.0, 1.0, 50.0),
    "receivers_per_sender": (1.25, 1.0, 25.0, 1.0, 25.0),
}


def test_kpis_over_aligned_hours(spark, hourly_dir):
    rows = comparison.feed_kpis(spark, hourly_dir, D).unionByName(
        comparison.messenger_kpis(spark, hourly_dir, D)
    ).collect()
    assert len(rows) == 7
    for r in rows:
        assert r.aligned_hours == 2
        want = EXPECTED_KPIS[r.metric]
        assert (r.value, r.week_value, r.pct_week, r.month_value, r.pct_month) == pytest.approx(want)


def test_kpi_text_wording(spark, hourly_dir):
    texts = {r.product: r.text for r in comparison.kpi_text(spark, hourly_dir, D).collect()}
    assert texts["feed"].startswith(
        "Feed users per hour: 2.00; 33.33% more than a week ago, 33.33% less than a month ago. "
    )
    assert "CTR: 0.47; 88.00% more than a week ago, 25.33% more than a month ago." in texts["feed"]
    assert "Senders per hour: 1.50; 50.00% more than a week ago, 0.00% unchanged than a month ago." in texts["messenger"]


def test_kpis_without_aligned_hours(spark, hourly_dir):
    rows = comparison.feed_kpis(spark, hourly_dir, dt.date(2024, 5, 1)).collect()
    assert len(rows) == 4
    assert all(r.aligned_hours == 0 and r.value is None and r.pct_week is None for r in rows)
    text = comparison.kpi_text(spark, hourly_dir, dt.date(2024, 5, 1)).where("product = 'feed'").first().text
    assert text.startswith("Feed users per hour: n/a; n/a% not available than a week ago")


def test_chart_series_one_point_per_aligned_hour(spark, hourly_dir):
    df = comparison.chart_series(spark, hourly_dir, D)
    assert df.count() == (4 + 3) * 3 * 2
    assert df.groupBy("product", "metric", "series").count().where("count != 2").count() == 0


def test_daily_kpis_count_users_per_day(spark, hourly_dir):
    row = daily.daily_kpis(spark, hourly_dir).where(F.col("day") == F.lit(D)).first()
    assert (row.dau, row.views, row.likes, row.ctr) == (3, 104, 32, 0.30)


def test_kpi_trend_fills_empty_days(spark, hourly_dir):
    rows = daily.kpi_trend(spark, hourly_dir, D).orderBy("day").collect()
    assert [r.day for r in rows] == [D - dt.timedelta(days=i) for i in range(6, -1, -1)]
    empty = [r for r in rows if r.day == dt.date(2024, 3, 27)][0]
    assert (empty.dau, empty.views, empty.likes, empty.ctr) == (0, 0, 0, None)


def test_feed_cohorts(spark, cohort_dir):
    got = {(r.cohort_day.isoformat()[5:], r.period): r.users for r in cohorts.feed_cohorts(spark, cohort_dir, D).collect()}
    assert got == {("03-25", 0): 3, ("03-25", 1): 1, ("03-25", 3): 2, ("03-31", 0): 2, ("03-31", 1): 1}
    rates = {(r.cohort_day.isoformat()[5:], r.period): r.rate for r in cohorts.retention(spark, cohort_dir, D).collect() if r.product == "feed"}
    assert rates == {("03-25", 0): 1.0, ("03-25", 1): 0.333, ("03-25", 3): 0.667, ("03-31", 0): 1.0, ("03-31", 1): 0.5}


def test_retention_matrix_leaves_gaps_null(spark, cohort_dir):
    rows = {r.cohort_day.isoformat()[5:]: r for r in cohorts.retention_matrix(spark, cohort_dir, D).collect() if r.product == "feed"}
    assert rows["03-25"].p2 is None and rows["03-25"].p3 == 0.667 and rows["03-25"].p7 is None


def test_heatmap_cells_labels_and_intensity(spark, cohort_dir):
    cells = {(r.product, r.cohort_day.isoformat()[5:], r.period): r for r in cohorts.heatmap_cells(spark, cohort_dir, D).collect()}
    c = cells[("feed", "03-25", 1)]
    assert (c.label, c.intensity) == ("33.3%", 0.0)
    assert cells[("feed", "03-25", 0)].label == "100.0%"
    assert cells[("feed", "03-25", 2)].label == "" and cells[("feed", "03-25", 2)].intensity is None
    assert cells[("feed", "03-31", 1)].intensity == 1.0


def test_messenger_cohorts_count_senders_only(spark, cohort_dir):
    senders = {(r.cohort_day.isoformat()[5:], r.period): r.users for r in cohorts.messenger_cohorts(spark, cohort_dir, D).collect()}
    assert senders == {("03-25", 0): 1, ("03-25", 2): 1, ("03-27", 0): 1, ("03-28", 0): 1}
    both = {(r.cohort_day.isoformat()[5:], r.period): r.users for r in cohorts.participant_cohorts(spark, cohort_dir, D).collect()}
    assert both == {("03-25", 0): 2, ("03-25", 2): 2, ("03-25", 3): 1, ("03-27", 0): 1, ("03-28", 0): 1}


def test_scheduled_report_is_about_yesterday():
    from feedpulse.config import yesterday

    assert yesterday(dt.datetime(2026, 3, 1, 0, 5)) == dt.date(2026, 2, 28)


def test_empty_values_stay_in_report_json(spark):
    from feedpulse.operators.report import _json_payload

    rows = spark.createDataFrame([(1, "feed", 3, None)], "report_date int, product string, hour int, value double")
    assert _json_payload(rows, "chart", ["hour", "value"]).first().payload == '[{"hour":3,"value":null}]'


def test_sql_source_leaves_the_sessions_views_alone(spark):
    spark.range(3).createOrReplaceTempView("kept_view")
    df = sql_source(spark, "SELECT count(*) AS n FROM kept_view JOIN passing_view USING (id)",
                    {"kept_view": spark.range(10), "passing_view": spark.range(5)})
    assert df.first().n == 5
    assert spark.table("kept_view").count() == 3
    assert not spark.catalog.tableExists("passing_view")
    spark.catalog.dropTempView("kept_view")
