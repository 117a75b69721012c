"""The morning report: own view of the events, restarts and missed mornings."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import report, schedule
from feedpulse.sources.tables import EventTables, read_tables

DAY = dt.date(2026, 10, 5)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def later(days: int) -> dt.date:
    return DAY + dt.timedelta(days=days)


def run(spark, data, out, last, **options):
    return schedule.run_due(spark, data, out, first=DAY, now=schedule.run_time(last) + dt.timedelta(minutes=5), **options)


def parts(spark, out):
    return sorted(map(tuple, schedule.read_reports(spark, out).collect()))


@pytest.fixture(scope="module")
def whole(spark, sf0001):
    """Reports of two mornings made up for in one go."""
    out = scratch()
    assert run(spark, sf0001, out, later(1)) == [later(0), later(1)]
    return parts(spark, out)


def test_each_run_sees_only_what_had_arrived(spark, sf0001, whole):
    assert len(whole) == 12
    t = read_tables(spark, sf0001)
    for day in (later(0), later(1)):
        cutoff = schedule.run_time(day)
        arrived = F.col("loaded_at") < schedule.ts_literal(cutoff)
        tables = EventTables(t.feed.where(arrived), t.messages.where(arrived), t.runs)
        want = report.bundle_for_date(tables, spark, day - dt.timedelta(days=1), cutoff).collect()
        got = {r[2]: r[5] if r[4] == "text" else r[6] for r in whole if r[0] == cutoff}
        assert got == {r.position: r.payload for r in want}


@pytest.mark.parametrize("step", ["take_in", "publish"])
def test_stop_after_a_step_changes_nothing(spark, sf0001, whole, monkeypatch, step):
    out, real = scratch(), getattr(schedule, step)
    run(spark, sf0001, out, DAY)

    def stop(*args, **options):
        real(*args, **options)
        raise InterruptedError

    monkeypatch.setattr(schedule, step, stop)
    with pytest.raises(InterruptedError):
        run(spark, sf0001, out, later(1))
    monkeypatch.undo()
    assert run(spark, sf0001, out, later(1)) == [later(1)]
    assert run(spark, sf0001, out, later(1)) == []
    assert parts(spark, out) == whole
    schedule.publish(spark, out, [later(1)])
    assert parts(spark, out) == whole


def test_reports_on_yesterday_by_the_clock_even_without_data(spark, tmp_path):
    data, none = str(tmp_path / "data"), "user_id long, time timestamp_ntz, os string, source string, loaded_at timestamp_ntz"
    spark.createDataFrame([], f"{none}, post_id long, action string").write.parquet(f"{data}/feed_actions.parquet")
    spark.createDataFrame([], f"{none}, receiver_id long").write.parquet(f"{data}/message_actions.parquet")
    before = schedule.run_time(DAY) - dt.timedelta(seconds=1)
    assert schedule.run_due(spark, data, str(tmp_path / "out"), now=before) == [later(-1)]
    rows = schedule.read_reports(spark, str(tmp_path / "out")).collect()
    assert [(r.report_date, r.run_at) for r in rows] == [(later(-2), schedule.run_time(later(-1)))] * 6
