"""Audits over a few made-up events whose counts are worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from feedpulse import schemas
from feedpulse.operators.audits import arrival_stats
from feedpulse.plans import audits
from tests import fixtures
from tests.fixtures import D, at


def feed_event(time: dt.datetime, loaded: dt.datetime, user: int | None = 1) -> tuple:
    return (user, 100, "view", time, "iOS", "organic", loaded)


@pytest.fixture(scope="module")
def audit_dir(spark):
    cutoff, later = at("04-01", 11), at("04-03", 0)
    on_cutoff, no_user = feed_event(at("03-31", 10), cutoff), feed_event(at("03-31", 10), later, user=None)
    feed = [
        on_cutoff, on_cutoff,
        feed_event(at("03-31", 10), at("04-01", 10, 59, 59)),
        no_user, no_user,
        feed_event(at("03-24", 9), later),
        feed_event(at("02-29", 9), later),
        feed_event(at("03-23", 9), later),
        feed_event(at("03-25", 0), later),
        feed_event(at("04-01", 10, 59, 59), later),
        feed_event(at("04-01", 11), later),
        feed_event(at("03-20", 12), at("03-20", 11)),
    ]
    messages = [(1, 2, at("03-31", 9), "iOS", "ads", at("03-31", 9, 5))]
    # The last two requests were made at the same time: the larger id counts.
    runs = [
        (1, D, at("04-01", 12), at("04-01", 12)),
        (2, D, at("04-05", 12), at("04-05", 12)),
        (3, D, None, at("04-05", 12)),
    ]
    return fixtures.write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), feed, messages, runs)


def test_stale_reports_count_rows_loaded_from_the_cutoff_on(spark, audit_dir):
    [row] = audits.stale_reports(spark, audit_dir).collect()
    assert tuple(row) == (D, at("04-01", 11), 6, 0, True)


def test_late_arrivals(spark, audit_dir):
    got = {(r["product"], r.event_date): tuple(r)[2:] for r in audits.late_arrivals(spark, audit_dir).collect()}
    assert got["feed", D] == (3, 0, 2, 25 * 3600)
    assert got["feed", dt.date(2024, 4, 1)] == (2, 0, 2, 37 * 3600 + 1)
    assert got["feed", dt.date(2024, 3, 20)] == (1, 1, 0, None)
    assert got["messenger", D] == (1, 0, 0, 300)


def test_copies_and_reloads(spark, audit_dir):
    got = {(r["product"], r.event_date): tuple(r)[2:] for r in audits.duplicate_event_audit(spark, audit_dir).collect()}
    assert got["feed", D] == (5, 2, 1)
    assert got["feed", dt.date(2024, 4, 1)] == (2, 0, 0)
    assert got["messenger", D] == (1, 0, 0)


def test_delay_does_not_depend_on_the_clock_changes_of_a_zone(spark):
    event = (1, 100, "view", dt.datetime(2026, 3, 8, 2, 30), "iOS", "organic", dt.datetime(2026, 3, 8, 3, 30))
    feed = spark.createDataFrame([event], schemas.FEED_ACTIONS)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert arrival_stats(feed, "feed").first().max_delay_seconds == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
