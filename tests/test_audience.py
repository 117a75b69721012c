"""Audience counts and alerts against brute force on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from feedpulse.operators import alerts, audience

DAY = dt.date(2024, 1, 1)


def events(spark, rows):
    """(user, day offset) pairs as event rows at noon."""
    at = lambda k: dt.datetime.combine(DAY + dt.timedelta(days=k), dt.time(12))
    return spark.createDataFrame([(u, at(k)) for u, k in rows], "user_id long, time timestamp_ntz")


def some(seed, n=300):
    rng = random.Random(seed)
    # Stretches, gaps of exactly a week or a month, and a clock default long before.
    days = [*range(40), 47, 54, 84, 90, -19_000]
    return [(rng.randrange(25), rng.choice(days)) for _ in range(n)]


def test_active_audience_equals_brute_force(spark):
    feed, messages = some(1), some(2, 60)
    got = audience.active_audience(audience.user_days(events(spark, feed), events(spark, messages))).collect()
    both = set(feed) | set(messages)
    users = lambda k, n: {u for u, d in both if k - n < d <= k}
    assert {(r.day - DAY).days for r in got} == {d for _, d in both}
    for r in got:
        k = (r.day - DAY).days
        in_feed, in_messages = ({u for u, d in rows if d == k} for rows in (feed, messages))
        assert (r.feed_only, r.messenger_only, r.both_products) == (len(in_feed - in_messages), len(in_messages - in_feed), len(in_feed & in_messages))
        assert (r.dau, r.wau, r.mau) == tuple(len(users(k, n)) for n in (1, 7, 30)) and r.stickiness == r.dau / r.mau


def test_user_who_leaves_is_gone_in_the_week_without_them(spark):
    # User 1 every week, user 2 in weeks 0 and 2, user 3 in week 0 only.
    feed = events(spark, [(1, 0), (1, 7), (1, 14), (2, 6), (2, 14), (3, 3), (3, 3)])
    got = {r.week_start: r for r in audience.audience_flow(feed, events(spark, [])).where("product = 'feed'").collect()}
    numbers = lambda k: tuple(got[DAY + dt.timedelta(days=k)])[2:]
    assert numbers(0) == (3, 3, 0, 0, 0)
    assert numbers(7) == (1, 0, 1, 0, 2)
    assert numbers(14) == (2, 0, 1, 1, 0)


def test_audience_flow_adds_up(spark):
    for r in audience.audience_flow(events(spark, some(3)), events(spark, some(4))).collect():
        assert r.active_users == r.new_users + r.retained_users + r.returned_users


def test_any_period_equals_a_direct_count(spark):
    feed, messages = [(u, d) for u, d in some(5) if 0 <= d < 20], [(u, d) for u, d in some(6, 40) if 0 <= d < 20]
    summary = audience.next_active_days(audience.user_days(events(spark, feed), events(spark, messages)))
    got = audience.period_audience(summary, DAY, DAY + dt.timedelta(days=19)).collect()
    assert len(got) == 3 * 20 * 21 // 2
    rows = {"feed": feed, "messenger": messages, "app": feed + messages}
    for r in got:
        a, b = (r.first_day - DAY).days, (r.last_day - DAY).days
        assert r.users == len({u for u, d in rows[r["product"]] if a <= d <= b})


def test_summaries_of_separate_users_add_up(spark):
    rows, last = [(u, d) for u, d in some(7) if 0 <= d < 20], DAY + dt.timedelta(days=19)
    summary = lambda keep: audience.next_active_days(audience.user_days(events(spark, [r for r in rows if keep(r[0])]), events(spark, [])))
    parts = summary(lambda u: u % 2 == 0).union(summary(lambda u: u % 2 == 1))
    count = lambda s: sorted(map(tuple, audience.period_audience(s, DAY, last).collect()))
    assert count(parts) == count(summary(lambda u: True))


def test_empty_tables(spark):
    none = events(spark, [])
    assert audience.active_audience(audience.user_days(none, none)).count() == 0
    assert audience.audience_flow(none, none).count() == 0
    summary = audience.next_active_days(audience.user_days(none, none))
    assert {r.users for r in audience.period_audience(summary, DAY, DAY).collect()} == {0}


def hours(spark, values):
    """Values of one hour of day, one for each day."""
    rows = [(DAY + dt.timedelta(days=k), 9, "views", v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "day date, hour int, metric string, value long")


def test_alerts_leave_out_exact_ties(spark):
    # 28 values with mean 10 and sample variance 28 * 27 / 27 / 28 * 36 = 36: limits at 10 ± 18.
    base = [10 + d for d in (9, -9, 9, -9, 9, -9, 9, -9, 9, -9, 9, -9)] + [10] * 16
    assert statistics.variance(base) == 36
    first = DAY + dt.timedelta(days=28)
    found = lambda v: [tuple(r)[2:] for r in alerts.unusual_hours(hours(spark, [*base, v]), first).collect()]
    assert found(28) == [] and found(10) == []
    assert found(29) == [(29, 10.0, 6.0, "above")]
    flat = lambda v: [tuple(r)[2:] for r in alerts.unusual_hours(hours(spark, [5] * 28 + [v]), first).collect()]
    assert flat(5) == [] and flat(4) == [(4, 5.0, 0.0, "below")]


def test_outage_counts_as_zero(spark):
    day = lambda k: dt.datetime.combine(DAY + dt.timedelta(days=k), dt.time(9))
    feed = spark.createDataFrame([(day(k), 5, 7, 9) for k in range(28)], "hour_start timestamp_ntz, feed_users long, likes long, views long")
    messages = spark.createDataFrame([], "hour_start timestamp_ntz, senders long, messages long")
    last = DAY + dt.timedelta(days=28)
    found = alerts.unusual_hours(alerts.complete_hours(feed, messages, DAY, last), last).collect()
    assert {(r.hour_start, r.metric, r.value, r.direction) for r in found} == {(day(28), m, 0, "below") for m in ("feed_users", "likes", "views")}
