"""Likes matched to views, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from feedpulse.operators.conversion import like_conversion

START = dt.datetime(2024, 3, 9, 22)


def conversion(spark, rows):
    """Result by day for (user, post, action, minute) rows."""
    at = lambda m: None if m is None else START + dt.timedelta(minutes=m)
    feed = spark.createDataFrame([(u, p, a, at(m)) for u, p, a, m in rows], "user_id long, post_id long, action string, time timestamp_ntz")
    return {r.day: tuple(r)[1:] for r in like_conversion(feed).collect()}


def test_ties_repeats_and_likes_of_a_later_day(spark):
    got = conversion(spark, [
        (1, 1, "view", 0), (1, 1, "like", 0), (1, 1, "like", 0), (1, 1, "like", 9),  # one liked view, at once
        (1, 2, "view", 1), (1, 2, "view", 5), (1, 2, "like", 300),  # the later view, liked on the next day
        (2, 1, "like", 3), (2, 1, "view", 4),  # liked before it was seen
        (3, 1, "Like", 3), (3, None, "like", 3), (None, 1, "like", 3), (3, 1, "view", None),
    ])
    assert got == {START.date(): (4, 2, 0.5, 295 * 60 / 2, 3, 1), dt.date(2024, 3, 10): (0, 0, None, None, 1, 0)}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(4), rng.randrange(3), rng.choice(["view", "like"]), rng.randrange(200)) for _ in range(300)]
    once = set(rows)
    views = {(u, p, m): [] for u, p, a, m in once if a == "view"}
    unmatched = 0
    for u, p, a, m in once:
        if a == "like":
            before = [v for v in views if v[:2] == (u, p) and v[2] <= m]
            if before:
                views[max(before)].append(m)
            else:
                unmatched += 1
    liked = [min(ms) - v[2] for v, ms in views.items() if ms]
    got = conversion(spark, rows).values()
    assert sum(r[0] for r in got) == len(views) and sum(r[1] for r in got) == len(liked)
    assert sum(r[1] * (r[3] or 0) for r in got) == sum(liked) * 60
    assert sum(r[5] for r in got) == unmatched


def test_empty_table(spark):
    assert conversion(spark, []) == {}
