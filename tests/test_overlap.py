"""Audience overlap from sketches against exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators.overlap import daily_sketches, weekly_overlap
from feedpulse.plans.audience import SKETCH_SCHEMA, audience_overlap, write_audience_sketches
from feedpulse.sources.tables import read_tables, valid


def exact(feed, messages):
    """Users of every week and segment by product, counted on the events themselves."""
    week = F.date_sub(F.to_date("time"), F.weekday("time")).alias("week_start")
    found = {}
    for product, events in (("feed", feed), ("messenger", messages)):
        for w, os, source, user in events.select(week, "os", "source", "user_id").distinct().collect():
            for key in (("os and source", os, source), ("os", os, None), ("source", None, source), ("all", None, None)):
                found.setdefault((w, *key), {"feed": set(), "messenger": set()})[product].add(user)
    return found


def test_estimates_are_close_to_exact_counts(spark, sf001):
    t = read_tables(spark, sf001)
    want = exact(valid(t.feed), valid(t.messages))
    got = audience_overlap(spark, sf001).collect()
    assert {tuple(r)[:4] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        feed, messenger = want[tuple(r)[:4]].values()
        for n, users in zip(tuple(r)[4:7], (feed, messenger, feed | messenger)):
            assert abs(n - len(users)) <= 0.05 * len(users)
        assert abs(r.both_users - len(feed & messenger)) <= 0.05 * len(feed | messenger)


def test_sketches_beyond_their_size(spark):
    columns = [F.col("id").alias("user_id"), F.lit(dt.datetime(2024, 1, 3)).cast("timestamp_ntz").alias("time"), F.lit("a").alias("os"), F.lit(None).cast("string").alias("source")]
    feed, messages = spark.range(200_000).select(*columns), spark.range(150_000, 300_000).select(*columns)
    row = weekly_overlap(daily_sketches(feed, messages)).where("level = 'source'").first()
    assert tuple(row)[:4] == (dt.date(2024, 1, 1), "source", None, None)
    for got, want in zip(tuple(row)[4:], (200_000, 150_000, 300_000, 50_000)):
        assert abs(got - want) <= 0.05 * 300_000


def test_writing_a_day_again_replaces_it(spark, sf0001, tmp_path):
    path, day = str(tmp_path / "sketches"), dt.date(2026, 9, 1)
    stored = lambda: spark.read.schema(SKETCH_SCHEMA).parquet(path)
    write_audience_sketches(spark, sf0001, path)
    before = stored().count()
    write_audience_sketches(spark, sf0001, path, day, day)
    assert stored().count() == before


def test_no_events(spark):
    none = spark.createDataFrame([], "user_id long, time timestamp_ntz, os string, source string")
    assert weekly_overlap(daily_sketches(none, none)).count() == 0
