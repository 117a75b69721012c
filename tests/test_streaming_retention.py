"""Maintained retention against a direct count, with late rows and a restart."""

from __future__ import annotations

import datetime as dt
import random

from feedpulse.streaming.retention import extended, next_state, read_retention, retention_stream

DAY = dt.date(2024, 1, 1)


def direct(rows):
    """Retention cells of (product, user, day offset) rows."""
    cells, first = {}, {}
    for product, user, day in rows:
        first[product, user] = min(day, first.get((product, user), day))
    for product, user, day in rows:
        start = first[product, user]
        if day - start < 8:
            cells.setdefault((product, DAY + dt.timedelta(days=start), day - start), set()).add(user)
    size = lambda p, c: len(cells[p, c, 0])
    return {(p, c, k, len(u), size(p, c), round(len(u) / size(p, c) * 1000) / 1000) for (p, c, k), u in cells.items()}


def test_late_rows_move_users_to_earlier_cohorts(spark, tmp_path):
    rng = random.Random(5)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    schema = "product string, user_id long, time timestamp_ntz"
    at = lambda d: dt.datetime.combine(DAY, dt.time(12)) + dt.timedelta(days=d)
    rows = []
    # Each part brings days before those of the parts ahead of it, and one clock default.
    for days in ([10, 11, 12, 25], [5, 9, 10, 30], [-19_000, 4, 5, 12]):
        part = [(rng.choice(["feed", "messenger"]), rng.randrange(12), rng.choice(days)) for _ in range(40)]
        rows += part
        landed = [(p, u, at(d)) for p, u, d in [*part, part[0]]] + [("feed", None, at(1)), ("feed", 1, None)]
        spark.createDataFrame(landed, schema).coalesce(1).write.mode("append").parquet(landing)
        retention_stream(spark, spark.readStream.schema(schema).parquet(landing), work).awaitTermination()
        assert {tuple(r) for r in read_retention(spark, work).collect()} == direct(rows)


def test_order_of_days_does_not_matter():
    days = [3, 4, 9, 10, 11, 40]
    for seed in range(20):
        random.Random(seed).shuffle(days)
        first, active = None, 0
        for day in days:
            first, active = extended(first, active, [day])
        assert (first, active) == (3, 0b11000011) == extended(None, 0, days)


def test_state_holds_one_row_per_user_and_repeats_alike(spark):
    at = lambda d: dt.datetime.combine(DAY, dt.time(12)) + dt.timedelta(days=d)
    events = lambda rows: spark.createDataFrame([(p, u, at(d)) for p, u, d in rows], "product string, user_id long, time timestamp_ntz")
    first = (DAY - dt.date(1970, 1, 1)).days
    before = next_state(events([("feed", 1, 5), ("feed", 1, 6), ("feed", 2, 5), ("messenger", 1, 5)]), None)
    after = next_state(events([("feed", 1, 3), ("feed", 3, 9), ("feed", 3, 9)]), before)
    want = {("feed", 1, first + 3, 0b1101), ("feed", 2, first + 5, 1), ("feed", 3, first + 9, 1), ("messenger", 1, first + 5, 1)}
    assert {tuple(r) for r in after.collect()} == want
    assert {tuple(r) for r in next_state(events([("feed", 1, 3), ("feed", 3, 9)]), after).collect()} == want
