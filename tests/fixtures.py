"""Small hand-made event tables, written to a folder the test creates.

All rows are made up for the tests.  Dates are in 2024 with report date
2024-03-31, so the week-ago day is 03-24 and the month-ago day clamps to 02-29.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from feedpulse import schemas

D = dt.date(2024, 3, 31)


def at(day: str, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{day}").replace(hour=hour, minute=minute, second=second)


def feed_rows(spec: list[tuple[str, int, int, str, int]]) -> list[tuple]:
    """(day, hour, user, action, times) -> raw feed rows spread over the hour."""
    rows, i = [], 0
    for day, hour, user, action, times in spec:
        for _ in range(times):
            t = at(day, hour, i % 60, (i * 7) % 60)
            rows.append((user, 100 + i, action, t, "iOS", "organic", t + dt.timedelta(minutes=3)))
            i += 1
    return rows


def message_rows(spec: list[tuple[str, int, int, int | None, int]]) -> list[tuple]:
    """(day, hour, sender, receiver, times) -> raw message rows."""
    rows, i = [], 0
    for day, hour, sender, receiver, times in spec:
        for _ in range(times):
            t = at(day, hour, (i * 11) % 60, i % 60)
            rows.append((sender, receiver, t, "Android", "ads", t + dt.timedelta(minutes=2)))
            i += 1
    return rows


def write_tables(spark: SparkSession, folder: str, feed: list[tuple], messages: list[tuple],
                 runs: list[tuple] | None = None) -> str:
    spark.createDataFrame(feed, schemas.FEED_ACTIONS).coalesce(1).write.parquet(f"{folder}/feed_actions.parquet")
    spark.createDataFrame(messages, schemas.MESSAGE_ACTIONS).coalesce(1).write.parquet(
        f"{folder}/message_actions.parquet"
    )
    spark.createDataFrame(runs or [], schemas.REPORT_RUNS).coalesce(1).write.parquet(f"{folder}/report_runs.parquet")
    return folder


HOURLY_FEED = [
    ("03-31", 9, 1, "view", 2), ("03-31", 9, 1, "like", 1), ("03-31", 9, 2, "view", 1),
    ("03-31", 9, 2, "like", 1), ("03-31", 9, 3, "share", 1),
    ("03-31", 10, 1, "like", 1),
    ("03-31", 11, 2, "view", 1),
    ("03-31", 12, 1, "view", 100), ("03-31", 12, 1, "like", 29),
    ("03-24", 9, 1, "view", 4), ("03-24", 9, 1, "like", 1),
    ("03-24", 12, 1, "view", 2), ("03-24", 12, 2, "view", 2), ("03-24", 12, 2, "like", 1),
    ("02-29", 9, 1, "view", 1), ("02-29", 9, 2, "view", 1), ("02-29", 9, 3, "view", 1),
    ("02-29", 9, 4, "view", 1), ("02-29", 9, 1, "like", 2),
    ("02-29", 10, 1, "view", 1),
    ("02-29", 12, 1, "view", 2), ("02-29", 12, 2, "view", 2), ("02-29", 12, 1, "like", 1),
]

HOURLY_MESSAGES = [
    ("03-31", 9, 1, 2, 2), ("03-31", 9, 1, 3, 1), ("03-31", 9, 2, 1, 1),
    ("03-31", 10, 1, 2, 1), ("03-31", 10, 3, None, 1),
    ("03-31", 12, 2, 1, 1),
    ("03-31", 13, 2, 1, 1),
    ("03-24", 9, 1, 2, 1),
    ("03-24", 12, 1, 2, 3),
    ("02-29", 9, 1, 2, 1),
    ("02-29", 10, 1, 2, 1),
    ("02-29", 12, 1, 2, 1), ("02-29", 12, 2, 1, 1),
]


def hourly_tables() -> tuple[list[tuple], list[tuple]]:
    feed = feed_rows(HOURLY_FEED)
    # One view exactly at midnight after the report date: it belongs to 04-01.
    midnight = dt.datetime(2024, 4, 1)
    feed.append((1, 999, "view", midnight, "iOS", "organic", midnight))
    return feed, message_rows(HOURLY_MESSAGES)


def cohort_feed() -> list[tuple]:
    spec = [
        ("03-24", 9, 1, "view", 1), ("03-25", 9, 1, "view", 1),
        ("03-25", 9, 2, "view", 2), ("03-26", 9, 2, "like", 1), ("03-28", 9, 2, "view", 1),
        ("03-25", 9, 3, "view", 1), ("03-28", 9, 3, "view", 1),
        ("03-25", 9, 4, "share", 1),
        ("03-31", 9, 5, "view", 1), ("04-01", 10, 5, "view", 1),
        ("03-31", 9, 6, "view", 1), ("04-01", 12, 6, "view", 1),
        ("04-01", 9, 7, "view", 1),
    ]
    return feed_rows(spec)


def cohort_messages() -> list[tuple]:
    spec = [("03-25", 9, 1, 2, 1), ("03-27", 9, 2, 1, 1), ("03-27", 9, 1, 9, 1), ("03-28", 9, 3, 1, 1)]
    return message_rows(spec)
