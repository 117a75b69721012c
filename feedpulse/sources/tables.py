"""Reading the event tables with declared schemas.

A data folder holds one parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).  Reading with a declared schema skips schema
inference and fails loudly if a column changes type.  Filters written on
``time`` as half-open ranges reach the parquet reader as pushed filters, so
a one-day job reads only the row groups of that day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.config import path_exists
from feedpulse.functions.timefn import days_filter, ts_literal

FEED_TABLE = "feed_actions"
MESSAGE_TABLE = "message_actions"
RUNS_TABLE = "report_runs"


def table_path(data_dir: str, table: str) -> str:
    """Where a table lives inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed actions: user_id, post_id, action, time, os, source, loaded_at."""
    return spark.read.schema(schemas.FEED_ACTIONS).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw message actions: user_id, receiver_id, time, os, source, loaded_at."""
    return spark.read.schema(schemas.MESSAGE_ACTIONS).parquet(path)


def read_report_runs(spark: SparkSession, path: str) -> DataFrame:
    """Report requests: run_id, report_date, as_of, requested_at."""
    return spark.read.schema(schemas.REPORT_RUNS).parquet(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job writes; empty as long as no run had anything to write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def valid(events: DataFrame) -> DataFrame:
    """Rows the report can use: both user_id and time are known."""
    return events.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())


@dataclass(frozen=True)
class EventTables:
    """The raw tables of one data folder."""

    feed: DataFrame
    messages: DataFrame
    runs: DataFrame


def read_tables(spark: SparkSession, data_dir: str) -> EventTables:
    """All three tables of a data folder, read with declared schemas."""
    return EventTables(
        feed=read_feed(spark, table_path(data_dir, FEED_TABLE)),
        messages=read_messages(spark, table_path(data_dir, MESSAGE_TABLE)),
        runs=read_report_runs(spark, table_path(data_dir, RUNS_TABLE)),
    )


def _partitioned(df: DataFrame) -> bool:
    return "event_date" in df.columns


def on_days(events: DataFrame, days) -> DataFrame:
    """Rows whose time falls on one of ``days``.

    The time ranges reach the parquet reader as pushed filters.  On a clean
    table partitioned by event_date (as the loaders write it) the same days
    are also stated on event_date, so whole partitions are skipped.
    """
    out = events.where(days_filter("time", days))
    if _partitioned(events):
        out = out.where(F.col("event_date").isin(sorted(set(days))))
    return out


def between_times(events: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start <= time < end (either bound optional), pruned by date when partitioned."""
    out = events
    if start is not None:
        out = out.where(F.col("time") >= ts_literal(start))
        if _partitioned(events):
            first_day = start.date() if hasattr(start, "date") and callable(start.date) else start
            out = out.where(F.col("event_date") >= F.lit(first_day))
    if end is not None:
        out = out.where(F.col("time") < ts_literal(end))
        if _partitioned(events):
            last_day = end.date() if hasattr(end, "date") and callable(end.date) else end
            out = out.where(F.col("event_date") <= F.lit(last_day))
    return out
