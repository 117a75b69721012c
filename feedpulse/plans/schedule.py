"""The report of every morning, from what had arrived by then.

A run at 11:00 takes in the events that arrived since the run before, reports on
yesterday and publishes the six parts.  Its state lives in one folder:

* ``feed_actions.parquet`` and ``message_actions.parquet``: the events, and
  ``active_days.parquet``: the days on which users were active, all partitioned
  by ``run_day``, the day of the first run that saw a row;
* ``reports``: the published parts, partitioned by report date;
* ``_runs``: a log of published runs.

A report reads only what its own run had seen, so later arrivals never change
it.  All writes replace their own partitions and the log comes last: a run that
stops anywhere is simply done again.  If mornings were missed, the runs that are
due share one pass, each still with its own view of the events.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import CUTOFF_HOUR, as_date, path_exists, scratch_path
from feedpulse.functions.timefn import ts_literal
from feedpulse.operators import cohorts, compare, hourly
from feedpulse.plans.report import assemble
from feedpulse.sources.tables import FEED_TABLE, MESSAGE_TABLE, between_times, read_feed, read_messages, read_written, table_path, valid

FIRST_RUN, LAST_RUN = dt.date(2026, 9, 4), dt.date(2026, 11, 1)
FEED = "user_id bigint, action string, time timestamp_ntz, run_day date"
MESSAGES = "user_id bigint, receiver_id bigint, time timestamp_ntz, run_day date"
DAYS = "product string, user_id bigint, day date, day_time timestamp_ntz, run_day date"
REPORTS = "run_at timestamp_ntz, report_date date, position int, product string, kind string, text string, data string"


def run_time(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(CUTOFF_HOUR))


def first_run_to_see(loaded_at: str) -> Column:
    """The day of the first run after a row arrived."""
    return F.to_date(F.col(loaded_at) + F.expr(f"INTERVAL {24 - CUTOFF_HOUR} HOURS"))


def _replace(rows: DataFrame, path: str, by: str) -> None:
    """Write ``rows``, replacing only the partitions they belong to."""
    rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def take_in(spark: SparkSession, data_dir: str, out_dir: str, last: dt.date, after: dt.date | None) -> None:
    """Store the events that arrived after the run of ``after`` and before that of ``last``."""

    def new(events: DataFrame) -> DataFrame:
        rows = valid(events).where(F.col("loaded_at") < ts_literal(run_time(last)))
        if after is not None:
            rows = rows.where(F.col("loaded_at") >= ts_literal(run_time(after)))
        return rows.withColumn("run_day", first_run_to_see("loaded_at"))

    feed = new(read_feed(spark, table_path(data_dir, FEED_TABLE)))
    messages = new(read_messages(spark, table_path(data_dir, MESSAGE_TABLE)))
    _replace(feed.select("user_id", "action", "time", "run_day"), table_path(out_dir, FEED_TABLE), "run_day")
    _replace(messages.select("user_id", "receiver_id", "time", "run_day"), table_path(out_dir, MESSAGE_TABLE), "run_day")
    activity = cohorts.product_activity(feed, messages, "run_day")
    days = activity.groupBy("product", "user_id", F.to_date("time").alias("day"), "run_day").agg(F.min("time").alias("day_time"))
    _replace(days, table_path(out_dir, "active_days"), "run_day")


def reports_of(spark: SparkSession, out_dir: str, run_days: list[dt.date]) -> DataFrame:
    """The six parts of each run's report, from the events that the run had seen."""
    runs = ", ".join(f"(DATE'{d - dt.timedelta(days=1)}', TIMESTAMP_NTZ'{run_time(d)}', DATE'{d}')" for d in run_days)
    runs = spark.sql(f"SELECT * FROM VALUES {runs} AS runs(report_date, as_of, run_day)")
    dates = runs.select("report_date")
    days = compare.comparison_days(dates).select("report_date", "day").distinct().join(runs.select("report_date", F.col("run_day").alias("report_run")), "report_date")
    compared = [x for d in run_days for x in compare.compared_days(d - dt.timedelta(days=1))]

    def seen(name: str, schema: str) -> DataFrame:
        events = read_written(spark, table_path(out_dir, name), schema).where(F.col("run_day") <= F.lit(max(run_days)))
        events = between_times(events, min(compared), max(compared) + dt.timedelta(days=1))
        return events.join(days, (F.to_date("time") == F.col("day")) & (F.col("run_day") <= F.col("report_run")))

    summary = hourly.hourly_summary(seen(FEED_TABLE, FEED), seen(MESSAGE_TABLE, MESSAGES), by=("report_date",))
    active = read_written(spark, table_path(out_dir, "active_days"), DAYS).where(F.col("run_day") <= F.lit(max(run_days)))
    rows = [cohorts.cohort_counts_as_seen(active.where(F.col("product") == p), runs, min(run_days), p) for p in ("feed", "messenger")]
    parts = assemble(dates, summary, rows[0].unionByName(rows[1])).join(runs, "report_date")
    is_text = F.col("kind") == "text"
    return parts.select(
        F.col("as_of").alias("run_at"), "report_date", "position", "product", "kind",
        F.when(is_text, F.col("payload")).alias("text"), F.when(~is_text, F.col("payload")).alias("data"),
    )


def publish(spark: SparkSession, out_dir: str, run_days: list[dt.date]) -> None:
    """Build and write the reports of these runs, leaving all other dates as they are."""
    _replace(reports_of(spark, out_dir, run_days), f"{out_dir}/reports", "report_date")


def last_published(spark: SparkSession, out_dir: str) -> dt.date | None:
    """The day of the latest published run."""
    path = f"{out_dir}/_runs"
    if not path_exists(spark, path):
        return None
    return spark.read.schema("run_day date").option("recursiveFileLookup", "true").json(path).agg(F.max("run_day")).first()[0]


def run_due(spark: SparkSession, data_dir: str, out_dir: str, first: dt.date | None = None, now: dt.datetime | None = None, runs_per_job: int = 62) -> list[dt.date]:
    """Publish the report of every run that is due, and return their days.

    ``now`` is read once, from the clock by default.  The first call ever starts
    with the run of day ``first``, by default the latest one that is due.
    """
    last = ((now or dt.datetime.now()) - dt.timedelta(hours=CUTOFF_HOUR)).date()
    done = last_published(spark, out_dir)
    start = done + dt.timedelta(days=1) if done else first or last
    due = [start + dt.timedelta(days=k) for k in range((last - start).days + 1)]
    for i in range(0, len(due), runs_per_job):
        group = due[i : i + runs_per_job]
        take_in(spark, data_dir, out_dir, group[-1], after=done)
        publish(spark, out_dir, group)
        done = group[-1]
        log = spark.createDataFrame([(json.dumps({"run_day": done.isoformat()}),)], "value string")
        log.coalesce(1).write.text(f"{out_dir}/_runs/{uuid.uuid4().hex}")
    return due


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """All published report parts."""
    columns = [c.split()[0] for c in REPORTS.split(", ")]
    return read_written(spark, f"{out_dir}/reports", REPORTS).select(*columns)


def scheduled_report(spark: SparkSession, data_dir: str, first_run=None, last_run=None, out_dir: str | None = None) -> DataFrame:
    """The reports of every morning between two days, as they were published then."""
    path = out_dir or scratch_path(spark, "scheduled_report")
    run_due(spark, data_dir, path, as_date(first_run, FIRST_RUN), run_time(as_date(last_run, LAST_RUN)))
    return read_reports(spark, path)
