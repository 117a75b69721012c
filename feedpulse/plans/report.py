"""The daily report: build it for one date or many, and write it by date.

The report table is partitioned by report_date and written with dynamic
partition overwrite, so a run replaces exactly the dates it computes and
leaves every other date as it was.  Spark stages the new files and swaps
each partition in at job commit, so a run that fails or is stopped before
committing changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import as_date, as_timestamp, default_cutoff, materialize, path_exists, scratch_path
from feedpulse.operators import cohorts, compare, kpis, report
from feedpulse.operators.runs import resolve_report_runs
from feedpulse.plans.cohorts import cohorts_for_date, cohorts_for_runs
from feedpulse.plans.comparison import kpi_rows, summary_for_dates, summary_for_report_dates
from feedpulse.sources.tables import EventTables, read_tables, read_written

REPORT_SCHEMA = "report_date date, position int, product string, kind string, payload string"


def assemble(report_dates: DataFrame, summary: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Texts, chart points and heatmap cells from the two small shared inputs.

    Both inputs are materialized once: every part reads them, and each would
    otherwise rescan the event tables.
    """
    summary = materialize(summary)
    cohort_rows = materialize(cohort_rows)
    texts = kpis.kpi_text(kpi_rows(summary, report_dates))
    points = compare.chart_series(
        compare.compare_feed(summary, report_dates), compare.compare_messenger(summary, report_dates)
    )
    cells = cohorts.heatmap_cells(cohorts.retention(cohort_rows))
    return report.report_parts(report_dates, texts, points, cells)


def bundle_for_date(t: EventTables, spark: SparkSession, d: dt.date, cutoff: dt.datetime,
                    first_seen: DataFrame | None = None) -> DataFrame:
    """The six report rows of one date, scanning only the days it reads.

    Users' first days come from the whole history, unless ``first_seen`` holds
    them as (product, user_id, first_day) or (product, user_id, first_time).
    """
    dates = compare.report_dates_frame(spark, [d])
    known = lambda product: None if first_seen is None else first_seen.where(F.col("product") == product)
    cohort_rows = cohorts_for_date(t, spark, "feed", d, cutoff, known("feed")).unionByName(
        cohorts_for_date(t, spark, "messenger", d, cutoff, known("messenger"))
    )
    return assemble(dates, summary_for_dates(t, d), cohort_rows)


def bundle_for_runs(t: EventTables, runs: DataFrame) -> DataFrame:
    """The six report rows of every (report_date, as_of) in one plan."""
    runs = materialize(runs)
    dates = runs.select("report_date")
    cohort_rows = cohorts_for_runs(t, "feed", runs).unionByName(cohorts_for_runs(t, "messenger", runs))
    return assemble(dates, summary_for_report_dates(t, dates), cohort_rows)


def report_bundle(spark: SparkSession, data_dir: str, report_date=None, as_of=None) -> DataFrame:
    """The six ordered report parts of one date, returned without writing."""
    d = as_date(report_date)
    cutoff = as_timestamp(as_of, default_cutoff(d))
    return bundle_for_date(read_tables(spark, data_dir), spark, d, cutoff)


def write_report(parts: DataFrame, table_path: str) -> None:
    """Write report rows, replacing only the report dates they hold."""
    (
        parts.repartition("report_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(table_path)
    )


def read_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The written report table with its declared schema."""
    return read_written(spark, table_path, REPORT_SCHEMA).select(*report.REPORT_COLUMNS)


def run_daily_report(spark: SparkSession, data_dir: str, table_path: str, report_date=None,
                     as_of=None, first_seen: DataFrame | None = None) -> DataFrame:
    """Build the report of one date, write it, and return the written rows.

    With a maintained ``first_seen`` table (see :func:`bundle_for_date`) a daily
    run reads only the days that it compares or follows, not the history.
    """
    d = as_date(report_date)
    cutoff = as_timestamp(as_of, default_cutoff(d))
    write_report(bundle_for_date(read_tables(spark, data_dir), spark, d, cutoff, first_seen), table_path)
    _log_written(spark, table_path, [(d, cutoff)])
    return read_report(spark, table_path).where(F.col("report_date") == F.lit(d))


def daily_report(spark: SparkSession, data_dir: str, report_date=None, as_of=None,
                 table_path: str | None = None) -> DataFrame:
    """The daily report of one date, written under ``table_path``.

    Without a path the table goes to a new folder under the session's shared
    checkpoint root.
    """
    path = table_path or scratch_path(spark, "daily_report")
    return run_daily_report(spark, data_dir, path, report_date, as_of)


def _progress_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_progress"


def _log_written(spark: SparkSession, table_path: str, runs: list[tuple[dt.date, dt.datetime]]) -> None:
    """Note which cut-off each report date was written with, and when."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    log = [(json.dumps({"report_date": d.isoformat(), "as_of": a.isoformat(sep=" "), "written_at": now}),) for d, a in runs]
    if log:
        path = f"{_progress_path(table_path)}/{uuid.uuid4().hex}"
        spark.createDataFrame(log, "value string").coalesce(1).write.text(path)


def _written_cutoffs(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The cut-off that each date of the table was last written with."""
    path = _progress_path(table_path)
    if not path_exists(spark, path):
        return {}
    rows = spark.read.schema("report_date string, as_of string, written_at string").option("recursiveFileLookup", "true").json(path)
    # One small row per report date.
    return {r.report_date: r.cutoff for r in rows.groupBy("report_date").agg(F.max_by("as_of", "written_at").alias("cutoff")).collect()}


def _runs_frame(spark: SparkSession, runs: list[tuple[dt.date, dt.datetime]]) -> DataFrame:
    """The runs as literal rows, which Spark knows to be few and can broadcast."""
    rows = ", ".join(f"(DATE'{d.isoformat()}', TIMESTAMP_NTZ'{a.isoformat(sep=' ')}')" for d, a in runs)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS runs(report_date, as_of)")


def run_backfill(spark: SparkSession, data_dir: str, table_path: str, dates_per_job: int = 0,
                 resume: bool = False) -> DataFrame:
    """Write the report for every requested date, each with its effective cut-off.

    Dates are written in groups of ``dates_per_job``, or all at once with 0.
    After each write its (date, cut-off) pairs go to a progress log beside the
    table, as those of single reports do.  ``resume`` skips dates last written
    with the cut-off they need, so a stopped backfill continues where it
    stopped.  Every write replaces its dates, so a date is never held twice.
    """
    t = read_tables(spark, data_dir)
    runs = resolve_report_runs(t.runs).select("report_date", "as_of")
    # The list of requested dates is report metadata: one row per calendar day.
    todo = [(r.report_date, r.as_of) for r in runs.orderBy("report_date").collect()]
    if resume:
        done = _written_cutoffs(spark, table_path)
        todo = [(d, a) for d, a in todo if done.get(d.isoformat()) != a.isoformat(sep=" ")]
    size = dates_per_job if dates_per_job > 0 else max(1, len(todo))
    for i in range(0, len(todo), size):
        group = todo[i : i + size]
        write_report(bundle_for_runs(t, _runs_frame(spark, group)), table_path)
        _log_written(spark, table_path, group)
    return read_report(spark, table_path)


def daily_report_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None,
                          dates_per_job: int = 0) -> DataFrame:
    """Write and return the report of every date requested in report_runs."""
    path = table_path or scratch_path(spark, "daily_report_backfill")
    return run_backfill(spark, data_dir, path, dates_per_job=dates_per_job)
