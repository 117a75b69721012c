"""Loading raw events into clean date-partitioned tables, and TSV exports.

Clean tables keep every usable row exactly as it arrived (copies, odd action
text, clock-default and clock-skew stamps included) and add event_date; rows
without user_id or time go to a quarantine with the reason.  Writes use
dynamic partition overwrite, so rerunning a load replaces the partitions it
writes instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.config import path_exists, scratch_path
from feedpulse.functions.timefn import seconds_between, ts_literal
from feedpulse.operators import audits
from feedpulse.plans.cohorts import FEED_COHORTS_SQL, MESSENGER_COHORTS_SQL, both_cohorts
from feedpulse.plans.hourly import HOURLY_SUMMARY_YESTERDAY_SQL, hourly_summary_yesterday
from feedpulse.sources.tables import read_tables, read_written, valid
from feedpulse.sources.tsv import read_tsv, write_tsv

FEED_CLEAN = "user_id bigint, post_id bigint, action string, time timestamp_ntz, os string, source string, loaded_at timestamp_ntz, event_date date"
MESSAGE_CLEAN = "user_id bigint, receiver_id bigint, time timestamp_ntz, os string, source string, loaded_at timestamp_ntz, event_date date"


def _overwrite(df: DataFrame, path: str, *partition_by: str, whole: bool = False) -> None:
    """Replace the whole table, or only the partitions that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def clean_rows(events: DataFrame) -> DataFrame:
    """Valid rows with event_date, gathered by date and sorted by time.

    The rebalance hint splits large dates and merges small ones, so the number
    of files follows the data and not tasks times dates.  Sorted files keep
    row-group statistics tight for later time filters.
    """
    rows = valid(events).withColumn("event_date", F.to_date("time"))
    return rows.hint("rebalance", "event_date").sortWithinPartitions("event_date", "time")


def load_table(events: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean rows by event_date and the rejected rows by reason.

    Both tables are replaced as a whole, so a row repaired at its source
    leaves the quarantine.
    """
    _overwrite(clean_rows(events), clean_path, "event_date", whole=True)
    _overwrite(audits.rejected(events), quarantine_path, "reason", whole=True)


def load_feed_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load feed actions into a clean table; returns the clean table as written."""
    out = out_dir or scratch_path(spark, "load_feed_actions")
    load_table(read_tables(spark, data_dir).feed, f"{out}/clean", f"{out}/quarantine")
    return spark.read.schema(FEED_CLEAN).parquet(f"{out}/clean")


def load_message_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load message actions into a clean table; returns the clean table as written."""
    out = out_dir or scratch_path(spark, "load_message_actions")
    load_table(read_tables(spark, data_dir).messages, f"{out}/clean", f"{out}/quarantine")
    return spark.read.schema(MESSAGE_CLEAN).parquet(f"{out}/clean")


def _clean_columns() -> list[str]:
    return [f.name for f in schemas.CLEAN_EVENTS.fields]


def unified_feed(feed: DataFrame) -> DataFrame:
    """Feed rows in the columns of the unified clean event table."""
    return feed.select(
        F.lit("feed").alias("product"), "user_id", F.lit(None).cast("long").alias("receiver_id"),
        "post_id", "action", "time", "os", "source", "loaded_at",
        F.to_date("time").alias("event_date"),
    ).select(*_clean_columns())


def unified_messages(messages: DataFrame) -> DataFrame:
    """Message rows in the columns of the unified clean event table."""
    return messages.select(
        F.lit("messenger").alias("product"), "user_id", "receiver_id",
        F.lit(None).cast("long").alias("post_id"), F.lit(None).cast("string").alias("action"),
        "time", "os", "source", "loaded_at", F.to_date("time").alias("event_date"),
    ).select(*_clean_columns())


def unified_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both tables in the columns of the unified clean event table."""
    return unified_feed(feed).unionByName(unified_messages(messages))


def _progress_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_progress"


def committed_batches(spark: SparkSession, table_path: str) -> dict[int, int]:
    """Number of source rows of each load batch as last committed, from the progress log."""
    path = _progress_path(table_path)
    if not path_exists(spark, path):
        return {}
    rows = spark.read.schema("batch long, source_rows long").option("recursiveFileLookup", "true").json(path)
    # One small row per batch; batches only ever gain rows.
    return {r.batch: r.n for r in rows.groupBy("batch").agg(F.max("source_rows").alias("n")).collect()}


def run_incremental_load(spark: SparkSession, feed: DataFrame, messages: DataFrame, table_path: str,
                         quarantine_path: str, batch: dt.timedelta = dt.timedelta(days=7),
                         origin: dt.datetime = dt.datetime(1970, 1, 1), batches_per_job: int = 50) -> int:
    """Load rows in batches of load time, resumable after any stop.

    Batch k holds the rows with origin + k * batch <= loaded_at < origin +
    (k + 1) * batch.  Its rows are written to partitions (event_date,
    load_batch=k) by dynamic overwrite, so writing a batch again replaces it
    instead of adding copies; only then is k appended to the progress log with
    the number of rows it had.  A later run counts the rows of every batch,
    which reads the load-time column alone, and writes those that are new or
    have gained rows since.  Up to ``batches_per_job`` of them share one pass
    over the tables, so a first load of a long history takes few passes.
    Returns the number of batches written by this call.
    """
    step = int(batch.total_seconds())
    batch_of = F.floor(seconds_between(ts_literal(origin), "loaded_at") / F.lit(step)).cast("long")
    rows = unified_events(feed, messages)
    done = committed_batches(spark, table_path)
    # One small row per load interval.
    present = {r.b: r["count"] for r in rows.groupBy(batch_of.alias("b")).count().collect()}
    todo = [k for k in sorted(present) if present[k] != done.get(k)]
    for i in range(0, len(todo), batches_per_job):
        group = todo[i : i + batches_per_job]
        lo, hi = (origin + dt.timedelta(seconds=k * step) for k in (group[0], group[-1] + 1))
        part = rows.where((F.col("loaded_at") >= ts_literal(lo)) & (F.col("loaded_at") < ts_literal(hi)))
        part = part.withColumn("load_batch", batch_of).where(F.col("load_batch").isin(group))
        good = valid(part).hint("rebalance", "event_date", "load_batch").sortWithinPartitions("event_date", "load_batch", "time")
        _overwrite(good, table_path, "event_date", "load_batch")
        _overwrite(audits.rejected(part).withColumn("event_date", F.to_date("time")), quarantine_path, "load_batch")
        log = [(f'{{"batch": {k}, "source_rows": {present[k]}}}',) for k in group]
        spark.createDataFrame(log, "value string").coalesce(1).write.text(f"{_progress_path(table_path)}/{uuid.uuid4().hex}")
    return len(todo)


def read_clean_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The unified clean event table, without its load-batch partition column."""
    cols = _clean_columns()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CLEAN_EVENTS.fields)
    return read_written(spark, table_path, f"{schema}, load_batch bigint").select(*cols)


def incremental_event_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           batch_days: int = 7) -> DataFrame:
    """Load both tables in load-time batches into one clean event table."""
    out = out_dir or scratch_path(spark, "incremental_event_load")
    t = read_tables(spark, data_dir)
    run_incremental_load(spark, t.feed, t.messages, f"{out}/clean", f"{out}/quarantine",
                         batch=dt.timedelta(days=batch_days))
    return read_clean_events(spark, f"{out}/clean")


def deduplicated(events: DataFrame) -> DataFrame:
    """One row for each event of the unified table, however often it was delivered.

    Deliveries of one event agree in everything but their load time; the earliest
    is kept.  ``deliveries`` counts them, and adds up where events were counted
    before.  Many copies shrink to one row in each task before the shuffle.
    """
    known = F.sum("deliveries") if "deliveries" in events.columns else F.count(F.lit(1))
    same = [c for c in _clean_columns() if c != "loaded_at"]
    rows = events.groupBy(*same).agg(F.min("loaded_at").alias("loaded_at"), known.cast("long").alias("deliveries"))
    return rows.select(*_clean_columns(), "deliveries")


def write_deduplicated(events: DataFrame, table_path: str, since: dt.datetime | None = None) -> None:
    """Publish the deduplicated events by date.

    Without ``since`` the whole table is replaced.  With it, only the dates of
    events that were loaded at or after ``since`` are computed again and replaced:
    all deliveries of an event share its date, so no other date can change.
    """
    if since is not None:
        fresh = events.where(F.col("loaded_at") >= ts_literal(since)).select("event_date").distinct()
        events = events.join(fresh, "event_date", "left_semi")
    rows = deduplicated(events).hint("rebalance", "event_date").sortWithinPartitions("event_date", "time")
    _overwrite(rows, table_path, "event_date", whole=since is None)


def read_deduplicated(spark: SparkSession, table_path: str) -> DataFrame:
    """The published table of deduplicated events."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CLEAN_EVENTS.fields)
    return spark.read.schema(f"{schema}, deliveries bigint").parquet(table_path).select(*_clean_columns(), "deliveries")


def deduplicated_events(spark: SparkSession, data_dir: str, table_path: str | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Write both products' events once each, with the number of their deliveries."""
    path, t = table_path or scratch_path(spark, "deduplicated_events"), read_tables(spark, data_dir)
    write_deduplicated(unified_events(valid(t.feed), valid(t.messages)), path, since)
    return read_deduplicated(spark, path)


def tsv_round_trip(spark: SparkSession, data_dir: str, report_date=None, out_dir: str | None = None) -> DataFrame:
    """The report date's hourly summary written as TSV and read back."""
    path = out_dir or scratch_path(spark, "tsv_round_trip")
    write_tsv(hourly_summary_yesterday(spark, data_dir, report_date), path)
    return read_tsv(spark, path, schemas.HOURLY_SUMMARY)


def tsv_round_trip_cohorts(spark: SparkSession, data_dir: str, report_date=None, as_of=None,
                           out_dir: str | None = None) -> DataFrame:
    """Feed and messenger cohort rows written as TSV and read back."""
    path = out_dir or scratch_path(spark, "tsv_round_trip_cohorts")
    write_tsv(both_cohorts(spark, data_dir, report_date, as_of), path)
    return read_tsv(spark, path, schemas.COHORTS)


# Result SQL (DuckDB) of the loading jobs: what the written tables hold.
LOAD_FEED_ACTIONS_SQL = """
SELECT *, CAST(time AS DATE) AS event_date FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL"""
LOAD_MESSAGE_ACTIONS_SQL = """
SELECT *, CAST(time AS DATE) AS event_date FROM message_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL"""
INCREMENTAL_EVENT_LOAD_SQL = """
SELECT 'feed' AS product, user_id, CAST(NULL AS BIGINT) AS receiver_id, post_id, action, time, os, source,
       loaded_at, CAST(time AS DATE) AS event_date
FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
UNION ALL
SELECT 'messenger' AS product, user_id, receiver_id, CAST(NULL AS BIGINT) AS post_id, CAST(NULL AS VARCHAR) AS action,
       time, os, source, loaded_at, CAST(time AS DATE) AS event_date
FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL"""
DEDUPLICATED_EVENTS_SQL = f"""
SELECT product, user_id, receiver_id, post_id, action, time, os, source, min(loaded_at) AS loaded_at, event_date, count(*) AS deliveries
FROM ({INCREMENTAL_EVENT_LOAD_SQL}) e GROUP BY ALL"""
TSV_ROUND_TRIP_SQL = HOURLY_SUMMARY_YESTERDAY_SQL
TSV_ROUND_TRIP_COHORTS_SQL = (
    "SELECT * FROM (" + FEED_COHORTS_SQL + ") a UNION ALL SELECT * FROM (" + MESSENGER_COHORTS_SQL + ") b"
)
