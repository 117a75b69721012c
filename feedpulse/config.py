"""Defaults shared by all jobs and the location of scratch output."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Report date used when a job is given none, and the hour of the day after
# the report date at which the scheduled report reads its data.
DEFAULT_REPORT_DATE = dt.date(2026, 10, 31)
CUTOFF_HOUR = 11

# Cut-off for jobs that look at the whole history "as of" the last report.
DEFAULT_HISTORY_AS_OF = dt.datetime(2026, 11, 1, CUTOFF_HOUR, 0, 0)


def yesterday(now: dt.datetime | None = None) -> dt.date:
    """The day before ``now`` (default: the present local time), on which a scheduled run reports."""
    return (now or dt.datetime.now()).date() - dt.timedelta(days=1)


def as_date(value: dt.date | str | None, default: dt.date = DEFAULT_REPORT_DATE) -> dt.date:
    """Accept a date, an ISO string or None (the default report date)."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | str | None, default: dt.datetime) -> dt.datetime:
    """Accept a datetime, an ISO string or None (the given default)."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def default_cutoff(report_date: dt.date) -> dt.datetime:
    """The scheduled run's cut-off: the day after the report date at 11:00."""
    return dt.datetime.combine(report_date + dt.timedelta(days=1), dt.time(CUTOFF_HOUR))


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, as named by spark.checkpoint.dir.

    On a cluster the setting must point at shared storage.  Only a local
    session may leave it unset: a fresh local folder is then made and
    registered, so later calls in the same session reuse it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="feedpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        # The setting may have been given after the context started.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/feedpulse/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small shared intermediate once and cut its lineage.

    The result is written to the session's checkpoint folder (shared storage
    on a cluster), so later branches of a plan read it instead of scanning
    the event tables again, and a lost executor does not force a rescan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
