"""First-seen cohorts, retention and the retention heatmap.

A user's cohort day is the date of their earliest activity over the whole
history before the cut-off; the report follows the seven newest cohorts
(D - 6 to D) and counts, per cohort and day, the cohort members active that
day.  Filtering old events away before taking the minimum would make
returning users look new, so the minimum always runs over the full history.

The plan is written for any number of (report_date, as_of) pairs:

1. ``first_time`` = min(time) per user -- one aggregation over the history,
   partially aggregated per task so a very busy account costs one row per
   task.  For a cut-off as_of, the user's first row before as_of is this
   minimum whenever it lies before as_of, so one pass serves every cut-off.
2. Each user is a candidate for the report dates cohort_day .. cohort_day+6
   (at most seven, generated by ``sequence``); an equi-join with the small
   report table keeps the dates that exist and whose cut-off the user beats.
3. Active days come from (user, day) groups holding the day's earliest time,
   so a day counts for a cut-off when that earliest time is before it.
4. Candidates join active days on user_id; a count per (report_date,
   cohort_day, day) gives the cohort rows.  Both join sides hold one row per
   user-day at most, so no user can skew the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.numeric import round_half_even
from feedpulse.functions.text import percent_label

PERIODS = list(range(8))
COHORT_COLUMNS = ["report_date", "product", "cohort_day", "day", "period", "users"]


def feed_activity(feed: DataFrame) -> DataFrame:
    """(user_id, time) of feed rows: any action makes a user active."""
    return feed.select("user_id", "time")


def sender_activity(messages: DataFrame) -> DataFrame:
    """(user_id, time) of senders; receiving does not count."""
    return messages.select("user_id", "time")


def participant_activity(messages: DataFrame) -> DataFrame:
    """(user_id, time) of senders and of non-null receivers, from one scan.

    Each message row becomes two rows (sender, receiver) through ``explode``
    instead of a union of two scans of the table.
    """
    people = F.explode(F.array(F.col("user_id"), F.col("receiver_id"))).alias("user_id")
    return messages.select(people, "time").where(F.col("user_id").isNotNull())


def first_seen(activity: DataFrame) -> DataFrame:
    """Earliest activity time per user."""
    return activity.groupBy("user_id").agg(F.min("time").alias("first_time"))


def active_days(activity: DataFrame) -> DataFrame:
    """One row per (user, day) with the day's earliest activity time."""
    return activity.groupBy("user_id", F.to_date("time").alias("day")).agg(
        F.min("time").alias("day_time")
    )


def _first_times(first: DataFrame) -> DataFrame:
    """(user_id, first_time) from a maintained table of first times or first days.

    A first day works as well as a first time: a user whose first row is at or
    after the cut-off has no active day before it, so adds no cohort row.
    """
    if "first_time" in first.columns:
        return first.select("user_id", "first_time")
    return first.select("user_id", F.col("first_day").cast("timestamp_ntz").alias("first_time"))


def cohort_counts(
    activity: DataFrame,
    runs: DataFrame,
    product: str,
    days_activity: DataFrame | None = None,
    cohort_window: tuple[dt.date, dt.date] | None = None,
    first: DataFrame | None = None,
) -> DataFrame:
    """Cohort rows for every (report_date, as_of) of ``runs``.

    ``activity`` must span the whole history up to the latest cut-off.  Without
    ``days_activity`` the history is aggregated to user-days once and the
    first-seen minimum is taken from those, so a plan over many dates scans
    the history a single time.  A single-date plan instead passes the rows
    from the earliest cohort day on as ``days_activity`` (a pruned scan) and
    takes the minimum per user from the full history, which shuffles one row
    per user rather than one per user-day.  ``cohort_window`` optionally
    bounds the cohort days early.  ``first`` may supply (user_id, first_time)
    or (user_id, first_day) from a maintained table -- such as the streaming
    first-seen sink -- instead of the history scan; it is used only together
    with ``days_activity``.
    """
    if days_activity is None:
        # One pass over the history: user-days first, first-seen from them.
        days = active_days(activity)
        first = days.groupBy("user_id").agg(F.min("day_time").alias("first_time"))
    else:
        days = active_days(days_activity)
        first = first_seen(activity) if first is None else _first_times(first)
    first = first.withColumn("cohort_day", F.to_date("first_time"))
    if cohort_window is not None:
        lo, hi = cohort_window
        first = first.where(F.col("cohort_day").between(F.lit(lo), F.lit(hi)))
    candidates = first.select(
        "user_id",
        "first_time",
        "cohort_day",
        F.explode(F.sequence(F.col("cohort_day"), F.date_add("cohort_day", 6))).alias(
            "report_date"
        ),
    )
    members = candidates.join(runs.select("report_date", "as_of"), "report_date").where(
        F.col("first_time") < F.col("as_of")
    )
    joined = members.join(days, "user_id").where(F.col("day_time") < F.col("as_of"))
    counts = joined.groupBy("report_date", "cohort_day", "day").agg(F.count(F.lit(1)).alias("users"))
    return counts.select(
        "report_date",
        F.lit(product).alias("product"),
        "cohort_day",
        "day",
        F.datediff("day", "cohort_day").cast("int").alias("period"),
        "users",
    )


def cohort_counts_as_seen(days: DataFrame, runs: DataFrame, first_run: dt.date, product: str) -> DataFrame:
    """Cohort rows of many reports, each from what had arrived by its own run.

    ``days`` has (user_id, day, day_time, run_day): the earliest activity of a
    day among the rows that the run of ``run_day`` was the first to see.
    ``runs`` has (report_date, as_of, run_day), none before ``first_run``.

    A late row can move a user's first day.  So each user gets one first time
    for every stretch of runs that knew the same rows, and each run uses the
    stretch it falls into.
    """
    arrivals = days.groupBy("user_id", "run_day").agg(F.min("day_time").alias("time"))
    order = Window.partitionBy("user_id").orderBy("run_day")
    known = arrivals.select(
        "user_id",
        F.col("run_day").alias("since"),
        F.lead("run_day").over(order).alias("until"),
        F.min("time").over(order).alias("first_time"),
    ).where(F.col("until").isNull() | (F.col("until") > F.lit(first_run)))
    known = known.withColumn("cohort_day", F.to_date("first_time"))
    candidates = known.withColumn("report_date", F.explode(F.sequence("cohort_day", F.date_add("cohort_day", 6))))
    members = candidates.join(runs, "report_date").where(
        (F.col("run_day") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("run_day") < F.col("until")))
        & (F.col("first_time") < F.col("as_of"))
    ).select("report_date", "user_id", "cohort_day", "as_of", F.col("run_day").alias("report_run"))
    seen = members.join(days, "user_id").where((F.col("day_time") < F.col("as_of")) & (F.col("run_day") <= F.col("report_run")))
    once = seen.select("report_date", "cohort_day", "day", "user_id").distinct()
    counts = once.groupBy("report_date", "cohort_day", "day").agg(F.count(F.lit(1)).alias("users"))
    period = F.datediff("day", "cohort_day").cast("int").alias("period")
    return counts.select("report_date", F.lit(product).alias("product"), "cohort_day", "day", period, "users")


def retention(cohorts: DataFrame) -> DataFrame:
    """Adds cohort_size (users at period 0) and the rate, to three decimals.

    The window spans one cohort of one product and date: at most a handful
    of rows, never a user-level partition.
    """
    w = Window.partitionBy("report_date", "product", "cohort_day")
    size = F.max(F.when(F.col("period") == 0, F.col("users"))).over(w)
    return cohorts.withColumn("cohort_size", size.cast("long")).withColumn(
        "rate", round_half_even(F.col("users") / F.col("cohort_size"), 3)
    )


def retention_matrix(rows: DataFrame, value: str, value_type: str) -> DataFrame:
    """Cohort by period matrix with columns p0 .. p7; absent cells are NULL."""
    wide = (
        rows.groupBy("report_date", "product", "cohort_day")
        .pivot("period", PERIODS)
        .agg(F.max(value))
    )
    return wide.select(
        "report_date",
        "product",
        "cohort_day",
        *[F.col(str(p)).cast(value_type).alias(f"p{p}") for p in PERIODS],
    )


def heatmap_cells(retention_rows: DataFrame) -> DataFrame:
    """Every (cohort_day, period 0..7) cell: rate, percent label, intensity.

    Intensity scales each period column of one product and date to 0..1 by
    its own minimum and maximum; a constant column scales to 0.
    """
    grid = (
        retention_rows.select("report_date", "product", "cohort_day")
        .distinct()
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("period"))
    )
    cells = grid.join(
        retention_rows.select("report_date", "product", "cohort_day", "period", "rate"),
        ["report_date", "product", "cohort_day", "period"],
        "left",
    )
    w = Window.partitionBy("report_date", "product", "period")
    lo = F.min("rate").over(w)
    hi = F.max("rate").over(w)
    intensity = (
        F.when(F.col("rate").isNull(), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.0))
        .otherwise((F.col("rate") - lo) / (hi - lo))
    )
    return cells.select(
        "report_date",
        "product",
        "cohort_day",
        F.col("period").cast("int"),
        "rate",
        percent_label("rate").alias("label"),
        intensity.alias("intensity"),
    )


def product_activity(feed: DataFrame, messages: DataFrame, *more: str) -> DataFrame:
    """(product, user_id, time) for feed users and messenger senders, with the columns of ``more``."""
    return feed.select(F.lit("feed").alias("product"), "user_id", "time", *more).unionByName(
        messages.select(F.lit("messenger").alias("product"), "user_id", "time", *more)
    )


def user_active_days(activity: DataFrame) -> DataFrame:
    """Events per (product, user, day)."""
    return activity.groupBy("product", "user_id", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )


def user_first_seen(activity: DataFrame) -> DataFrame:
    """First and last active day and number of active days per product and user."""
    return (
        user_active_days(activity)
        .groupBy("product", "user_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("active_days"),
        )
    )
