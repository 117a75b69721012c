"""Data-quality audits of the raw event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timefn import cutoff_of, hour_floor, month_ago, seconds_between

FEED_COLUMNS = ["user_id", "post_id", "action", "time", "os", "source", "loaded_at"]
MESSAGE_COLUMNS = ["user_id", "receiver_id", "time", "os", "source", "loaded_at"]


def action_value_audit(feed: DataFrame) -> DataFrame:
    """Rows per raw action value other than exactly 'view' and 'like'.

    Values are grouped by their exact code points, NULL forming one group.
    The (action, user) level is partially aggregated, then users are counted.
    """
    action = F.col("action")
    odd = feed.where(action.isNull() | ~action.isin("view", "like"))
    per_user = odd.groupBy("action", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("time").alias("t0"), F.max("time").alias("t1")
    )
    return per_user.groupBy("action").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("user_id").alias("users"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )


def duplicate_counts(events: DataFrame, product: str, columns: list[str]) -> DataFrame:
    """Exact copies and load-time-only reloads per event date of one table.

    Three grouping levels, each shrinking the data: full rows (with their
    multiplicity), rows without loaded_at, then the event date.  Grouping
    treats NULLs as equal, which is the comparison wanted.  A group of copies
    however large collapses in the first level's partial aggregation.
    """
    no_load = [c for c in columns if c != "loaded_at"]
    full = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    base = full.groupBy(*no_load).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("full_rows")
    )
    by_day = base.groupBy(F.to_date("time").alias("event_date")).agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("full_rows").cast("long").alias("distinct_full"),
        F.count(F.lit(1)).alias("distinct_base"),
    )
    return by_day.select(
        F.lit(product).alias("product"),
        "event_date",
        "rows",
        (F.col("rows") - F.col("distinct_full")).alias("exact_copies"),
        (F.col("distinct_full") - F.col("distinct_base")).alias("reloads"),
    )


def duplicate_event_audit(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Exact copies and reloads per event date of both tables."""
    return duplicate_counts(feed, "feed", FEED_COLUMNS).unionByName(
        duplicate_counts(messages, "messenger", MESSAGE_COLUMNS)
    )


def arrival_stats(events: DataFrame, product: str) -> DataFrame:
    """Late and future-stamped rows per event date of one table."""
    event_date = F.to_date("time")
    future = F.col("time") > F.col("loaded_at")
    delay = F.floor(seconds_between("time", "loaded_at")).cast("long")
    g = events.groupBy(event_date.alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(future, F.lit(1))).alias("future_rows"),
        F.count(F.when(F.col("loaded_at") >= cutoff_of(event_date), F.lit(1))).alias("late_rows"),
        F.max(F.when(~future, delay)).alias("max_delay_seconds"),
    )
    return g.select(
        F.lit(product).alias("product"),
        "event_date",
        "rows",
        "future_rows",
        "late_rows",
        F.col("max_delay_seconds").cast("long"),
    )


def late_arrivals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Late and future-stamped rows per event date of both tables."""
    return arrival_stats(feed, "feed").unionByName(arrival_stats(messages, "messenger"))


def _reason() -> F.Column:
    no_user = F.col("user_id").isNull()
    no_time = F.col("time").isNull()
    return (
        F.when(no_user & no_time, F.lit("null user_id and time"))
        .when(no_user, F.lit("null user_id"))
        .otherwise(F.lit("null time"))
    )


def rejected(events: DataFrame) -> DataFrame:
    """Rows lacking user_id or time, with the reason."""
    bad = F.col("user_id").isNull() | F.col("time").isNull()
    return events.where(bad).withColumn("reason", _reason())


def rejected_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of both tables lacking user_id or time, in one shape."""
    cols = ["product", "reason", "user_id", "receiver_id", "action", "time", "loaded_at"]
    f = rejected(feed).select(
        F.lit("feed").alias("product"),
        "reason",
        "user_id",
        F.lit(None).cast("long").alias("receiver_id"),
        "action",
        "time",
        "loaded_at",
    )
    m = rejected(messages).select(
        F.lit("messenger").alias("product"),
        "reason",
        "user_id",
        "receiver_id",
        F.lit(None).cast("string").alias("action"),
        "time",
        "loaded_at",
    )
    return f.select(*cols).unionByName(m.select(*cols))


def report_visible_days(runs: DataFrame) -> DataFrame:
    """(report_date, as_of, day, compared) for each day a report reads.

    compared is true for the report date, a week and a month earlier (any
    time that day counts); the cohort window D - 6 .. cut-off gives the other
    days, where only times before as_of count.
    """
    d = F.col("report_date")
    last = F.greatest(F.date_sub(d, 6), F.to_date("as_of"))
    window_days = F.transform(
        F.sequence(F.date_sub(d, 6), last), lambda x: F.struct(x.alias("day"), F.lit(False).alias("compared"))
    )
    compared = F.array(
        F.struct(d.alias("day"), F.lit(True).alias("compared")),
        F.struct(F.date_sub(d, 7).alias("day"), F.lit(True).alias("compared")),
        F.struct(month_ago(d).alias("day"), F.lit(True).alias("compared")),
    )
    days = runs.select("report_date", "as_of", F.explode(F.concat(compared, window_days)).alias("x"))
    return days.groupBy("report_date", "as_of", F.col("x.day").alias("day")).agg(
        F.max(F.col("x.compared")).alias("compared")
    )


def late_rows_for_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per report date: valid rows loaded at or after its cut-off that it reads.

    The events join a small (report_date, day) table on the event's day; a
    row matches only the few report dates that read its day.
    """
    days = report_visible_days(runs)
    rows = events.where(F.col("user_id").isNotNull() & F.col("time").isNotNull()).select(
        F.to_date("time").alias("day"), "time", "loaded_at"
    )
    j = rows.join(days, "day").where(
        (F.col("loaded_at") >= F.col("as_of"))
        & (
            F.col("compared")
            | ((F.col("time") >= F.date_sub("report_date", 6).cast("timestamp_ntz")) & (F.col("time") < F.col("as_of")))
        )
    )
    return j.groupBy("report_date").agg(F.count(F.lit(1)).alias("late_rows"))


def stale_reports(feed: DataFrame, messages: DataFrame, resolved_runs: DataFrame) -> DataFrame:
    """Per requested date: rows it could not see because they loaded later."""
    runs = resolved_runs.select("report_date", "as_of")
    f = late_rows_for_runs(feed, runs).withColumnRenamed("late_rows", "late_feed_rows")
    m = late_rows_for_runs(messages, runs).withColumnRenamed("late_rows", "late_message_rows")
    out = runs.join(f, "report_date", "left").join(m, "report_date", "left")
    lf = F.coalesce("late_feed_rows", F.lit(0)).cast("long")
    lm = F.coalesce("late_message_rows", F.lit(0)).cast("long")
    return out.select(
        "report_date",
        "as_of",
        lf.alias("late_feed_rows"),
        lm.alias("late_message_rows"),
        ((lf > 0) | (lm > 0)).alias("needs_rerun"),
    )


RESTATED = ["feed_users", "views", "likes", "senders", "messages"]


def hourly_restatement(final: DataFrame, as_loaded: DataFrame) -> DataFrame:
    """Hour-by-hour comparison of the summary as first loaded and as final."""
    a = as_loaded.select("hour_start", *[F.col(m).alias(f"{m}_as_loaded") for m in RESTATED])
    b = final.select("hour_start", *[F.col(m).alias(f"{m}_final") for m in RESTATED])
    j = a.join(b, "hour_start", "full")
    changed = F.lit(False)
    for m in RESTATED:
        changed = changed | ~F.col(f"{m}_as_loaded").eqNullSafe(F.col(f"{m}_final"))
    cols = [c for m in RESTATED for c in (f"{m}_as_loaded", f"{m}_final")]
    return j.select("hour_start", *cols, changed.alias("changed"))


def restatement_in_one_pass(feed: DataFrame, messages: DataFrame, cutoff: F.Column) -> DataFrame:
    """:func:`hourly_restatement` from one scan per table.

    Each level of the hourly aggregation carries two sets of counts: over all
    rows (final) and over rows loaded before ``cutoff`` (as loaded).  Rows
    loaded early are a subset of all rows, so every as-loaded hour is also a
    final hour and the final join on hour_start holds every output row; an
    hour's as-loaded values are NULL unless both products had early rows.
    """
    early = F.col("loaded_at") < cutoff
    action = F.col("action")
    one = F.lit(1)
    uh = feed.groupBy(hour_floor("time").alias("hour_start"), "user_id").agg(
        F.count(F.when(action == "like", one)).alias("likes"),
        F.count(F.when(action == "view", one)).alias("views"),
        F.count(F.when(early & (action == "like"), one)).alias("likes_e"),
        F.count(F.when(early & (action == "view"), one)).alias("views_e"),
        F.count(F.when(early, one)).alias("rows_e"),
    )
    fh = uh.groupBy("hour_start").agg(
        F.count(one).alias("feed_users"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.count(F.when(F.col("rows_e") > 0, one)).alias("feed_users_e"),
        F.sum("likes_e").alias("likes_e"),
        F.sum("views_e").alias("views_e"),
        F.sum("rows_e").alias("feed_rows_e"),
    )
    pairs = messages.groupBy(hour_floor("time").alias("hour_start"), "user_id", "receiver_id").agg(
        F.count("receiver_id").alias("m"),
        F.count(F.when(early, F.col("receiver_id"))).alias("m_e"),
        F.count(F.when(early, one)).alias("rows_e"),
    )
    senders = pairs.groupBy("hour_start", "user_id").agg(
        F.sum("m").alias("m"), F.sum("m_e").alias("m_e"), F.sum("rows_e").alias("rows_e")
    )
    mh = senders.groupBy("hour_start").agg(
        F.count(one).alias("senders"),
        F.sum("m").alias("messages"),
        F.count(F.when(F.col("rows_e") > 0, one)).alias("senders_e"),
        F.sum("m_e").alias("messages_e"),
        F.sum("rows_e").alias("msg_rows_e"),
    )
    j = fh.join(mh, "hour_start")
    seen = (F.col("feed_rows_e") > 0) & (F.col("msg_rows_e") > 0)
    early_cols = {"feed_users": "feed_users_e", "views": "views_e", "likes": "likes_e",
                  "senders": "senders_e", "messages": "messages_e"}
    cols, changed = [], F.lit(False)
    for m in RESTATED:
        loaded = F.when(seen, F.col(early_cols[m])).cast("long")
        final = F.col(m).cast("long")
        cols += [loaded.alias(f"{m}_as_loaded"), final.alias(f"{m}_final")]
        changed = changed | ~loaded.eqNullSafe(final)
    return j.select("hour_start", *cols, changed.alias("changed"))
