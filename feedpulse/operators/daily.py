"""Daily feed KPIs: active users, views, likes and CTR per calendar day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.numeric import trunc2

DAILY_COLUMNS = ["day", "dau", "views", "likes", "ctr"]


def _action_counts() -> list[F.Column]:
    action = F.col("action")
    return [
        F.count(F.when(action == F.lit("view"), F.lit(1))).alias("views"),
        F.count(F.when(action == F.lit("like"), F.lit(1))).alias("likes"),
    ]


def daily_kpis(feed: DataFrame) -> DataFrame:
    """Exact daily active users (not a mean of hours), views, likes and CTR.

    Two grouping levels: (day, user) partially aggregated per task, then the
    day, where users are counted without a distinct aggregate.
    """
    per_user = feed.groupBy(F.to_date("time").alias("day"), "user_id").agg(*_action_counts())
    per_day = per_user.groupBy("day").agg(
        F.count("user_id").alias("dau"),
        F.sum("views").cast("long").alias("views"),
        F.sum("likes").cast("long").alias("likes"),
    )
    return per_day.select("day", "dau", "views", "likes", trunc2("likes", "views").alias("ctr"))


def approx_daily_kpis(feed: DataFrame, relative_sd: float = 0.015) -> DataFrame:
    """Daily KPIs with users estimated by HyperLogLog++.

    One shuffle keyed by day carrying fixed-size sketches, instead of the
    (day, user) shuffle of the exact form.  ``relative_sd`` 0.015 gives 2**13
    registers and a standard error of about 1.15%, so a 5% error is a
    4-sigma event and 10% practically impossible; 0.01 would quadruple the
    sketches for little gain, 0.02 would put 5% at only 2.5 sigma.
    """
    per_day = feed.groupBy(F.to_date("time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).alias("dau"), *_action_counts()
    )
    return per_day.select(
        "day",
        F.col("dau").cast("long"),
        F.col("views").cast("long"),
        F.col("likes").cast("long"),
        trunc2("likes", "views").alias("ctr"),
    )


def kpi_trend(daily: DataFrame, report_date: dt.date, days: int = 7) -> DataFrame:
    """Daily KPIs for the ``days`` days ending on the report date, gaps filled.

    ``daily`` may cover any days; only the window is kept.  An empty day has
    zero counts and a NULL CTR.
    """
    start = report_date - dt.timedelta(days=days - 1)
    spark = daily.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(report_date))).alias("day")
    )
    window = daily.where(F.col("day").between(F.lit(start), F.lit(report_date)))
    out = calendar.join(window, "day", "left")
    return out.select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
        "ctr",
    )


def daily_kpis_by_segment(feed: DataFrame) -> DataFrame:
    """Daily KPIs per (day, os, source); NULL os or source form their own segment.

    Shows whether a change of the daily figures comes from one platform or
    from paid traffic.  Two grouping levels as in :func:`daily_kpis`.
    """
    keys = [F.to_date("time").alias("day"), F.col("os"), F.col("source")]
    per_user = feed.groupBy(*keys, "user_id").agg(*_action_counts())
    per_seg = per_user.groupBy("day", "os", "source").agg(
        F.count("user_id").alias("dau"),
        F.sum("views").cast("long").alias("views"),
        F.sum("likes").cast("long").alias("likes"),
    )
    return per_seg.select("day", "os", "source", "dau", "views", "likes", trunc2("likes", "views").alias("ctr"))


def messenger_daily_kpis(messages: DataFrame) -> DataFrame:
    """Daily senders, messages with a receiver, distinct pairs and per-sender ratios."""
    pairs = messages.groupBy(F.to_date("time").alias("day"), "user_id", "receiver_id").agg(
        F.count("receiver_id").alias("messages")
    )
    per_sender = pairs.groupBy("day", "user_id").agg(
        F.sum("messages").alias("messages"), F.count("receiver_id").alias("receivers")
    )
    per_day = per_sender.groupBy("day").agg(
        F.count("user_id").alias("senders"),
        F.sum("messages").cast("long").alias("messages"),
        F.sum("receivers").cast("long").alias("pairs"),
    )
    return per_day.select(
        "day", "senders", "messages", "pairs",
        trunc2("messages", "senders").alias("messages_per_sender"),
        trunc2("pairs", "senders").alias("receivers_per_sender"),
    )
