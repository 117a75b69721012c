"""How many different people use the app: by day, by week and over any period.

All counts are exact and start from one row per user and day, which Spark
aggregates partially inside each scan task.  Counts over several days are taken
from the distance between a user's neighbouring active days instead of repeating
every user-day for each period that holds it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCTS = ["feed", "messenger", "app"]


def activity_by(period: Column, name: str, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, <name>, feed, messenger): where a user was active in each period of ``time``."""
    rows = feed.select("user_id", period.alias(name), F.lit(True).alias("feed"), F.lit(False).alias("messenger")).unionByName(
        messages.select("user_id", period.alias(name), F.lit(False).alias("feed"), F.lit(True).alias("messenger"))
    )
    return rows.groupBy("user_id", name).agg(F.bool_or("feed").alias("feed"), F.bool_or("messenger").alias("messenger"))


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, day, feed, messenger) of feed users and message senders."""
    return activity_by(F.to_date("time"), "day", feed, messages)


def active_audience(days: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Daily, weekly and monthly active users of every day with activity.

    ``days`` comes from :func:`user_days`.  An active day counts for the
    ``week`` (or ``month``) days that start with it.  Where these stretches of a
    user touch, they are one: only its start (+1) and the day after its end (-1)
    are kept, and the sum of all marks up to a day is the number of users.
    """
    own = Window.partitionBy("user_id").orderBy("day")
    near = days.withColumns({"before": F.datediff("day", F.lag("day").over(own)), "after": F.datediff(F.lead("day").over(own), "day")})
    marks = [F.struct("day", F.lit(0).alias("span"), F.lit(0).alias("change"))]
    for span in (week, month):
        starts, ends = F.coalesce(F.col("before") > span, F.lit(True)), F.coalesce(F.col("after") > span, F.lit(True))
        marks.append(F.struct("day", F.lit(span).alias("span"), starts.cast("int").alias("change")))
        marks.append(F.struct(F.date_add("day", span).alias("day"), F.lit(span).alias("span"), (-ends.cast("int")).alias("change")))
    both = F.col("feed") & F.col("messenger")
    rows = near.select("feed", "messenger", both.alias("both"), F.explode(F.array(*marks)).alias("mark")).select("feed", "messenger", "both", "mark.*")
    today = F.col("span") == 0
    per_day = rows.groupBy("span", "day").agg(
        F.sum("change").alias("change"),
        F.count_if(today).alias("dau"),
        F.count_if(today & F.col("feed") & ~F.col("both")).alias("feed_only"),
        F.count_if(today & F.col("messenger") & ~F.col("both")).alias("messenger_only"),
        F.count_if(today & F.col("both")).alias("both_products"),
    )
    # From here on there are a few rows for each calendar day.
    users = F.sum("change").over(Window.partitionBy("span").orderBy("day"))
    held = per_day.withColumn("users", users)
    at = lambda span: F.max(F.when(F.col("span") == span, F.col("users"))).cast("long")
    counts = [F.sum(c).cast("long").alias(c) for c in ("dau", "feed_only", "messenger_only", "both_products")]
    found = held.groupBy("day").agg(*counts, at(week).alias("wau"), at(month).alias("mau")).where("dau > 0")
    return found.withColumn("stickiness", F.col("dau") / F.col("mau"))


def audience_flow(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """New, retained, returned and gone users per product and week (from Monday).

    A week's users were last active in the week before (retained), earlier
    (returned) or never (new).  Everyone active in the week before who was not
    retained is gone.
    """
    # Unlike date_trunc, this needs no time zone.
    monday = F.date_sub(F.to_date("time"), F.weekday("time"))
    weeks = activity_by(monday, "week_start", feed, messages).withColumn("app", F.lit(True))
    earlier = Window.partitionBy("user_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    states = F.array(*[
        F.struct(F.lit(p).alias("product"), F.col(p).alias("active"), F.max(F.when(F.col(p), F.col("week_start"))).over(earlier).alias("last"))
        for p in PRODUCTS
    ])
    rows = weeks.select("week_start", states.alias("states")).select("week_start", F.inline("states")).where("active")
    gap = F.datediff("week_start", "last")
    per_week = rows.groupBy("product", "week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("last").isNull()).alias("new_users"),
        F.count_if(gap == 7).alias("retained_users"),
        F.count_if(gap > 7).alias("returned_users"),
    )
    # One row for each product and week: the week before is looked up among them.
    order = Window.partitionBy("product").orderBy("week_start")
    follows = F.datediff("week_start", F.lag("week_start").over(order)) == 7
    before = F.when(follows, F.lag("active_users").over(order)).otherwise(0)
    return per_week.withColumn("gone_users", before - F.col("retained_users"))


def next_active_days(days: DataFrame) -> DataFrame:
    """(product, day, next_day, users): how many users active on ``day`` came back on ``next_day``.

    Users who never came back have no ``next_day``.  This summary has at most one
    row for each pair of days, however many users there are, and answers every
    period (see :func:`period_audience`).  Summaries of separate groups of users
    can be added up.
    """
    days = days.withColumn("app", F.lit(True))
    later = Window.partitionBy("user_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    states = F.array(*[
        F.struct(F.lit(p).alias("product"), F.col(p).alias("active"), F.min(F.when(F.col(p), F.col("day"))).over(later).alias("next_day"))
        for p in PRODUCTS
    ])
    rows = days.select("day", states.alias("states")).select("day", F.inline("states")).where("active")
    return rows.groupBy("product", "day", "next_day").agg(F.count(F.lit(1)).alias("users"))


def period_audience(summary: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(product, first_day, last_day, users) of every period within ``first`` and ``last``.

    Everyone active in a period has one latest active day in it: a day of the
    period whose next active day lies behind the period's end.
    """
    spark = summary.sparkSession
    calendar = F.sequence(F.lit(first), F.lit(last))
    grid = spark.range(1).select(F.explode(F.array(*map(F.lit, PRODUCTS))).alias("product"))
    grid = grid.select("product", F.explode(calendar).alias("last_day"))
    grid = grid.select("product", "last_day", F.explode(F.sequence(F.lit(first), F.col("last_day"))).alias("day"))
    until = F.coalesce(F.date_sub("next_day", 1), F.lit(last))
    latest = summary.select("product", "day", "users", F.explode(F.sequence("day", until)).alias("last_day"))
    latest = latest.groupBy("product", "day", "last_day").agg(F.sum("users").alias("users"))
    since = Window.partitionBy("product", "last_day").orderBy(F.desc("day"))
    users = F.coalesce(F.sum("users").over(since), F.lit(0)).cast("long")
    return grid.join(latest, ["product", "last_day", "day"], "left").select("product", F.col("day").alias("first_day"), "last_day", users.alias("users"))
