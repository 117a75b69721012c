"""Likes matched to the views they followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.timefn import seconds_between


def like_conversion(feed: DataFrame) -> DataFrame:
    """How many views of each day led to a like, and how soon.

    A like belongs to the latest view of the same post by the same user at or
    before it.  In order of time, with views before likes of the same moment, a
    view is liked exactly if a like comes next, and that is its first one.  So
    one sort of each user's events on a post answers everything, and no view is
    joined to likes.  Rows that agree in user, post, action and time are one event.
    """
    events = feed.where("user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')")
    events = events.select("user_id", "post_id", "time", (F.col("action") == "like").alias("is_like")).distinct()
    order = Window.partitionBy("user_id", "post_id").orderBy("time", "is_like")
    seen = F.bool_or(~F.col("is_like")).over(order)
    matched = events.withColumns({"seen": seen, "next_is_like": F.lead("is_like").over(order), "next_time": F.lead("time").over(order)})
    view, liked = ~F.col("is_like"), ~F.col("is_like") & F.col("next_is_like")
    per_day = matched.groupBy(F.to_date("time").alias("day")).agg(
        F.count_if(view).alias("views"),
        F.count_if(liked).alias("liked_views"),
        F.sum(F.when(liked, seconds_between("time", "next_time"))).cast("double").alias("seconds"),
        F.count_if("is_like").alias("likes"),
        F.count_if(F.col("is_like") & ~F.col("seen")).alias("unmatched_likes"),
    )
    return per_day.select(
        "day",
        "views",
        "liked_views",
        F.try_divide("liked_views", "views").alias("conversion"),
        F.try_divide("seconds", "liked_views").alias("seconds_to_like"),
        "likes",
        "unmatched_likes",
    )
