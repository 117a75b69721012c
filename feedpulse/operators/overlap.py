"""How many users feed and messenger share, from daily summaries that can be merged.

A theta sketch holds a bounded sample of a segment's users by hash.  Sketches of
days and segments can be united, and those of two products intersected, so
every week and every larger segment is answered without going back to events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_ENTRIES = 14  # 16,384 users in a sketch: counts are within 2 % in 95 of 100 cases
LEVELS = {"os and source": ("os", "source"), "os": ("os",), "source": ("source",), "all": ()}


def daily_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(day, product, os, source, users): a sketch of the users of every segment.

    Scan tasks build partial sketches, so no user id is shuffled.
    """
    columns = ["user_id", F.to_date("time").alias("day"), "os", "source"]
    rows = feed.select(*columns, F.lit("feed").alias("product")).union(messages.select(*columns, F.lit("messenger").alias("product")))
    return rows.groupBy("day", "product", "os", "source").agg(F.theta_sketch_agg("user_id", LG_ENTRIES).alias("users"))


def weekly_overlap(sketches: DataFrame) -> DataFrame:
    """Estimated users per week (from Monday) and segment: feed, messenger, either and both."""
    level = lambda name, kept: F.struct(
        F.lit(name).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in ("os", "source")]
    )
    monday = F.date_sub("day", F.weekday("day")).alias("week_start")
    segments = F.array(*[level(name, kept) for name, kept in LEVELS.items()])
    rows = sketches.select(monday, "product", "users", segments.alias("segments")).select("week_start", "product", "users", F.inline("segments"))
    united = rows.groupBy("week_start", "level", "os", "source", "product").agg(F.theta_union_agg("users", LG_ENTRIES).alias("users"))
    of = lambda product: F.max(F.when(F.col("product") == product, F.col("users")))
    sides = united.groupBy("week_start", "level", "os", "source").agg(of("feed").alias("feed"), of("messenger").alias("messenger"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    either = F.coalesce(F.theta_union("feed", "messenger", LG_ENTRIES), "feed", "messenger")
    return sides.select(
        "week_start",
        "level",
        "os",
        "source",
        count("feed").alias("feed_users"),
        count("messenger").alias("messenger_users"),
        count(either).alias("either_users"),
        count(F.theta_intersection("feed", "messenger")).alias("both_users"),
    )
