"""Hourly activity metrics of the feed and the messenger.

Both products aggregate in two levels: first per (hour, user), then per
hour.  The first level is where the data shrinks: Spark runs it as a partial
aggregation inside each scan task, so even an account that produces a large
share of all rows reaches the shuffle as one row per task and hour.  The
second level then counts users with a plain ``count`` instead of a distinct
count, and shuffles at most one row per hour per task.

``by`` names further columns that keep the metrics apart, such as the report
that saw the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.numeric import trunc2
from feedpulse.functions.timefn import hour_floor, time_of_day

FEED_METRICS = ["feed_users", "likes", "views", "ctr", "likes_per_user", "views_per_user"]
MESSAGE_METRICS = ["senders", "messages", "pairs", "messages_per_sender", "receivers_per_sender"]
SUMMARY_COLUMNS = ["hour_start", "hour", "time_of_day", *FEED_METRICS, *MESSAGE_METRICS]


def feed_user_hours(feed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Likes and views per (hour_start, user_id).

    The action must equal 'like' or 'view' exactly; any other action, NULL
    included, still gives the user a row with zero counts.  Repeated rows
    count each time.
    """
    action = F.col("action")
    return feed.groupBy(*by, hour_floor("time").alias("hour_start"), F.col("user_id")).agg(
        F.count(F.when(action == F.lit("like"), F.lit(1))).alias("likes"),
        F.count(F.when(action == F.lit("view"), F.lit(1))).alias("views"),
    )


def feed_hourly_from_user_hours(user_hours: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Roll (hour, user) counts up to the hour and add the truncated ratios."""
    agg = user_hours.groupBy(*by, "hour_start").agg(
        F.count("user_id").alias("feed_users"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
    )
    return agg.select(
        *by,
        "hour_start",
        "feed_users",
        "likes",
        "views",
        trunc2("likes", "views").alias("ctr"),
        trunc2("likes", "feed_users").alias("likes_per_user"),
        trunc2("views", "feed_users").alias("views_per_user"),
    )


def feed_hourly(feed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Feed users, likes, views, CTR and per-user ratios per clock hour."""
    return feed_hourly_from_user_hours(feed_user_hours(feed, by), by)


def sender_receiver_hours(messages: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Messages per (hour_start, sender, receiver); a NULL receiver is its own group."""
    return messages.groupBy(
        *by, hour_floor("time").alias("hour_start"), F.col("user_id"), F.col("receiver_id")
    ).agg(F.count("receiver_id").alias("messages"))


def message_user_hours_from_pairs(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (hour, sender): messages with a receiver and distinct receivers."""
    return pairs.groupBy(*by, "hour_start", "user_id").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.count("receiver_id").alias("receivers"),
    )


def message_user_hours(messages: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Messages sent and distinct receivers per sender and clock hour.

    Written as two grouping levels instead of ``count_distinct`` so that the
    per-receiver level is partially aggregated before the first shuffle.  A
    sender whose rows all lack a receiver keeps a row with 0 and 0.
    """
    return message_user_hours_from_pairs(sender_receiver_hours(messages, by), by)


def message_hourly_from_user_hours(user_hours: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Roll per-sender hourly counts up to the hour and add the truncated ratios."""
    agg = user_hours.groupBy(*by, "hour_start").agg(
        F.count("user_id").alias("senders"),
        F.sum("messages").cast("long").alias("messages"),
        F.sum("receivers").cast("long").alias("pairs"),
    )
    return agg.select(
        *by,
        "hour_start",
        "senders",
        "messages",
        "pairs",
        trunc2("messages", "senders").alias("messages_per_sender"),
        trunc2("pairs", "senders").alias("receivers_per_sender"),
    )


def message_hourly(messages: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Senders, messages, distinct sender-receiver pairs and ratios per hour."""
    return message_hourly_from_user_hours(message_user_hours(messages, by), by)


def _with_clock(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"hour": F.hour("hour_start").cast("int"), "time_of_day": time_of_day("hour_start")}
    )


def join_products(feed_hours: DataFrame, message_hours: DataFrame, how: str = "inner", by: tuple[str, ...] = ()) -> DataFrame:
    """Feed and messenger hours side by side.

    ``how='inner'`` keeps hours active in both products; ``how='full'`` keeps
    hours active in either, with the other product's columns NULL.
    """
    joined = feed_hours.join(message_hours, [*by, "hour_start"], how)
    return _with_clock(joined).select(*by, *SUMMARY_COLUMNS)


def hourly_summary(feed: DataFrame, messages: DataFrame, how: str = "inner", by: tuple[str, ...] = ()) -> DataFrame:
    """Both products' hourly metrics for the rows given, joined on hour_start."""
    return join_products(feed_hourly(feed, by), message_hourly(messages, by), how, by)
