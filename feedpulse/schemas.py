"""Declared schemas of the inputs and of results that are written as text."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_ACTIONS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("post_id", LongType()),
        StructField("action", StringType()),
        StructField("time", TimestampNTZType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

MESSAGE_ACTIONS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("receiver_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

REPORT_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("report_date", DateType()),
        StructField("as_of", TimestampNTZType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

HOURLY_SUMMARY = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        StructField("hour", IntegerType()),
        StructField("time_of_day", StringType()),
        StructField("feed_users", LongType()),
        StructField("likes", LongType()),
        StructField("views", LongType()),
        StructField("ctr", DoubleType()),
        StructField("likes_per_user", DoubleType()),
        StructField("views_per_user", DoubleType()),
        StructField("senders", LongType()),
        StructField("messages", LongType()),
        StructField("pairs", LongType()),
        StructField("messages_per_sender", DoubleType()),
        StructField("receivers_per_sender", DoubleType()),
    ]
)

COHORTS = StructType(
    [
        StructField("report_date", DateType()),
        StructField("product", StringType()),
        StructField("cohort_day", DateType()),
        StructField("day", DateType()),
        StructField("period", IntegerType()),
        StructField("users", LongType()),
    ]
)

# Columns shared by the unified clean event table of both products.
CLEAN_EVENTS = StructType(
    [
        StructField("product", StringType()),
        StructField("user_id", LongType()),
        StructField("receiver_id", LongType()),
        StructField("post_id", LongType()),
        StructField("action", StringType()),
        StructField("time", TimestampNTZType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("event_date", DateType()),
    ]
)
