"""Streaming readers over landing folders of raw event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse import schemas
from feedpulse.plans.loading import unified_events, unified_feed, unified_messages


def _landed(spark: SparkSession, schema: StructType, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    """All files that have landed since the last trigger, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw feed files of a landing folder as a stream, oldest files first."""
    return _landed(spark, schemas.FEED_ACTIONS, landing_dir, files_per_batch)


def message_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw message files of a landing folder as a stream, oldest files first."""
    return _landed(spark, schemas.MESSAGE_ACTIONS, landing_dir, files_per_batch)


def event_stream(spark: SparkSession, feed_dir: str, message_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Both products as one stream in the unified clean-event columns."""
    return unified_events(
        feed_stream(spark, feed_dir, files_per_batch), message_stream(spark, message_dir, files_per_batch)
    )


def feed_events(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed stream alone in the unified clean-event columns."""
    return unified_feed(feed_stream(spark, feed_dir, files_per_batch))


def message_events(spark: SparkSession, message_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The message stream alone in the unified clean-event columns."""
    return unified_messages(message_stream(spark, message_dir, files_per_batch))


def valid_events(events: DataFrame) -> DataFrame:
    """Rows with both user_id and time."""
    return events.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
