"""Streaming ingest of both event tables into a clean date-partitioned table.

Valid rows go to a parquet file sink partitioned by event_date; rows without
user_id or time go to a quarantine sink with the reason.  Spark's file sink
commits each micro-batch's files in a metadata log under the output folder,
and readers of the folder see only committed files, so the result is
exactly-once across restarts.  No watermark is set: a row ten days late
still lands in its event date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators.audits import rejected
from feedpulse.streaming.sources import valid_events


def start_ingest(events: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str,
                 interval: str | None = None) -> list[StreamingQuery]:
    """Start the clean and quarantine sinks of a unified event stream.

    Without ``interval`` the queries read what has landed and stop; with one
    (for example ``"5 minutes"``) they keep running.
    """
    trigger = {"availableNow": True} if interval is None else {"processingTime": interval}
    clean = (
        valid_events(events)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
        .trigger(**trigger)
        .start(table_path)
    )
    bad = (
        rejected(events)
        .writeStream.format("parquet")
        .partitionBy("reason")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start(quarantine_path)
    )
    return [clean, bad]


def run_ingest(events: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str) -> None:
    """Ingest everything available now, then stop."""
    for q in start_ingest(events, table_path, quarantine_path, checkpoint_dir):
        q.awaitTermination()
