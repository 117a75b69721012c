"""Structured Streaming versions of ingest and of the maintained metrics.

Sources are folders where parquet files of raw events land over time; Spark's
file source reads new files in arrival order and records what it has read in
the query's checkpoint, so a restarted query resumes where it stopped.

No row is ever dropped for lateness, so no watermark bounds the state.
Metrics that need exact distinct counts keep their state as small partial
aggregates in a table partitioned by (event_date, batch_id): each micro-batch
writes its own partition with dynamic overwrite, which makes a replayed batch
replace rather than repeat itself, and then recomputes only the event dates
it touched.  First-seen days use Spark's own state store, since a minimum
needs one value per user.
"""
