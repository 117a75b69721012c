"""feedpulse: product analytics for feed and messenger event logs on Spark.

The package computes hourly and daily engagement metrics, compares a report
date with the same weekday a week earlier and the same day a calendar month
earlier, measures cohort retention, audits raw event loads, and assembles the
results into a daily report table.  Every operator is a function from Spark
DataFrames to a Spark DataFrame built from built-in expressions, so Catalyst
can push filters into the scan, prune columns and plan partial aggregation.

Layout:

* ``sources``   -- declared schemas, table readers, TSV and SQL sources.
* ``functions`` -- column-level helpers (truncation, rounding, hours, text).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs that read tables from a folder and run
                   the operators for a report date or a list of dates.
* ``streaming`` -- Structured Streaming versions of ingest and metrics.
"""

__version__ = "0.1.0"
