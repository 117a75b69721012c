"""Report requests: one effective request per report date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timefn import cutoff_of, month_ago


def resolve_report_runs(runs: DataFrame) -> DataFrame:
    """The latest request per report_date (ties: larger run_id) and its cut-off.

    ``max_by`` over a (requested_at, run_id) struct picks the winner inside a
    plain grouped aggregation, so no sort or window is needed.  A NULL as_of
    becomes the default cut-off, the next day at 11:00.
    """
    order = F.struct("requested_at", "run_id")
    winner = F.max_by(F.struct("run_id", "as_of"), order)
    g = runs.groupBy("report_date").agg(winner.alias("w"), F.count(F.lit(1)).alias("requests"))
    return g.select(
        "report_date",
        F.col("w.run_id").alias("run_id"),
        F.coalesce(F.col("w.as_of"), cutoff_of("report_date")).alias("as_of"),
        F.col("requests").cast("long"),
        F.date_sub("report_date", 7).alias("week_day"),
        month_ago("report_date").alias("month_day"),
    )
