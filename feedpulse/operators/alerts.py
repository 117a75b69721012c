"""Hours in which a KPI leaves its usual range.

An hour is compared with the same hour of day on the days before it.  Missing
hours count as zero, so an outage stands out.  Whether a value lies outside is
decided in whole numbers, so a value exactly on the limit never depends on
rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["feed_users", "views", "likes", "senders", "messages"]


def complete_hours(feed_hours: DataFrame, message_hours: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(day, hour, metric, value) of every clock hour from ``first`` to ``last``, zero where nothing happened."""
    calendar = feed_hours.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    grid = calendar.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    grid = grid.select("day", "hour", F.explode(F.array(*map(F.lit, METRICS))).alias("metric"))
    long = lambda hours: hours.select("hour_start", *[m for m in METRICS if m in hours.columns]).unpivot(["hour_start"], None, "metric", "value")
    known = long(feed_hours).unionByName(long(message_hours))
    known = known.select(F.to_date("hour_start").alias("day"), F.hour("hour_start").alias("hour"), "metric", "value")
    return grid.join(known, ["day", "hour", "metric"], "left").withColumn("value", F.coalesce("value", F.lit(0)).cast("long"))


def unusual_hours(hours: DataFrame, first: dt.date, days: int = 28, width: int = 3) -> DataFrame:
    """Hours from ``first`` on that differ from the mean of ``days`` earlier days by more than ``width`` deviations.

    ``hours`` must hold every hour from ``days`` days before ``first``.
    """
    earlier = Window.partitionBy("metric", "hour").orderBy("day").rowsBetween(-days, -1)
    value = F.col("value").cast("decimal(12,0)")
    rows = hours.withColumns({"total": F.sum(value).over(earlier).cast("decimal(15,0)"), "squares": F.sum(value * value).over(earlier).cast("decimal(28,0)")})
    # With n days, mean = total / n and variance = (n * squares - total²) / (n * (n - 1)).
    spread = F.col("squares") * days - F.col("total") * F.col("total")
    away = value * days - F.col("total")
    rows = rows.where((F.col("day") >= F.lit(first)) & (away * away * (days - 1) > spread * (width * width * days)))
    return rows.select(
        F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), "hour", F.lit(0), F.lit(0)).alias("hour_start"),
        "metric",
        "value",
        (F.col("total").cast("double") / days).alias("expected"),
        F.sqrt(spread.cast("double") / (days * (days - 1))).alias("spread"),
        F.when(away > 0, "above").otherwise("below").alias("direction"),
    )
