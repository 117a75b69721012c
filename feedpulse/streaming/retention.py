"""Retention of every daily cohort, kept up to date from event streams.

A state table holds two numbers for each user and product: the first active day
and a bit for each of the eight days from there on.  An event before the first
day shifts the bits, which moves the user to the earlier cohort; nothing else of
the history is needed, as later days only drop out.

Each micro-batch joins its active days to the state that the batch before it
left.  The new state takes the place of the one before that, so a repeated batch
finds what it started from and gives the same tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.numeric import round_half_even
from feedpulse.streaming.metrics import trigger_of
from feedpulse.streaming.sources import valid_events

PERIODS = 8
COLUMNS = ["product", "cohort_day", "period", "users", "cohort_size", "rate"]
SCHEMA = "product string, cohort_day date, period int, users long, cohort_size long, rate double"
STATE = "product string, user_id long, first int, active int"


def extended(first: int | None, active: int, days: list[int]) -> tuple[int, int]:
    """First day and activity bits of a user after more active ``days``."""
    if not len(days):
        return first, active
    start = min(days) if first is None else min(first, *days)
    bits = active << (first - start) if first is not None and first - start < PERIODS else 0
    for day in days:
        if day - start < PERIODS:
            bits |= 1 << (day - start)
    return start, bits & (1 << PERIODS) - 1


def next_state(events: DataFrame, before: DataFrame | None) -> DataFrame:
    """First day and activity bits of every user after more ``events``."""
    day = F.unix_date(F.to_date("time"))
    # A busy account has few days, so each task hands on one short list for it.
    days = valid_events(events).groupBy("product", "user_id").agg(F.collect_set(day).alias("days"))
    extend = F.udf(extended, "first int, active int", useArrow=True)
    if before is None:
        return days.select("product", "user_id", extend(F.lit(None).cast("int"), F.lit(0), "days").alias("s")).select("product", "user_id", "s.*")
    both = before.join(days, ["product", "user_id"], "full")
    held = extend("first", F.coalesce("active", F.lit(0)), F.coalesce("days", F.array().cast("array<int>")))
    return both.select("product", "user_id", held.alias("s")).select("product", "user_id", "s.*")


def retention_table(state: DataFrame) -> DataFrame:
    """Users, cohort size and rate of every cohort and period."""
    periods = F.filter(F.sequence(F.lit(0), F.lit(PERIODS - 1)), lambda k: F.getbit("active", k) == 1)
    cells = state.select("product", F.date_from_unix_date("first").alias("cohort_day"), F.explode(periods).alias("period"))
    counts = cells.groupBy("product", "cohort_day", "period").agg(F.count(F.lit(1)).alias("users"))
    # At most eight rows for each cohort, one of them for the first day.
    size = F.max(F.when(F.col("period") == 0, F.col("users"))).over(Window.partitionBy("product", "cohort_day"))
    return counts.withColumn("cohort_size", size).withColumn("rate", round_half_even(F.col("users") / F.col("cohort_size"), 3)).select(*COLUMNS)


def retention_stream(spark: SparkSession, events: DataFrame, work_dir: str, interval: str | None = None) -> StreamingQuery:
    """Maintain the retention table in ``work_dir``/sink; read it with :func:`read_retention`."""
    held_after = lambda batch_id: f"{work_dir}/state/{batch_id % 2}"

    def process(batch: DataFrame, batch_id: int) -> None:
        # Batches are numbered without gaps.
        before = spark.read.schema(STATE).parquet(held_after(batch_id - 1)) if batch_id else None
        next_state(batch, before).write.mode("overwrite").parquet(held_after(batch_id))
        table = retention_table(spark.read.schema(STATE).parquet(held_after(batch_id)))
        table.coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/sink/batch_id={batch_id}")

    return (
        events.select("product", "user_id", "time")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(**trigger_of(interval))
        .start()
    )


def read_retention(spark: SparkSession, work_dir: str) -> DataFrame:
    """(product, cohort_day, period, users, cohort_size, rate) after the latest finished batch."""
    tables = spark.read.schema(f"{SCHEMA}, batch_id long").parquet(f"{work_dir}/sink")
    latest = tables.agg(F.max("batch_id")).first()[0]
    return tables.where(F.col("batch_id") == F.lit(latest)).select(*COLUMNS)
