"""Maintained hourly and daily metrics over event streams.

Each micro-batch (1) aggregates its own rows to the finest grain the metric
needs -- (hour, user), (hour, sender, receiver) or (product, day, user) --
and writes that partial to a state table under partition (event_date,
batch_id) with dynamic overwrite; (2) re-aggregates the state of the clock
hours (or, at day grain, the dates) the batch touched; (3) overwrites just
those partitions of the sink.  A replayed batch rewrites the same state
partition, so nothing is counted twice; a late row updates its own hour
however late it comes.  The sink always holds the latest value of every hour
or day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.timefn import ts_literal
from feedpulse.operators import hourly
from feedpulse.streaming.sources import valid_events


def _overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def feed_partials(events: DataFrame) -> DataFrame:
    """Likes and views per (hour, user) of a batch's feed rows."""
    return hourly.feed_user_hours(events.where(F.col("product") == "feed")).withColumn(
        "event_date", F.to_date("hour_start")
    )


def message_partials(events: DataFrame) -> DataFrame:
    """Messages per (hour, sender, receiver) of a batch's message rows."""
    return hourly.sender_receiver_hours(events.where(F.col("product") == "messenger")).withColumn(
        "event_date", F.to_date("hour_start")
    )


def dau_partials(events: DataFrame) -> DataFrame:
    """Events per (product, day, user) of a batch's rows."""
    return events.groupBy("product", F.to_date("time").alias("event_date"), "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def feed_hourly_from_state(state: DataFrame) -> DataFrame:
    """Feed hourly metrics from accumulated (hour, user) partials."""
    user_hours = state.groupBy("hour_start", "user_id").agg(
        F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
    )
    return hourly.feed_hourly_from_user_hours(user_hours)


def message_hourly_from_state(state: DataFrame) -> DataFrame:
    """Messenger hourly metrics from accumulated (hour, sender, receiver) partials."""
    pairs = state.groupBy("hour_start", "user_id", "receiver_id").agg(
        F.sum("messages").cast("long").alias("messages")
    )
    return hourly.message_hourly_from_user_hours(hourly.message_user_hours_from_pairs(pairs))


def dau_from_state(state: DataFrame) -> DataFrame:
    """Daily active users and events from accumulated (product, day, user) partials."""
    per_user = state.groupBy("product", "event_date", "user_id").agg(F.sum("events").alias("events"))
    return per_user.groupBy("product", F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("dau"), F.sum("events").cast("long").alias("events")
    )


class StateTable:
    """Partial aggregates of a metric, one partition per (event_date, batch).

    ``slice_col`` names the unit a sink row depends on: the clock hour for
    hourly metrics, the day for daily ones.  A micro-batch recomputes only
    the slices it touched.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, slice_col: str = "hour_start"):
        self.spark, self.path, self.schema, self.slice_col = spark, path, schema, slice_col

    def write(self, partial: DataFrame, batch_id: int) -> None:
        # Together by date: otherwise every task writes a small file for every date.
        rows = partial.hint("rebalance", "event_date").sortWithinPartitions("event_date", self.slice_col)
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        _overwrite(rows, self.path, "event_date", "batch_id")

    def touched_by(self, batch_id: int) -> list[tuple]:
        """(event_date, slice) pairs present in one batch's partition."""
        # At most one pair per clock hour or day the batch's rows fall on.
        rows = self.read().where(F.col("batch_id") == batch_id).select("event_date", self.slice_col).distinct()
        return [tuple(r) for r in rows.collect()]

    def dates_of(self, batch_id: int) -> list:
        return sorted({d for d, _ in self.touched_by(batch_id)})

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, event_date date, batch_id bigint").parquet(self.path)

    def for_dates(self, dates: list) -> DataFrame:
        return self.read().where(F.col("event_date").isin(dates))

    def for_slices(self, touched: list[tuple]) -> DataFrame:
        """State rows of the touched slices only; whole dates are pruned by partition."""
        dates = sorted({d for d, _ in touched})
        slices = sorted({v for _, v in touched})
        literal = ts_literal if self.slice_col == "hour_start" else F.lit
        return self.for_dates(dates).where(F.col(self.slice_col).isin([literal(v) for v in slices]))


FEED_STATE = "hour_start timestamp_ntz, user_id bigint, likes bigint, views bigint"
MESSAGE_STATE = "hour_start timestamp_ntz, user_id bigint, receiver_id bigint, messages bigint"
DAU_STATE = "product string, user_id bigint, events bigint"

SINK_PARTITIONS = {"hour": ("event_date", "clock_hour"), "day": ("event_date",)}


def _hourly_sink(result: DataFrame) -> DataFrame:
    return result.withColumns({"event_date": F.to_date("hour_start"), "clock_hour": F.hour("hour_start")})


def trigger_of(interval: str | None) -> dict:
    """``availableNow`` (read what has landed, then stop) or a processing-time interval."""
    return {"availableNow": True} if interval is None else {"processingTime": interval}


def maintain(events: DataFrame, states: dict[str, tuple[StateTable, Callable[[DataFrame], DataFrame]]],
             compute: Callable[[dict[str, DataFrame]], DataFrame], sink_path: str, checkpoint_dir: str,
             grain: str = "hour", interval: str | None = None) -> StreamingQuery:
    """Start a stream that keeps ``sink_path`` equal to ``compute`` over all rows so far.

    With ``grain='hour'`` each micro-batch recomputes the clock hours its rows
    touched, from the partial state of those hours only, and overwrites just
    their sink partitions (event_date, clock_hour): a late row costs its own
    hour.  This suits live micro-batches, which touch a few hours.  With
    ``grain='day'`` whole touched dates are recomputed and the sink is
    partitioned by date only, which suits replays whose batches span weeks
    of event dates and would otherwise write thousands of tiny partitions.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = valid_events(batch)
        touched: set = set()
        for state, partial in states.values():
            state.write(partial(rows), batch_id)
            touched.update(state.touched_by(batch_id))
        if not touched:
            return
        pairs = sorted(touched)
        if grain == "hour":
            current = {name: state.for_slices(pairs) for name, (state, _) in states.items()}
        else:
            dates = sorted({d for d, _ in pairs})
            current = {name: state.for_dates(dates) for name, (state, _) in states.items()}
        _overwrite(compute(current), sink_path, *SINK_PARTITIONS[grain])

    # A batch is read as a whole for each state, so it holds only what they count.
    return (
        events.select("product", "user_id", "receiver_id", "action", "time")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_of(interval))
        .start()
    )


def feed_hourly_stream(spark: SparkSession, events: DataFrame, work_dir: str, grain: str = "hour",
                       interval: str | None = None) -> StreamingQuery:
    """Maintain feed hourly metrics in ``work_dir``/sink."""
    states = {"feed": (StateTable(spark, f"{work_dir}/state/feed", FEED_STATE), feed_partials)}
    return maintain(events, states, lambda s: _hourly_sink(feed_hourly_from_state(s["feed"])),
                    f"{work_dir}/sink", f"{work_dir}/checkpoint", grain, interval)


def message_hourly_stream(spark: SparkSession, events: DataFrame, work_dir: str,
                          grain: str = "hour", interval: str | None = None) -> StreamingQuery:
    """Maintain messenger hourly metrics in ``work_dir``/sink."""
    states = {"messages": (StateTable(spark, f"{work_dir}/state/messages", MESSAGE_STATE), message_partials)}
    return maintain(events, states, lambda s: _hourly_sink(message_hourly_from_state(s["messages"])),
                    f"{work_dir}/sink", f"{work_dir}/checkpoint", grain, interval)


def hourly_summary_stream(spark: SparkSession, events: DataFrame, work_dir: str,
                          grain: str = "hour", interval: str | None = None) -> StreamingQuery:
    """Maintain the joined hourly summary of both products in ``work_dir``/sink."""
    states = {
        "feed": (StateTable(spark, f"{work_dir}/state/feed", FEED_STATE), feed_partials),
        "messages": (StateTable(spark, f"{work_dir}/state/messages", MESSAGE_STATE), message_partials),
    }

    def compute(s: dict[str, DataFrame]) -> DataFrame:
        joined = hourly.join_products(feed_hourly_from_state(s["feed"]), message_hourly_from_state(s["messages"]))
        return _hourly_sink(joined)

    return maintain(events, states, compute, f"{work_dir}/sink", f"{work_dir}/checkpoint", grain, interval)


def daily_active_users_stream(spark: SparkSession, events: DataFrame, work_dir: str,
                              interval: str | None = None) -> StreamingQuery:
    """Maintain exact daily active users per product in ``work_dir``/sink."""
    states = {"dau": (StateTable(spark, f"{work_dir}/state/dau", DAU_STATE, slice_col="event_date"), dau_partials)}

    def compute(s: dict[str, DataFrame]) -> DataFrame:
        return dau_from_state(s["dau"]).withColumn("event_date", F.col("day"))

    return maintain(events, states, compute, f"{work_dir}/sink", f"{work_dir}/checkpoint", "day", interval)


def first_seen_stream(events: DataFrame, work_dir: str, interval: str | None = None) -> StreamingQuery:
    """Maintain each user's first active day per product in Spark's state store.

    The aggregation emits, per micro-batch, the users whose minimum changed;
    they are written to a changelog partition of that batch (replaced if the
    batch is replayed), and the current value is the minimum over the log.
    """
    firsts = valid_events(events).groupBy("product", "user_id").agg(F.min(F.to_date("time")).alias("first_day"))

    def process(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{work_dir}/sink", "batch_id")

    return (
        firsts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(**trigger_of(interval))
        .start()
    )


def read_hourly_sink(spark: SparkSession, work_dir: str, schema: str, columns: list[str]) -> DataFrame:
    """The maintained rows of a sink, in the given columns."""
    return spark.read.schema(schema).parquet(f"{work_dir}/sink").select(*columns)


def read_first_seen(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current first-seen day per product and user: the minimum over the changelog."""
    log = spark.read.schema("product string, user_id bigint, first_day date, batch_id bigint").parquet(
        f"{work_dir}/sink"
    )
    return log.groupBy("product", "user_id").agg(F.min("first_day").alias("first_day"))
