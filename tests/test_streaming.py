"""Streaming jobs: results after restarts equal the batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.timefn import ts_literal
from feedpulse.operators import cohorts as cohort_ops
from feedpulse.plans import hourly
from feedpulse.plans.loading import read_clean_events, unified_events, unified_feed
from feedpulse.sources.tables import read_tables, valid
from feedpulse.streaming import ingest, metrics, sources
from tests.conftest import rows_equal


def land_pieces(spark, table_path, schema, landing, pieces, total=3):
    """Append load-time thirds of a table to a landing folder, oldest first."""
    df = spark.read.schema(schema).parquet(table_path)
    lo, hi = df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    span = (hi - lo).total_seconds()
    piece = F.least(F.greatest(F.floor(F.timestamp_diff("SECOND", ts_literal(lo), F.col("loaded_at")) * total / F.lit(span)), F.lit(0)),
                    F.lit(total - 1))
    for k in pieces:
        df.where(piece == k).write.mode("append").parquet(landing)


def staged(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root, f"{root}/feed", f"{root}/messages"


def two_runs(spark, sf0001, root, feed_dir, msg_dir, run):
    land_pieces(spark, f"{sf0001}/feed_actions.parquet", schemas.FEED_ACTIONS, feed_dir, [0, 1])
    land_pieces(spark, f"{sf0001}/message_actions.parquet", schemas.MESSAGE_ACTIONS, msg_dir, [0, 1])
    run()
    land_pieces(spark, f"{sf0001}/feed_actions.parquet", schemas.FEED_ACTIONS, feed_dir, [2])
    land_pieces(spark, f"{sf0001}/message_actions.parquet", schemas.MESSAGE_ACTIONS, msg_dir, [2])
    run()


def test_hourly_summary_stream_survives_a_restart(spark, sf0001):
    root, feed_dir, msg_dir = staged(spark, sf0001)
    work = f"{root}/work"

    def run():
        events = sources.event_stream(spark, feed_dir, msg_dir)
        metrics.hourly_summary_stream(spark, events, work).awaitTermination()

    two_runs(spark, sf0001, root, feed_dir, msg_dir, run)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.HOURLY_SUMMARY.fields)
    got = metrics.read_hourly_sink(spark, work, schema, [f.name for f in schemas.HOURLY_SUMMARY.fields])
    want = hourly.hourly_summary_history(spark, sf0001)
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_replayed_batch_replaces_its_state(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = metrics.StateTable(spark, f"{root}/state", metrics.FEED_STATE)
    t = read_tables(spark, sf0001)
    partial = metrics.feed_partials(unified_events(valid(t.feed), valid(t.messages)))
    state.write(partial, 0)
    once = state.read().count()
    state.write(partial, 0)
    assert state.read().count() == once
    assert sorted(state.dates_of(0)) == sorted(r.event_date for r in partial.select("event_date").distinct().collect())


def test_state_has_one_file_per_date_of_a_small_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = metrics.StateTable(spark, f"{root}/state", metrics.FEED_STATE)
    feed = valid(read_tables(spark, sf0001).feed)
    partial = metrics.feed_partials(unified_feed(feed)).repartition(8)
    state.write(partial, 0)
    assert len(state.read().inputFiles()) == len(state.dates_of(0))
    rows_equal([tuple(r) for r in state.read().drop("batch_id").select(partial.columns).collect()], [tuple(r) for r in partial.collect()])


def test_ingest_and_first_seen_streams(spark, sf0001):
    root, feed_dir, msg_dir = staged(spark, sf0001)

    def run():
        events = sources.event_stream(spark, feed_dir, msg_dir)
        ingest.run_ingest(events, f"{root}/clean", f"{root}/quarantine", f"{root}/ck")
        metrics.first_seen_stream(sources.event_stream(spark, feed_dir, msg_dir), f"{root}/first").awaitTermination()

    two_runs(spark, sf0001, root, feed_dir, msg_dir, run)
    t = read_tables(spark, sf0001)
    rows_equal([tuple(r) for r in read_clean_events(spark, f"{root}/clean").collect()],
               [tuple(r) for r in unified_events(valid(t.feed), valid(t.messages)).collect()])
    rejected = spark.read.parquet(f"{root}/quarantine").count()
    assert rejected == t.feed.count() + t.messages.count() - valid(t.feed).count() - valid(t.messages).count()
    activity = cohort_ops.product_activity(valid(t.feed), valid(t.messages))
    want = activity.groupBy("product", "user_id").agg(F.min(F.to_date("time")).alias("first_day"))
    rows_equal([tuple(r) for r in metrics.read_first_seen(spark, f"{root}/first").collect()],
               [tuple(r) for r in want.collect()])


def test_day_grain_gives_the_same_sink(spark, sf0001):
    root, feed_dir, msg_dir = staged(spark, sf0001)

    def run():
        metrics.feed_hourly_stream(spark, sources.feed_events(spark, feed_dir), f"{root}/work", "day").awaitTermination()

    two_runs(spark, sf0001, root, feed_dir, msg_dir, run)
    cols = ["hour_start", "feed_users", "likes", "views", "ctr", "likes_per_user", "views_per_user"]
    schema = ("hour_start timestamp_ntz, feed_users bigint, likes bigint, views bigint, ctr double, "
              "likes_per_user double, views_per_user double")
    got = metrics.read_hourly_sink(spark, f"{root}/work", schema, cols)
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in hourly.feed_hourly_history(spark, sf0001).collect()])


def test_command_line_stream_once(spark, sf0001):
    from feedpulse.__main__ import main

    root, feed_dir, msg_dir = staged(spark, sf0001)
    land_pieces(spark, f"{sf0001}/feed_actions.parquet", schemas.FEED_ACTIONS, feed_dir, [0, 1, 2])
    land_pieces(spark, f"{sf0001}/message_actions.parquet", schemas.MESSAGE_ACTIONS, msg_dir, [0, 1, 2])
    main(["stream", "--feed-landing", feed_dir, "--message-landing", msg_dir, "--out", f"{root}/out", "--once"])
    t = read_tables(spark, sf0001)
    assert read_clean_events(spark, f"{root}/out/clean").count() == valid(t.feed).count() + valid(t.messages).count()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.HOURLY_SUMMARY.fields)
    got = metrics.read_hourly_sink(spark, f"{root}/out/hourly_summary", schema,
                                   [f.name for f in schemas.HOURLY_SUMMARY.fields])
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in hourly.hourly_summary_history(spark, sf0001).collect()])
