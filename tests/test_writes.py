"""Jobs that write: the report table, clean event tables and TSV exports."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import comparison, cohorts, hourly, loading, report
from feedpulse.plans.report import run_backfill, run_daily_report
from tests.conftest import rows_equal

D = dt.date(2026, 10, 31)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_report_bundle_has_six_ordered_parts(spark, sf001):
    rows = report.report_bundle(spark, sf001).orderBy("position").collect()
    assert [(r.position, r.product, r.kind) for r in rows] == [
        (1, "feed", "chart"), (2, "feed", "text"), (3, "messenger", "chart"),
        (4, "messenger", "text"), (5, "feed", "heatmap"), (6, "messenger", "heatmap"),
    ]
    texts = {r.product: r.text for r in comparison.kpi_text(spark, sf001).collect()}
    assert rows[1].payload == texts["feed"] and rows[3].payload == texts["messenger"]
    points = json.loads(rows[0].payload)
    series = comparison.chart_series(spark, sf001).where("product = 'feed'")
    assert len(points) == series.count()
    assert {(p["metric"], p["series"], p["hour"]) for p in points} == {
        (r.metric, r.series, r.hour) for r in series.collect()
    }
    cells = json.loads(rows[4].payload)
    want = cohorts.heatmap_cells(spark, sf001).where("product = 'feed'").count()
    assert len(cells) == want


def test_report_for_a_date_without_data_keeps_six_rows(spark, sf001):
    rows = report.report_bundle(spark, sf001, dt.date(2020, 1, 1)).orderBy("position").collect()
    assert len(rows) == 6
    assert rows[0].payload == "[]" and rows[4].payload == "[]"
    assert rows[1].payload.startswith("Feed users per hour: n/a;")


def test_daily_report_rerun_replaces_only_its_date(spark, sf001):
    table = f"{scratch()}/report"
    run_daily_report(spark, sf001, table, D)
    run_daily_report(spark, sf001, table, D - dt.timedelta(days=1))
    first = {r.position: r.payload for r in report.read_report(spark, table).where(F.col("report_date") == D).collect()}
    run_daily_report(spark, sf001, table, D)
    written = report.read_report(spark, table)
    assert written.count() == 12
    assert written.groupBy("report_date").count().where("count != 6").count() == 0
    again = {r.position: r.payload for r in written.where(F.col("report_date") == D).collect()}
    assert again == first


def test_backfill_in_groups_resumes_and_equals_one_plan(spark, sf001, monkeypatch):
    whole = f"{scratch()}/report"
    run_backfill(spark, sf001, whole)
    grouped = f"{scratch()}/report"
    write = report.write_report

    def stop_after_first(parts, path):
        if spark.read.parquet(path).isEmpty() if loading.path_exists(spark, path) else True:
            return write(parts, path)
        raise InterruptedError

    monkeypatch.setattr(report, "write_report", stop_after_first)
    with pytest.raises(InterruptedError):
        run_backfill(spark, sf001, grouped, dates_per_job=25)
    monkeypatch.undo()
    partial = report.read_report(spark, grouped).select("report_date").distinct().count()
    assert partial == 25
    run_backfill(spark, sf001, grouped, dates_per_job=25, resume=True)
    a = report.read_report(spark, whole)
    b = report.read_report(spark, grouped)
    dates = spark.read.parquet(f"{sf001}/report_runs.parquet").select("report_date").distinct().count()
    assert a.count() == 6 * dates
    rows_equal([tuple(r) for r in b.collect()], [tuple(r) for r in a.collect()])


def test_backfill_date_equals_single_date_report(spark, sf001):
    table = f"{scratch()}/report"
    run_backfill(spark, sf001, table)
    one = report.report_bundle(spark, sf001, dt.date(2026, 10, 15))
    got = report.read_report(spark, table).where(F.col("report_date") == dt.date(2026, 10, 15))
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in one.collect()])


def test_load_feed_actions_keeps_every_row(spark, sf001):
    out = scratch()
    clean = loading.load_feed_actions(spark, sf001, out).count()
    raw = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean + quarantine.count() == raw.count()
    assert quarantine.where("user_id IS NOT NULL AND time IS NOT NULL").count() == 0
    loading.load_feed_actions(spark, sf001, out)
    assert spark.read.parquet(f"{out}/clean").count() == clean


def test_incremental_load_takes_rows_that_arrive_in_a_logged_interval(spark, sf001):
    out, week = scratch(), dt.timedelta(days=60)
    t = loading.read_tables(spark, sf001)
    early = F.col("loaded_at") < F.lit("2026-10-20 00:00:00").cast("timestamp_ntz")
    load = lambda feed, messages: loading.run_incremental_load(spark, feed, messages, f"{out}/clean", f"{out}/quarantine", batch=week)
    assert load(t.feed.where(early), t.messages.where(early)) > 0
    assert load(t.feed, t.messages) > 0
    assert load(t.feed, t.messages) == 0
    got = loading.read_clean_events(spark, f"{out}/clean")
    want = loading.unified_events(loading.valid(t.feed), loading.valid(t.messages))
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_incremental_load_rewrites_a_batch_that_was_not_logged(spark, sf001, monkeypatch):
    out = scratch()
    t = loading.read_tables(spark, sf001)
    load = lambda: loading.run_incremental_load(spark, t.feed, t.messages, f"{out}/clean", f"{out}/quarantine", batch=dt.timedelta(days=30))
    load()
    before = loading.read_clean_events(spark, f"{out}/clean").count()
    # As if every run so far had stopped before logging.
    monkeypatch.setattr(loading, "committed_batches", lambda *_: {})
    load()
    assert loading.read_clean_events(spark, f"{out}/clean").count() == before


def test_deduplicated_events_stand_once(spark, sf001):
    table = f"{scratch()}/events"
    once = loading.deduplicated_events(spark, sf001, table)
    t = loading.read_tables(spark, sf001)
    assert once.agg(F.sum("deliveries")).first()[0] == loading.valid(t.feed).count() + loading.valid(t.messages).count()
    first = sorted(map(str, once.collect()))
    assert sorted(map(str, loading.deduplicated(once).collect())) == first
    assert sorted(map(str, loading.deduplicated_events(spark, sf001, table).collect())) == first


def test_deduplicated_events_take_up_late_deliveries(spark, sf001):
    table, t, since = f"{scratch()}/events", loading.read_tables(spark, sf001), dt.datetime(2026, 10, 20)
    events = loading.unified_events(loading.valid(t.feed), loading.valid(t.messages))
    loading.write_deduplicated(events.where(F.col("loaded_at") < loading.ts_literal(since)), table)
    for _ in range(2):
        loading.write_deduplicated(events, table, since=since)
    got = loading.read_deduplicated(spark, table)
    assert sorted(map(str, got.collect())) == sorted(map(str, loading.deduplicated(events).collect()))


def test_jobs_on_empty_tables_return_their_columns(spark, tmp_path):
    from tests.fixtures import write_tables

    data = write_tables(spark, str(tmp_path / "data"), [], [])
    assert report.daily_report_backfill(spark, data).count() == 0
    assert loading.incremental_event_load(spark, data).count() == 0
    assert loading.deduplicated_events(spark, data).count() == 0


def test_daily_report_with_a_maintained_first_seen_table(spark, sf001):
    firsts = cohorts.user_first_seen(spark, sf001, as_of="2026-12-01 00:00:00").select("product", "user_id", "first_day")
    got = run_daily_report(spark, sf001, f"{scratch()}/report", D, first_seen=firsts)
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in report.report_bundle(spark, sf001, D).collect()])


def test_full_load_takes_repaired_rows_out_of_quarantine(spark, sf001):
    out = scratch()
    feed = loading.read_tables(spark, sf001).feed
    loading.load_table(feed, f"{out}/clean", f"{out}/quarantine")
    assert not spark.read.parquet(f"{out}/quarantine").isEmpty()
    repaired = feed.withColumn("user_id", F.coalesce("user_id", F.lit(1))).withColumn("time", F.coalesce("time", "loaded_at"))
    loading.load_table(repaired, f"{out}/clean", f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/clean").count() == feed.count()
    assert spark.read.schema("user_id long, reason string").parquet(f"{out}/quarantine").isEmpty()


def test_resumed_backfill_holds_the_effective_cutoff(spark, tmp_path, sf001):
    from feedpulse.sources.tables import read_tables

    d, table, data = dt.date(2026, 10, 15), f"{scratch()}/report", tmp_path / "data"
    t = read_tables(spark, sf001)
    t.feed.write.parquet(f"{data}/feed_actions.parquet")
    t.messages.write.parquet(f"{data}/message_actions.parquet")
    early, late = dt.datetime(2026, 10, 16, 1), dt.datetime(2026, 10, 20, 11)
    payloads = []
    for k, cutoff in enumerate((early, late, early)):
        runs = spark.createDataFrame([(k, d, cutoff, cutoff)], "run_id long, report_date date, as_of timestamp_ntz, requested_at timestamp_ntz")
        runs.write.mode("overwrite").parquet(f"{data}/report_runs.parquet")
        run_backfill(spark, str(data), table, resume=True)
        payloads.append(sorted((r.position, r.payload) for r in report.read_report(spark, table).collect()))
    assert payloads[0] == payloads[2]
    run_daily_report(spark, str(data), table, d, late)
    run_backfill(spark, str(data), table, resume=True)
    assert sorted((r.position, r.payload) for r in report.read_report(spark, table).collect()) == payloads[0]


def test_tsv_round_trip_is_exact(spark, sf001):
    back = loading.tsv_round_trip(spark, sf001, out_dir=f"{scratch()}/tsv")
    want = hourly.hourly_summary_yesterday(spark, sf001)
    assert back.schema == want.schema or back.columns == want.columns
    rows_equal([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()], rel=0.0)
    assert back.where("ctr IS NULL").count() == want.where("ctr IS NULL").count()


def test_tsv_round_trip_cohorts(spark, sf001):
    back = loading.tsv_round_trip_cohorts(spark, sf001, out_dir=f"{scratch()}/tsv")
    want = cohorts.both_cohorts(spark, sf001)
    assert [f.dataType for f in back.schema] == [f.dataType for f in want.schema]
    rows_equal([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])


def test_jobs_on_clean_partitioned_tables_prune_and_agree(spark, sf001):
    folder = scratch()
    t = loading.read_tables(spark, sf001)
    loading.load_table(t.feed, f"{folder}/feed_actions.parquet", f"{folder}/q_feed")
    loading.load_table(t.messages, f"{folder}/message_actions.parquet", f"{folder}/q_messages")
    t.runs.write.parquet(f"{folder}/report_runs.parquet")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    for job in (hourly.hourly_summary_yesterday, comparison.feed_kpis, cohorts.feed_cohorts, cohorts.retention):
        df = job(spark, folder)
        plan = df._jdf.queryExecution().explainString(mode)
        assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)
        rows_equal([tuple(r) for r in df.collect()], [tuple(r) for r in job(spark, sf001).collect()])
    rng = comparison.kpi_comparison_range(spark, folder)
    rows_equal([tuple(r) for r in rng.collect()],
               [tuple(r) for r in comparison.kpi_comparison_range(spark, sf001).collect()])


def test_command_line_load_report_and_backfill(spark, sf0001):
    from feedpulse.__main__ import main

    root = scratch()
    main(["load", "--data", sf0001, "--out", f"{root}/clean"])
    main(["report", "--data", f"{root}/clean", "--table", f"{root}/report", "--date", "2026-10-31"])
    main(["backfill", "--data", f"{root}/clean", "--table", f"{root}/report", "--dates-per-job", "40"])
    written = report.read_report(spark, f"{root}/report")
    dates = spark.read.parquet(f"{sf0001}/report_runs.parquet").select("report_date").distinct().count()
    assert written.count() == 6 * dates
    assert written.groupBy("report_date", "position").count().where("count > 1").count() == 0


def test_query_source_runs_a_callers_sql(spark, sf001):
    from feedpulse.plans import sql_jobs

    df = sql_jobs.query_source(
        spark, sf001, "SELECT count(*) AS n FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL"
    )
    assert df.first().n == loading.valid(loading.read_tables(spark, sf001).feed).count()
    day = sql_jobs.query_source(spark, sf001, day="2026-10-24")
    rows_equal([tuple(r) for r in day.collect()],
               [tuple(r) for r in hourly.hourly_summary_yesterday(spark, sf001, dt.date(2026, 10, 31) - dt.timedelta(days=7)).collect()])
