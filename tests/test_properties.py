"""Properties: brute-force equality on generated rows, invariance, multi-date = single-date."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict
from fractions import Fraction

import numpy as np

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.timefn import ts_literal
from feedpulse.operators import cohorts as cohort_ops
from feedpulse.operators import hourly as hourly_ops
from feedpulse.operators import kpis as kpi_ops
from feedpulse.operators.runs import resolve_report_runs
from feedpulse.plans import cohorts, comparison
from tests.conftest import rows_equal

BASE = dt.datetime(2024, 3, 25)
ACTIONS = ["view", "like", "View", " like", "share", None, ""]

feed_row = st.tuples(
    st.integers(1, 6),
    st.integers(0, 7 * 24 * 60 - 1),
    st.sampled_from(ACTIONS),
)
msg_row = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(1, 8)), st.integers(0, 3 * 24 * 60 - 1))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _feed_df(spark, rows):
    data = [(u, 1, a, BASE + dt.timedelta(minutes=m), "iOS", "ads", BASE) for u, m, a in rows]
    return spark.createDataFrame(data, schemas.FEED_ACTIONS)


def _trunc2(a, b):
    import math
    return None if b == 0 else math.floor(a / b * 100) / 100


@SETTINGS
@given(st.lists(feed_row, min_size=1, max_size=40))
def test_feed_hourly_equals_brute_force(spark, rows):
    got = hourly_ops.feed_hourly(_feed_df(spark, rows)).collect()
    users, likes, views = defaultdict(set), defaultdict(int), defaultdict(int)
    for u, m, a in rows:
        t = BASE + dt.timedelta(minutes=m)
        h = t.replace(minute=0, second=0, microsecond=0)
        users[h].add(u)
        likes[h] += a == "like"
        views[h] += a == "view"
    want = [(h, len(users[h]), likes[h], views[h], _trunc2(likes[h], views[h]),
             _trunc2(likes[h], len(users[h])), _trunc2(views[h], len(users[h]))) for h in users]
    rows_equal([tuple(r) for r in got], want)


@SETTINGS
@given(st.lists(msg_row, min_size=1, max_size=40))
def test_message_hourly_equals_brute_force(spark, rows):
    data = [(u, r, BASE + dt.timedelta(minutes=m), "iOS", "ads", BASE) for u, r, m in rows]
    got = hourly_ops.message_hourly(spark.createDataFrame(data, schemas.MESSAGE_ACTIONS)).collect()
    senders, messages, pairs = defaultdict(set), defaultdict(int), defaultdict(set)
    for u, r, m in rows:
        h = (BASE + dt.timedelta(minutes=m)).replace(minute=0)
        senders[h].add(u)
        if r is not None:
            messages[h] += 1
            pairs[h].add((u, r))
    want = [(h, len(senders[h]), messages[h], len(pairs[h]), _trunc2(messages[h], len(senders[h])),
             _trunc2(len(pairs[h]), len(senders[h]))) for h in senders]
    rows_equal([tuple(r) for r in got], want)


@SETTINGS
@given(st.lists(feed_row, min_size=1, max_size=40))
def test_cohorts_equal_brute_force_and_ignore_copies(spark, rows):
    d = dt.date(2024, 3, 29)
    as_of = dt.datetime(2024, 3, 30, 11)
    feed = _feed_df(spark, rows)
    runs = spark.createDataFrame([(d, as_of)], "report_date date, as_of timestamp_ntz")

    def run(df):
        return cohort_ops.cohort_counts(cohort_ops.feed_activity(df.where(F.col("time") < ts_literal(as_of))), runs, "feed")

    got = [tuple(r) for r in run(feed).collect()]
    doubled = [tuple(r) for r in run(feed.unionByName(feed).repartition(5)).collect()]
    first, days = {}, defaultdict(set)
    for u, m, _ in rows:
        t = BASE + dt.timedelta(minutes=m)
        if t < as_of:
            first[u] = min(first.get(u, t.date()), t.date())
            days[u].add(t.date())
    counts = defaultdict(int)
    for u, c in first.items():
        if d - dt.timedelta(days=6) <= c <= d:
            for day in days[u]:
                counts[(c, day)] += 1
    want = [(d, "feed", c, day, (day - c).days, n) for (c, day), n in counts.items()]
    rows_equal(got, want)
    rows_equal(doubled, want)


def test_comparison_range_equals_single_dates(spark, sf001):
    rng = comparison.kpi_comparison_range(spark, sf001)
    for d in (dt.date(2026, 10, 31), dt.date(2026, 9, 30)):
        one = comparison.feed_kpis(spark, sf001, d).unionByName(comparison.messenger_kpis(spark, sf001, d))
        rows_equal([tuple(r) for r in rng.where(F.col("report_date") == d).collect()],
                   [tuple(r) for r in one.collect()])


def test_cohort_range_equals_single_dates(spark, sf001):
    runs = resolve_report_runs(spark.read.parquet(f"{sf001}/report_runs.parquet")).collect()
    rng = cohorts.cohort_range(spark, sf001)
    for r in runs[:: max(1, len(runs) // 4)]:
        one = cohorts.retention(spark, sf001, r.report_date, r.as_of)
        rows_equal([tuple(x) for x in rng.where(F.col("report_date") == r.report_date).collect()],
                   [tuple(x) for x in one.collect()])


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("feed_actions", "message_actions", "report_runs"):
        spark.read.parquet(f"{sf001}/{t}.parquet").repartition(13).write.parquet(f"{folder}/{t}.parquet")
    for job in (comparison.kpi_text, cohorts.retention_matrix):
        rows_equal([tuple(r) for r in job(spark, folder).collect()], [tuple(r) for r in job(spark, sf001).collect()])


def test_estimated_daily_users_stay_within_the_stated_error(spark, sf001):
    from feedpulse.plans import daily

    exact = {r.day: r for r in daily.daily_kpis(spark, sf001).collect()}
    approx = {r.day: r for r in daily.approx_daily_kpis(spark, sf001).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[d].dau - exact[d].dau) / exact[d].dau for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all((approx[d].views, approx[d].likes, approx[d].ctr) == (exact[d].views, exact[d].likes, exact[d].ctr)
               for d in exact)


def test_cohorts_from_a_maintained_first_seen_table(spark, sf001):
    from feedpulse.operators import cohorts as ops
    from feedpulse.plans.cohorts import cohorts_for_date
    from feedpulse.sources.tables import read_tables, valid

    t = read_tables(spark, sf001)
    d, cutoff = dt.date(2026, 10, 31), dt.datetime(2026, 11, 1, 11)
    maintained = ops.first_seen(ops.feed_activity(valid(t.feed)))
    got = cohorts_for_date(t, spark, "feed", d, cutoff, first_seen=maintained)
    want = cohorts.feed_cohorts(spark, sf001, d, cutoff)
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_one_pass_restatement_equals_two_summaries(spark, odd_dir):
    from feedpulse.operators import audits
    from feedpulse.plans import hourly

    d = dt.date(2026, 10, 31)
    for cutoff in (dt.datetime(2026, 11, 1, 11), dt.datetime(2026, 10, 31, 12), dt.datetime(2026, 11, 3)):
        two = audits.hourly_restatement(
            hourly.summary_for_day(spark, odd_dir, d), hourly.summary_for_day(spark, odd_dir, d, loaded_before=cutoff)
        )
        one = hourly.hourly_restatement(spark, odd_dir, d, cutoff)
        rows_equal([tuple(r) for r in one.collect()], [tuple(r) for r in two.collect()])


two_decimal = st.one_of(st.none(), st.integers(0, 400).map(lambda k: k / 100))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), two_decimal, two_decimal, two_decimal), min_size=0, max_size=12,
                unique_by=lambda r: r[0]))
def test_kpi_means_and_changes_equal_exact_fractions(spark, rows):
    d = dt.date(2026, 10, 31)
    data = [(d, h, c, w, m) for h, c, w, m in rows]
    compare = spark.createDataFrame(data, "report_date date, hour int, ctr_current double, ctr_week double, ctr_month double")
    for col in ("feed_users", "likes_per_user", "views_per_user"):
        for p in ("current", "week", "month"):
            compare = compare.withColumn(f"{col}_{p}", F.lit(None).cast("double"))
    dates = spark.createDataFrame([(d,)], "report_date date")
    got = {r.metric: r for r in kpi_ops.kpis(compare, dates, "feed").collect()}["ctr"]

    def mean(values):
        vals = [Fraction(round(v * 100), 100) for v in values if v is not None]
        return sum(vals) / len(vals) if vals else None

    cur, week, month = (mean([r[i] for r in rows]) for i in (1, 2, 3))
    # Double precision decides ties: 2.175 lies below its decimal value.
    value = None if cur is None else float(np.rint(float(cur) * 100) / 100) + 0.0

    def pct(base):
        if value is None or base is None or base == 0:
            return None
        x = (value - float(base)) / float(base) * 100
        return float(np.rint(x * 100) / 100) + 0.0

    assert got.aligned_hours == len(rows)
    assert got.value == value
    for g, w in ((got.week_value, week), (got.month_value, month)):
        assert (g is None and w is None) or abs(g - float(w)) < 1e-12
    assert got.pct_week == pct(week) or abs(got.pct_week - pct(week)) < 1e-9
    assert got.pct_month == pct(month) or abs(got.pct_month - pct(month)) < 1e-9


def test_invariants_of_rates_and_counts(spark, sf001):
    from feedpulse.plans import hourly

    r = cohorts.retention(spark, sf001)
    assert r.where("period = 0 AND rate != 1.0").count() == 0
    assert r.where("rate <= 0 OR rate > 1 OR rate IS NULL").count() == 0
    assert r.where("users > cohort_size").count() == 0
    m = hourly.message_hourly_history(spark, sf001)
    assert m.where("pairs > messages").count() == 0
    s = hourly.hourly_summary_history(spark, sf001)
    assert s.where("senders < 1 OR feed_users < 1 OR messages < pairs").count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from feedpulse.plans import hourly, loading

    jobs = (hourly.hourly_summary_history, cohorts.cohort_range, loading.tsv_round_trip)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "America/New_York", "Australia/Sydney"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [[tuple(r) for r in job(spark, sf001).collect()] for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for other in ("America/New_York", "Australia/Sydney"):
        for a, b in zip(results["UTC"], results[other]):
            rows_equal(a, b, rel=0.0)


def test_cohorts_from_a_first_day_table(spark, sf001):
    from feedpulse.plans.cohorts import cohorts_for_date
    from feedpulse.sources.tables import read_tables, valid

    t = read_tables(spark, sf001)
    activity = cohort_ops.product_activity(valid(t.feed), valid(t.messages))
    first_days = activity.groupBy("product", "user_id").agg(F.min(F.to_date("time")).alias("first_day"))
    for d, cutoff in ((dt.date(2026, 10, 31), dt.datetime(2026, 11, 1, 11)), (dt.date(2026, 9, 8), dt.datetime(2026, 9, 14, 5))):
        for product in ("feed", "messenger"):
            got = cohorts_for_date(t, spark, product, d, cutoff, first_seen=first_days.where(F.col("product") == product))
            want = cohorts_for_date(t, spark, product, d, cutoff)
            rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
