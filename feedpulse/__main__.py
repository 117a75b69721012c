"""Command line: run the daily report, a backfill or a clean load.

    spark-submit -m feedpulse report   --data DIR --table PATH [--date D] [--as-of TS] [--first-seen PATH]
    spark-submit -m feedpulse schedule --data DIR --out PATH [--first-run D]
    spark-submit -m feedpulse backfill --data DIR --table PATH [--dates-per-job N] [--resume]
    spark-submit -m feedpulse load     --data DIR --out PATH
    spark-submit -m feedpulse stream   --feed-landing DIR --message-landing DIR --out PATH [--interval 5m | --once]

(or ``python -m feedpulse ...`` for a local session).  A scheduler only has
to call ``report`` once a day, which reports on yesterday; reruns replace their date, and a stopped
backfill continues with ``--resume``.  ``schedule``, called every morning, also keeps the events as each
report saw them, and makes up for mornings that were missed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedpulse.config import as_date, yesterday
from feedpulse.plans import loading, report, schedule
from feedpulse.sources.tables import read_tables
from feedpulse.streaming import ingest, metrics, sources


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="feedpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="build and write the report of one date")
    r.add_argument("--data", required=True)
    r.add_argument("--table", required=True)
    r.add_argument("--date")
    r.add_argument("--as-of")
    r.add_argument("--first-seen", help="maintained table of (product, user_id, first_day)")
    sc = sub.add_parser("schedule", help="take in new events and publish every report that is due")
    sc.add_argument("--data", required=True)
    sc.add_argument("--out", required=True)
    sc.add_argument("--first-run", help="day of the first run, if there was none yet (default: the latest one due)")
    b = sub.add_parser("backfill", help="write the report of every requested date")
    b.add_argument("--data", required=True)
    b.add_argument("--table", required=True)
    b.add_argument("--dates-per-job", type=int, default=0)
    b.add_argument("--resume", action="store_true")
    ld = sub.add_parser("load", help="write clean date-partitioned event tables")
    ld.add_argument("--data", required=True)
    ld.add_argument("--out", required=True)
    st = sub.add_parser("stream", help="ingest landing folders and maintain the hourly summary")
    st.add_argument("--feed-landing", required=True)
    st.add_argument("--message-landing", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--interval", default="5 minutes")
    st.add_argument("--once", action="store_true", help="read what has landed, then stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"feedpulse-{args.command}").getOrCreate()
    if args.command == "report":
        first_seen = spark.read.parquet(args.first_seen) if args.first_seen else None
        rows = report.run_daily_report(spark, args.data, args.table, args.date or yesterday(), args.as_of, first_seen)
        print(f"wrote {rows.count()} report rows")
    elif args.command == "schedule":
        first = as_date(args.first_run) if args.first_run else None
        print(f"published {len(schedule.run_due(spark, args.data, args.out, first=first))} reports")
    elif args.command == "backfill":
        rows = report.run_backfill(spark, args.data, args.table, args.dates_per_job, args.resume)
        print(f"report table holds {rows.count()} rows")
    elif args.command == "stream":
        interval = None if args.once else args.interval
        events = sources.event_stream(spark, args.feed_landing, args.message_landing)
        queries = ingest.start_ingest(events, f"{args.out}/clean", f"{args.out}/quarantine",
                                      f"{args.out}/checkpoints/ingest", interval)
        summary_events = sources.event_stream(spark, args.feed_landing, args.message_landing)
        queries.append(metrics.hourly_summary_stream(spark, summary_events, f"{args.out}/hourly_summary",
                                                     interval=interval))
        # Whichever stream ends first is seen; a failed one ends the command.
        while any(q.isActive for q in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
        for q in queries:
            q.awaitTermination()
    else:
        t = read_tables(spark, args.data)
        loading.load_table(t.feed, f"{args.out}/feed_actions.parquet", f"{args.out}/quarantine/feed_actions")
        loading.load_table(t.messages, f"{args.out}/message_actions.parquet",
                           f"{args.out}/quarantine/message_actions")
        t.runs.write.mode("overwrite").parquet(f"{args.out}/report_runs.parquet")
        print(f"clean tables written to {args.out}")


if __name__ == "__main__":
    main()
