"""Command-line entry: the cleaner, the day report and the live order monitor.

Run with ``spark-submit --py-files lessonlog.zip lessonlog/cli.py <command> ...``
or ``python -m lessonlog <command> ...`` where pyspark is installed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lessonlog", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("clean", help="clean a folder of raw log text into a new folder")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("--files", type=int, default=3, help="at most this many output files (0: keep partitions)")

    r = sub.add_parser("report", help="write one day's course report, replacing that day's report")
    r.add_argument("day", help="yyyyMMdd")
    src = r.add_mutually_exclusive_group(required=True)
    src.add_argument("--base", help="folder holding user_behavior.parquet")
    src.add_argument("--table", help="catalog name of the behaviour table")
    r.add_argument("--report-root", help="folder of report tables (with --base)")
    r.add_argument("--report-prefix", default="app_course_study_analysis", help="catalog report table prefix (with --table)")

    m = sub.add_parser("monitor", help="count orders per day and province from Kafka into the serving store")
    m.add_argument("--bootstrap", required=True)
    m.add_argument("--topic", default="user-behavior")
    m.add_argument("--ranges", required=True, help="Parquet path of the IP range table")
    m.add_argument("--store", required=True, help="folder of the serving store")
    m.add_argument("--checkpoint", required=True)
    m.add_argument("--trigger", default="15 seconds")
    m.add_argument("--tz", default="UTC")
    m.add_argument("--partitions", type=int, help="partition count of the topic, to start unlisted ones at the earliest offset")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lessonlog-{args.command}").getOrCreate()
    if args.command == "clean":
        from lessonlog.plans.logs import clean_event_log_files

        clean_event_log_files(spark, args.input, args.output, args.files or None)
    elif args.command == "report":
        from lessonlog.operators.engagement import course_study_counts, filter_day
        from lessonlog.plans.reports import check_day, write_course_report
        from lessonlog.sources.tables import overwrite_day_report, read_behavior_table, read_table

        check_day(args.day)
        if args.base:
            if not args.report_root:
                raise SystemExit("--report-root is needed with --base")
            write_course_report(read_table(spark, args.base, "user_behavior"), args.day, args.report_root)
        else:
            report = course_study_counts(filter_day(read_behavior_table(spark, args.table), args.day))
            overwrite_day_report(report, f"{args.report_prefix}_{args.day}")
    elif args.command == "monitor":
        from lessonlog.sources.messages import kafka_message_stream, starting_offsets_json
        from lessonlog.streaming.orders import monitor_orders, serving_store

        store = serving_store(spark, args.store)
        # Stored offsets where known, the earliest offset everywhere else; a
        # checkpoint, once it exists, takes precedence over both.
        starting = "earliest"
        if args.partitions and store.latest() is not None:
            starting = starting_offsets_json(store.read("offsets"), args.topic, list(range(args.partitions)))
        stream = kafka_message_stream(spark, args.bootstrap, args.topic, starting)
        query = monitor_orders(stream, spark.read.parquet(args.ranges), store, args.checkpoint, args.trigger, topic=args.topic, tz=args.tz)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
