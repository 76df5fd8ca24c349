"""Command-line entry point for the jobs and queries, for use with spark-submit.

    python -m tidemark batch-report --archive '/archive/**' --table type_reports
    python -m tidemark stream-job --source /log --archive /archive --table orders --checkpoint /ck
    python -m tidemark query pane_summary --tables /data/tables --show 20
    python -m tidemark order-count --table orders
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tidemark.plans import jobs
from tidemark.plans import queries
from tidemark.plans import runs
from tidemark.streaming import jobs as stream_jobs
from tidemark.streaming import queries as stream_queries


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("batch-report", help="count archive lines per type and append the report")
    report.add_argument("--archive", required=True, help="glob of archive text files")
    report.add_argument("--table", required=True, help="existing report table")
    report.add_argument("--run-time", type=_instant, help="UTC instant of the run (default now)")
    stream = sub.add_parser("stream-job", help="archive the log in hourly panes and append ORDERs")
    stream.add_argument("--source", required=True, help="folder the message log lands in")
    stream.add_argument("--archive", required=True, help="pane archive folder")
    stream.add_argument("--table", required=True, help="existing orders table")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    stream.add_argument("--quarantine", help="folder for unreadable messages")
    stream.add_argument("--trigger", default="1 minute", help="processing-time interval or availableNow")
    count = sub.add_parser("order-count", help="count the orders table as it stands")
    count.add_argument("--table", required=True)
    query = sub.add_parser("query", help="run a named query over a folder of tables")
    query.add_argument("name")
    query.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    query.add_argument("--show", type=int, default=20, help="rows to print")
    query.add_argument("--out", help="write the result as Parquet to this folder instead")
    return parser


def _named(name: str):
    for module in (queries, runs, stream_queries):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark {args.command}").getOrCreate()
    if args.command == "batch-report":
        jobs.batch_report_job(spark, args.archive, args.table, args.run_time).show()
    elif args.command == "stream-job":
        query = stream_jobs.start_stream_job(spark, args.source, args.archive, args.table, args.checkpoint,
                                             quarantine_dir=args.quarantine, trigger=args.trigger)
        query.awaitTermination()
    elif args.command == "order-count":
        jobs.count_orders_table(spark, args.table).show()
    else:
        result = _named(args.name)(spark, args.tables)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
