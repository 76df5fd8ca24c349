"""Jobs that write, run whole over a folder of tables.

Each function runs a job of ``tidemark.plans.jobs`` against a new target under the
session's checkpoint folder and returns what the job wrote. A job that adds to or
replaces a table gets a copy of the stored one, so the folder's tables stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.orders import dedup_orders
from tidemark.plans import jobs
from tidemark.plans.rebuild import SEALED_LINES
from tidemark.sources.messages import publish_events
from tidemark.sources.tables import (
    ARCHIVE_LINES, BACKFILL, LIVE_ORDERS, MESSAGES, TYPE_REPORTS, read_table, scratch_path,
)
from tidemark.streaming import jobs as streams
from tidemark.streaming.pane_files import latest_lines
from tidemark.streaming.queries import message_source, run_to_end


def table_of(rows: DataFrame, label: str) -> str:
    """A new catalog table that holds `rows`."""
    spark = rows.sparkSession
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = f"{scratch_path(spark, label)}/table"
    rows.write.parquet(location)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return name


def archive_type_report(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Every line of the sealed archive counted per type: the rows appended to the report table."""
    table = table_of(read_table(spark, tables_dir, TYPE_REPORTS), "type_reports")
    return jobs.batch_report_job(spark, read_table(spark, tables_dir, SEALED_LINES), table, run_time)


def appended_pane_report(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The latest panes' records counted per type: the rows appended to the report table."""
    table = table_of(read_table(spark, tables_dir, TYPE_REPORTS), "type_reports")
    return jobs.latest_pane_report_job(spark, read_table(spark, tables_dir, ARCHIVE_LINES), table,
                                       scratch_path(spark, "report-quarantine"), run_time)


def upserted_reports(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The report table after the run hour's rows were replaced."""
    table = table_of(read_table(spark, tables_dir, TYPE_REPORTS), "type_reports")
    return jobs.report_upsert_job(spark, read_table(spark, tables_dir, ARCHIVE_LINES), table, run_time)


def deduplicated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of one row per order id, with its copies, after it was replaced."""
    orders = dedup_orders(read_table(spark, tables_dir, LIVE_ORDERS))
    return jobs.replace_table(orders, table_of(orders.limit(0), "unique_orders"))


def merged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table after the backfilled orders were merged into it."""
    table = table_of(read_table(spark, tables_dir, LIVE_ORDERS), "live_orders")
    return jobs.backfill_orders_merge_job(spark, table, read_table(spark, tables_dir, BACKFILL))


def merged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new typed events table after the backfill was merged into it."""
    backfill = read_table(spark, tables_dir, BACKFILL)
    return jobs.backfill_upsert_job(spark, table_of(backfill.limit(0), "typed_events"), backfill)


def exported_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill events as the lines of an archive of text files."""
    out = scratch_path(spark, "export")
    jobs.export_archive(read_table(spark, tables_dir, BACKFILL), out, spark.sparkContext.defaultParallelism)
    return spark.read.text(out)


def published_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill events as the messages appended to a log."""
    log = scratch_path(spark, "published")
    publish_events(read_table(spark, tables_dir, BACKFILL), log)
    return spark.read.parquet(log).select("data", "attributes")


def replayed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest panes' records as the messages appended to a log."""
    log = scratch_path(spark, "replayed")
    jobs.replay_archive_job(read_table(spark, tables_dir, ARCHIVE_LINES), log)
    return spark.read.parquet(log).select("data", "attributes")


def compacted_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines written to a compacted archive, with their numbers, which text files do not hold."""
    return jobs.compact_archive(read_table(spark, tables_dir, ARCHIVE_LINES), scratch_path(spark, "compacted"))


def archived_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders recomputed from the archive, as written."""
    out = scratch_path(spark, "archived-orders")
    jobs.orders_from_archive_job(read_table(spark, tables_dir, ARCHIVE_LINES), out)
    return spark.read.parquet(out)


def decoded_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed events written from the log; unusable messages go to a quarantine."""
    run = scratch_path(spark, "decoded-log")
    jobs.decode_log_job(read_table(spark, tables_dir, MESSAGES), f"{run}/events", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/events")


def decoded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed events written from the archive; invalid lines go to a quarantine."""
    run = scratch_path(spark, "decoded-lines")
    jobs.decode_archive_job(read_table(spark, tables_dir, ARCHIVE_LINES), f"{run}/events", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/events")


def deduplicated_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log written with one row per message id."""
    out = scratch_path(spark, "deduplicated-log")
    jobs.dedup_log_job(read_table(spark, tables_dir, MESSAGES), out)
    return spark.read.parquet(out)


def streamed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table that the stream job fills from the log, beside its archive."""
    run, table = scratch_path(spark, "stream-job"), table_of(spark.createDataFrame([], "id string, timestamp string"), "stream_orders")
    run_to_end(streams.start_stream_job(spark, message_source(tables_dir), f"{run}/archive", table, f"{run}/checkpoint", trigger="availableNow"))
    return spark.table(table)


def streamed_orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table that a stream fills from the log with each message id once."""
    rows = spark.createDataFrame([], "message_id string, id string, timestamp string")
    run, table = scratch_path(spark, "orders-once"), table_of(rows, "orders_once")
    run_to_end(streams.start_orders_exactly_once(spark, message_source(tables_dir), table, f"{run}/checkpoint", trigger="availableNow"))
    return spark.table(table)


def streamed_archive_report(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """From log to report: the log archived by the stream, then each archived record of a known type counted once.

    Returns the rows appended to the report table.
    """
    run, table = scratch_path(spark, "archive-report"), table_of(read_table(spark, tables_dir, TYPE_REPORTS), "type_reports")
    run_to_end(streams.start_pane_archive(spark, message_source(tables_dir), f"{run}/archive", f"{run}/checkpoint", trigger="availableNow"))
    return jobs.latest_pane_report_job(spark, latest_lines(spark, f"{run}/archive"), table, f"{run}/quarantine", run_time)
