"""Stream queries run to completion over a folder of tables.

Each function streams the ``order_messages`` table through its Structured
Streaming job with an ``availableNow`` trigger, writing its checkpoint and
outputs to a fresh folder under the session's checkpoint folder, and returns
the job's output read back. Results do not depend on how the input is split
into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.messages import BROKER_SCHEMA
from tidemark.sources.tables import BROKER_RECORDS, MESSAGES, scratch_path, table_path
from tidemark.streaming import jobs
from tidemark.streaming.sessions import read_store_sessions


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: file stream sources take folders or globs, not files."""
    return f"{path[:-1]}[{path[-1]}]"


def message_source(tables_dir: str) -> str:
    """The log table's file as a stream source."""
    return single_file_glob(table_path(tables_dir, MESSAGES))


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running valid-message counts per type, from a stream over the log."""
    run = scratch_path(spark, "type-counts")
    run_to_end(jobs.start_type_counts(spark, message_source(tables_dir), f"{run}/out", f"{run}/checkpoint",
                                trigger="availableNow"))
    return jobs.read_type_counts(spark, f"{run}/out")


def stream_order_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live count of valid ORDER messages, from a stream over the log."""
    run = scratch_path(spark, "order-counter")
    run_to_end(jobs.start_order_counter(spark, message_source(tables_dir), f"{run}/out", f"{run}/checkpoint",
                                  trigger="availableNow"))
    return jobs.read_order_counter(spark, f"{run}/out")


def stream_quarantine_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable messages per publish hour and reason, kept live by a stream over the log."""
    run = scratch_path(spark, "quarantine-rates")
    run_to_end(jobs.start_quarantine_rates(spark, message_source(tables_dir), f"{run}/out", f"{run}/checkpoint",
                                     trigger="availableNow"))
    return jobs.read_quarantine_rates(spark, f"{run}/out")


def stream_first_seen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event id's first-arriving message, from a stream with unexpiring state."""
    run = scratch_path(spark, "first-seen")
    run_to_end(jobs.start_first_seen(spark, message_source(tables_dir), f"{run}/out", f"{run}/checkpoint",
                               trigger="availableNow"))
    return jobs.read_first_seen(spark, f"{run}/out").select("id", "message_id", "publish_time", "type")


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with redeliveries dropped by a stream, each message id passed once."""
    run = scratch_path(spark, "dedup")
    run_to_end(jobs.start_dedup_messages(spark, message_source(tables_dir), f"{run}/out", f"{run}/checkpoint",
                                   trigger="availableNow"))
    return spark.read.parquet(f"{run}/out").select(
        "message_id", "publish_time", "ordering_key", "data", "attributes")


def broker_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log that a stream of broker records builds."""
    run = scratch_path(spark, "broker-ingest")
    records = spark.readStream.schema(BROKER_SCHEMA).parquet(single_file_glob(table_path(tables_dir, BROKER_RECORDS)))
    run_to_end(jobs.start_broker_ingest(records, f"{run}/log", f"{run}/quarantine", f"{run}/checkpoint", trigger="availableNow"))
    return spark.read.parquet(f"{run}/log").drop("batch_id")


def stream_publish_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and stores per minute of arrival, from a stream over the log."""
    run = scratch_path(spark, "publish-rate")
    run_to_end(jobs.start_publish_rate(spark, message_source(tables_dir), f"{run}/out", f"{run}/checkpoint",
                                 trigger="availableNow"))
    return jobs.read_publish_rate(spark, f"{run}/out")


def stream_store_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store activity sessions separated by 30 minutes of silence, from a stream over the log."""
    run = scratch_path(spark, "store-sessions")
    run_to_end(jobs.start_store_sessions(spark, message_source(tables_dir), f"{run}/out", f"{run}/checkpoint",
                                   trigger="availableNow"))
    return read_store_sessions(spark, f"{run}/out")


def stream_late_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows arriving after their window's allowed lateness, diverted by the stream to a side table."""
    run = scratch_path(spark, "late-quarantine")
    run_to_end(jobs.start_pane_archive(spark, message_source(tables_dir), None, f"{run}/checkpoint",
                                 late_dir=f"{run}/late", trigger="availableNow"))
    return spark.read.parquet(f"{run}/late").select("message_id", "event_time", "publish_time", "window_start")


def stream_windowed_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows per hourly window and type, from the stream with 30 minutes of lateness."""
    run = scratch_path(spark, "window-counts")
    run_to_end(jobs.start_pane_archive(spark, message_source(tables_dir), None, f"{run}/checkpoint",
                                 counts_dir=f"{run}/counts", trigger="availableNow"))
    return jobs.read_window_counts(spark, f"{run}/counts")
