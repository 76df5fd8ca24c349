"""Named queries over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``<name>.parquet``) and returns a DataFrame; nothing is collected. Queries
with a parameter (run time, cut-off instant, seed) take it as a keyword with
a documented default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import iso_millis, millis_to_timestamp
from tidemark.operators import archive as arc
from tidemark.operators import estimates as est
from tidemark.operators import messages as msg
from tidemark.plans.jobs import archive_lines_of
from tidemark.sources.messages import messages_of
from tidemark.sources.tables import (
    ARCHIVE_LINES, BACKFILL, LIVE_ORDERS, MESSAGES, TYPE_REPORTS, cut_lineage, read_table,
)

UTC = dt.timezone.utc

# Default instants for parameterised queries over the March 2024 log.
ORDERS_AS_OF = dt.datetime(2024, 2, 15, tzinfo=UTC)
FORECAST_START = dt.datetime(2024, 3, 24, tzinfo=UTC)
ANOMALY_START = dt.datetime(2024, 3, 1, tzinfo=UTC)
ANOMALY_END = dt.datetime(2024, 3, 31, tzinfo=UTC)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.valid_events(_messages(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE_LINES)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LIVE_ORDERS)


# --- message log -----------------------------------------------------------

def decode_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of every usable log row, delivery fields kept."""
    return msg.typed_events(_messages(spark, tables_dir))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable log row with its reason."""
    return msg.quarantine(_messages(spark, tables_dir))


def quarantine_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable log rows per publish hour and reason."""
    return msg.quarantine_by_hour(_messages(spark, tables_dir))


def timestamp_attribute_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How publishers spell the timestamp attribute: format class and fraction digits, with row counts."""
    return msg.timestamp_attribute_formats(_messages(spark, tables_dir))


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with broker redeliveries removed: one row per message id and its delivery count."""
    return msg.redelivery_dedup(_messages(spark, tables_dir))


def store_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct messages and share of the log per publishing store."""
    return msg.store_volume(_messages(spark, tables_dir))


def top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stores with the most distinct messages, ranked."""
    return msg.top_stores(_messages(spark, tables_dir), 10)


def peak_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the minute in which the broker accepted the most messages."""
    return msg.peak_minutes(_messages(spark, tables_dir))


def publish_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct stores per minute of broker arrival."""
    return msg.publish_rate(_messages(spark, tables_dir))


def hourly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time hour and type: rows, distinct messages and distinct event ids."""
    return msg.hourly_type_counts(_valid(spark, tables_dir))


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published more than once under different message ids."""
    return msg.retry_duplicates(_valid(spark, tables_dir))


def time_source_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload time differs from their timestamp attribute."""
    return msg.time_source_disagreement(_valid(spark, tables_dir))


def unknown_type_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages carrying a type number the record format does not define."""
    return msg.unknown_type_messages(_valid(spark, tables_dir))


def store_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, messages of each type and the share of refunds."""
    return msg.store_type_mix(msg.decodable_events(_messages(spark, tables_dir)))


def daily_refund_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of event time, orders, sales, refunds and refunds per sale."""
    return msg.daily_refund_ratio(_valid(spark, tables_dir))


def sliding_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per type in one-hour windows advancing every 15 minutes."""
    return msg.sliding_hour_counts(_valid(spark, tables_dir))


def first_seen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event id, its earliest-arriving message."""
    return msg.first_seen_events(_valid(spark, tables_dir))


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows per type, redeliveries and retries included."""
    return _valid(spark, tables_dir).groupBy("type").agg(F.count(F.lit(1)).alias("rows"))


def order_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ORDER rows: the number of rows the stream appends to the orders table."""
    return (_valid(spark, tables_dir).where(F.col("type_code") == 0)
            .agg(F.count(F.lit(1)).alias("order_count")))


def first_message_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row of each message id (least publish time), all log columns."""
    row = F.struct("publish_time", "ordering_key", "data", "attributes")
    first = F.min_by(row, F.col("publish_time")).alias("f")
    return (_messages(spark, tables_dir).groupBy("message_id").agg(first)
            .select("message_id", "f.publish_time", "f.ordering_key", "f.data", "f.attributes"))


# --- approximate and statistical -------------------------------------------

def approx_distinct_ids_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct event ids per event-time hour (HLL sketches)."""
    return est.approx_distinct_ids_per_hour(_valid(spark, tables_dir))


def approx_distinct_ids_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct event ids in the whole log."""
    return est.approx_distinct_ids_total(_valid(spark, tables_dir))


def approx_distinct_events_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct event ids per publishing store."""
    return est.approx_distinct_per_store(_valid(spark, tables_dir))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per day of event time."""
    return est.lateness_quantiles(_valid(spark, tables_dir))


def approx_heavy_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores publishing at least one percent of all messages, with their volumes."""
    return est.heavy_stores(_messages(spark, tables_dir), 0.01)


def hourly_volume_forecast(spark: SparkSession, tables_dir: str,
                           forecast_start: dt.datetime = FORECAST_START) -> DataFrame:
    """Hourly volume forecast for the week after `forecast_start`, learned from the 23 days before it."""
    return est.hourly_volume_forecast(_valid(spark, tables_dir), forecast_start)


def hourly_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of March 2024 whose volume is more than three std. devs from the hour-of-day mean."""
    return est.hourly_count_anomalies(_valid(spark, tables_dir), ANOMALY_START, ANOMALY_END)


def store_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per store, split by 30 minutes of event-time silence."""
    return est.store_sessions(_valid(spark, tables_dir))


def store_mix_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of stores by type mix and hour-of-day profile."""
    return est.store_mix_clusters(msg.valid_events(_messages(spark, tables_dir)))


# --- windows, lateness and panes -------------------------------------------


# --- archive ---------------------------------------------------------------

def decode_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines as typed events; invalid lines are left out."""
    return arc.decoded_archive(_lines(spark, tables_dir)).select(
        "file_name", "line_number", "id", "type", "type_code", "timestamp")


def archive_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines per writer folder and validity class."""
    return arc.line_audit(_lines(spark, tables_dir))


def archive_overcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder and window, all archived lines against those of the latest pane."""
    return arc.overcount(_lines(spark, tables_dir))


def archive_missing_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with no archive file between a folder's first and last window."""
    return arc.missing_windows(_lines(spark, tables_dir))


def window_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True event counts per window and type from each window's latest pane."""
    return arc.window_type_counts(_lines(spark, tables_dir))


def orders_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows recomputed from the archive's latest panes."""
    return arc.orders_from_archive(_lines(spark, tables_dir))


def replay_archive_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-pane records as messages to republish into the log."""
    return arc.replay_messages(_lines(spark, tables_dir))


def compact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive reduced to the latest pane of each window and folder."""
    return arc.compact(_lines(spark, tables_dir))


def sample_archive_lines(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of archive lines."""
    return arc.sample_lines(_lines(spark, tables_dir), 0.01, seed)


def pane_accumulation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive panes of a window where the later pane lacks lines of the earlier one."""
    return arc.accumulation_gaps(_lines(spark, tables_dir))


# --- reports ---------------------------------------------------------------


# --- orders table ----------------------------------------------------------


# --- export and publish ----------------------------------------------------

def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill events as archive lines, one per row."""
    return archive_lines_of(read_table(spark, tables_dir, BACKFILL))


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill events as log messages (payload and timestamp attribute)."""
    return messages_of(read_table(spark, tables_dir, BACKFILL))
