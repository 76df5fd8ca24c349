"""Structured Streaming jobs over the message log.

Every job reads the log folder with ``readStream`` (new files are new input),
decodes payloads inside the micro-batch, and writes through a checkpointed
query, so a stop and restart resumes where it left off. ``trigger`` takes a
processing-time interval (default one minute, the batching the pane rules
assume) or ``"availableNow"`` to process what is there and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import HOUR_MS, MINUTE_MS, floor_ms, iso_millis, millis_to_timestamp
from tidemark.operators.messages import decode_messages
from tidemark.operators.orders import filter_orders, project_order_rows
from tidemark.operators.panes import ALLOWED_LATENESS_MS
from tidemark.sources.messages import BROKER_SCHEMA, read_message_stream
from tidemark.sources.tables import require_table, require_text
from tidemark.streaming.once import BrokerIngest, ExactlyOnceOrders
from tidemark.streaming.panes import EVENTS, PaneStream
from tidemark.streaming.sessions import SESSION_GAP_MS, SESSION_LATENESS_MS, SessionStream
from tidemark.streaming.sinks import TableAppender, latest_per_key, write_batch


def start_batches(df: DataFrame, checkpoint: str, trigger: str, mode: str = "append", fn=None,
                  fmt: str | None = None, path: str | None = None) -> StreamingQuery:
    """Start a stream that hands each micro-batch to `fn`, or writes files of a format to a path."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", require_text(checkpoint, "checkpoint"))
    writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)
    if fn is not None:
        return writer.foreachBatch(fn).start()
    return writer.format(fmt).option("path", path).start()


def valid_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded log rows with ``reason`` (null for usable rows), as a stream."""
    return decode_messages(read_message_stream(spark, source, max_files_per_trigger))


class StreamJobBatch:
    """One micro-batch of the stream job: quarantine, orders table and pane archive.

    The batch is decoded once and persisted; its three outputs are cut from it.
    """

    def __init__(self, archive_dir: str, table: str, state_dir: str, commits_dir: str,
                 quarantine_dir: str | None = None, window_ms: int = HOUR_MS,
                 lateness_ms: int = ALLOWED_LATENESS_MS, shards: int = 1):
        self.panes = PaneStream(archive_dir, state_dir, window_ms=window_ms, lateness_ms=lateness_ms, shards=shards)
        self.orders = TableAppender(table, commits_dir)
        self.quarantine_dir = quarantine_dir

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.persist()
        try:
            if self.quarantine_dir:
                write_batch(batch_df.where(F.col("reason").isNotNull()).select(
                    "message_id", "publish_time", "ordering_key", "data", "attributes", "reason"),
                    self.quarantine_dir, batch_id)
            valid = batch_df.where(F.col("reason").isNull())
            self.orders(project_order_rows(filter_orders(valid)), batch_id)
            self.panes(valid, batch_id)
        finally:
            batch_df.unpersist()


def start_stream_job(spark: SparkSession, source: str, archive_dir: str, table: str, checkpoint: str,
                     quarantine_dir: str | None = None, trigger: str = "1 minute",
                     max_files_per_trigger: int | None = None, window_ms: int = HOUR_MS,
                     lateness_ms: int = ALLOWED_LATENESS_MS, shards: int = 1) -> StreamingQuery:
    """Archive every valid message in hourly panes and append each ORDER to `table`.

    The orders table must exist; it is appended to, never created or replaced.
    Unreadable messages go to `quarantine_dir` (default: a folder beside the
    checkpoint) with their reason. Each pane is written in `shards` files.
    """
    require_text(source, "message log location")
    require_text(archive_dir, "archive folder")
    require_table(spark, table)
    ck = require_text(checkpoint, "checkpoint").rstrip("/")
    quarantine_dir = quarantine_dir or f"{ck}/quarantine"
    handler = StreamJobBatch(archive_dir, table, f"{ck}/pane-state", f"{ck}/orders-commits", quarantine_dir,
                             window_ms, lateness_ms, shards)
    return start_batches(valid_stream(spark, source, max_files_per_trigger), f"{ck}/query", trigger, fn=handler)


def start_pane_archive(spark: SparkSession, source: str, archive_dir: str | None, checkpoint: str,
                       accumulate: bool = True, late_dir: str | None = None, counts_dir: str | None = None,
                       trigger: str = "1 minute", max_files_per_trigger: int | None = None,
                       window_ms: int = HOUR_MS,
                       lateness_ms: int = ALLOWED_LATENESS_MS, shards: int = 1) -> StreamingQuery:
    """The hourly pane archive, with optional late-row side table and window counts.

    archive_dir=None keeps only the side outputs.
    """
    ck = require_text(checkpoint, "checkpoint").rstrip("/")
    panes = PaneStream(archive_dir, f"{ck}/pane-state", accumulate=accumulate,
                       late_dir=late_dir, counts_dir=counts_dir,
                       window_ms=window_ms, lateness_ms=lateness_ms, shards=shards)

    def write_valid(batch_df: DataFrame, batch_id: int) -> None:
        panes(batch_df.where(F.col("reason").isNull()), batch_id)

    # Unusable rows are left out once `reason` is computed. A filter in the stream itself would parse every timestamp again.
    decoded = valid_stream(spark, source, max_files_per_trigger).select(*EVENTS, "reason")
    return start_batches(decoded, f"{ck}/query", trigger, fn=write_valid)


def read_window_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Accepted rows per window and type, summed over the per-batch counts."""
    return (spark.read.parquet(counts_dir)
            .groupBy(millis_to_timestamp(F.col("window_ms")).alias("window_start"), "type")
            .agg(F.sum("rows").cast("long").alias("rows")))


def _changelog_writer(out_dir: str):
    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, out_dir, batch_id)
    return write


def start_type_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      trigger: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running valid-row counts per type; each micro-batch logs the types it changed."""
    valid = valid_stream(spark, source, max_files_per_trigger).where(F.col("reason").isNull())
    counts = valid.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    return start_batches(counts, checkpoint, trigger, mode="update", fn=_changelog_writer(out_dir))


def read_type_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, ["type"], ["rows"])


def start_order_counter(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        trigger: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Live count of valid ORDER rows, the number the orders table would show."""
    valid = valid_stream(spark, source, max_files_per_trigger).where(
        F.col("reason").isNull() & (F.col("type_code") == 0))
    counts = valid.groupBy(F.lit("ORDER").alias("type")).agg(F.count(F.lit(1)).alias("order_count"))
    return start_batches(counts, checkpoint, trigger, mode="update", fn=_changelog_writer(out_dir))


def read_order_counter(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count: one row, 0 before any ORDER arrived."""
    latest = latest_per_key(spark, out_dir, ["type"], ["order_count"])
    return latest.agg(F.coalesce(F.max("order_count"), F.lit(0)).cast("long").alias("order_count"))


def start_quarantine_rates(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           trigger: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running counts of unusable messages per publish hour and reason."""
    bad = valid_stream(spark, source, max_files_per_trigger).where(F.col("reason").isNotNull())
    hour = floor_ms(F.col("publish_ms"), 60 * MINUTE_MS).alias("hour_ms")
    counts = bad.groupBy(hour, "reason").agg(F.count(F.lit(1)).alias("rows"))
    return start_batches(counts, checkpoint, trigger, mode="update", fn=_changelog_writer(out_dir))


def read_quarantine_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_per_key(spark, out_dir, ["hour_ms", "reason"], ["rows"])
    return latest.select(millis_to_timestamp(F.col("hour_ms")).alias("hour_start"), "reason", "rows")


def start_first_seen(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     trigger: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per decoded id, its earliest-arriving row; state is never expired."""
    valid = valid_stream(spark, source, max_files_per_trigger).where(F.col("reason").isNull())
    first = valid.groupBy("id").agg(F.min(F.struct("publish_time", "message_id", "type")).alias("f"))
    return start_batches(first.select("id", "f.publish_time", "f.message_id", "f.type"), checkpoint, trigger,
                  mode="update", fn=_changelog_writer(out_dir))


def read_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, ["id"], ["message_id", "publish_time", "type"])


def start_dedup_messages(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         trigger: str = "1 minute", horizon: str = "10 minutes",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each message id once; an id's state expires `horizon` after its publish time.

    Redeliveries repeat publish_time, so a copy always falls inside the horizon.
    The file sink commits each micro-batch exactly once.
    """
    log = read_message_stream(spark, source, max_files_per_trigger)
    once = log.withWatermark("publish_time", horizon).dropDuplicatesWithinWatermark(["message_id"])
    return start_batches(once, checkpoint, trigger, fmt="parquet", path=out_dir)


def start_broker_ingest(records: DataFrame, log_dir: str, quarantine_dir: str, checkpoint: str,
                        trigger: str = "1 minute") -> StreamingQuery:
    """Land a stream of broker records in the message log, each topic, partition and offset once.

    `records` has the columns of Spark's Kafka source. Records that cannot be mapped
    go to the quarantine folder, in the log's columns too.
    """
    ck = require_text(checkpoint, "checkpoint").rstrip("/")
    return start_batches(records.select(*BROKER_SCHEMA.names), f"{ck}/query", trigger,
                  fn=BrokerIngest(log_dir, quarantine_dir, f"{ck}/offsets"))


def start_publish_rate(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       trigger: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per micro-batch, rows per publish minute and store; minutes and stores are merged on read."""
    log = read_message_stream(spark, source, max_files_per_trigger)
    minute = floor_ms(F.unix_millis(F.col("publish_time")), MINUTE_MS)
    return start_batches(log.select(minute.alias("minute_ms"), "ordering_key"), checkpoint, trigger,
                  fn=_partial_rate_writer(out_dir))


def _partial_rate_writer(out_dir: str):
    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df.groupBy("minute_ms", "ordering_key").agg(F.count(F.lit(1)).alias("rows")),
                    out_dir, batch_id)
    return write


def read_publish_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(out_dir)
    return parts.groupBy(millis_to_timestamp(F.col("minute_ms")).alias("minute_start")).agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct("ordering_key").alias("stores"))


def start_orders_exactly_once(spark: SparkSession, source: str, table: str, checkpoint: str,
                              trigger: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append ORDER rows to `table`, each message id once, across redeliveries and restarts."""
    require_table(spark, table)
    ck = require_text(checkpoint, "checkpoint").rstrip("/")
    valid = valid_stream(spark, source, max_files_per_trigger).where(
        F.col("reason").isNull() & (F.col("type_code") == 0))
    rows = valid.select("message_id", "id", iso_millis(F.col("timestamp")).alias("timestamp"), "publish_ms")
    return start_batches(rows, f"{ck}/query", trigger, fn=ExactlyOnceOrders(table, f"{ck}/commits", f"{ck}/message-ids"))


def start_store_sessions(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         late_dir: str | None = None, trigger: str = "1 minute",
                         max_files_per_trigger: int | None = None, gap_ms: int = SESSION_GAP_MS,
                         lateness_ms: int = SESSION_LATENESS_MS) -> StreamingQuery:
    """Activity sessions per store in event time, separated by `gap_ms` of silence.

    Read them with `read_store_sessions`. A session closes once messages at most
    `lateness_ms` late can no longer reach it; later ones go to `late_dir` (default: a
    folder beside the checkpoint). Repeats of a message id count once.
    """
    ck = require_text(checkpoint, "checkpoint").rstrip("/")
    valid = valid_stream(spark, source, max_files_per_trigger).where(
        F.col("reason").isNull() & F.col("ordering_key").isNotNull())
    handler = SessionStream(out_dir, late_dir or f"{ck}/late", f"{ck}/message-ids", gap_ms, lateness_ms)
    return start_batches(valid, f"{ck}/query", trigger, fn=handler)
