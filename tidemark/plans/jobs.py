"""Batch jobs: reports, exports, merges and compaction, with their writes.

Writes follow three rules:

* append jobs append to an existing table and never create or replace it;
* replace jobs write the new contents to a fresh folder and then point the
  table at it, so readers see the old or the new table, never a mix;
* a job that validates its input reads all of it before anything is
  committed, so a bad row aborts the write.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.record import encode_line
from tidemark.functions.times import as_utc
from tidemark.operators import archive as arc
from tidemark.operators import messages as msg
from tidemark.operators import orders as ords
from tidemark.operators import panes
from tidemark.operators import reports as rep
from tidemark.sources.tables import (
    append_to_table, cut_lineage, require_table, require_text, table_storage,
)
from tidemark.sources.text_files import list_files, read_chosen
from tidemark.streaming.pane_files import write_panes


def glob_regex(pattern: str) -> str:
    """A file-name glob as an anchored Java regex: ``*`` stays within a folder, ``**`` does not."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if pattern.startswith("**", i):
            out.append(".*")
            i += 2
            continue
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + r"\z"


def select_files(lines: DataFrame, pattern: str = "**") -> DataFrame:
    """Archive lines whose file name matches a glob pattern (default: every file)."""
    require_text(pattern, "input pattern")
    if pattern in ("*", "**"):
        return lines
    return lines.where(F.col("file_name").rlike(glob_regex(pattern)))


def read_archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of archive text files matching a path glob: (file_name, line_number, value), blank lines kept.

    The line number tells a file's lines apart and rises within each stretch that one task reads.
    """
    require_text(pattern, "input pattern")
    return spark.read.text(pattern).select(
        F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_number"), "value")


def read_latest_panes(spark: SparkSession, location: str) -> DataFrame:
    """Lines of the latest panes of archive text files: file_name, line_number, value, window_ms.

    Files tell their window and pane by name (see ``operators.archive``). They are chosen
    from the listing, and those of earlier panes are never opened.
    """
    require_text(location, "input pattern")
    latest = arc.latest_files(list_files(spark, location).withColumnRenamed("file_path", "file_name"))
    lines = read_chosen(spark, location, latest.select(F.col("file_name").alias("file_path"), "window_ms"))
    return lines.select(F.col("file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_number"), "value", "window_ms")


def strict_archive_types(lines: DataFrame) -> DataFrame:
    """Type of every line; the query raises on the first line that is not a known record."""
    decoded = arc.decode_lines(lines)
    bad = F.col("class").isin(arc.BAD_BASE64, arc.BAD_RECORD, arc.UNKNOWN_TYPE)
    reason = F.concat(F.lit("archive line does not decode ("), F.col("class"), F.lit("): "),
                      F.col("file_name"))
    return decoded.select(F.when(bad, F.raise_error(reason)).otherwise(F.col("type")).alias("type"))


def batch_report_job(spark: SparkSession, archive: DataFrame | str, table: str,
                     run_time: dt.datetime | None = None, pattern: str = "**") -> DataFrame:
    """Count every archive line per type, stamp with the run hour, append to `table`.

    `archive` is a frame of lines or a path glob of archive text files. Every
    pane of every file counts, blank lines as orders. One line that is not a
    known record fails the job and nothing is appended. Returns the appended rows.
    """
    require_text(table, "report table")
    require_table(spark, table)
    lines = read_archive_files(spark, archive) if isinstance(archive, str) else select_files(archive, pattern)
    run_time = as_utc(run_time)
    report = cut_lineage(rep.stamp_report(rep.count_by_type(strict_archive_types(lines)), run_time))
    append_to_table(report, table)
    return report


def latest_pane_report_job(spark: SparkSession, lines: DataFrame, table: str, quarantine_dir: str,
                           run_time: dt.datetime | None = None) -> DataFrame:
    """Count records of each window's latest pane per type and append the report to `table`.

    Lines that do not decode or carry an unknown type number are written to
    `quarantine_dir` (Parquet) instead of being counted. Returns the report rows.
    """
    require_table(spark, table)
    require_text(quarantine_dir, "quarantine folder")
    decoded = arc.decode_lines(arc.latest_pane_lines(lines))
    decoded = cut_lineage(decoded)
    (decoded.where(~F.col("class").isin(arc.OK, arc.BLANK))
     .select("file_name", "line_number", "value", "class")
     .write.mode("append").parquet(quarantine_dir))
    report = rep.type_report(decoded.where(F.col("class").isin(arc.OK, arc.BLANK)), run_time)
    append_to_table(report, table)
    return report


def _files_of(table: DataFrame, location: str) -> set[str]:
    return {path for path in table.inputFiles() if location.split(":", 1)[-1].strip("/") in path}


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Atomically replace a catalog table's contents with `df`, and keep what others append meanwhile.

    The rows go to a new folder beside the table's own first, in the table's format; the
    table is then pointed at it in one catalog operation. Reading the table while
    computing `df` is therefore safe. Files that came to the table after `df` had listed
    it are carried over as they are, also those that an append in flight adds to the old
    folder just after the switch.
    """
    spark = df.sparkSession
    require_table(spark, table)
    cols = spark.table(table).columns
    provider, location = table_storage(spark, table)

    def present() -> set[str]:
        spark.catalog.refreshByPath(location)
        return _files_of(spark.read.format(provider).schema(spark.table(table).schema).load(location), location)

    def carry_over(known: set[str]) -> set[str]:
        found = present()
        if found - known:
            (spark.read.format(provider).schema(spark.table(table).schema).load(sorted(found - known)).select(*cols)
             .write.mode("append").format(provider).save(target))
        return known | found

    known = _files_of(df, location) or present()
    target = f"{location.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    df.select(*cols).write.format(provider).save(target)
    known = carry_over(known)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    carry_over(known)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def report_upsert_job(spark: SparkSession, lines: DataFrame, table: str,
                      run_time: dt.datetime | None = None) -> DataFrame:
    """Replace the report rows of the run hour with a fresh latest-pane snapshot."""
    require_table(spark, table)
    kept = arc.decode_lines(arc.latest_pane_lines(lines)).where(F.col("type_code").isin(0, 1, 2))
    snapshot = rep.type_report(kept, run_time)
    return replace_table(rep.upsert_snapshot(spark.table(table), snapshot), table)


def archive_lines_of(events: DataFrame) -> DataFrame:
    """Typed events as archive lines (padded Base64 records), one per row."""
    return events.select(encode_line(F.col("id"), F.col("type_code"), F.col("timestamp")).alias("value"))


def export_archive(events: DataFrame, out_dir: str, shards: int | None = None) -> DataFrame:
    """Write events as one unwindowed archive of text lines, in `shards` files or one for each of the input's partitions."""
    require_text(out_dir, "archive folder")
    lines = archive_lines_of(events)
    (lines if shards is None else lines.repartition(shards)).write.mode("errorifexists").text(out_dir)
    return lines


def compact_archive(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest pane of each window and folder to a new folder, one directory per file."""
    require_text(out_dir, "compacted archive folder")
    kept = arc.compact(lines)
    (kept.repartition("file_name").sortWithinPartitions("file_name", "line_number")
     .select(F.col("file_name").alias("file"), "value")
     .write.mode("errorifexists").partitionBy("file").text(out_dir))
    return kept


def read_compacted(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of a compacted archive: (file_name, value)."""
    return spark.read.text(out_dir).select(F.col("file").alias("file_name"), "value")


def decode_log_job(messages: DataFrame, events_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the typed events table and the quarantine of unusable rows (Parquet).

    The log is decoded once: the decoded frame is checkpointed to the work
    folder and both outputs are cut from it.
    """
    require_text(events_dir, "events folder")
    require_text(quarantine_dir, "quarantine folder")
    decoded = cut_lineage(msg.decode_messages(messages))
    good = decoded.where(F.col("reason").isNull()).select(
        "message_id", "publish_time", "ordering_key", "id", "type", "type_code", "timestamp", "event_time")
    good.write.mode("append").parquet(events_dir)
    decoded.where(F.col("reason").isNotNull()).select(*messages.columns, "reason") \
        .write.mode("append").parquet(quarantine_dir)
    return good


def dedup_log_job(messages: DataFrame, out_dir: str) -> DataFrame:
    require_text(out_dir, "log folder")
    out = msg.redelivery_dedup(messages)
    out.write.mode("errorifexists").parquet(out_dir)
    return out


def orders_dedup_job(orders_table: str, spark: SparkSession) -> DataFrame:
    """Replace the orders table by one row per id (earliest time)."""
    return replace_table(ords.dedup_orders(spark.table(orders_table)).select("id", "timestamp"), orders_table)


def backfill_orders_merge_job(spark: SparkSession, orders_table: str, backfill: DataFrame) -> DataFrame:
    """Insert backfilled ORDER ids missing from the orders table, atomically."""
    merged = ords.merge_backfill_orders(spark.table(orders_table), backfill)
    return replace_table(merged, orders_table)


def backfill_upsert_job(spark: SparkSession, events_table: str, backfill: DataFrame) -> DataFrame:
    """Merge backfill corrections into the typed events table by id, later rows winning."""
    current = spark.table(events_table).select("id", "type", "type_code", "timestamp")
    merged = ords.backfill_current(current.unionByName(backfill.select("id", "type", "type_code", "timestamp")))
    return replace_table(merged, events_table)


def replay_archive_job(lines: DataFrame, log_dir: str) -> DataFrame:
    """Append the latest-pane records of an archive to the message log folder.

    Each message gets a fresh message id and the publish time of the write, so
    the stream job reads the replay as new input.
    """
    require_text(log_dir, "message log location")
    out = arc.replay_messages(lines).select(
        F.uuid().alias("message_id"), F.current_timestamp().alias("publish_time"),
        F.lit(None).cast("string").alias("ordering_key"), "data", "attributes")
    out.write.mode("append").parquet(log_dir)
    return out


def orders_from_archive_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the orders recomputed from the archive's latest panes to a new folder."""
    require_text(out_dir, "orders folder")
    out = arc.orders_from_archive(lines)
    out.write.mode("errorifexists").parquet(out_dir)
    return out


def count_orders_table(spark: SparkSession, table: str) -> DataFrame:
    """The orders table's row count as it stands now: the table is refreshed, not served from cache."""
    require_table(spark, table)
    spark.catalog.refreshTable(table)
    return ords.current_order_count(spark.table(table))


def decode_archive_job(lines: DataFrame, events_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the archive's valid lines as typed events and its invalid lines to a quarantine.

    The lines are decoded once (checkpointed to the work folder), then split.
    """
    require_text(events_dir, "events folder")
    require_text(quarantine_dir, "quarantine folder")
    decoded = cut_lineage(arc.decode_lines(lines))
    good = decoded.where(F.col("type_code").isNotNull()).select(
        "file_name", "line_number", "id", "type", "type_code", "timestamp")
    good.write.mode("append").parquet(events_dir)
    decoded.where(F.col("type_code").isNull()).select("file_name", "line_number", "value") \
        .write.mode("append").parquet(quarantine_dir)
    return good


def write_pane_archive(classified: DataFrame, out_dir: str, shards: int = 1) -> None:
    """Write the pane archive of classified events (see ``operators.panes``) as the stream would in one batch."""
    require_text(out_dir, "archive folder")
    table = cut_lineage(panes.pane_table(classified))
    due = table.select("window_ms", F.col("pane_index").alias("place"), "timing", "batch_ms", "lines")
    write_panes(panes.lines_by_first_pane(classified, table).withColumnRenamed("first_pane", "place"), due, out_dir, 0, shards)
