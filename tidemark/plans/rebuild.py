"""Jobs that rebuild or repair stored data from the sources that are left, with their writes.

Each job writes to folders named by its caller. The functions that take a folder of
tables run a job into a new folder under the session's checkpoint folder and return
what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import compact_utc, compact_utc_millis, millis_to_timestamp
from tidemark.operators import archive as arc
from tidemark.operators import history
from tidemark.operators import messages as msg
from tidemark.operators.joins import bounded_side
from tidemark.sources.tables import (
    ARCHIVE_LINES, BACKFILL, MESSAGES, cut_lineage, read_table, scratch_path,
)

LINES_A_FILE = 50_000
SEALED_LINES = "sealed_archive_lines"


def repair_quarantine_job(messages: DataFrame, log_dir: str, quarantine_dir: str) -> None:
    """Append messages that lacked a usable timestamp attribute to the log, with their payload's time.

    Messages without a usable payload time either go to the quarantine folder with their reason.
    """
    marked = cut_lineage(history.mark_repairable(messages))
    (marked.where("repairable").dropDuplicates(["message_id"]).drop("reason", "repairable")
     .write.mode("append").parquet(log_dir))
    marked.where("not repairable").drop("repairable").write.mode("append").parquet(quarantine_dir)


def rebuild_archive_job(messages: DataFrame, archive_dir: str, quarantine_dir: str, lines_a_file: int = LINES_A_FILE) -> None:
    """Write every valid message of the log as a line of its hour, in text files of about `lines_a_file` lines.

    So a busy hour is written by many tasks. No message is too late for it. Unusable ones
    go to the quarantine folder.
    """
    decoded = cut_lineage(msg.decode_messages(messages).select(
        *messages.columns, "id", "type_code", "timestamp", "event_ms", "reason"))
    lines = history.archive_lines_by_hour(decoded)
    files = bounded_side(lines.groupBy("window_ms").agg(F.ceil(F.count(F.lit(1)) / lines_a_file).alias("files")))
    dealt = lines.join(files, "window_ms").select(
        compact_utc(F.col("window_ms")).alias("window"), "value", F.pmod(F.xxhash64("message_id"), "files").alias("shard"))
    # A given number of tasks stays as it is, so an hour's shards are not merged into one task again.
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt.repartition(tasks, "window", "shard").select("window", "value").write.partitionBy("window").text(archive_dir)
    decoded.where(F.col("reason").isNotNull()).select(*messages.columns, "reason").write.parquet(quarantine_dir)


def event_history_job(backfill: DataFrame, archives: list[DataFrame], messages: DataFrame,
                      history_dir: str, quarantine_dir: str) -> None:
    """Write the current record of every event id, and apart from it what does not decode."""
    archived = [arc.decoded_archive(lines) for lines in archives]
    history.event_history(backfill, archived, msg.decodable_events(messages)).write.parquet(history_dir)
    for lines in archives:
        arc.invalid_lines(lines).write.mode("append").parquet(f"{quarantine_dir}/lines")
    broken = msg.quarantined_rows(messages).where(F.col("reason") == msg.BAD_PAYLOAD)
    broken.write.parquet(f"{quarantine_dir}/messages")


def quarantine_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages recovered from quarantine, as they are appended to the log."""
    run = scratch_path(spark, "quarantine-repair")
    repair_quarantine_job(read_table(spark, tables_dir, MESSAGES), f"{run}/log", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/log").select("message_id", "ordering_key", "data", "attributes")


def archive_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly archive rebuilt from the whole log, read back from its text files."""
    run = scratch_path(spark, "archive-rebuild")
    rebuild_archive_job(read_table(spark, tables_dir, MESSAGES), f"{run}/archive", f"{run}/quarantine")
    lines = spark.read.schema("value string, window string").text(f"{run}/archive")
    return lines.select(millis_to_timestamp(compact_utc_millis(F.col("window"))).alias("window_start"), "value")


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every event id over backfill, archives and log."""
    run = scratch_path(spark, "event-history")
    archives = [read_table(spark, tables_dir, name) for name in (ARCHIVE_LINES, SEALED_LINES)]
    event_history_job(read_table(spark, tables_dir, BACKFILL), archives, read_table(spark, tables_dir, MESSAGES),
                      f"{run}/history", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/history")


def serving_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event counts from the archive, and from the log for the hours after it."""
    return history.hourly_counts(read_table(spark, tables_dir, ARCHIVE_LINES), read_table(spark, tables_dir, MESSAGES))
