"""One history out of several sources: the message log, the pane archives and backfills.

Nothing here depends on the order in which rows arrived. Repeated rows and panes are
combined before they are shuffled, so a common id or a busy hour stays small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.record import encode_line, type_name
from tidemark.functions.times import HOUR_MS, floor_ms, iso_millis, millis_to_timestamp
from tidemark.operators import archive as arc
from tidemark.operators import messages as msg

# Payload times that can stand in for a missing attribute: after 1970 began and before the year 10000.
FIRST_MS, LAST_MS = 1, 253_402_300_799_999


def mark_repairable(messages: DataFrame) -> DataFrame:
    """Unusable log rows with `reason` and `repairable`, whether the payload has a usable time.

    Repairable rows carry that time in their `timestamp` attribute; the others are unchanged.
    """
    bad = msg.decode_messages(messages).where(F.col("reason").isNotNull())
    usable = (F.col("reason") != msg.BAD_PAYLOAD) & F.coalesce(F.col("timestamp").between(FIRST_MS, LAST_MS), F.lit(False))
    others = F.map_filter("attributes", lambda name, _: name != "timestamp")
    time = F.create_map(F.lit("timestamp"), iso_millis(F.col("timestamp")))
    repaired = F.when(usable, F.coalesce(F.map_concat(others, time), time)).otherwise(F.col("attributes"))
    kept = [name for name in messages.columns if name != "attributes"]
    return bad.select(*kept, repaired.alias("attributes"), "reason", usable.alias("repairable"))


def archive_lines_by_hour(decoded: DataFrame) -> DataFrame:
    """One archive line per valid message id (with window_ms and value), however late the message came."""
    once = decoded.where(F.col("reason").isNull()).dropDuplicates(["message_id"])
    return once.select("message_id", floor_ms(F.col("event_ms"), HOUR_MS).alias("window_ms"),
                       encode_line(F.col("id"), F.col("type_code"), F.col("timestamp")).alias("value"))


def event_history(backfill: DataFrame, archived: Iterable[DataFrame], logged: DataFrame) -> DataFrame:
    """One row per event id: its latest record and the kinds of source that have it.

    All inputs hold typed events. The greatest payload time wins, then the greatest type number.
    """
    def marked(events: DataFrame, source: str) -> DataFrame:
        return events.select("id", F.struct("timestamp", "type_code").alias("record"),
                             *[F.lit(name == source).alias(f"in_{name}") for name in ("backfill", "archive", "log")])

    rows = marked(backfill, "backfill").unionByName(marked(logged, "log"))
    for events in archived:
        rows = rows.unionByName(marked(events, "archive"))
    latest = rows.groupBy("id").agg(F.max("record").alias("record"),
                                    *[F.max(name).alias(name) for name in ("in_backfill", "in_archive", "in_log")])
    return latest.select("id", type_name(F.col("record.type_code")).alias("type"), "record.type_code",
                         "record.timestamp", "in_backfill", "in_archive", "in_log")


def hourly_counts(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Events per hour and type: from the archive up to its last window's end, from the log afterwards."""
    last = lines.agg(F.max(arc.window_start_ms(F.col("file_name")))).first()[0]
    batch = arc.window_type_counts(lines).select(
        F.col("window_start").alias("hour_start"), "type", F.lit("batch").alias("layer"), "events")
    later = msg.valid_events(messages)
    if last is not None:
        later = later.where(F.col("event_ms") >= last + HOUR_MS)
    hour = millis_to_timestamp(floor_ms(F.col("event_ms"), HOUR_MS)).alias("hour_start")
    speed = (later.select("message_id", "event_ms", "type").dropDuplicates(["message_id"])
             .groupBy(hour, "type").agg(F.count(F.lit(1)).alias("events")))
    return batch.unionByName(speed.withColumn("layer", F.lit("speed")))


def event_versions(events: DataFrame) -> DataFrame:
    """One row per event id and timestamp, with the greatest type number given for it."""
    return events.groupBy("id", "timestamp").agg(F.max("type_code").alias("type_code"))


def version_spans(versions: DataFrame) -> DataFrame:
    """The time spans in which an event id had one type; the last one has no end."""
    by_time = Window.partitionBy("id").orderBy("timestamp")
    starts = versions.withColumn("before", F.lag("type_code").over(by_time)).where("before is null or before <> type_code")
    return starts.select("id", type_name(F.col("type_code")).alias("type"), "type_code", F.col("timestamp").alias("valid_from"),
                         F.lead("timestamp").over(by_time).alias("valid_to"))
