"""The hourly pane archive.

Each writer folder holds one text file per hourly event-time window and pane,
named ``orders-<start>-<end>-pane-<i>[-last]-<shard>-of-<n>``, with times as
yyyy-MM-ddTHH:mm:ssZ or, in stores that allow no colons, yyyyMMddTHHmmZ. Every line
is one record in Base64. Panes accumulate: a window's later pane repeats all lines of
its earlier panes, so only the greatest pane of a window holds its true content.

Operators take a frame of lines ``(file_name, line_number, value)``. File-level
facts (folder, window, pane) are parsed once per distinct file name, and the
choice of latest panes is made on that small file table and joined back, so no
single window's lines ever have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.record import (
    base64_is_valid, base64_payload, decode_record, spread_for_decoding, type_name,
)
from tidemark.functions.times import HOUR_MS, compact_utc_millis, iso_millis, millis_to_timestamp, rfc3339_millis
from tidemark.operators.joins import bounded_side

_WINDOW_TEXT = r"orders-(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z)-(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z)"
_COMPACT_WINDOW = r"orders-(\d{8}T\d{4}Z)-\d{8}T\d{4}Z-pane-"
_PANE = r"-pane-(\d+)"

BLANK = "blank"
BAD_BASE64 = "bad_base64"
BAD_RECORD = "bad_record"
UNKNOWN_TYPE = "unknown_type"
OK = "ok"


def folder_of(file_name: Column) -> Column:
    """The writer folder: the file name up to its last slash (empty when there is none)."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def window_start_ms(file_name: Column) -> Column:
    """Epoch ms of the window start written in the file name."""
    return F.coalesce(rfc3339_millis(F.regexp_extract(file_name, _WINDOW_TEXT, 1)),
                      compact_utc_millis(F.regexp_extract(file_name, _COMPACT_WINDOW, 1)))


def pane_index_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _PANE, 1).cast("int")


def is_last_pane(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _PANE + r"-last", 1) != ""


def _file_facts() -> list[Column]:
    """Folder, window start, pane index and last mark, from a file's name."""
    name = F.col("file_name")
    return [folder_of(name).alias("folder"), window_start_ms(name).alias("window_ms"),
            pane_index_of(name).alias("pane_index"), is_last_pane(name).alias("is_last")]


def archive_files(lines: DataFrame) -> DataFrame:
    """One row per archive file: folder, window start, pane index, last mark, line count."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).select("file_name", *_file_facts(), "lines")


def latest_files(names: DataFrame) -> DataFrame:
    """Of file names (one row each), those with the greatest pane index of each folder and window; a pane may have several shards."""
    best = Window.partitionBy("folder", "window_ms").orderBy(F.desc("pane_index"))
    return names.select("file_name", *_file_facts()).withColumn("_r", F.rank().over(best)).where(F.col("_r") == 1).drop("_r")


def latest_pane_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest pane of each folder and window, unchanged, plus window_ms.

    Lines that have a window_ms were chosen already, when their files were listed. The
    file table has one row per file; it is materialised and broadcast when
    its row count is within the limit, and joined by a shuffle otherwise.
    """
    if "window_ms" in lines.columns:
        return lines
    keep = bounded_side(latest_files(lines.select("file_name").distinct()).select("file_name", "window_ms"), 200_000)
    return lines.join(keep, "file_name", "inner")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Lines with their class and decoded record (id, type_code, timestamp, type).

    class is blank, bad_base64, bad_record, unknown_type or ok; a blank line is
    the all-default record (an ORDER with id '' and time 0).
    """
    payload = base64_payload(F.col("value"))
    out = (spread_for_decoding(lines).withColumn("_b64_ok", base64_is_valid(F.col("value")))
           .withColumn("_rec", decode_record(payload)))
    code = F.col("_rec.type_code")
    cls = (F.when(F.col("value") == "", F.lit(BLANK))
           .when(~F.col("_b64_ok"), F.lit(BAD_BASE64))
           .when(code.isNull(), F.lit(BAD_RECORD))
           .when(~code.isin(0, 1, 2), F.lit(UNKNOWN_TYPE))
           .otherwise(F.lit(OK)))
    return (out.withColumn("class", cls)
            .withColumn("id", F.col("_rec.id"))
            .withColumn("type_code", code)
            .withColumn("timestamp", F.col("_rec.timestamp"))
            .withColumn("type", F.when(code.isNotNull(), type_name(code)))
            .drop("_b64_ok", "_rec"))


def decoded_archive(lines: DataFrame) -> DataFrame:
    """Valid lines as typed events (unknown type numbers kept as UNRECOGNIZED)."""
    return decode_lines(lines).where(F.col("type_code").isNotNull())


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not Base64 of a valid record, for a quarantine."""
    return decode_lines(lines).where(F.col("type_code").isNull()).select(
        "file_name", "line_number", "value")


def line_audit(lines: DataFrame) -> DataFrame:
    """Lines per writer folder and validity class."""
    return (decode_lines(lines).groupBy(folder_of(F.col("file_name")).alias("folder"), "class")
            .agg(F.count(F.lit(1)).alias("lines")))


def overcount(lines: DataFrame) -> DataFrame:
    """Per folder and window: panes, all lines, lines of the latest pane, and its last mark."""
    files = archive_files(lines)
    latest = F.max(F.struct("pane_index", "file_name", "lines", "is_last")).alias("latest")
    per_window = files.groupBy("folder", "window_ms").agg(
        F.count_distinct("pane_index").alias("panes"),
        F.sum("lines").alias("all_lines"),
        latest)
    return per_window.select(
        "folder", millis_to_timestamp(F.col("window_ms")).alias("window_start"), "panes",
        F.col("all_lines").cast("long").alias("all_lines"),
        F.col("latest.lines").alias("latest_lines"),
        F.col("latest.is_last").alias("has_last"))


def missing_windows(lines: DataFrame) -> DataFrame:
    """Hours without a file between each folder's first and last archived window."""
    files = archive_files(lines).select("folder", "window_ms").distinct()
    span = files.groupBy("folder").agg(F.min("window_ms").alias("lo"), F.max("window_ms").alias("hi"))
    hours = span.select("folder", F.explode(
        F.sequence(F.col("lo"), F.col("hi"), F.lit(HOUR_MS).cast("long"))).alias("window_ms"))
    return (hours.join(files, ["folder", "window_ms"], "left_anti")
            .select("folder", millis_to_timestamp(F.col("window_ms")).alias("window_start")))


def window_type_counts(lines: DataFrame) -> DataFrame:
    """True event counts per window (from the file name) and type, latest panes only."""
    kept = decoded_archive(latest_pane_lines(lines))
    return (kept.groupBy(millis_to_timestamp(F.col("window_ms")).alias("window_start"), "type")
            .agg(F.count(F.lit(1)).alias("events")))


def orders_from_archive(lines: DataFrame) -> DataFrame:
    """Order rows (id, ISO payload time) recomputed from the latest panes."""
    kept = decoded_archive(latest_pane_lines(lines)).where(F.col("type_code") == 0)
    return kept.select("id", iso_millis(F.col("timestamp")).alias("timestamp"))


def replay_messages(lines: DataFrame) -> DataFrame:
    """Latest-pane records as log messages: the decoded bytes and a timestamp attribute."""
    kept = latest_pane_lines(lines)
    payload = base64_payload(F.col("value"))
    rec = decode_record(payload)
    decoded = kept.select(payload.alias("data"), rec.alias("_rec")).where(
        F.col("_rec.type_code").isNotNull())
    return decoded.select(
        "data",
        F.create_map(F.lit("timestamp"), iso_millis(F.col("_rec.timestamp"))).alias("attributes"))


def compact(lines: DataFrame) -> DataFrame:
    """Rows of each folder and window's latest pane file, copied without decoding."""
    return latest_pane_lines(lines).select("file_name", "line_number", "value")


CHANGES = "folder string, window_start timestamp, pane_index int, id string, type_code int, timestamp long, change long"


def pane_changes(decoded: DataFrame) -> DataFrame:
    """How the number of lines of each record changes from pane to pane, in the columns of CHANGES.

    Takes decoded lines. A pane is compared with the next lower one of its folder and
    window that has a file. Each count is added where it stands and taken off in the pane
    after it, so records are never joined with each other.
    """
    window = ["folder", "window_ms"]
    panes = decoded.select("file_name").distinct().select("file_name", *_file_facts()).drop("is_last")
    after = F.lead("pane_index").over(Window.partitionBy(*window).orderBy("pane_index"))
    following = panes.select(*window, "pane_index").distinct().withColumn("after", after)
    files = bounded_side(panes.join(following, [*window, "pane_index"]), 200_000)
    record = ["id", "type_code", "timestamp"]
    counts = decoded.where("type_code is not null").groupBy("file_name", *record).agg(F.count(F.lit(1)).alias("n")).join(files, "file_name")
    here = F.struct(F.col("pane_index").alias("pane_index"), F.col("n").alias("n"))
    there = F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("pane_index"), (-F.col("n")).alias("n")))
    each = counts.select(*window, *record, F.explode(F.array_compact(F.array(here, there))).alias("c"))
    changes = each.groupBy(*window, "c.pane_index", *record).agg(F.sum("c.n").alias("change")).where("change <> 0")
    return changes.select("folder", millis_to_timestamp(F.col("window_ms")).alias("window_start"), "pane_index", *record, "change")


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible Bernoulli sample: each line kept on a hash of (seed, file, line number).

    The decision depends only on the row and the seed, not on partitioning, so
    the same input and seed give the same sample on any cluster.
    """
    h = F.xxhash64(F.lit(seed), F.col("file_name"), F.col("line_number"))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return lines.where(u < fraction)


def accumulation_gaps(lines: DataFrame) -> DataFrame:
    """Lines of a pane that the next pane of its folder and window does not repeat.

    Panes accumulate, so each pane should hold every line of the one before it.
    Lines are compared as a multiset of values per file; one row per pair of
    consecutive panes with a shortfall: folder, window_start, pane_index,
    next_pane, missing_lines.
    """
    files = archive_files(lines).select("file_name", "folder", "window_ms", "pane_index")
    order = Window.partitionBy("folder", "window_ms").orderBy("pane_index", "file_name")
    pairs = (files.withColumn("next_file", F.lead("file_name").over(order))
             .withColumn("next_pane", F.lead("pane_index").over(order))
             .where(F.col("next_file").isNotNull()))
    counts = lines.groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("n"))
    here = counts.join(pairs, "file_name")
    there = counts.select(F.col("file_name").alias("next_file"), "value", F.col("n").alias("next_n"))
    short = (here.join(there, ["next_file", "value"], "left")
             .withColumn("gap", F.greatest(F.col("n") - F.coalesce(F.col("next_n"), F.lit(0)), F.lit(0))))
    per_pair = short.groupBy("folder", "window_ms", "pane_index", "next_pane").agg(
        F.sum("gap").cast("long").alias("missing_lines"))
    return per_pair.where(F.col("missing_lines") > 0).select(
        "folder", millis_to_timestamp(F.col("window_ms")).alias("window_start"),
        "pane_index", "next_pane", "missing_lines")
