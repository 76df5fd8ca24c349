"""Jobs that write: appends to existing tables, atomic replaces, exports and their laws."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.functions.record import base64_payload, decode_record
from tidemark.functions.times import attribute_millis
from tidemark.operators.messages import decode_messages
from tidemark.plans import jobs
from tidemark.sources.messages import publish_events

RUN = dt.datetime(2024, 2, 1, 9, 30, tzinfo=dt.timezone.utc)
W = "orders-2024-02-01T03:00:00.000Z-2024-02-01T04:00:00.000Z"


def _table(spark, tmp_path, columns):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{tmp_path}/{name}'")
    return name


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_number int, value string")


# made-up archive: two panes of one window, the later repeating the earlier
CLEAN = [(f"a/w-0/{W}-pane-0-00000-of-00001", 1, "EAE="),
         (f"a/w-0/{W}-pane-1-last-00000-of-00001", 1, "EAE="),
         (f"a/w-0/{W}-pane-1-last-00000-of-00001", 2, ""),
         (f"a/w-0/{W}-pane-1-last-00000-of-00001", 3, "EAI=")]


def test_batch_report_appends_and_fails_whole(spark, tmp_path):
    table = _table(spark, tmp_path, "date STRING, time STRING, count BIGINT, type STRING")
    with pytest.raises(ValueError):
        jobs.batch_report_job(spark, _lines(spark, CLEAN), "no_such_table", RUN)
    with pytest.raises(ValueError):
        jobs.batch_report_job(spark, _lines(spark, CLEAN), table, RUN, pattern="")
    jobs.batch_report_job(spark, _lines(spark, CLEAN), table, RUN)
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert rows == [("02/01/2024", "09:00", 1, "ORDER"), ("02/01/2024", "09:00", 1, "REFUND"),
                    ("02/01/2024", "09:00", 2, "SELL")]
    jobs.batch_report_job(spark, _lines(spark, CLEAN), table, RUN)
    assert spark.table(table).count() == 6
    bad = CLEAN + [(f"a/w-0/{W}-pane-1-last-00000-of-00001", 4, "CgFhEAcYAQ==")]
    with pytest.raises(Exception):
        jobs.batch_report_job(spark, _lines(spark, bad), table, RUN)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 6
    only_pane0 = jobs.batch_report_job(spark, _lines(spark, bad), table, RUN, pattern="a/w-0/*-pane-0-*")
    assert [tuple(r) for r in only_pane0.collect()] == [("02/01/2024", "09:00", 1, "SELL")]


def test_batch_report_reads_text_files(spark, tmp_path):
    table = _table(spark, tmp_path, "date STRING, time STRING, count BIGINT, type STRING")
    folder = tmp_path / "archive"
    folder.mkdir()
    (folder / "orders-a.txt").write_text("EAE=\n\nEAI=\n")
    out = jobs.batch_report_job(spark, f"{folder}/*", table, RUN)
    assert sorted((r.type, r["count"]) for r in out.collect()) == [("ORDER", 1), ("REFUND", 1), ("SELL", 1)]


def test_latest_pane_report_quarantines(spark, tmp_path):
    table = _table(spark, tmp_path, "date STRING, time STRING, count BIGINT, type STRING")
    rows = CLEAN + [(f"a/w-0/{W}-pane-1-last-00000-of-00001", 4, "Cg!Fh")]
    report = jobs.latest_pane_report_job(spark, _lines(spark, rows), table, str(tmp_path / "q"), RUN)
    assert sorted((r.type, r["count"]) for r in report.collect()) == [("ORDER", 1), ("REFUND", 1), ("SELL", 1)]
    assert [r.value for r in spark.read.parquet(str(tmp_path / "q")).collect()] == ["Cg!Fh"]
    assert spark.table(table).count() == 3


def test_report_upsert_is_idempotent(spark, tmp_path):
    table = _table(spark, tmp_path, "date STRING, time STRING, count BIGINT, type STRING")
    spark.createDataFrame([("02/01/2024", "09:00", 7, "ORDER"), ("01/31/2024", "08:00", 5, "SELL")],
                          "date string, time string, count long, type string").write.insertInto(table)
    first = sorted(tuple(r) for r in jobs.report_upsert_job(spark, _lines(spark, CLEAN), table, RUN).collect())
    second = sorted(tuple(r) for r in jobs.report_upsert_job(spark, _lines(spark, CLEAN), table, RUN).collect())
    assert first == second
    assert ("01/31/2024", "08:00", 5, "SELL") in first and ("02/01/2024", "09:00", 7, "ORDER") not in first


def test_orders_merges_are_idempotent(spark, tmp_path):
    table = _table(spark, tmp_path, "id STRING, timestamp STRING")
    spark.createDataFrame([("a", "2024-02-01T00:00:01.000Z"), ("a", "2024-02-01T00:00:00.000Z"),
                           ("b", "2024-02-02T00:00:00.000Z")], "id string, timestamp string").write.insertInto(table)
    backfill = spark.createDataFrame([("c", "ORDER", 0, 1706745600000), ("c", "ORDER", 0, 1706745500000),
                                      ("a", "ORDER", 0, 5), ("d", "SELL", 1, 9)],
                                     "id string, type string, type_code int, timestamp long")
    once = sorted(tuple(r) for r in jobs.backfill_orders_merge_job(spark, table, backfill).collect())
    twice = sorted(tuple(r) for r in jobs.backfill_orders_merge_job(spark, table, backfill).collect())
    assert once == twice and ("c", "2024-01-31T23:58:20.000Z") in once and len(once) == 4
    deduped = sorted(tuple(r) for r in jobs.orders_dedup_job(table, spark).collect())
    assert deduped == [("a", "2024-02-01T00:00:00.000Z"), ("b", "2024-02-02T00:00:00.000Z"),
                       ("c", "2024-01-31T23:58:20.000Z")]
    assert sorted(tuple(r) for r in jobs.orders_dedup_job(table, spark).collect()) == deduped
    assert jobs.count_orders_table(spark, table).first().order_count == 3


def test_export_and_publish_round_trip(spark, tmp_path):
    events = spark.createDataFrame([("x" * 300, "REFUND", 2, -5), ("", "ORDER", 0, 0), ("é", "UNRECOGNIZED", 7, 1)],
                                   "id string, type string, type_code int, timestamp long")
    jobs.export_archive(events, str(tmp_path / "export"))
    text = spark.read.text(str(tmp_path / "export"))
    back = text.select(decode_record(base64_payload(F.col("value"))).alias("r")).select("r.*").collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in events.drop("type").collect())
    publish_events(events, str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    decoded = log.select(decode_record(F.col("data")).alias("r"),
                         attribute_millis(F.col("attributes")["timestamp"]).alias("ms"))
    assert all(r.r.timestamp == r.ms for r in decoded.collect())


def test_log_and_archive_jobs_write(spark, tmp_path):
    jobs.replay_archive_job(_lines(spark, CLEAN), str(tmp_path / "log"))
    replayed = decode_messages(spark.read.parquet(str(tmp_path / "log")))
    assert replayed.where("reason is null").count() == 3
    jobs.orders_from_archive_job(_lines(spark, CLEAN), str(tmp_path / "orders"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "orders")).collect()] == [
        ("", "1970-01-01T00:00:00.000Z")]
    jobs.compact_archive(_lines(spark, CLEAN), str(tmp_path / "compact"))
    compacted = jobs.read_compacted(spark, str(tmp_path / "compact"))
    assert sorted(r.value for r in compacted.collect()) == ["", "EAE=", "EAI="]
    good = decode_messages(spark.read.parquet(str(tmp_path / "log")))
    typed = jobs.decode_log_job(spark.read.parquet(str(tmp_path / "log")), str(tmp_path / "ev"), str(tmp_path / "qq"))
    assert typed.count() == good.count() == spark.read.parquet(str(tmp_path / "ev")).count()


def test_rows_appended_during_a_replace_are_kept(spark, tmp_path):
    spark.sql(f"CREATE TABLE orders_replaced (id STRING, timestamp STRING) USING parquet LOCATION '{tmp_path}/t'")
    spark.sql("INSERT INTO orders_replaced VALUES ('a', '2'), ('a', '1')")
    once = spark.table("orders_replaced").groupBy("id").agg(F.min("timestamp").alias("timestamp"))
    spark.sql("INSERT INTO orders_replaced VALUES ('b', '3')")
    assert sorted(tuple(r) for r in jobs.replace_table(once, "orders_replaced").collect()) == [("a", "1"), ("b", "3")]
    again = spark.createDataFrame([("c", "4")], "id string, timestamp string")
    assert [tuple(r) for r in jobs.replace_table(again, "orders_replaced").collect()] == [("c", "4")]
