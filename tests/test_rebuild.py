"""Rebuild and repair jobs against plain-Python computations over the decoded rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.functions.record import encode_record, read_record
from tidemark.operators import archive as arc
from tidemark.operators import messages as msg
from tidemark.plans import queries as q
from tidemark.plans import rebuild
from tidemark.sources.tables import read_table

HOUR = 3_600_000
NAMES = {0: "ORDER", 1: "SELL", 2: "REFUND"}


@pytest.fixture(scope="module")
def log(spark):
    return msg.decode_messages(read_table(spark, data_dir("sf0.001"), "order_messages")).collect()


def test_repaired_messages_need_no_repair(spark, log):
    got = rebuild.quarantine_repair(spark, data_dir("sf0.001"))
    want = {r.message_id: (r.ordering_key, bytes(r.data), {k: v for k, v in (r.attributes or {}).items() if k != "timestamp"}, r.timestamp)
            for r in log if r.reason in ("no_timestamp", "bad_timestamp") and 1 <= r.timestamp <= 253402300799999}
    again = msg.decode_messages(got.withColumn("publish_time", F.current_timestamp())).collect()
    assert len(again) == len(want) > 0
    assert {r.message_id: (r.ordering_key, bytes(r.data), {k: v for k, v in r.attributes.items() if k != "timestamp"}, r.event_ms)
            for r in again} == want
    assert all(r.reason is None for r in again)


def test_null_attributes_are_repaired(spark, tmp_path):
    # records made up for the test: field 3 is 5, and no fields at all
    rows = spark.createDataFrame([("a", None, bytearray(b"\x18\x05"), None), ("a", None, bytearray(b"\x18\x05"), None), ("b", None, bytearray(), {"timestamp": None})],
                                 "message_id string, ordering_key string, data binary, attributes map<string,string>")
    rebuild.repair_quarantine_job(rows.withColumn("publish_time", F.current_timestamp()), f"{tmp_path}/log", f"{tmp_path}/bad")
    assert [(r.message_id, r.attributes) for r in spark.read.parquet(f"{tmp_path}/log").collect()] == [
        ("a", {"timestamp": "1970-01-01T00:00:00.005Z"})]
    assert [r.message_id for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == ["b"]


def test_rebuilt_archive_has_each_valid_message_once(spark, log):
    lines = rebuild.archive_rebuild(spark, data_dir("sf0.001"))
    got = Counter((r.ms, r.id, r.type_code, r.timestamp) for r in arc.decode_lines(
        lines.select(F.unix_millis("window_start").alias("ms"), "value")).collect())
    once = {r.message_id: (r.event_ms // HOUR * HOUR, r.id, r.type_code, r.timestamp) for r in log if r.reason is None}
    assert got == Counter(once.values())


def test_event_history_keeps_the_latest_record(spark):
    folder = data_dir("sf0.001")
    found = defaultdict(lambda: [(-2**63, 0), set()])

    def add(rid, time, code, source):
        found[rid][0] = max(found[rid][0], (time, code))
        found[rid][1].add(source)

    for r in read_table(spark, folder, "backfill_events").collect():
        add(r.id, r.timestamp, r.type_code, "backfill")
    for r in read_table(spark, folder, "order_messages").collect():
        if record := read_record(bytes(r.data)):
            add(record[0], record[2], record[1], "log")
    for name in ("archive_lines", "sealed_archive_lines"):
        for r in arc.decoded_archive(read_table(spark, folder, name)).collect():
            add(r.id, r.timestamp, r.type_code, "archive")
    got = rebuild.event_history(spark, folder).collect()
    assert {r.id: (r.timestamp, r.type_code, r.type, r.in_backfill, r.in_archive, r.in_log) for r in got} == {
        rid: (*latest, NAMES.get(latest[1], "UNRECOGNIZED"), *(s in sources for s in ("backfill", "archive", "log")))
        for rid, (latest, sources) in found.items()}
    assert len(got) == len(found)


def test_served_hours_have_one_layer(spark, log):
    got = rebuild.serving_hourly_counts(spark, data_dir("sf0.001")).withColumn("ms", F.unix_millis("hour_start")).collect()
    ends = {r.layer: [x.ms for x in got if x.layer == r.layer] for r in got}
    assert max(ends["batch"]) < min(ends["speed"])
    once = {r.message_id: (r.event_ms // HOUR * HOUR, r.type) for r in log if r.reason is None and r.event_ms > max(ends["batch"]) + HOUR - 1}
    assert {(r.ms, r.type): r.events for r in got if r.layer == "speed"} == Counter(once.values())
    batch = q.window_type_counts(spark, data_dir("sf0.001")).agg(F.sum("events")).first()[0]
    assert sum(r.events for r in got if r.layer == "batch") == batch


def test_a_busy_hour_is_written_by_several_tasks(spark, tmp_path):
    rows = [(f"m{i}", i % 2, f"x{i}") for i in range(300)]
    log = spark.createDataFrame(rows, "message_id string, hour int, id string").select(
        "message_id", F.lit(None).cast("string").alias("ordering_key"), F.current_timestamp().alias("publish_time"),
        encode_record(F.col("id"), F.lit(0), F.lit(5)).alias("data"),
        F.create_map(F.lit("timestamp"), (F.col("hour") * 3_600_000).cast("string")).alias("attributes"))
    rebuild.rebuild_archive_job(log, str(tmp_path / "archive"), str(tmp_path / "q"), lines_a_file=20)
    hours = [list(path.glob("part-*")) for path in (tmp_path / "archive").glob("window=*")]
    assert len(hours) == 2 and all(len(files) > 2 for files in hours)
    assert spark.read.text(str(tmp_path / "archive")).count() == 300
