"""Streaming jobs: panes across micro-batches, restarts, and agreement with batch queries."""

import datetime as dt
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.functions.record import encode_record
from tidemark.functions.times import iso_millis
from tidemark.operators.archive import orders_from_archive, window_type_counts
from tidemark.operators.messages import valid_events
from tidemark.streaming import jobs
from tidemark.streaming.once import BrokerIngest, ExactlyOnceOrders
from tidemark.streaming.sessions import read_store_sessions

UTC = dt.timezone.utc


def _t(h, m):
    return dt.datetime(2024, 1, 1, h, m, tzinfo=UTC)


# Made-up log for the test: each inner list is one file, published in one minute.
BATCHES = [
    (_t(10, 21), [("a", _t(10, 5)), ("b", _t(10, 20))]),
    (_t(10, 51), [("c", _t(10, 50))]),
    (_t(11, 11), [("d", _t(11, 10))]),
    (_t(11, 16), [("e", _t(11, 15))]),
    (_t(11, 17), [("f", _t(10, 10))]),
    (_t(11, 41), [("g", _t(11, 40))]),
    (_t(11, 46), [("h", _t(11, 45))]),
    (_t(11, 47), [("i", _t(10, 55))]),
]


def _write_log(spark, folder, batches):
    for n, (published, items) in enumerate(batches):
        rows = [(f"m-{key}", published, "store-0001", key, int(event.timestamp() * 1000)) for key, event in items]
        df = spark.createDataFrame(rows, "message_id string, publish_time timestamp, ordering_key string, "
                                         "rid string, ms long")
        iso = iso_millis(F.col("ms"))
        msgs = df.select("message_id", "publish_time", "ordering_key",
                         encode_record(F.col("rid"), F.lit(0), F.col("ms")).alias("data"),
                         F.create_map(F.lit("timestamp"), iso).alias("attributes"))
        msgs.coalesce(1).write.parquet(f"{folder}/part-{n:03d}")
        path = f"{folder}/part-{n:03d}"
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.replace(os.path.join(path, f), os.path.join(folder, f"batch-{n:03d}.parquet"))
                stamp = 1_700_000_000 + n
                os.utime(os.path.join(folder, f"batch-{n:03d}.parquet"), (stamp, stamp))


@pytest.fixture()
def log_dir(spark, tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()
    _write_log(spark, str(folder), BATCHES)
    return str(folder)


def _run_panes(spark, source, archive, checkpoint, **kw):
    q = jobs.start_pane_archive(spark, f"{source}/batch-*.parquet", archive, checkpoint,
                                trigger="availableNow", max_files_per_trigger=1, **kw)
    q.awaitTermination()
    assert q.exception() is None


def test_timestamps_are_not_parsed_again_to_filter_by_them(spark, log_dir, tmp_path, capsys):
    q = jobs.start_pane_archive(spark, f"{log_dir}/batch-*.parquet", None, str(tmp_path / "ck"),
                                counts_dir=str(tmp_path / "counts"), trigger="availableNow")
    q.awaitTermination()
    q.explain()
    plan = capsys.readouterr().out.splitlines()
    assert any("Project" in line and "RLIKE" in line for line in plan)
    assert not any("Filter" in line and "RLIKE" in line for line in plan)


def test_stream_job_appends_orders_once_and_needs_table(spark, log_dir, tmp_path):
    name = f"orders_{uuid.uuid4().hex[:6]}"
    with pytest.raises(ValueError):
        jobs.start_stream_job(spark, f"{log_dir}/batch-*.parquet", str(tmp_path / "a"), name, str(tmp_path / "c"))
    spark.sql(f"CREATE TABLE {name} (id STRING, timestamp STRING) USING parquet LOCATION '{tmp_path}/t'")
    for _ in range(2):
        q = jobs.start_stream_job(spark, f"{log_dir}/batch-*.parquet", str(tmp_path / "a"), name,
                                  str(tmp_path / "c"), trigger="availableNow", max_files_per_trigger=3)
        q.awaitTermination()
    rows = spark.table(name).collect()
    assert sorted(r.id for r in rows) == list("abcdefghi")
    assert {r.timestamp for r in rows if r.id == "a"} == {"2024-01-01T10:05:00.000Z"}


def test_counters_equal_batch_counts(spark, log_dir, tmp_path):
    src = f"{log_dir}/batch-*.parquet"
    q = jobs.start_type_counts(spark, src, str(tmp_path / "tc"), str(tmp_path / "tck"), trigger="availableNow")
    q.awaitTermination()
    assert {(r.type, r.rows) for r in jobs.read_type_counts(spark, str(tmp_path / "tc")).collect()} == {("ORDER", 9)}
    q = jobs.start_order_counter(spark, src, str(tmp_path / "oc"), str(tmp_path / "ock"), trigger="availableNow")
    q.awaitTermination()
    assert jobs.read_order_counter(spark, str(tmp_path / "oc")).first().order_count == 9


def test_stream_quarantine_rates_equal_batch(spark):
    from conftest import data_dir
    from tidemark.plans import queries as q
    from tidemark.streaming import queries as sq
    got = sorted(tuple(r) for r in sq.stream_quarantine_rates(spark, data_dir("sf0.001")).collect())
    want = sorted(tuple(r) for r in q.quarantine_by_hour(spark, data_dir("sf0.001")).collect())
    assert got == want and want


def test_stream_dedup_and_first_seen_equal_batch(spark):
    from conftest import data_dir
    from tidemark.plans import queries as q
    from tidemark.streaming import queries as sq

    def rows(df):
        return sorted((tuple(r) for r in df.select("message_id", "publish_time", "ordering_key", "data").collect()),
                      key=repr)
    assert rows(sq.stream_dedup_messages(spark, data_dir("sf0.001"))) == rows(
        q.first_message_per_id(spark, data_dir("sf0.001")))
    got = sorted(tuple(r) for r in sq.stream_first_seen_events(spark, data_dir("sf0.001")).collect())
    want = sorted(tuple(r) for r in q.first_seen_events(spark, data_dir("sf0.001")).collect())
    assert got == want


def test_stream_counters_equal_batch_on_real_log(spark):
    from conftest import data_dir
    from tidemark.plans import queries as q
    from tidemark.streaming import queries as sq
    d = data_dir("sf0.001")
    assert sorted(tuple(r) for r in sq.stream_type_counts(spark, d).collect()) == sorted(
        tuple(r) for r in q.type_counts(spark, d).collect())
    assert sq.stream_order_counter(spark, d).first().order_count == q.order_message_count(spark, d).first().order_count


def _sessions(df):
    return sorted((r.ordering_key, r.session_start, r.session_end, r.messages) for r in df.collect())


def _run_sessions(spark, source, tmp_path, **kw):
    q = jobs.start_store_sessions(spark, f"{source}/batch-*.parquet", str(tmp_path / "out"), str(tmp_path / "ck"),
                                  late_dir=str(tmp_path / "late"), trigger="availableNow", max_files_per_trigger=1, **kw)
    q.awaitTermination()
    assert q.exception() is None
    late = spark.read.parquet(str(tmp_path / "late"))
    return read_store_sessions(spark, str(tmp_path / "out")), sorted(r.message_id for r in late.collect())


def test_late_messages_join_their_session_or_are_set_aside(spark, tmp_path):
    # Made-up log for the test: "c" joins the sessions of "a" and "b" hours later, "f" comes after ten hours.
    source = tmp_path / "log"
    source.mkdir()
    _write_log(spark, str(source), [
        (_t(1, 1), [("a", _t(1, 0)), ("b", _t(1, 40))]), (_t(9, 1), [("d", _t(9, 0))]),
        (_t(9, 2), [("c", _t(1, 20)), ("d", _t(9, 0))]), (_t(9, 31), [("e", _t(9, 30))]),
        (_t(11, 31), [("g", _t(11, 30))]), (_t(11, 32), [("f", _t(1, 30))])])
    sessions, late = _run_sessions(spark, source, tmp_path)
    assert [(s.hour, s.minute, e.hour, e.minute, n) for _, s, e, n in _sessions(sessions)] == [
        (1, 0, 1, 40, 3), (9, 0, 9, 0, 1), (9, 30, 9, 30, 1), (11, 30, 11, 30, 1)]
    assert late == ["m-f"]


def test_sessions_do_not_depend_on_micro_batches(spark, tmp_path):
    import pyarrow.parquet as pq
    from conftest import data_dir
    from tidemark.plans import queries as q
    table = pq.read_table(f"{data_dir('sf0.001')}/order_messages.parquet").sort_by("publish_time")
    source = tmp_path / "log"
    source.mkdir()
    for n in range(6):
        lo, hi = len(table) * n // 6, len(table) * (n + 1) // 6
        pq.write_table(table.slice(lo, hi - lo), str(source / f"batch-{n:03d}.parquet"))
        os.utime(source / f"batch-{n:03d}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
        if n in (2, 5):  # the second run continues the sessions of the first after a restart
            sessions, late = _run_sessions(spark, source, tmp_path)
    assert _sessions(sessions) == _sessions(q.store_sessions(spark, data_dir("sf0.001")))
    assert late == []


def test_orders_once_over_batches(spark, tmp_path):
    """Made-up batches: repeats within one, in the next, after a replay, and published long before."""
    name = f"orders_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE TABLE {name} (message_id STRING, id STRING, timestamp STRING) USING parquet LOCATION '{tmp_path}/t'")
    sink = ExactlyOnceOrders(name, str(tmp_path / "commits"), str(tmp_path / "ids"), horizon_ms=100)
    batches = [[("a", 0), ("a", 0), ("b", 50)], [("b", 50), ("c", 1000)], [("a", 0), ("d", 10), ("c", 1000), ("e", 2000)], [("e", 2000)]]
    for n, rows in enumerate(batches):
        batch = spark.createDataFrame([(key, "x", "t", ms) for key, ms in rows], "message_id string, id string, timestamp string, publish_ms long")
        sink(batch, n)
        if n == 1:  # a new run replays the batch
            sink = ExactlyOnceOrders(name, str(tmp_path / "commits"), str(tmp_path / "ids"), horizon_ms=100)
            sink(batch, n)
    assert sorted(r.message_id for r in spark.table(name).collect()) == list("abcde")
    assert [r.message_id for r in spark.read.parquet(str(tmp_path / "ids" / "batch_id=3")).collect()] == ["e"]


def test_broker_state_is_one_offset_a_partition(spark, tmp_path):
    """Made-up records, fetched again within a batch, in later ones and after a restart."""
    from tidemark.sources.messages import BROKER_SCHEMA
    ingest = BrokerIngest(*(str(tmp_path / name) for name in ("log", "quarantine", "offsets")))
    for n, offsets in enumerate([[1, 2, 2], [2, 5], [1, 5, 6], [6, 9]]):
        rows = [("t", p, o, _t(1, 1), 0, None, b"" if o != 5 else None, None) for o in offsets for p in (0, 1)]
        by_name = dict(zip(("topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "headers"), zip(*rows)))
        batch = spark.createDataFrame(list(zip(*(by_name[field] for field in BROKER_SCHEMA.names))), BROKER_SCHEMA)
        ingest(batch, n)
        if n == 2:
            ingest = BrokerIngest(*(str(tmp_path / name) for name in ("log", "quarantine", "offsets")))
            ingest(batch, n)
    assert sorted(r.message_id for r in spark.read.parquet(str(tmp_path / "log")).collect()) == sorted(f"t:{p}:{o}" for o in (1, 2, 6, 9) for p in (0, 1))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "offsets" / "batch_id=3")).collect()) == [("t", 0, 9), ("t", 1, 9)]
