"""Jobs run over a folder of tables: what they return, and what their targets hold afterwards."""

import base64
import datetime as dt
from collections import Counter

import pytest

from conftest import data_dir
from tidemark.functions.record import read_record
from tidemark.plans import queries as q
from tidemark.plans import runs
from tidemark.sources.tables import list_names, read_table, work_dir

RUN = dt.datetime(2024, 4, 1, 9, 30, tzinfo=dt.timezone.utc)
NAMES = {0: "ORDER", 1: "SELL", 2: "REFUND"}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _new_tables(spark, before):
    return [t.name for t in spark.catalog.listTables() if t.name not in before]


def test_archive_report_counts_every_line_and_appends(spark):
    before = {t.name for t in spark.catalog.listTables()}
    got = _rows(runs.archive_type_report(spark, data_dir("sf0.001"), RUN))
    values = [r.value for r in read_table(spark, data_dir("sf0.001"), "sealed_archive_lines").collect()]
    counts = Counter(NAMES[read_record(base64.b64decode(v + "=" * (-len(v) % 4)))[1]] for v in values)
    assert got == sorted((("04/01/2024", "09:00", n, name) for name, n in counts.items()), key=repr)
    assert sum(r[2] for r in got) == len(values) > 0
    table, = _new_tables(spark, before)
    stored = _rows(read_table(spark, data_dir("sf0.001"), "type_reports"))
    assert _rows(spark.table(table).select("date", "time", "count", "type")) == sorted(stored + got, key=repr)


@pytest.mark.parametrize("run, query", [
    (runs.exported_archive, q.export_lines),
    (runs.published_events, q.publish_messages),
    (runs.replayed_archive, q.replay_archive_to_log),
    (runs.compacted_archive, q.compact_archive),
    (runs.archived_orders, q.orders_from_archive),
    (runs.decoded_log, q.decode_message_log),
    (runs.decoded_lines, q.decode_archive),
    (runs.deduplicated_log, q.redelivery_dedup),
])
def test_run_writes_what_the_query_computes(spark, run, query):
    before = set(list_names(spark, work_dir(spark)))
    kw = {"run_time": RUN} if "report" in query.__name__ else {}
    got, want = run(spark, data_dir("sf0.001"), **kw), query(spark, data_dir("sf0.001"), **kw)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert _rows(got) == _rows(want) != []
    # Spark's own checkpoint folders are named by a UUID, with four hyphens
    new = [name for name in set(list_names(spark, work_dir(spark))) - before if name.count("-") < 4]
    assert any(list_names(spark, f"{work_dir(spark)}/{name}") for name in new)
