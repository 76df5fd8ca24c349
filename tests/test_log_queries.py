"""Log queries against plain-Python computations over the same rows, and approximate
queries against their stated error bounds."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tidemark.functions.record import read_record
from tidemark.operators.messages import sliding_hour_counts
from tidemark.plans import queries as q

RFC = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def attr_ms(text):
    """Event time of an attribute, by the rules, with Python's datetime."""
    if text is None:
        return None
    if re.fullmatch(r"-?[0-9]+", text):
        return int(text)
    m = RFC.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    ms = int((base - EPOCH).total_seconds()) * 1000 + int((frac or "").ljust(3, "0")[:3])
    if zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        ms -= sign * (int(zone[1:3]) * 60 + int(zone[4:6])) * 60_000
    return ms


@pytest.fixture(scope="module")
def log_rows():
    table = pq.read_table(f"{data_dir('sf0.01')}/order_messages.parquet").to_pylist()
    rows = []
    for r in table:
        attrs = dict(r["attributes"]) if r["attributes"] is not None else {}
        rec = read_record(r["data"])
        ms = attr_ms(attrs.get("timestamp"))
        reason = ("bad_payload" if rec is None else "no_timestamp" if "timestamp" not in attrs
                  else "bad_timestamp" if ms is None else None)
        rows.append(dict(r, rec=rec, event_ms=ms, reason=reason))
    return rows


def test_quarantine_reasons(spark, log_rows):
    got = Counter((r.message_id, r.reason) for r in q.message_quarantine(spark, data_dir("sf0.01")).collect())
    want = Counter((r["message_id"], r["reason"]) for r in log_rows if r["reason"])
    assert got == want
    assert {reason for _, reason in want} == {"bad_payload", "no_timestamp", "bad_timestamp"}


def test_hourly_type_counts(spark, log_rows):
    names = {0: "ORDER", 1: "SELL", 2: "REFUND"}
    acc = defaultdict(lambda: [0, set(), set()])
    for r in log_rows:
        if r["reason"]:
            continue
        key = ((r["event_ms"] // 3_600_000) * 3_600_000, names.get(r["rec"][1], "UNRECOGNIZED"))
        acc[key][0] += 1
        acc[key][1].add(r["message_id"])
        acc[key][2].add(r["rec"][0])
    want = {k: (v[0], len(v[1]), len(v[2])) for k, v in acc.items()}
    got = {(int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.type): (r.rows, r.messages, r.events)
           for r in q.hourly_type_counts(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_time_source_disagreement(spark, log_rows):
    want = {r["message_id"]: r["rec"][2] - r["event_ms"] for r in log_rows
            if not r["reason"] and r["rec"][2] != r["event_ms"]}
    got = {r.message_id: r.diff_ms for r in q.time_source_disagreement(spark, data_dir("sf0.01")).collect()}
    assert got == want and want


def test_approx_distinct_within_bounds(spark, log_rows):
    valid = [r for r in log_rows if not r["reason"]]
    exact_total = len({r["rec"][0] for r in valid})
    est = q.approx_distinct_ids_total(spark, data_dir("sf0.01")).first().distinct_ids
    assert abs(est - exact_total) <= 0.02 * exact_total
    per_hour = defaultdict(set)
    for r in valid:
        per_hour[(r["event_ms"] // 3_600_000) * 3_600_000].add(r["rec"][0])
    got = {int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000): r.distinct_ids
           for r in q.approx_distinct_ids_per_hour(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(per_hour)
    for h, ids in per_hour.items():
        n = len(ids)
        assert abs(got[h] - n) <= (1 if n < 20 else 0.05 * n)


def test_lateness_quantiles_rank_bound(spark, log_rows):
    delays = defaultdict(list)
    for r in log_rows:
        if r["reason"]:
            continue
        pub = int(r["publish_time"].timestamp() * 1_000_000)
        delay = (pub - r["event_ms"] * 1000) / 1_000_000
        day = (EPOCH + dt.timedelta(milliseconds=r["event_ms"])).date()
        delays[day].append(delay)
    got = {r.day: (r.p50, r.p90, r.p99) for r in q.approx_lateness_quantiles(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(delays)
    for day, values in delays.items():
        values.sort()
        n = len(values)
        for qv, est in zip((0.5, 0.9, 0.99), got[day]):
            lo = sum(1 for v in values if v < est - 1e-6) / n
            hi = sum(1 for v in values if v <= est + 1e-6) / n
            assert lo - 0.01 <= qv <= hi + 0.01, (day, qv, est)


def test_heavy_stores_bounds(spark, log_rows):
    n = len(log_rows)
    counts = Counter(r["ordering_key"] for r in log_rows if r["ordering_key"] is not None)
    got = {r.ordering_key: r.rows_estimate for r in q.approx_heavy_stores(spark, data_dir("sf0.01")).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n


def test_forecast_quality_bar(spark, log_rows):
    start = dt.datetime(2024, 3, 24, tzinfo=dt.timezone.utc)
    start_ms = int(start.timestamp() * 1000)
    train_lo = start_ms - 23 * 86_400_000
    volume = defaultdict(set)
    for r in log_rows:
        if not r["reason"]:
            volume[(r["event_ms"] // 3_600_000) * 3_600_000].add(r["message_id"])
    by_hod = defaultdict(list)
    for h in range(train_lo, start_ms, 3_600_000):
        by_hod[(h // 3_600_000) % 24].append(len(volume.get(h, ())))
    baseline = {k: sum(v) / len(v) for k, v in by_hod.items()}
    pred = {int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000): r.predicted
            for r in q.hourly_volume_forecast(spark, data_dir("sf0.01")).collect()}
    hours = list(range(start_ms, start_ms + 7 * 86_400_000, 3_600_000))
    assert sorted(pred) == hours and all(v >= 0 for v in pred.values())
    actual = {h: len(volume.get(h, ())) for h in hours}
    err = sum(abs(pred[h] - actual[h]) for h in hours)
    base_err = sum(abs(baseline[(h // 3_600_000) % 24] - actual[h]) for h in hours)
    assert err <= max(0.25 * sum(actual.values()), 1.1 * base_err)


def test_sample_is_reproducible_and_within_bounds(spark):
    a = q.sample_archive_lines(spark, data_dir("sf0.1"), seed=5)
    b = q.sample_archive_lines(spark, data_dir("sf0.1"), seed=5)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    lines = pq.read_table(f"{data_dir('sf0.1')}/archive_lines.parquet", columns=["file_name"]).to_pylist()
    per_folder = Counter(r["file_name"].rsplit("/", 1)[0] for r in lines)
    kept = Counter(r[0].rsplit("/", 1)[0] for r in rows_a)
    for folder, n in per_folder.items():
        assert abs(kept[folder] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_store_sessions_match_sequential_cut(spark, log_rows):
    seen = set()
    per_store = defaultdict(list)
    for r in log_rows:
        if r["reason"] or r["ordering_key"] is None or r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        per_store[r["ordering_key"]].append(r["event_ms"])
    want = set()
    for store, times in per_store.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev >= 30 * 60_000:
                want.add((store, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((store, start, prev, n))

    def ms(ts):
        return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = {(r.ordering_key, ms(r.session_start), ms(r.session_end), r.messages)
           for r in q.store_sessions(spark, data_dir("sf0.01")).collect()}
    assert got == want


NAMES = {0: "ORDER", 1: "SELL", 2: "REFUND"}


def _ms(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_sliding_hour_counts(spark, log_rows):
    want = defaultdict(set)
    for r in log_rows:
        if r["reason"]:
            continue
        first = (r["event_ms"] // 900_000) * 900_000
        for k in range(4):
            want[(first - k * 900_000, NAMES.get(r["rec"][1], "UNRECOGNIZED"))].add(r["message_id"])
    got = {(_ms(r.window_start), r.type): r.messages for r in q.sliding_hour_counts(spark, data_dir("sf0.01")).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_daily_refund_ratio(spark, log_rows):
    per_day = defaultdict(lambda: defaultdict(set))
    for r in log_rows:
        if r["reason"]:
            continue
        day = (EPOCH + dt.timedelta(milliseconds=r["event_ms"])).date()
        per_day[day][r["rec"][1]].add(r["message_id"])
    got = {r.day: (r.orders, r.sells, r.refunds, r.refund_ratio)
           for r in q.daily_refund_ratio(spark, data_dir("sf0.01")).collect()}
    want = {}
    for day, by_code in per_day.items():
        o, s, f = len(by_code[0]), len(by_code[1]), len(by_code[2])
        want[day] = (o, s, f, f / s if s else None)
    assert got == want


def test_hourly_count_anomalies(spark, log_rows):
    start = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    volume = defaultdict(set)
    for r in log_rows:
        if not r["reason"]:
            volume[(r["event_ms"] // 3_600_000) * 3_600_000].add(r["message_id"])
    hours = list(range(start, start + 30 * 86_400_000, 3_600_000))
    by_hod = defaultdict(list)
    for h in hours:
        by_hod[(h // 3_600_000) % 24].append(len(volume.get(h, ())))
    want = {}
    for h in hours:
        vals = by_hod[(h // 3_600_000) % 24]
        mean = sum(vals) / len(vals)
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
        v = len(volume.get(h, ()))
        if std > 0 and abs(v - mean) > 3 * std:
            want[h] = (v, round(mean, 9), round((v - mean) / std, 9))
    got = {_ms(r.hour_start): (r.volume, round(r.mean, 9), round(r.z, 9))
           for r in q.hourly_count_anomalies(spark, data_dir("sf0.01")).collect()}
    assert got == want and want


def test_store_type_mix_and_unknown_types(spark, log_rows):
    seen, mix = set(), defaultdict(Counter)
    for r in log_rows:
        if r["rec"] is None or r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        code = r["rec"][1]
        mix[r["ordering_key"]][code if code in (0, 1, 2) else 9] += 1
    got = {r.ordering_key: (r.orders, r.sells, r.refunds, r.unknown)
           for r in q.store_type_mix(spark, data_dir("sf0.01")).collect()}
    assert got == {k: (c[0], c[1], c[2], c[9]) for k, c in mix.items()}
    unknown = {r["message_id"]: r["rec"][1] for r in log_rows if not r["reason"] and r["rec"][1] not in (0, 1, 2)}
    got_u = {r.message_id: r.type_code for r in q.unknown_type_messages(spark, data_dir("sf0.01")).collect()}
    assert got_u == unknown and unknown


def test_retry_duplicates(spark, log_rows):
    groups = defaultdict(set)
    for r in log_rows:
        if not r["reason"]:
            groups[r["data"]].add(r["message_id"])
    want = {k for k, v in groups.items() if len(v) >= 2}
    got = {r.payload: r.message_ids for r in q.retry_duplicates(spark, data_dir("sf0.01")).collect()}
    import base64
    assert got == {base64.b64encode(k).decode(): len(groups[k]) for k in want} and want


def test_approx_distinct_per_store_within_bounds(spark, log_rows):
    per_store = defaultdict(set)
    for r in log_rows:
        if not r["reason"]:
            per_store[r["ordering_key"]].add(r["rec"][0])
    got = {r.ordering_key: r.distinct_ids
           for r in q.approx_distinct_events_per_store(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(per_store)
    for key, ids in per_store.items():
        n = len(ids)
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_sliding_counts_keep_no_set_of_ids_per_window(spark):
    quarter = 900_000
    rows = [("a", "ORDER", 8), ("a", "ORDER", 8), ("a", "ORDER", 10), ("a", "SELL", 9), ("b", "ORDER", 10), ("a", "ORDER", 20)]
    events = spark.createDataFrame([(m, t, q * quarter + 5) for m, t, q in rows], "message_id string, type string, event_ms long")
    counts = sliding_hour_counts(events)
    want = {}
    for message, kind, at in rows:
        for start in range(at - 3, at + 1):
            want.setdefault((start * quarter, kind), set()).add(message)
    assert {(_ms(r.window_start), r.type): r.messages for r in counts.collect()} == {key: len(found) for key, found in want.items()}
    grouped = [line for line in counts._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate(" in line]
    assert grouped and not any("message_id" in line.split("functions=")[0] for line in grouped)
