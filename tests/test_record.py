"""The record codec: fixed bytes, edge cases and agreement with the protobuf library."""

import base64
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.functions.record import (
    base64_is_valid, base64_payload, decode_record, encode_line, read_record, read_records, to_base64_line,
)

# One event of each type with fixed ids and times, and their archive lines.
FIXED = [
    ("00000000-0000-4000-8000-000000000001", 0, 1704103200000,
     "CiQwMDAwMDAwMC0wMDAwLTQwMDAtODAwMC0wMDAwMDAwMDAwMDEYgIrdo8wx"),
    ("00000000-0000-4000-8000-000000000002", 1, 1704103200001,
     "CiQwMDAwMDAwMC0wMDAwLTQwMDAtODAwMC0wMDAwMDAwMDAwMDIQARiBit2jzDE="),
    ("00000000-0000-4000-8000-000000000003", 2, 1704106799999,
     "CiQwMDAwMDAwMC0wMDAwLTQwMDAtODAwMC0wMDAwMDAwMDAwMDMQAhj/5rilzDE="),
]

# Lines and what they decode to; None means the line must be rejected.
EDGE_LINES = [
    ("", ("", 0, 0)),
    ("CgFh", ("a", 0, 0)),
    ("EAE=", ("", 1, 0)),
    ("CgFhGP///////////wE=", ("a", 0, -1)),
    ("CgLDqRACGIAB", ("é", 2, 128)),
    ("CgFhEAcYAQ==", ("a", 7, 1)),
    ("EAE", ("", 1, 0)),
    ("GAEQAQoBYQ==", ("a", 1, 1)),
    ("EAEQAg==", ("", 2, 0)),
    ("CgFhIAU=", ("a", 0, 0)),
    ("CgVh", None),
    ("GIA=", None),
    ("CgH/", None),
    ("AA==", None),
    ("Cg!Fh", None),
    ("Cg Fh", None),
    ("C", None),
]


def test_encode_fixed_lines(spark):
    df = spark.createDataFrame([(i, c, t) for i, c, t, _ in FIXED], "id string, type_code int, timestamp long")
    got = [r.value for r in df.select(encode_line(F.col("id"), F.col("type_code"), F.col("timestamp")).alias("value")).collect()]
    assert got == [line for *_, line in FIXED]


@pytest.mark.parametrize("line,expected", EDGE_LINES)
def test_decode_edge_lines(spark, line, expected):
    df = spark.createDataFrame([(line,)], "value string")
    rec = df.select(decode_record(base64_payload(F.col("value"))).alias("r")).first().r
    if expected is None:
        assert rec.type_code is None
    else:
        assert (rec.id, rec.type_code, rec.timestamp) == expected


def test_long_id_encodes_to_one_line(spark):
    rid = "x" * 200
    df = spark.createDataFrame([(rid, 1, 5)], "id string, type_code int, timestamp long")
    line = df.select(encode_line(F.col("id"), F.col("type_code"), F.col("timestamp")).alias("v")).first().v
    assert "\n" not in line and "\r" not in line
    assert read_record(base64.b64decode(line)) == (rid, 1, 5)


def test_round_trip_random_events(spark):
    # random events made up for the test, with odd ids and extreme numbers
    rnd = random.Random(3)
    alphabet = "abcXYZ09-é€ \t🙂"
    rows = []
    for _ in range(300):
        rid = "".join(rnd.choice(alphabet) for _ in range(rnd.choice([0, 1, 5, 36, 130, 400])))
        code = rnd.choice([0, 1, 2, 3, 9, -1, 2**31 - 1])
        ts = rnd.choice([0, 1, -1, 127, 128, 1709251522079, -(2**63), 2**63 - 1])
        rows.append((rid, code, ts))
    df = spark.createDataFrame(rows, "id string, type_code int, timestamp long")
    lines = df.select(encode_line(F.col("id"), F.col("type_code"), F.col("timestamp")).alias("v"))
    back = lines.select(decode_record(base64_payload(F.col("v"))).alias("r")).collect()
    assert [(r.r.id, r.r.type_code, r.r.timestamp) for r in back] == rows


def _protobuf_class():
    pb = pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    assert pb
    fdp = descriptor_pb2.FileDescriptorProto(name="order_test.proto", package="t", syntax="proto3")
    enum = fdp.enum_type.add(name="Type")
    for name, number in (("ORDER", 0), ("SELL", 1), ("REFUND", 2)):
        enum.value.add(name=name, number=number)
    m = fdp.message_type.add(name="OrderMessage")
    F_ = descriptor_pb2.FieldDescriptorProto
    m.field.add(name="id", number=1, type=F_.TYPE_STRING, label=F_.LABEL_OPTIONAL)
    m.field.add(name="type", number=2, type=F_.TYPE_ENUM, type_name=".t.Type", label=F_.LABEL_OPTIONAL)
    m.field.add(name="timestamp", number=3, type=F_.TYPE_INT64, label=F_.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("t.OrderMessage"))


def test_decoder_agrees_with_protobuf_library_on_corrupted_bytes():
    cls = _protobuf_class()
    # payloads deliberately corrupted for the test: bytes flipped, cut short or extended
    rnd = random.Random(11)
    seeds = [base64.b64decode(line) for *_, line in FIXED]
    checked = 0
    for _ in range(3000):
        buf = bytearray(rnd.choice(seeds))
        for _ in range(rnd.randint(1, 3)):
            op = rnd.random()
            if op < 0.4 and buf:
                buf[rnd.randrange(len(buf))] = rnd.randrange(256)
            elif op < 0.7 and buf:
                del buf[rnd.randrange(len(buf)):]
            else:
                buf += bytes([rnd.randrange(256) for _ in range(rnd.randint(1, 4))])
        data = bytes(buf)
        try:
            msg = cls.FromString(data)
            expected = (msg.id, msg.type, msg.timestamp)
        except Exception:
            expected = None
        assert read_record(data) == expected, data.hex()
        checked += 1
    assert checked == 3000


def test_base64_validity_rules(spark):
    cases = {"": True, "EAE": True, "EAE=": True, "EA==": True, "E": False, "EAE==": False,
             "Cg Fh": False, "Cg!Fh": False, "=": False, "CgFh\n": False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.ok for r in df.select("v", base64_is_valid(F.col("v")).alias("ok")).collect()}
    assert got == cases


def test_base64_line_has_no_breaks(spark):
    df = spark.createDataFrame([(bytes(range(200)),)], "b binary")
    line = df.select(to_base64_line(F.col("b")).alias("v")).first().v
    assert line == base64.b64encode(bytes(range(200))).decode()


def test_column_decoder_agrees_with_parser(spark):
    import pyarrow.parquet as pq
    from conftest import data_dir
    payloads = [r["data"] for r in pq.read_table(f"{data_dir('sf0.01')}/order_messages.parquet",
                                                  columns=["data"]).to_pylist()]
    # payloads deliberately corrupted for the test, plus layouts the column path must hand over
    rnd = random.Random(5)
    seeds = [base64.b64decode(line) for *_, line in FIXED] + payloads[:50]
    for _ in range(3000):
        buf = bytearray(rnd.choice(seeds))
        op = rnd.random()
        if op < 0.4 and buf:
            buf[rnd.randrange(len(buf))] = rnd.randrange(256)
        elif op < 0.7 and buf:
            del buf[rnd.randrange(len(buf)):]
        else:
            buf += bytes([rnd.randrange(256) for _ in range(rnd.randint(1, 4))])
        payloads.append(bytes(buf))
    payloads += [b"", b"\x0a\x00", b"\x10\x00", b"\x18\xff\xff\xff\xff\xff\xff\xff\xff\xff\x01",
                 b"\x18\xff\xff\xff\xff\xff\xff\xff\xff\xff\x02", b"\x0a\x80\x01" + b"a" * 128,
                 b"\x10\x80\x01", b"\x0a\x01\xff", b"\x18\x01\x10\x01"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, b binary")
    got = {r.i: (None if r.r.type_code is None else (r.r.id, r.r.type_code, r.r.timestamp))
           for r in df.select("i", decode_record(F.col("b")).alias("r")).collect()}
    assert got == {i: read_record(p) for i, p in enumerate(payloads)}


def test_batches_with_nulls_and_offsets():
    payloads = [b"\x0a\x01a\x10\x01", None, b"\x18\x05", b"", b"\x18\x80", b"\x18\x05\x0a\x01b"]
    rows = [("a", 1, 0), (None, None, None), ("", 0, 5), ("", 0, 0), (None, None, None), ("b", 0, 5)]
    for low in range(len(payloads) + 1):
        for top in range(low, len(payloads) + 1):
            found = read_records(pa.array(payloads, pa.binary())[low:top]).to_pylist()
            assert [tuple(row.values()) for row in found] == rows[low:top]
