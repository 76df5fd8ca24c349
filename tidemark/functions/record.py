"""The order record and its two text forms.

A record is a flat proto3 message with three fields:

* field 1 ``id``: string (wire type 2, UTF-8)
* field 2 ``type``: enum ORDER=0, SELL=1, REFUND=2 (wire type 0)
* field 3 ``timestamp``: int64 epoch milliseconds (wire type 0)

A field that holds its default ("", 0, 0) is left out of the bytes. In the
archive each record is one line of padded standard Base64.

Encoding is pure column arithmetic, so it stays inside whole-stage codegen.
Decoding needs a loop over fields in any order (repeats, unknown fields), which
SQL expressions cannot express, so it runs over Arrow batches; only the payload
column crosses into Python. Records written in the usual way are read together, with
array operations; only the others are parsed one by one.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# The decoder below runs on executors; ship its code with the UDF so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Enum numbers and the names they stand for; any other number is UNRECOGNIZED.
TYPE_NAMES = {0: "ORDER", 1: "SELL", 2: "REFUND"}
UNRECOGNIZED = "UNRECOGNIZED"

# Characters of standard Base64 with optional "=" padding at the end.
_BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"


def type_name(code: Column) -> Column:
    """Enum number to its name, UNRECOGNIZED for numbers the format does not define."""
    expr = F.when(code == 0, F.lit("ORDER"))
    expr = expr.when(code == 1, F.lit("SELL")).when(code == 2, F.lit("REFUND"))
    return expr.otherwise(F.lit(UNRECOGNIZED))


# ---------------------------------------------------------------------------
# Encoding (JVM side)
# ---------------------------------------------------------------------------

def _varint_hex(value: Column) -> Column:
    """Hex text of the base-128 varint of a 64-bit value.

    Negative values are taken as unsigned two's complement and so take ten
    bytes. The loop is unrolled so the expression stays code-generated.
    """
    value = value.cast("long")
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(value, 7 * i)
        low = rest.bitwiseAND(F.lit(0x7F))
        if i < 9:
            # shifts wrap at 64 bits on the JVM, so the tenth byte never continues
            more = F.shiftrightunsigned(value, 7 * (i + 1)) != 0
            byte = low.bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        else:
            byte = low
        digits = F.lpad(F.hex(byte), 2, "0")
        parts.append(digits if i == 0 else F.when(rest != 0, digits).otherwise(F.lit("")))
    return F.concat(*parts)


def encode_record(rid: Column, type_code: Column, timestamp: Column) -> Column:
    """Serialise (id, type_code, timestamp) as record bytes, fields in order 1, 2, 3.

    Nulls are taken as the field's default and so are left out, like defaults.
    """
    rid_bytes = F.encode(F.coalesce(rid, F.lit("")), "UTF-8")
    code = F.coalesce(type_code.cast("long"), F.lit(0).cast("long"))
    ts = F.coalesce(timestamp.cast("long"), F.lit(0).cast("long"))
    id_hex = F.when(
        F.octet_length(rid_bytes) > 0,
        F.concat(F.lit("0A"), _varint_hex(F.octet_length(rid_bytes)), F.hex(rid_bytes)),
    ).otherwise(F.lit(""))
    code_hex = F.when(code != 0, F.concat(F.lit("10"), _varint_hex(code))).otherwise(F.lit(""))
    ts_hex = F.when(ts != 0, F.concat(F.lit("18"), _varint_hex(ts))).otherwise(F.lit(""))
    return F.unhex(F.concat(id_hex, code_hex, ts_hex))


def to_base64_line(payload: Column) -> Column:
    """Padded standard Base64 on one line (Spark's base64 may wrap long input)."""
    return F.translate(F.base64(payload), "\r\n", "")


def encode_line(rid: Column, type_code: Column, timestamp: Column) -> Column:
    """A record as one archive line."""
    return to_base64_line(encode_record(rid, type_code, timestamp))


# ---------------------------------------------------------------------------
# Base64 lines (JVM side)
# ---------------------------------------------------------------------------

def base64_is_valid(line: Column) -> Column:
    """True when the line is standard Base64, padded or not, of a whole number of bytes.

    Characters outside the alphabet (spaces included) and impossible lengths
    fail: an unpadded body may not leave one spare character, and padding must
    complete a four-character group.
    """
    body = F.regexp_replace(line, "=+$", "")
    pad = F.length(line) - F.length(body)
    rem = F.length(body) % 4
    length_ok = F.when(pad == 0, rem != 1).otherwise(rem + pad == 4)
    return line.rlike(_BASE64_TEXT) & length_ok


def base64_payload(line: Column) -> Column:
    """Bytes of a Base64 line; null when the line is not valid Base64."""
    return F.when(base64_is_valid(line), F.try_to_binary(line, F.lit("base64")))


# ---------------------------------------------------------------------------
# Decoding (Python helper inside Arrow batches)
# ---------------------------------------------------------------------------

_MASK64 = (1 << 64) - 1

# Unknown groups may lie within each other this deep; deeper ones make a record undecodable.
MAX_DEPTH = 100


def _varint(buf: bytes, pos: int, end: int):
    """Read a varint at pos; returns (value, next_pos) or (None, pos) if broken."""
    result = 0
    shift = 0
    while shift < 70:
        if pos >= end:
            return None, pos
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result & _MASK64, pos
        shift += 7
    return None, pos


def _signed(value: int, bits: int) -> int:
    value &= (1 << bits) - 1
    return value - (1 << bits) if value >> (bits - 1) else value


def _skip_group(buf: bytes, pos: int, end: int, field: int, depth: int):
    """Skip an unknown group up to its matching end tag; returns next pos or None."""
    if depth > MAX_DEPTH:
        return None
    while pos < end:
        key, pos = _varint(buf, pos, end)
        if key is None or key > 0xFFFFFFFF or key >> 3 == 0:
            return None
        f, wire = key >> 3, key & 7
        if wire == 4:
            return pos if f == field else None
        pos = _skip_value(buf, pos, end, f, wire, depth)
        if pos is None:
            return None
    return None


def _skip_value(buf: bytes, pos: int, end: int, field: int, wire: int, depth: int = 0):
    if wire == 0:
        value, pos = _varint(buf, pos, end)
        return None if value is None else pos
    if wire == 1:
        return pos + 8 if pos + 8 <= end else None
    if wire == 5:
        return pos + 4 if pos + 4 <= end else None
    if wire == 2:
        length, pos = _varint(buf, pos, end)
        if length is None or pos + length > end:
            return None
        return pos + length
    if wire == 3:
        return _skip_group(buf, pos, end, field, depth + 1)
    return None


def read_record(buf: bytes | None):
    """Parse record bytes into (id, type_code, timestamp), or None if they do not decode.

    Unknown fields are skipped and a repeated field keeps its last value. A cut
    short field, a zero field number, wire type 4 without a group, 6 or 7, or an
    id that is not UTF-8 make the bytes undecodable.
    """
    if buf is None:
        return None
    rid, code, ts = "", 0, 0
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos, end)
        if key is None or key > 0xFFFFFFFF:
            return None
        field, wire = key >> 3, key & 7
        if field == 0:
            return None
        if field == 1 and wire == 2:
            length, pos = _varint(buf, pos, end)
            if length is None or pos + length > end:
                return None
            try:
                rid = buf[pos:pos + length].decode("utf-8")
            except UnicodeDecodeError:
                return None
            pos += length
        elif field in (2, 3) and wire == 0:
            value, pos = _varint(buf, pos, end)
            if value is None:
                return None
            if field == 2:
                code = _signed(value, 32)
            else:
                ts = _signed(value, 64)
        else:
            pos = _skip_value(buf, pos, end, field, wire)
            if pos is None:
                return None
    return rid, code, ts


RECORD_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type_code", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])


def read_usual_records(payloads: pa.Array):
    """Reads all records at once that hold each field at most once and in order.

    Returns which records are of that kind, then ids (ASCII), type codes and
    timestamps; the values of all other records mean nothing.
    """
    offsets = np.frombuffer(payloads.buffers()[1], np.int32)[payloads.offset:payloads.offset + len(payloads) + 1].astype(np.int64)
    # One byte more, so that there is something to read behind the last record.
    data = np.append(np.frombuffer(payloads.buffers()[2] or b"", np.uint8)[:offsets[-1]], np.uint8(0))
    at, end = offsets[:-1], offsets[1:]

    def byte(places):
        """Bytes at some places, -1 behind the end of a record."""
        return np.where(places < end, data[np.minimum(places, len(data) - 1)].astype(np.int64), -1)

    has_id, length = byte(at) == 0x0A, byte(at + 1)
    usual = ~has_id | ((length >= 0) & (length < 0x80) & (at + 2 + length <= end))
    length = np.where(has_id & usual, length, 0)
    start = np.where(has_id & usual, at + 2, at)
    at = start + length
    beyond_ascii = np.cumsum(np.append(False, data >= 0x80))
    usual &= beyond_ascii[at] == beyond_ascii[start]

    has_code, code = byte(at) == 0x10, byte(at + 1)
    usual &= ~has_code | ((code >= 0) & (code < 0x80))
    at = at + 2 * has_code

    more = byte(at) == 0x18
    at, stamp = at + more, np.zeros(len(at), np.int64)
    for shift in range(0, 63, 7):
        part = byte(at)
        usual &= ~more | (part >= 0)
        stamp |= np.where(more, part & 0x7F, 0) << shift
        at, more = at + more, more & (part >= 0x80)
    usual &= ~more & (at == end)

    length = np.where(usual, length, 0)
    ends = np.cumsum(length)
    letters = data[np.arange(length.sum()) + np.repeat(start - ends + length, length)]
    ids = pa.Array.from_buffers(pa.string(), len(length), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(letters)])
    return usual, ids, np.where(has_code, code, 0).astype(np.int32), stamp


def read_records(payloads: pa.Array) -> pa.StructArray:
    """What `read_record` gives for each payload; all fields are null where it gives None."""
    if not len(payloads):
        return pa.array([], pa.struct({"id": pa.string(), "type_code": pa.int32(), "timestamp": pa.int64()}))
    payloads = payloads.cast(pa.binary())
    usual, ids, codes, stamps = read_usual_records(payloads)
    usual &= payloads.is_valid().to_numpy(zero_copy_only=False)
    others = np.flatnonzero(~usual)
    parsed = [read_record(payload) or (None, None, None) for payload in payloads.take(pa.array(others)).to_pylist()]
    place = np.arange(len(payloads))
    place[others] = len(payloads) + np.arange(len(others))
    columns = [pa.concat_arrays([pa.array(fast, kind), pa.array([row[i] for row in parsed], kind)]).take(pa.array(place))
               for i, (fast, kind) in enumerate([(ids, pa.string()), (codes, pa.int32()), (stamps, pa.int64())])]
    return pa.StructArray.from_arrays(columns, ["id", "type_code", "timestamp"])


@arrow_udf(RECORD_TYPE)
def _decode_batch(payloads: pa.Array) -> pa.Array:
    return read_records(payloads)


# Spark may copy a deterministic function below a filter on its result, and then decodes every payload twice.
_decode_batch = _decode_batch.asNondeterministic()


def spread_for_decoding(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before the Python decoder when it has fewer splits.

    A large input already yields many more scan partitions than cores and is
    left as it is; a small file read as one split would otherwise decode in a
    single task.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without a local SparkContext (Spark Connect) keep the input as it is
        return df
    return df if splits >= cores else df.repartition(cores)


def decode_record(payload: Column) -> Column:
    """Struct (id, type_code, timestamp) of record bytes; all fields null when undecodable.

    A decoded record always has a non-null ``type_code``, so
    ``decode_record(c).type_code.isNotNull()`` tells valid from invalid bytes.
    """
    return _decode_batch(payload)
