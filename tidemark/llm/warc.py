"""Web archives in seekable Zstandard bundles.

Each page becomes a WARC record. Records are compressed in groups, each group as a frame
of its own, and a bundle ends with the table of its frames' sizes (the seekable format
that Zstandard's tools know), so a record is read by decompressing one frame. Any
Zstandard reader unpacks a bundle into a plain WARC file. `index` maps record ids to
bundle, frame and offset within the frame.

A payload that several pages share is stored once, with the least page_id; the others
become revisit records that refer to it. Payloads are grouped by their digests, never
gathered: a join hands each page the first id of its group.

Bundles are written by Spark's own file writer, one row a file, so they can go to any
store that Spark reaches, and only files of tasks that succeeded appear.

A null payload counts as empty. A page without an id is a record without one, and refers
to another page if it can. Rows with equal page_id and payload are stored as often as
they occur. Without a url a record has no target. An empty table gives an archive
without records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 32 << 20
RESPONSE, REVISIT = "response", "revisit"
ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Seekable Zstandard: a frame that readers skip, holding the sizes of all others, with this number at its very end.
SKIPPED, SEEKABLE = 0x184D2A5E, struct.pack("<I", 0x8F92EAB1)

PLACE = "page_id long, bundle string, frame int, start int, size int"
RECORD = f"{PLACE}, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


def write_record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record; with `first`, a revisit of that page."""
    revisit = first is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": REVISIT if revisit else RESPONSE,
        "WARC-Record-ID": f"<{ID}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{ID}{first}>" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix(ID)
    return int(number) if number else None


def read_records(frame: bytes) -> Iterator[tuple]:
    """start, size, page, type, first page, url, payload length, digest and payload of a frame's records."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        fields = _fields(frame[at:body - 4])
        end = body + int(fields["Content-Length"])
        payload = frame.index(b"\r\n\r\n", body, end) + 4
        length = int(_fields(frame[body:payload - 4])["Content-Length"])
        response = fields["WARC-Type"] == RESPONSE
        digest = base64.b32encode(hashlib.sha1(frame[payload:end]).digest()).decode() if response else None
        stored = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if response and digest != stored:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield (at, end + 4 - at, _page(fields["WARC-Record-ID"]), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
               fields.get("WARC-Target-URI"), length, stored, frame[payload:end] if response else None)
        at = end + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The last frame of a bundle, without its last four bytes."""
    entries = b"".join(struct.pack("<II", *size) for size in sizes)
    return struct.pack("<II", SKIPPED, len(entries) + 9) + entries + struct.pack("<IB", len(sizes), 0)


def frames(bundle: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """Number and contents of a bundle's frames, or only of those wanted."""
    if bundle[-4:] != SEEKABLE:
        raise ValueError("not a seekable bundle")
    n, = struct.unpack_from("<I", bundle, len(bundle) - 9)
    at, decompress = 0, zstandard.ZstdDecompressor().decompress
    for number, (packed, size) in enumerate(struct.iter_unpack("<II", bundle[-9 - 8 * n:-9])):
        if wanted is None or number in wanted:
            yield number, decompress(bundle[at:at + packed], max_output_size=size)
        at += packed


def with_first(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, sha (of the payload) and `first`: the page to refer to, null for those that keep their payload.

    Payloads of fewer than `least_bytes` bytes are all kept.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha", F.unhex(F.sha1("payload")))
    # The second hash keeps payloads apart that were made to have one SHA-1.
    rows = rows.withColumn("other", F.xxhash64("payload"))
    firsts = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha", "other").agg(F.min("page_id").alias("first"))
    found = F.when((F.octet_length("payload") >= least_bytes) & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return rows.join(firsts, ["sha", "other"], "left").select("page_id", "url", "payload", "sha", found.alias("first"))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None,
                  frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Writes the pages as bundles into a new folder.

    Reads page_id, url and html. A frame ends with the record that makes it reach
    `frame_bytes`, a bundle with the frame that makes it reach `bundle_bytes`, both
    before compression.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        held, size, packed, sizes = [], 0, [], []

        def close_frame() -> None:
            nonlocal held, size
            if held:
                packed.append(compress(b"".join(held)))
                sizes.append((len(packed[-1]), size))
                held, size = [], 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal packed, sizes
            whole = b"".join([*packed, seek_table(sizes)])
            packed, sizes = [], []
            return pa.record_batch([pa.array([whole], pa.binary())], ["value"])

        for batch in batches:
            for page, url, payload, sha, first in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(write_record(page, url, payload, base64.b32encode(sha).decode(), first, stamp))
                size += len(held[-1])
                if size >= frame_bytes:
                    close_frame()
                    if sum(raw for _, raw in sizes) >= bundle_bytes:
                        yield close_bundle()
        close_frame()
        if sizes:
            yield close_bundle()

    # A file is one row and what ends a line: the number that ends every seekable bundle.
    (with_first(pages, least_bytes).mapInArrow(bundle, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", SEEKABLE.decode("latin-1")).text(folder))


def _records(bundles: DataFrame, wanted: dict[str, set[int]] | None, payloads: bool) -> DataFrame:
    columns = (RECORD if payloads else RECORD.removesuffix(", payload binary"))
    names = [column.split()[0] for column in columns.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                path = path.as_py()
                for number, frame in frames(content.as_py(), wanted and wanted[path]):
                    rows = [(page, path, number, start, size, *rest) for start, size, page, *rest in read_records(frame)]
                    kinds = [pa.int64(), pa.string(), *[pa.int32()] * 3, pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
                    yield pa.record_batch([pa.array(values, kind) for values, kind, _ in zip(zip(*rows), kinds, names)], names)

    return bundles.select("path", "content").mapInArrow(read, columns)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of an archive, in the columns of RECORD; revisits have no payload of their own."""
    return _records(spark.read.format("binaryFile").load(folder), None, payloads)


def index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies: page_id, bundle, frame, and start and size within the frame."""
    return read_archive(spark, folder, payloads=False).select(*(column.split()[0] for column in PLACE.split(", ")))


def find_records(spark: SparkSession, places: DataFrame, page_ids: list[int]) -> DataFrame:
    """Records of the pages named, with payloads, by way of a stored `index`: only their frames are unpacked."""
    wanted: dict[str, set[int]] = {}
    for row in places.where(F.col("page_id").isin(page_ids)).select("bundle", "frame").distinct().collect():
        wanted.setdefault(row.bundle, set()).add(row.frame)
    if not wanted:
        return spark.createDataFrame([], RECORD)
    found = _records(spark.read.format("binaryFile").load(sorted(wanted)), wanted, payloads=True)
    return found.where(F.col("page_id").isin(page_ids))
