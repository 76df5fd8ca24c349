"""Finding what documents have in common without gathering them.

Operators on repeated passages work in three steps, each with its own shuffle:

1. `shared_keys` sends a short key for each place of a text to the task that the key
   belongs to, and tells each document which of its keys other documents have too.
2. Only those places are looked at closely: `regroup` sends what stands there to a
   task that sees all of its repeats.
3. `spans_by_document` brings the spans found there back to their documents.

Rows hold packed arrays for many places, so a place costs a few bytes. Tasks are many
and small; their number follows the session's shuffle partitions. Document ids are
integers; rows without one take no part. Rows with equal ids count as one document when
it comes to which was first, but spans name the text they belong to by its checksum, so
each row is only cut where its own text repeats another document's.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import CHUNK

TASKS_PER_PARTITION = 4


def task_count(df: DataFrame) -> int:
    return TASKS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The values as binary rows, cut at `starts`."""
    offsets = np.append(starts, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Places where any of the columns changes, the first one included."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])))


def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of (id, text, ...) in lists of about CHUNK code points."""
    for batch in batches:
        held, size = [], 0
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            held.append(row)
            size += len(row[1] or "")
            if size >= CHUNK:
                yield held
                held, size = [], 0
        if held:
            yield held


def shared_keys(docs: DataFrame, keys_of: Callable[[str], np.ndarray]) -> DataFrame:
    """doc_id and `found`: packed unsigned 32-bit keys that another document has too.

    Reads doc_id and text. `keys_of` gives a text's keys as evenly spread 64-bit
    integers; the lowest bit marks those that count as references, and a key is
    reported if any document has it as a reference. Keys are shortened on the way, so
    a few of those reported may have no partner.
    """
    tasks = task_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_chunks(batches):
            keys = [keys_of(text or "") for _, text in rows]
            owner = np.repeat(np.array([key for key, _ in rows], np.int64), [len(k) for k in keys])
            keys = np.concatenate(keys)
            task = ((keys >> np.uint64(1)) & np.uint64(0x7FFFFFFF)) % np.uint64(tasks)
            order = np.argsort(task.astype(np.uint16 if tasks <= 65536 else np.uint32), kind="stable")
            task, owner = task[order].astype(np.int32), owner[order]
            short = (keys[order] >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE) | (keys[order] & np.uint64(1)).astype(np.uint32)
            runs = run_starts(task, owner)
            sizes, starts = np.diff(np.append(runs, len(task))).astype(np.int32), run_starts(task)
            groups = np.searchsorted(runs, starts)
            yield pa.record_batch([pa.array(task[starts]), packed(owner[runs], groups), packed(sizes, groups), packed(short, starts)],
                                  ["task", "docs", "sizes", "keys"])

    def match(table: pa.Table) -> pa.Table:
        keys = unpacked(table["keys"], np.uint32)
        owner = np.repeat(unpacked(table["docs"], np.int64), unpacked(table["sizes"], np.int32))
        order = np.argsort(keys)
        keys, owner = keys[order], owner[order]
        groups = run_starts(keys >> 1)
        sizes = np.diff(np.append(groups, len(keys)))
        if len(groups):
            shared = np.minimum.reduceat(owner, groups) < np.maximum.reduceat(owner, groups)
            shared &= np.bitwise_or.reduceat(keys, groups) & 1 > 0
            kept = np.flatnonzero(np.repeat(shared, sizes))
            kept = kept[np.argsort(owner[kept], kind="stable")]
            keys, owner = keys[kept] & np.uint32(0xFFFFFFFE), owner[kept]
        starts = run_starts(owner)
        return pa.table({"doc_id": owner[starts], "found": packed(keys, starts)})

    sent = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        send, "task int, docs binary, sizes binary, keys binary")
    found = sent.groupBy("task").applyInArrow(match, "doc_id long, found binary")
    return found.groupBy("doc_id").agg(F.collect_list("found").alias("found"))


def is_found(keys: np.ndarray, found: list[bytes]) -> np.ndarray:
    """Which of a text's keys are among those that `shared_keys` reported for it."""
    return np.isin((keys >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE), np.frombuffer(b"".join(found), np.uint32))


def packed_spans(owner: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """One row per document and text checksum: that checksum, then the spans as pairs of unsigned 32-bit integers."""
    order = np.lexsort((starts, text, owner))
    owner, text, spans = owner[order], text[order].astype(np.uint64), np.stack([starts[order], ends[order]], axis=1).astype(np.uint32)
    if len(owner):  # spans that touch are one
        new = np.append(True, spans[1:, 0] > spans[:-1, 1])
        new[run_starts(owner, text)] = True
        first = np.flatnonzero(new)
        spans = np.stack([spans[first, 0], np.maximum.reduceat(spans[:, 1], first)], axis=1)
        owner, text = owner[first], text[first]
    rows = run_starts(owner, text)
    values = np.insert(np.ascontiguousarray(spans).view(np.uint64).reshape(-1), rows, text[rows])
    return pa.table({"doc_id": owner[rows], "spans": packed(values, rows + np.arange(len(rows)))})


def spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))


def merged_spans(spans: Iterable[bytes] | None, raw: bytes) -> list[tuple[int, int]]:
    """All spans of a text in order, those that overlap or touch as one."""
    rows = [np.frombuffer(row, np.uint64) for row in (() if spans is None else spans)]
    if not rows:
        return []
    own = zlib.crc32(raw)
    pairs = np.concatenate([np.zeros(0, np.uint64), *(row[1:] for row in rows if row[0] == own)]).view(np.uint32).reshape(-1, 2)
    merged: list[list[int]] = []
    for start, end in pairs[np.argsort(pairs[:, 0])].tolist():
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(start, end) for start, end in merged]
