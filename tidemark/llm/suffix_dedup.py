"""Removing repeated byte strings by way of a Burrows-Wheeler transform.

A byte goes if it lies in a string of `length` bytes that a document with a smaller
doc_id has too. Documents first exchange anchors (see `anchors`); only stretches whose
anchor another document has are sent on, to the task that holds all of their repeats.

There, equal stretches become one, and those that differ under one anchor are transformed.
Equal strings share their anchor, so a transform need not cover more than one anchor. It
yields common prefixes without comparing strings: starting from the empty string, every interval of
suffixes with a common prefix is extended backward by one byte at a time, breadth
first. The boundaries that appear in round n are those where neighbouring suffixes
share exactly n bytes. After `length` rounds, suffixes without a boundary between them
start with the same string, and longer prefixes need not be known.

Null and empty texts have no bytes. Matches never cross documents. Rows with equal
doc_id count as one document, so they never cut each other, whatever their texts. Rows
without one stay as they are. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import texts
from tidemark.llm.anchors import GRAM, grams, mix, sliding_least
from tidemark.llm.repeats import (in_chunks, is_found, merged_spans, packed, packed_spans, run_starts, shared_keys,
                                  spans_by_document, task_count, unpacked)

LENGTH = 50
# Ends each stretch; no UTF-8 text has this byte.
END = 0xFF
# Bytes or windows handled at once within a task.
AT_ONCE = 4_000_000
# Bytes in one transform, if a single anchor does not need more: few enough to stay in a processor's cache.
TRANSFORMED = 64_000


def stretches(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: key, start, and end of the last window."""
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = sliding_least(grams(raw), length - GRAM + 1)
    starts = run_starts(least)
    return mix(least[starts]) | np.uint64(1), starts, np.append(starts[1:], len(least)) + length - 1


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Rotations of a text in the order of their first `length` bytes at least."""
    n = len(text)
    around = np.resize(text, n + 8)
    known, rank = 8, np.zeros(n, np.uint64)
    for i in range(8):
        rank = (rank << np.uint64(8)) | around[i:i + n]
    while True:
        order = np.argsort(rank)
        if known >= length:
            return order
        in_order = rank[order]
        number = np.cumsum(np.append(False, in_order[1:] != in_order[:-1]))
        rank[order] = number
        rank = (rank << np.uint64(32)) | np.roll(rank, -known)
        known *= 2


def equal_prefixes(text: np.ndarray, length: int) -> np.ndarray:
    """For each offset a number that it shares with all offsets where the same `length` bytes start."""
    n = len(text)
    order = suffix_order(text, length)
    transform = text[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    back = np.empty(n, np.int32)  # where a suffix stands once it is extended by the byte before it
    back[by_byte] = np.arange(n, dtype=np.int32)
    before = np.full(n, -1, np.int32)  # the last suffix that is extended by the same byte
    same = transform[by_byte[1:]] == transform[by_byte[:-1]]
    before[by_byte[1:][same]] = by_byte[:-1][same]
    bound = np.zeros(n + 1, bool)
    bound[[0, n]] = True
    fresh = np.zeros(1, np.int64)
    for _ in range(length):
        bounds = np.flatnonzero(bound)
        sizes = bounds[np.searchsorted(bounds, fresh, side="right")] - fresh
        starts = np.repeat(fresh, sizes)
        member = np.arange(len(starts)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts
        # The first suffix of an interval with a given byte before it begins that byte's extended interval.
        extended = back[member[before[member] < starts]]
        fresh = np.sort(extended[~bound[extended]]).astype(np.int64)
        bound[fresh] = True
        if not len(fresh):
            break
    label = np.empty(n, np.int32)
    label[order] = np.cumsum(bound[:n], dtype=np.int32) - 1
    return label


def in_anchor_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """An order of stretches in which those with one anchor are neighbours, and where each anchor begins in it."""
    sizes = np.array(list(map(len, strings)), np.int64)
    starts = np.cumsum(sizes) - sizes
    # All windows of a stretch have the anchor in common, so it is the least of the stretch's grams.
    within = np.stack([starts, starts + sizes - GRAM + 1], axis=1).reshape(-1)
    hashes = np.append(grams(np.frombuffer(b"".join(strings), np.uint8)), np.uint64(0))
    anchor = np.minimum.reduceat(hashes, within)[::2]
    order = np.argsort(anchor)
    return order, run_starts(anchor[order])


def first_owners(strings: list[bytes], least: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the strings, each followed by END: the least owner of the `length` bytes from there on.

    `least` has the least owner of each string. Strings are in the order of their anchors.
    """
    sizes = np.array(list(map(len, strings)), np.int64) + 1
    starts = np.cumsum(sizes) - sizes
    first = np.repeat(least, sizes)
    order, groups = in_anchor_order(strings)
    counts = np.diff(np.append(groups, len(order)))
    # An anchor with one stretch needs no transform: its strings lie in that stretch alone.
    order, groups = order[np.repeat(counts > 1, counts)], np.cumsum(counts[counts > 1]) - counts[counts > 1]
    reach = np.cumsum(sizes[order]) - sizes[order]
    cuts = groups[run_starts(reach[groups] // TRANSFORMED)].tolist()
    for low, top in zip(cuts, [*cuts[1:], len(order)]):
        part = order[low:top]
        label = equal_prefixes(np.frombuffer(b"".join(strings[i] + b"\xff" for i in part.tolist()), np.uint8), length)
        size, windows = sizes[part], sizes[part] - length
        inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        label = label[np.repeat(np.cumsum(size) - size, windows) + inner]
        owners = np.full(label.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(owners, label, np.repeat(least[part], windows))
        first[np.repeat(starts[part], windows) + inner] = owners[label]
    return first


def repeated_spans(strings: list[bytes], owner: np.ndarray, text: np.ndarray, start: np.ndarray, length: int) -> pa.Table:
    """Spans of the strings that also begin in a smaller document; `start` is a string's place in its text."""
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(string, len(numbers)) for string in strings], np.int64)
    least = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(least, which, owner)
    sizes = np.array(list(map(len, numbers)), np.int64) + 1
    offsets, windows = np.cumsum(sizes) - sizes, sizes - length
    first = first_owners(list(numbers), least, length)
    found = []
    total = np.cumsum(windows[which])
    steps = np.searchsorted(total, np.arange(AT_ONCE, total[-1], AT_ONCE)).tolist()
    for low, top in zip([0, *steps], [*steps, len(which)]):
        size = windows[which[low:top]]
        item = np.repeat(np.arange(low, top), size)
        inner = np.arange(len(item)) - np.repeat(np.cumsum(size) - size, size)
        gone = np.flatnonzero(first[offsets[which[item]] + inner] < owner[item])
        if len(gone):
            new = np.append(True, (gone[1:] != gone[:-1] + 1) | (item[gone[1:]] != item[gone[:-1]]))
            a, b = gone[new], gone[np.append(new[1:], True)]
            found.append((owner[item[a]], text[item[a]], start[item[a]] + inner[a], start[item[b]] + inner[b] + length))
    if not found:
        found.append((np.zeros(0, np.int64),) * 4)
    return packed_spans(*map(np.concatenate, zip(*found)))


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id and `spans`: packed spans, in bytes, that begin in a smaller document too."""
    tasks = task_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for rows in in_chunks(batches):
            parts = []
            for key, text, found, *_ in rows:
                raw = text.encode()
                keys, starts, ends = stretches(np.frombuffer(raw, np.uint8), length)
                shared = np.flatnonzero(is_found(keys, found))
                checksum = zlib.crc32(raw)
                parts += ((task, key, checksum, start, raw[start:end]) for task, start, end in zip(
                    ((keys[shared] >> np.uint64(1)) % np.uint64(tasks)).tolist(), starts[shared].tolist(), ends[shared].tolist()))
            parts.sort(key=lambda part: part[0])
            if parts:
                task, owner, text, start, strings = zip(*parts)
                task = np.array(task, np.int32)
                groups = run_starts(task)
                cuts = np.append(groups, len(task)).tolist()
                yield pa.record_batch([
                    pa.array(task[groups]), packed(np.array(owner, np.int64), groups), packed(np.array(text, np.uint32), groups),
                    packed(np.array(start, np.uint32), groups),
                    packed(np.array(list(map(len, strings)), np.uint32), groups),
                    pa.array([compress(b"".join(strings[a:b])) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["task", "docs", "texts", "starts", "sizes", "strings"])

    def compare(table: pa.Table) -> pa.Table:
        ends = np.cumsum(unpacked(table["sizes"], np.uint32), dtype=np.int64).tolist()
        joined = b"".join(map(zstandard.ZstdDecompressor().decompress, table["strings"].to_pylist()))
        return repeated_spans([joined[a:b] for a, b in zip([0, *ends], ends)], unpacked(table["docs"], np.int64), unpacked(table["texts"], np.uint32),
                              unpacked(table["starts"], np.uint32).astype(np.int64), length)

    shared = shared_keys(docs, lambda text: stretches(np.frombuffer(text.encode(), np.uint8), length)[0])
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    sent = docs.join(shared, "doc_id").select("doc_id", "text", "found", *others).mapInArrow(
        send, "task int, docs binary, texts binary, starts binary, sizes binary, strings binary")
    return spans_by_document(sent.groupBy("task").applyInArrow(compare, "doc_id long, spans binary"))


def without_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """The rows with `kept` (the remaining bytes), n_bytes, n_removed and n_spans.

    Reads doc_id and text. With `as_text`, `kept` is a string, without the remains of
    characters that a cut went through.
    """
    def cut(bodies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(bodies, spans):
            raw = (text or "").encode()
            gone = merged_spans(found, raw)
            kept = b"".join(raw[a:b] for a, b in zip([0, *(end for _, end in gone)], [*(start for start, _ in gone), len(raw)]))
            rows.append((kept.decode(errors="ignore") if as_text else kept, len(raw), len(raw) - len(kept), len(gone)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Spark may copy a deterministic function below a filter on its result, and then cuts every text twice.
    cut_udf = F.pandas_udf(cut, f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long").asNondeterministic()
    return texts.without_repeats(docs, lambda rows: repeats(rows, length), cut_udf("text", "spans"), ["kept", "n_bytes", "n_removed", "n_spans"])
