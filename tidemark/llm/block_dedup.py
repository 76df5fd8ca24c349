"""Removing repeated passages found by fixed blocks of words.

A word goes if it lies in a passage of twice BLOCK words that a document with a smaller
doc_id has too. Every document is cut into non-overlapping blocks, which form the index,
and every run of BLOCK words at any place probes it. However a passage of twice that
length lies in a document, it holds a whole block, so no repeat is missed.

Hits are then extended: the words around a hit go to a task that sees the same words of
all other documents, where they match as far as both texts go on alike. Runs of matching
passages are the maximal exact repeats. Passages are compared by 64-bit hashes within
tasks that a second hash chooses.

Words are parted by ASCII white space. Null and empty texts have none. Rows with equal
doc_id count as one document, so they never cut each other, whatever their texts. Rows
without one stay as they are. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import texts
from tidemark.llm.anchors import mix, sliding_least
from tidemark.llm.repeats import (in_chunks, is_found, merged_spans, packed, packed_spans, run_starts, shared_keys,
                                  spans_by_document, task_count, unpacked)

BLOCK = 25


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def block_hashes(text: str, block: int = BLOCK) -> np.ndarray:
    """Hash of the `block` words from each word on."""
    import xxhash

    words = text.encode().split()
    if len(words) < block:
        return np.zeros(0, np.uint64)
    power = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))  # of 1, 2, 4, ... words
    whole, size = None, 0
    for bit in range(block.bit_length()):
        if block >> bit & 1:
            whole = power if whole is None else _joined(whole[:len(power) - size], power[size:])
            size += 1 << bit
        power = _joined(power[:-(1 << bit)], power[1 << bit:])
    return whole[:len(words) - block + 1]


def _keys(text: str, block: int) -> np.ndarray:
    keys = block_hashes(text, block) & ~np.uint64(1)
    keys[::block] |= np.uint64(1)
    return keys


def repeats(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """doc_id and `spans`: packed spans, in words, of passages that a smaller document has too."""
    tasks = task_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_chunks(batches):
            columns = [[], [], [], [], []]
            for key, text, found, *_ in rows:
                blocks = block_hashes(text, block)
                hits = np.append(0, np.cumsum(is_found(blocks, found)))
                if len(blocks) <= block:
                    continue
                near = np.flatnonzero(hits[block + 1:] > hits[:-block - 1])  # passages that hold a hit
                for column, values in zip(columns, (
                        mix(sliding_least(blocks, block + 1)[near]) % np.uint64(tasks), np.full(len(near), key),
                        np.full(len(near), zlib.crc32(text.encode()), np.uint32), near,
                        _joined(blocks[:-block], blocks[block:])[near])):
                    column.append(values)
            if not columns[0]:
                continue
            task, owner, body, start, passage = map(np.concatenate, columns)
            order = np.argsort(task, kind="stable")
            task, owner, body, start, passage = task[order].astype(np.int32), owner[order], body[order], start[order], passage[order]
            groups = run_starts(task)
            runs = run_starts(task, owner, body, start - np.arange(len(start)))
            cuts = np.searchsorted(runs, groups)
            yield pa.record_batch([
                pa.array(task[groups]), packed(owner[runs], cuts), packed(body[runs], cuts), packed(start[runs].astype(np.uint32), cuts),
                packed(np.diff(np.append(runs, len(task))).astype(np.uint32), cuts), packed(passage, groups)],
                ["task", "docs", "texts", "starts", "sizes", "passages"])

    def extend(table: pa.Table) -> pa.Table:
        sizes = unpacked(table["sizes"], np.uint32).astype(np.int64)
        owner = np.repeat(unpacked(table["docs"], np.int64), sizes)
        body = np.repeat(unpacked(table["texts"], np.uint32), sizes)
        start = np.repeat(unpacked(table["starts"], np.uint32).astype(np.int64) - np.cumsum(sizes) + sizes, sizes) + np.arange(len(owner))
        passage = unpacked(table["passages"], np.uint64)
        order = np.argsort(passage)
        groups = run_starts(passage[order])
        least = np.minimum.reduceat(owner[order], groups)
        gone = np.sort(order[np.repeat(least, np.diff(np.append(groups, len(order)))) < owner[order]])
        owner, body, start = owner[gone], body[gone], start[gone]
        first = run_starts(owner, body, start - np.arange(len(gone)))
        last = np.append(first[1:], len(gone))[:len(first)] - 1
        return packed_spans(owner[first], body[first], start[first], start[last] + 2 * block)

    shared = shared_keys(docs, lambda text: _keys(text, block))
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    sent = docs.join(shared, "doc_id").select("doc_id", "text", "found", *others).mapInArrow(
        send, "task int, docs binary, texts binary, starts binary, sizes binary, passages binary")
    return spans_by_document(sent.groupBy("task").applyInArrow(extend, "doc_id long, spans binary"))


def without_repeats(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows with `kept` (the remaining words, joined by spaces), n_words and n_removed.

    Reads doc_id and text.
    """
    def cut(bodies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(bodies, spans):
            raw = (text or "").encode()
            words = raw.split()
            n = len(words)
            for start, end in reversed(merged_spans(found, raw)):
                del words[start:end]
            rows.append((b" ".join(words).decode(), n, n - len(words)))
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    cut_udf = F.pandas_udf(cut, "kept string, n_words long, n_removed long")
    return texts.without_repeats(docs, lambda rows: repeats(rows, block), cut_udf("text", "spans"), ["kept", "n_words", "n_removed"])
