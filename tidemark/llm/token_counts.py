"""Token counts of the sections of documents.

A document is encoded once, as a whole. Its tokens' character spans are then
joined to the spans of its sections, so counts add up to the document's total,
which counts of separately encoded sections do not. A token that crosses a
boundary goes to one section by rule:

* `first`: the section that holds its first character;
* `most`: the section that holds most of its bytes, the earlier of equals.

Sections are the document's lines, each with its line break. A null or empty text
is one empty section without tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.byte_bpe import parse_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most")
COUNTS = "section int, start int, end int, n_tokens int, n_crossing int"


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The encoder of a rank file and the number of bytes of each token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = parse_ranks(lines.read())
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "first") -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them reach into the next one.

    Both arrays hold ascending end offsets of gapless spans from 0 on, in one unit.
    """
    token_starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    first = np.searchsorted(section_ends, token_starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    if rule == "most":
        for i in np.flatnonzero(last > first).tolist():
            cuts = np.clip(np.concatenate([[token_starts[i]], section_ends[first[i]:last[i] + 1]]), None, token_ends[i])
            owner[i] = first[i] + int(np.argmax(np.diff(cuts)))
    elif rule != "first":
        raise ValueError(f"rule must be one of {RULES}")
    n = len(section_ends)
    return np.bincount(owner, minlength=n)[:n], np.bincount(owner[last > first], minlength=n)[:n]


def section_counts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
                   rule: str = "first") -> DataFrame:
    """One row per document and section: key, section, start, end (code points), n_tokens, n_crossing."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks_path)
        for batch in batches:
            columns, rows = [[] for _ in range(5)], []
            for body in batch.column(1):
                body = body.as_py() or ""
                raw = np.frombuffer(body.encode(), np.uint8)
                ends = np.flatnonzero(raw == 10) + 1
                if not len(ends) or ends[-1] != len(raw):
                    ends = np.append(ends, len(raw))
                tokens = np.cumsum(sizes[np.array(encoding.encode_ordinary(body), np.int64)])
                counts, crossing = attribute(tokens, ends, rule)
                characters = np.cumsum((raw & 0xC0) != 0x80)[ends - 1] if len(raw) else ends
                for column, values in zip(columns, (np.arange(len(ends)), np.append(0, characters[:-1]), characters,
                                                    counts, crossing)):
                    column.append(values.astype(np.int32))
                rows.append(len(ends))
            if rows:
                keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), rows)))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(np.concatenate(c)) for c in columns)],
                                                 [key, "section", "start", "end", "n_tokens", "n_crossing"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {COUNTS}")
