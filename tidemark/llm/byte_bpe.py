"""Byte-level BPE encoding and decoding.

Texts are cut into pieces without a regular expression. Every code point maps to
a symbol (letter, number, space, ...), every symbol to a transition function of a
small automaton, and functions compose associatively. A blocked scan over whole
arrays therefore gives the automaton's state before every code point, and with it
the places where pieces start. Pieces then go through pair merging, whose results
are cached, as most pieces recur.

The pieces are those of the pattern that the rank files are made for: contractions,
runs of letters, of numbers and of other characters with one space before them, and
runs of white space. A null text counts as empty and has no ids.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.texts import chunks

# Symbols. A space or other white space right before a visible character is LAST_SPACE or LAST_WHITE;
# an apostrophe before a contraction's one or two letters is SHORT or LONG; BREAK parts two texts.
LETTER, NUMBER, OTHER, WHITE, LAST_SPACE, LAST_WHITE, SHORT, LONG, BREAK = range(9)
# States: what the running piece may still take in. FRESH: nothing; ATTACH: a run after its space;
# ONE and TWO: so many letters of a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ATTACH, IN_WHITE, ONE, TWO = range(8)

SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")

# Pieces that a worker's cache holds before it starts anew.
CACHED_PIECES = 400_000
# Bytes up to which a piece is merged by looking through its pairs.
SHORT_PIECE = 64
# Code points in a block of the scan.
BLOCK = 256


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a piece starts at it."""
    if symbol == BREAK:
        return FRESH, True
    if symbol == LETTER and state in (ONE, TWO):
        return (FRESH if state == ONE else ONE), False
    if symbol in (WHITE, LAST_SPACE, LAST_WHITE):
        after = {WHITE: IN_WHITE, LAST_SPACE: ATTACH, LAST_WHITE: FRESH}[symbol]
        return after, not (symbol == WHITE and state == IN_WHITE)
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    if state in (run, ATTACH):
        return run, False
    return {SHORT: ONE, LONG: TWO}.get(symbol, run), True


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions closed under composition: states by function, product table, starts by state and symbol."""
    found = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    number = {f: i for i, f in reversed(list(enumerate(found)))}
    for f in found:  # grows while it is read
        for g in found[:9]:
            product = tuple(g[s] for s in f)
            if product not in number:
                number[product] = len(found)
                found.append(product)
    table = np.array([[number[tuple(g[s] for s in f)] for g in found] for f in found], np.uint8)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return np.array(found, np.uint8), table, starts


def _members(kind: str) -> np.ndarray:
    """All code points of a class such as ``\\p{L}``, by the Unicode version of the tokenizer library."""
    import tiktoken

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    letters = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    return np.frombuffer(bytes(letters.encode_ordinary(everything)).decode().encode("utf-32-le"), np.uint32)


@cache
def _classes() -> np.ndarray:
    """Symbol of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    for symbol, kind in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        table[_members(kind)] = symbol
    return table


def piece_starts(text: str, breaks: np.ndarray) -> np.ndarray:
    """Offsets in code points at which pieces start.

    `breaks` holds the offsets of single characters that part one text from the
    next; each of them is a piece of its own.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    symbols = _classes()[codes]
    symbols[breaks] = WHITE
    white = symbols == WHITE
    before_visible = np.flatnonzero(white[:-1] & ~white[1:])
    symbols[before_visible] = np.where(codes[before_visible] == 0x20, LAST_SPACE, LAST_WHITE)
    symbols[breaks] = BREAK
    for at in np.flatnonzero(codes == ord("'")).tolist():
        after = text[at + 1:at + 3]
        if after[:1] and after[0] in SHORT_ENDINGS:
            symbols[at] = SHORT
        elif after in LONG_ENDINGS:
            symbols[at] = LONG
    functions, product, starts = _functions()
    # Scan within blocks, all blocks at once; then carry the state from block to block.
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint8)
    padded[:n] = symbols
    scan = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    for i in range(1, BLOCK):
        scan[i] = product[scan[i - 1], scan[i]]
    entry = np.zeros(blocks, np.uint8)
    for b, whole in enumerate(scan[-1, :-1].tolist()):
        entry[b + 1] = functions[whole, entry[b]]
    states = functions[scan, entry].T.reshape(-1)
    return np.flatnonzero(starts[np.append(np.uint8(FRESH), states[:n - 1]), symbols])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    return (_merge_short if len(piece) <= SHORT_PIECE else _merge_long)(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Looks through all pairs for each merge, which is quickest for a word."""
    none = len(ranks) << 8
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < none:
        at = pairs.index(low)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keeps the pairs in a queue, so that time grows little faster than the piece."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at each byte
    queue = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, at, end = heapq.heappop(queue)
        middle = ends[at]
        if middle < 0 or middle >= n or ends[middle] != end:
            continue  # one of the two parts has merged since
        ends[at], ends[middle] = end, -1
        if end < n:
            before[end] = at
            if (rank := ranks.get(piece[at:ends[end]])) is not None:
                heapq.heappush(queue, (rank, at, ends[end]))
        if (left := before[at]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(queue, (rank, left, end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Codec:
    """Encodes and decodes texts by one table of ranks, with a bounded cache of merged pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merged: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[tuple[bytes, np.ndarray]]:
        """Per text its ids, as little-endian unsigned 32-bit integers, and the offsets in code points at which its pieces end."""
        text = "\n".join(texts)
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(text, breaks[:-1])
        bounds = [*starts.tolist(), len(text)]
        pieces = [text[a:b] for a, b in zip(bounds, bounds[1:])]
        merged = self.merged
        if len(merged) > CACHED_PIECES:
            merged.clear()
        for piece in set(pieces).difference(merged):
            merged[piece] = np.array(merge_pairs(piece.encode("utf-8", "surrogatepass"), self.ranks), "<u4").tobytes()
        rows, begin, offset = [], 0, 0
        for end, stop in zip(np.searchsorted(starts, breaks).tolist(), breaks.tolist()):
            ends = np.append(starts[begin + 1:end], stop)[:end - begin] - offset
            rows.append((b"".join(map(merged.__getitem__, pieces[begin:end])), ends.astype("<i4")))
            begin, offset = end + 1, stop + 1
        return rows

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    with open(path, "rb") as lines:
        return Codec(parse_ranks(lines.read()))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "tokens", decoded: bool = False) -> DataFrame:
    """The rows with a struct column: `ids`, `piece_ends` (signed 32-bit integers) and, if asked for, `decoded`.

    `decoded` holds the bytes that the ids stand for, to verify an encoding in the same
    pass. `ranks_path` is a rank file that every executor can open. Results leave a task
    after every few texts.
    """
    rest = docs.drop(into)
    names = rest.columns
    place = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path)
        for batch in batches:
            at = 0
            for texts in chunks(value.as_py() for value in batch.column(place)):
                ids, ends = zip(*codec.encode(texts))
                columns = {"ids": pa.array(ids, pa.binary()), "piece_ends": pa.array([e.tobytes() for e in ends], pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array(map(codec.decode, ids), pa.binary())
                part = batch.slice(at, len(texts))
                yield pa.record_batch([*part.columns, pa.StructArray.from_arrays(list(columns.values()), list(columns))],
                                      [*names, into])
                at += len(texts)

    fields = ["ids", "piece_ends", *["decoded"] * decoded]
    return rest.mapInArrow(run, T.StructType([*rest.schema, T.StructField(into, T.StructType(
        [T.StructField(name, T.BinaryType()) for name in fields]))]))


def decode(rows: DataFrame, ranks_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """The rows with the bytes that the ids stand for; null ids decode to no bytes."""
    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks_path)
        for batch in batches:
            yield pd.Series([codec.decode(row or b"") for row in batch], dtype=object)

    return rows.withColumn(into, run(F.col(ids)))
