"""Near-duplicates by SimHash.

A fingerprint has a bit for each of 64 majority votes among the hashes of a text's
word shingles. Texts are linked if their fingerprints differ in few bits, and the
links' connected components are the groups of near-duplicates.

Fingerprints are split into blocks of bits. If at most d bits differ, some choice of
(blocks - d) blocks is equal in both, so each choice of blocks deals the fingerprints
into groups that lose no link. A group is sorted by Gray rank, which brings equal bit
patterns together and makes it a tree: upper nodes stand for the leading bits that
their fingerprints share. Pairs of nodes are compared from the top down, differences
add up, and a pair beyond the limit drops out with all below it.

A group reports a spanning tree of its links, never all pairs. Equal fingerprints
are one node. Null and empty texts have the fingerprint 0, like each other.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.sources.tables import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Bits that each level of the tree adds.
LEVEL_BITS = 8
# Node pairs compared at once.
PAIRS = 1_000_000
# Fingerprints that chance should put into one group at most; beyond it, groups share more bits.
GROUP_ROWS = 2_000
# Fingerprints in one task, counted once for each group that they are in.
TASK_ROWS = 2_000_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text's lower-cased (A to Z) words, as a signed 64-bit integer."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    shingles = max(1, len(words) - shingle_words + 1)
    stops = (ends[-shingles:] - 1).tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip([0, *ends[:shingles - 1].tolist()], stops)], ">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > shingles).view(">i8")[0])


def with_simhash(docs: DataFrame, text: str = "text", into: str = "simhash", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows with the fingerprint of a text column."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(into, F.pandas_udf(run, "long")(F.col(text)))


def _dealt(code: Column, blocks: int, max_bits: int) -> tuple[Column, int]:
    """The code once for each choice of (blocks - max_bits) blocks, which move to its front, and the least width of a choice."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    choices, least = [], 64
    for number, shared in enumerate(combinations(range(blocks), blocks - max_bits)):
        moved, at = F.lit(0).cast("long"), 64
        for i in (*shared, *(i for i in range(blocks) if i not in shared)):
            width = cuts[i + 1] - cuts[i]
            at -= width
            part = F.shiftrightunsigned(code, 64 - cuts[i + 1]).bitwiseAND(F.lit((1 << width) - 1))
            moved = moved.bitwiseOR(F.shiftleft(part, at))
        least = min(least, sum(cuts[i + 1] - cuts[i] for i in shared))
        choices.append(F.struct(F.lit(number).alias("choice"), moved.alias("code")))
    return F.array(*choices), least


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayTree:
    """Codes in Gray order as a tree: a node stands for neighbours with equal leading bits.

    Only codes of one choice that agree in their first `front` bits are compared.
    """

    def __init__(self, choice: np.ndarray, codes: np.ndarray, front: int, max_bits: int):
        self.order = np.lexsort((gray_rank(codes), choice))
        choice, codes = choice[self.order], codes[self.order]
        self.max_bits, self.root = max_bits, np.arange(len(codes))
        cuts = [*range(front, 64, LEVEL_BITS), 64]
        other = np.append(True, choice[1:] != choice[:-1])
        prefixes = [codes >> np.uint64(64 - cut) for cut in cuts]
        starts = [np.flatnonzero(other | np.append(True, p[1:] != p[:-1])) for p in prefixes]
        self.leaves = starts[-1]
        self.values = [p[s] for p, s in zip(prefixes, starts)]
        self.masks = [np.uint64((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
        self.children = [np.append(np.searchsorted(low, high), len(low)) for high, low in zip(starts, starts[1:])]

    def components(self) -> np.ndarray:
        """For each code, in the order given, the place of one that stands for its component."""
        top = np.arange(len(self.values[0]))
        self._compare(0, top, top, np.zeros(len(top), np.uint8))
        self._settle()
        standing = np.empty_like(self.root)
        standing[self.order] = self.order[self.root]
        return standing

    def _compare(self, level: int, a: np.ndarray, b: np.ndarray, bits: np.ndarray) -> None:
        """Pairs of nodes with the number of bits that differ so far."""
        if level == len(self.masks):
            return self._join(self.leaves[a], self.leaves[b])
        first = self.children[level]
        high = first[b + 1] - first[b]
        counts = (first[a + 1] - first[a]) * high
        total = np.cumsum(counts)
        steps = np.searchsorted(total, np.arange(PAIRS, total[-1] if len(total) else 0, PAIRS)).tolist()
        for low, top in zip([0, *steps], [*steps, len(a)]):
            pair = np.repeat(np.arange(low, top), counts[low:top])
            inner = np.arange(len(pair)) - np.repeat(total[low:top] - counts[low:top] - (total[low - 1] if low else 0), counts[low:top])
            left, right = first[a[pair]] + inner // high[pair], first[b[pair]] + inner % high[pair]
            apart = (self.values[level + 1][left] ^ self.values[level + 1][right]) & self.masks[level]
            differ = bits[pair] + np.bitwise_count(apart)
            near = (left <= right) & (differ <= self.max_bits)
            self._compare(level + 1, left[near], right[near], differ[near])

    def _settle(self) -> None:
        while (self.root[self.root] != self.root).any():
            self.root = self.root[self.root]

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            self._settle()
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.root, a, b)


def links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between nodes whose codes are linked, enough of them to connect every component.

    Reads distinct integers `code`, each with an integer `node`.
    """
    rows, blocks = codes.count(), max_bits + 1
    while blocks < 2 * max_bits and rows >> (64 * (blocks - max_bits) // blocks) > GROUP_ROWS:
        blocks += 1
    dealt, front = _dealt(F.col("code"), blocks, max_bits)
    tasks = max(int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows * comb(blocks, max_bits) // TASK_ROWS)
    grouped = codes.select("node", F.explode(dealt).alias("c")).select(
        "node", "c.*", F.pmod(F.xxhash64("c.choice", F.shiftrightunsigned("c.code", 64 - front)), F.lit(tasks)).alias("task"))

    def run(table: pa.Table) -> pa.Table:
        choice, code, node = (table.column(name).to_numpy() for name in ("choice", "code", "node"))
        standing = GrayTree(choice, code.view(np.uint64), front, max_bits).components()
        linked = np.flatnonzero(standing != np.arange(len(standing)))
        return pa.table({"a": node[linked], "b": node[standing[linked]]})

    return grouped.groupBy("task").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: key, simhash and component_id, the least key of its group.

    `key` is an integer column. Rows without a key take part in no group.
    """
    marked = cut_lineage(with_simhash(docs.select(key, text), text, "simhash", shingle_words).select(key, "simhash"))
    codes = marked.where(F.col(key).isNotNull()).groupBy("simhash").agg(F.min(key).cast("long").alias("node"))
    codes = cut_lineage(codes.withColumnRenamed("simhash", "code"))
    groups = codes.join(components(links(codes, max_bits)), "node", "left").select(
        F.col("code").alias("simhash"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "simhash", "left").select(
        key, "simhash", F.when(F.col(key).isNotNull(), F.col("component_id")).alias("component_id"))
