"""Best-fit packing of tokenised documents into sequences of one length.

`token_pieces` encodes documents and cuts those longer than a sequence.
`pack` places the pieces:

1. Pieces are dealt to shards of a set size; each shard packs its own best-fit,
   longest pieces first.
2. A shard's emptiest sequences are kept open, the others are final. Open
   sequences of several shards then meet and are packed again, each as one item,
   until one group is left.

After best-fit no two sequences of a shard fit together, so at most one is half
full or less. Only such ones can still move, and a group of `FAN_IN` shards has at
most `FAN_IN` of them. A shard therefore keeps that many open: what goes up the
tree never grows with the data.

A null text counts as empty; with the closing id it still has one token. An empty
table packs into no sequence.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import chunks, replacing
from tidemark.sources.tables import cut_lineage

LENGTH = 4096
END_ID = 1
FAN_IN = 8
SHARD_PIECES = 50_000
CACHED_WORDS = 500_000
# The tokenizer's own results take far more room than the ids kept of them.
WORDS_AT_ONCE = 2_000

PIECES = "piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Ids of texts by a tokenizer that never joins characters across white space.

    Words recur, so each is encoded once and its ids are kept.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.ids: dict[bytes, bytes] = {}

    def _encode_letters(self, words: set[bytes]) -> None:
        """Words of the letters a to z only: one unit each, with nothing to normalise or split."""
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            ids = [token.id for token in tokenize(word.decode())]
            self.ids[word] = struct.pack(f"<{len(ids)}I", *ids)

    def _encode_others(self, words: list[bytes]) -> None:
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            coded = self.tokenizer.encode_batch_fast([word.decode() for word in some], add_special_tokens=False)
            self.ids.update((word, struct.pack(f"<{len(one.ids)}I", *one.ids)) for word, one in zip(some, coded))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for chunk in chunks(texts):
            yield from self._encode_chunk(chunk)

    def _encode_chunk(self, texts: list[str]) -> list[bytes]:
        split = [text.encode().lower().split() for text in texts]
        ids = self.ids
        if len(ids) > CACHED_WORDS:
            ids.clear()
        new = set().union(*split).difference(ids)
        # A full stop or comma after a letter is a unit of its own.
        marked = {word for word in new if word[-1:] in (b".", b",") and word[:-1].isalpha()}
        plain = {word for word in new if word.isalpha()} | {word[:-1] for word in marked}
        self._encode_letters(plain.difference(ids))
        self._encode_others(sorted({b".", b",", *(new - marked - plain)}.difference(ids)))
        ids.update((word, ids[word[:-1]] + ids[word[-1:]]) for word in marked)
        return [b"".join(map(ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is its ids and `end_id`. Only longer ones than `length` are cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        try:
            for batch in batches:
                # Texts and ids are taken one by one, so a batch of long texts is never held twice.
                coded = encoder.encode(text.as_py() for text in batch.column(1))
                rows = [(at, i // (4 * length), len(part) // 4, zlib.crc32(part), part if with_ids else None)
                        for at, ids in enumerate(ids + end for ids in coded)
                        for i in range(0, len(ids), 4 * length) for part in [ids[i:i + 4 * length]]]
                if not rows:
                    continue
                owner, piece, sizes, sums, parts = zip(*rows)
                columns = {key: batch.column(0).take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                           "start": pa.array([length * p for p in piece], pa.int64()),
                           "length": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(parts, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
        finally:
            encoder.ids.clear()  # the process lives on, with other tasks to serve

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {PIECES}" + ", ids binary" * with_ids)


def best_fit(sizes: Iterable[int], length: int = LENGTH) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, longest first; an item goes to the fullest bin that can take it."""
    sizes = list(sizes)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, made = 0, 0  # bit r of rooms: some bin has room for exactly r more
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, made = length, made, made + 1
        bins[item], offsets[item] = target, length - room
        if room > size:
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins, offsets


def _place(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Packs a group's open sequences, each as one item, and closes all but the emptiest."""
    rows = rows.sort_values(["sequence_id", "offset"], kind="stable")
    fill = rows.groupby("sequence_id", sort=True)["length"].sum()
    bins, offsets = best_fit(fill, length)
    names = {}
    for name, target in zip(fill.index, bins):
        names.setdefault(target, name)
    at = fill.index.get_indexer(rows["sequence_id"])
    rows["offset"] += np.array(offsets)[at]
    rows["sequence_id"] = np.array([names[target] for target in bins])[at]
    total = rows.groupby("sequence_id")["length"].sum()
    emptiest = total[total < length].sort_values(kind="stable").index[:FAN_IN]
    rows["is_open"] = rows["sequence_id"].isin(emptiest)
    return rows


def pack(pieces: DataFrame, length: int = LENGTH, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """The pieces with `sequence_id` and `offset`; a sequence's pieces leave no gap from 0 on.

    `pieces` needs a column `length` of at most `length` tokens. Its rows are
    materialised once, as they are both counted and packed.
    """
    columns = pieces.columns
    pieces = cut_lineage(pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length")))
    shards = max(1, -(-pieces.count() // shard_pieces))
    # Rows of equal content are spread by a number of their own, not by a hash of what they hold.
    numbered = pieces.withColumn("sequence_id", F.monotonically_increasing_id())
    rows = numbered.select("row", "length", F.pmod(F.xxhash64("sequence_id"), F.lit(shards)).alias("shard"),
                           "sequence_id", F.lit(0).cast("long").alias("offset"), F.lit(True).alias("is_open"))
    schema, final = rows.schema, None
    while True:
        placed = cut_lineage(rows.groupBy("shard").applyInArrow(_placer(length), schema))
        if shards == 1:
            final = placed if final is None else final.unionByName(placed)
            place = F.struct("sequence_id", "offset")
            return final.select(*replacing("row", columns, place, ["sequence_id", "offset"]))
        closed = placed.where(~F.col("is_open"))
        final = closed if final is None else final.unionByName(closed)
        shards = -(-shards // FAN_IN)
        rows = placed.where("is_open").withColumn("shard", F.floor(F.col("shard") / FAN_IN))


def _placer(length: int):
    def run(table: pa.Table) -> pa.Table:
        numbers = table.select(["length", "sequence_id", "offset"]).to_pandas()
        placed = _place(numbers, length).sort_index()
        for name in ("sequence_id", "offset", "is_open"):
            at = table.schema.get_field_index(name)
            table = table.set_column(at, table.schema.field(at), pa.array(placed[name], table.schema.field(at).type))
        return table

    return run
