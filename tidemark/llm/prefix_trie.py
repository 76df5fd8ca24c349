"""What conversations have in common from their beginning on.

Conversations that start with the same turns share the nodes of a trie. A node is named
by its least conv_id and its depth, the number of turns that lead to it. Facts about
whole subtrees come from an Euler tour, without walking the trie:

1. Every node has an arc that enters it and one that leaves it. An arc's successor
   follows from the node's first child, next sibling or parent.
2. The tour is a linked list. Where it follows one conversation it is contracted to a
   single segment; segments then learn their distance to the end by pointer jumping,
   each round doubling how far they see, so n segments take log2(n) rounds.
3. Arcs now have positions. A subtree is what lies between a node's two arcs, so its
   totals are differences of prefix sums.

Texts are dropped before anything is shuffled: a prefix is known by two 64-bit hashes.
A conversation, a parent's children and the tour are each cut into blocks
(`running.with_before`), and the ids that end at a node are hashed in order from packed
chunks, so no task holds a large group.

Turns are ordered by `turn`, null first; turns with equal numbers in an order of their
own that only depends on their contents. Null roles and texts count as empty. Rows
without a conv_id are left out. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.running import counted, least, summed, with_before, xored
from tidemark.sources.tables import cut_lineage

FIRST = -1 << 63
CHUNK_IDS = 100_000
# Rows are small here, so a task takes many; jobs over few rows are then few tasks, which matters in rounds.
ROWS_A_TASK = 50_000
NODE = ["conv_id", "depth"]
ARC = "struct<conv_id:bigint,depth:bigint,leaving:int>"


def _kept(rows: DataFrame, n: int) -> DataFrame:
    """The rows, `n` or fewer, materialised in tasks of useful size."""
    return cut_lineage(rows.coalesce(8 + n // ROWS_A_TASK))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None) -> DataFrame:
    """Each conversation's prefixes: conv_id, depth, `prefix` and `shorter` (hashes of this one and the one before it), tokens.

    The prefix of depth 0 is the same for all. `tokens` is the size of the last turn.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    size = F.length(F.coalesce("text", F.lit(""))) if tokens is None else tokens
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(FIRST)).alias("turn"), size.cast("long").alias("tokens"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"))
    placed = with_before(known, ["conv_id"], "turn", {"depth": counted()}, ties=("a", "b", "tokens")).select(
        "conv_id", (F.coalesce("depth", F.lit(0)) + 1).alias("depth"), "tokens", "a", "b")
    # With its depth in its hash, a turn counts at its place alone, so hashes of a prefix can be joined in any order.
    placed = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b")})
    chained = with_before(placed, ["conv_id"], "depth", {"before_a": xored(F.col("a")), "before_b": xored(F.col("b"))})
    before = [F.coalesce(name, F.lit(0).cast("long")) for name in ("before_a", "before_b")]
    paths = chained.select(
        "conv_id", "depth", F.struct(before[0].bitwiseXOR(F.col("a")).alias("a"), before[1].bitwiseXOR(F.col("b")).alias("b")).alias("prefix"),
        F.struct(before[0].alias("a"), before[1].alias("b")).alias("shorter"), "tokens")
    ids = known.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), none.alias("prefix"),
                                  F.lit(None).cast("struct<a:bigint,b:bigint>").alias("shorter"), F.lit(0).cast("long").alias("tokens"))
    return paths.unionByName(roots)


def nodes(paths: DataFrame) -> DataFrame:
    """The trie's nodes with their parent, first child, next sibling, and numbers of conversations and children."""
    found = _kept(paths.groupBy("depth", "prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("tokens").alias("tokens"), F.first("shorter").alias("shorter")), paths.count())
    n = found.count()
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("shorter"), F.col("conv_id").alias("parent_conv_id"))
    linked = _kept(found.join(parents, ["depth", "shorter"], "left").withColumn("backward", F.bitwise_not("conv_id")), n)
    children = linked.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("conv_id").alias("first_child"), F.count(F.lit(1)).alias("n_children"))
    others = linked.where("depth > 0")
    siblings = with_before(others, ["parent_conv_id", "depth"], "backward", {"next_sibling": least(F.col("conv_id"))})
    ordered = siblings.unionByName(linked.where("depth = 0").withColumn("next_sibling", F.lit(None).cast("long")))
    return _kept(ordered.join(children, NODE, "left").select(
        *NODE, "prefix", "parent_conv_id", "n_convs", "tokens", "first_child", "next_sibling",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children")), n)


def _arc(conv_id: Column, depth: Column, leaving: int) -> Column:
    return F.struct(conv_id.alias("conv_id"), depth.alias("depth"), F.lit(leaving).alias("leaving"))


def tour(trie: DataFrame) -> DataFrame:
    """The two arcs of each node with their `position` in the tour, from 0."""
    conv, depth = F.col("conv_id"), F.col("depth")
    enter = F.struct(_arc(conv, depth, 0).alias("arc"), depth.alias("place"), F.when(
        F.col("first_child").isNotNull(), _arc(F.col("first_child"), depth + 1, 0)).otherwise(_arc(conv, depth, 1)).alias("next"))
    leave = F.struct(_arc(conv, depth, 1).alias("arc"), ((1 << 62) - depth).alias("place"), F.when(
        F.col("next_sibling").isNotNull(), _arc(F.col("next_sibling"), depth, 0)).when(
        F.col("parent_conv_id").isNotNull(), _arc(F.col("parent_conv_id"), depth - 1, 1)).alias("next"))
    total = 2 * trie.count()
    arcs = trie.select("conv_id", F.explode(F.array(enter, leave)).alias("a")).select("conv_id", "a.*")
    # The tour meets the arcs of one conversation in the order of `place`, with or without detours between them.
    onward = F.col("next").isNotNull() & (F.col("next.conv_id") == conv) & (
        (F.col("next.leaving") == F.col("arc.leaving")) | (F.col("next.depth") == F.col("arc.depth"))) & ~(
        (F.col("arc.leaving") == 1) & (F.col("next.leaving") == 0))
    arcs = _kept(with_before(arcs, ["conv_id"], "place", {
        "segment": summed(F.when(onward, 0).otherwise(1)), "at": counted()}).na.fill(0, ["segment", "at"]), total)
    segments = _kept(arcs.groupBy("conv_id", "segment").agg(
        F.min_by("arc", "place").alias("start"), F.min("at").alias("first_at"), F.count(F.lit(1)).alias("to_end"), F.max_by("next", "place").alias("next")), total)
    ranked, n = segments.select("start", "to_end", "next"), segments.count()
    for _ in range(n.bit_length()):
        further = ranked.select(F.col("start").alias("next"), F.col("to_end").alias("more"), F.col("next").alias("after"))
        # Segments that know their distance take no part as askers.
        moved = ranked.where("next is not null").join(further, "next").select(
            "start", (F.col("to_end") + F.col("more")).alias("to_end"), F.col("after").alias("next"))
        ranked = _kept(moved.unionByName(ranked.where("next is null")), n)
    starts = segments.select("conv_id", "segment", "start", "first_at").join(ranked.select("start", "to_end"), "start").select(
        "conv_id", "segment", (F.lit(total) - F.col("to_end") - F.col("first_at")).alias("shift"))
    return arcs.join(starts, ["conv_id", "segment"]).select("arc.*", (F.col("shift") + F.col("at")).alias("position"))


def subtree_totals(trie: DataFrame, values: dict[str, Column]) -> DataFrame:
    """For each node the sums of non-negative `values` over its subtree, itself included."""
    worth = trie.select(*NODE, F.lit(0).alias("leaving"), *(value.cast("long").alias(f"own_{name}") for name, value in values.items()))
    placed = _kept(tour(trie).join(worth, [*NODE, "leaving"], "left"), 2 * trie.count())
    sums = with_before(placed, [], "position", {name: summed(F.coalesce(f"own_{name}", F.lit(0))) for name in values}, bits=16)
    return sums.na.fill(0, list(values)).groupBy(*NODE).agg(*((F.max(name) - F.min(name)).alias(name) for name in values))


def ids_ending(paths: DataFrame, trie: DataFrame) -> DataFrame:
    """For each node where conversations end the SHA-256 of their ids: decimal, ascending, joined by commas."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix")).alias("end")).select(F.col("conv_id").alias("member"), "end.*")
    ending = cut_lineage(last.join(trie.select(*NODE, "prefix"), ["depth", "prefix"]).select(*NODE, "member"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, []

        def chunk() -> pa.RecordBatch:
            return pa.record_batch([pa.array([value], kind) for value, kind in (
                (node[0], pa.int64()), (node[1], pa.int64()), (held[0], pa.int64()), (",".join(map(str, held)), pa.string()))],
                [*NODE, "first", "ids"])

        for batch in batches:
            for *key, member in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (key != node or len(held) == CHUNK_IDS):
                    yield chunk()
                    held = []
                node = key
                held.append(member)
        if held:
            yield chunk()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([sha.hexdigest()])], [*NODE, "ends_sha256"])

        for batch in batches:
            for *key, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    sha.update(b",")
                else:
                    if node:
                        yield row()
                    node, sha = key, hashlib.sha256()
                sha.update(ids.encode())
        if node:
            yield row()

    chunks = (ending.repartitionByRange(*NODE, "member").sortWithinPartitions(*NODE, "member")
              .mapInArrow(pack, "conv_id long, depth long, first long, ids string"))
    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None) -> DataFrame:
    """One row per node: what its conversations share, and what storing shared turns once saves.

    Reads conv_id, turn, role and text; `conversations` may name further conv_ids, of
    conversations without turns. Returns conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves (of its subtree), saved_tokens (by its subtree: the size of
    each last turn, once for every conversation but one) and ends_sha256 (see
    `ids_ending`). `tokens` measures a turn, by default in code points.
    """
    paths = cut_lineage(prefixes(turns, conversations, tokens))
    trie = nodes(paths)
    totals = subtree_totals(trie, {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("tokens")})
    none = F.lit(hashlib.sha256().hexdigest())
    return trie.join(totals, NODE).join(ids_ending(paths, trie), NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
