"""Conversations out of reply trees.

`best_paths` finds, for every tree of replies, the root-to-leaf paths with the
highest total scores. It never walks a tree message by message: each round joins
the messages to themselves and doubles the distance to the ancestor they know, so
a reply chain of n messages takes about log2(n) rounds. The same jumps, taken
backwards, then list the messages of the chosen paths only.

`format_chats` writes each path as one text with a span for every stretch that a
model is to learn from. `read_chat` is its inverse.

A null role or text counts as empty. A message whose parent is missing is a root;
messages that are their own ancestors have no root and are left out, and so are
those without a conv_id. Of rows with equal conv_id and message_id one counts: that with
the least contents. An empty table gives no conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import cut_lineage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED = "assistant"
FORMATTED = "struct<formatted:string,loss:array<struct<start:int,end:int>>>"

# Strings that some chat template gives a meaning, and all that begins like one of this template's marks.
CONTROL = re.compile(r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")


def escape(text: str) -> str:
    """The text with a backslash inside every control string, and its own backslashes doubled."""
    return CONTROL.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def write_chat(turns: Iterable[tuple[str | None, str | None]], learned: str = LEARNED) -> tuple[str, list[tuple[int, int]]]:
    """One text of (role, text) turns, and the spans of the escaped texts of one role."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        if role == learned:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted text was made of."""
    turns = (turn.removeprefix(TURN).partition(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def _once(messages: DataFrame) -> DataFrame:
    """One row per conversation and message."""
    others = [name for name in ("parent_id", "score", "role", "text") if name in messages.columns]
    kept = messages.where("conv_id is not null").groupBy("conv_id", "message_id").agg(F.min(F.struct(*others)).alias("row"))
    return kept.select("conv_id", "message_id", "row.*")


def best_paths(messages: DataFrame, top: int = 1) -> DataFrame:
    """Messages of the `top` best root-to-leaf paths of each conversation.

    Reads conv_id, message_id (unique in its conversation), parent_id and score;
    returns conv_id, branch (1 is the best), message_id and position (0 is the
    root). Paths of equal score rank by length, longest first, then by the leaf's
    message_id.
    """
    messages = _once(messages.select("conv_id", "message_id", "parent_id", "score"))
    known = cut_lineage(messages.select(
        "conv_id", "message_id", F.col("parent_id").alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth")))
    jumps = []
    rounds = known.count().bit_length()
    while len(jumps) <= rounds and not (further := known.where("up is not null")).isEmpty():
        jumps.append(further.select("conv_id", "message_id", "up"))
        above = known.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("higher"))
        # Messages that know their root take no part in further rounds.
        joined = known.where("up is not null").join(above, ["conv_id", "up"], "left").select(
            "conv_id", "message_id", F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("higher", F.lit(0))).alias("depth"))
        known = cut_lineage(joined.unionByName(known.where("up is null")))
    parents = messages.select("conv_id", F.col("parent_id").alias("message_id"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("total"), F.desc("depth"), "message_id")
    path = (known.where("up is null").join(parents, ["conv_id", "message_id"], "left_anti")
            .withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= top)
            .select("conv_id", "branch", "message_id", (F.col("depth") - 1).alias("position")))
    for step in reversed(range(len(jumps))):
        both = F.array_compact(F.array(
            F.struct("message_id", "position"),
            F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message_id"),
                                                     (F.col("position") - (1 << step)).alias("position")))))
        path = (path.join(jumps[step], ["conv_id", "message_id"], "left")
                .select("conv_id", "branch", F.explode(both).alias("m")).select("conv_id", "branch", "m.*"))
    return path.where("position >= 0")


def format_chats(messages: DataFrame, top: int = 1, learned: str = LEARNED) -> DataFrame:
    """One row per chosen path: conv_id, branch, formatted, loss (spans in code points).

    Besides what `best_paths` reads, messages have a role and a text.
    """
    def write(chats: pd.Series) -> pd.DataFrame:
        rows = [write_chat(((turn["role"], turn["text"]) for turn in chat), learned) for chat in chats]
        return pd.DataFrame({"formatted": [text for text, _ in rows],
                             "loss": [[{"start": a, "end": b} for a, b in spans] for _, spans in rows]})

    messages = _once(messages)
    turns = best_paths(messages, top).join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
    chats = turns.groupBy("conv_id", "branch").agg(
        F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("chat"))
    return chats.select("conv_id", "branch", F.pandas_udf(write, FORMATTED)("chat").alias("w")).select("conv_id", "branch", "w.*")
