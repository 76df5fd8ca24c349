"""Handling texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code points handled at once: enough for array operations to pay, little enough for a task's memory.
CHUNK = 1_000_000


def chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of about CHUNK code points; a longer text makes a list of its own."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > CHUNK:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def replacing(row: str, columns: list[str], result: Column, names: list[str]) -> list[Column]:
    """The columns of a struct column `row`, then those of a result; the result's take the place of equal names."""
    return [*(F.col(row)[name].alias(name) for name in columns if name not in names), *(result[name].alias(name) for name in names)]


def without_repeats(docs: DataFrame, find: Callable[[DataFrame], DataFrame], cut: Column, names: list[str]) -> DataFrame:
    """The documents with what `cut` makes of `text` and the `spans` that `find` reports for their doc_id.

    Rows without a doc_id have no spans. `find` joins the very frame that is joined
    here, all columns included, so Spark moves the texts once for both joins.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    plain = docs.select("doc_id", "text", *(F.col(f"`{name}`").alias(f"other_{i}") for i, name in enumerate(others)))
    keyed = plain.where("doc_id is not null")
    unkeyed = plain.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<binary>"))
    rows = keyed.join(find(keyed), "doc_id", "left").unionByName(unkeyed).withColumn("cut", cut)
    place = {"doc_id": "doc_id", "text": "text"} | {name: f"other_{i}" for i, name in enumerate(others)}
    return rows.select(*(F.col(place[name]).alias(name) for name in docs.columns if name not in names),
                       *(F.col("cut")[name].alias(name) for name in names))
