"""Running aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a group are cut into blocks by the high bits of their place; a block spans this many bits of places.
BLOCK_BITS = 12

Running = tuple[Column, Callable[[Column], Column], Callable[[Column, Column], Column]]


def counted() -> Running:
    return F.lit(1), F.sum, lambda a, b: a + b


def summed(value: Column) -> Running:
    return value, F.sum, lambda a, b: a + b


def xored(value: Column) -> Running:
    return value, F.bit_xor, lambda a, b: a.bitwiseXOR(b)


def least(value: Column) -> Running:
    return value, F.min, lambda a, b: F.least(a, b)


def with_before(rows: DataFrame, keys: list[str], place: str, values: dict[str, Running],
                ties: tuple[str, ...] = (), bits: int = BLOCK_BITS) -> DataFrame:
    """The rows with aggregates over the rows before them in their group; null for the first.

    `place` is an integer column without nulls that orders each group, then come `ties`.
    No task needs a whole group: a group's blocks are aggregated apart, and only their
    totals, one row a block, are put in order as a whole.
    """
    blocked = rows.withColumn("block", F.shiftright(place, bits))
    totals = blocked.groupBy(*keys, "block").agg(*(agg(value).alias(f"{name}_total") for name, (value, agg, _) in values.items()))
    blocks = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*keys, "block", *(agg(f"{name}_total").over(blocks).alias(f"{name}_earlier") for name, (_, agg, _) in values.items()))
    inside = Window.partitionBy(*keys, "block").orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.join(earlier, [*keys, "block"])
    within = joined.withColumns({f"{name}_within": agg(value).over(inside) for name, (value, agg, _) in values.items()})
    return within.select(*rows.columns, *(
        F.coalesce(both(F.col(f"{name}_earlier"), F.col(f"{name}_within")), f"{name}_earlier", f"{name}_within").alias(name)
        for name, (_, _, both) in values.items()))
