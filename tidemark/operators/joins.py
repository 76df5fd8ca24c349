"""Joining large rows to small derived tables.

Several plans join the full data to a table derived from it whose size is
bounded by something other than the data volume: one row per publish minute,
per archive file, or per window. Such a table is materialised in the shared
checkpoint folder, counted, and broadcast only when the count is within a
limit; beyond it the join stays a shuffle join, which adaptive execution can
still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import cut_lineage

# Rows up to which a derived table is broadcast: one million minutes is almost two years.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_side(table: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The table, materialised; with a broadcast hint when it has at most `max_rows` rows."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= max_rows else table
