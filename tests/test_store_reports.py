"""Reports per store and type, against counts made in plain Python."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidemark.operators.estimates import store_mix_clusters


def test_stores_with_unlike_habits_are_in_different_clusters(spark):
    """Made-up stores: even ones order in the morning, odd ones refund in the evening."""
    hour = 3_600_000
    rows = [(f"store-{s}", f"{s}-{i}", "REFUND" if s % 2 else "ORDER", 2 if s % 2 else 0, (20 if s % 2 else 8) * hour + i)
            for s in range(10) for i in range(5 + s)]
    events = (spark.createDataFrame(rows, "ordering_key string, message_id string, type string, type_code int, event_ms long")
              .withColumn("event_time", F.timestamp_millis("event_ms")))
    found = {row.ordering_key: row for row in store_mix_clusters(events, k=2).collect()}
    assert {key: row.messages for key, row in found.items()} == {f"store-{s}": 5 + s for s in range(10)}
    clusters = [{found[f"store-{s}"].cluster for s in range(first, 10, 2)} for first in (0, 1)]
    assert len(clusters[0]) == len(clusters[1]) == 1 and clusters[0] != clusters[1]
