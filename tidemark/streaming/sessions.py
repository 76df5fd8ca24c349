"""Store sessions that grow across micro-batches.

Late messages can join two sessions or lengthen one, so a session stays open until no
message within the allowed lateness can reach it. Messages beyond it are kept apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import HOUR_MS, MINUTE_MS
from tidemark.operators.estimates import join_pieces, session_pieces, session_rows
from tidemark.sources.tables import delete_folder, path_exists
from tidemark.streaming.sinks import batch_path, write_batch

SESSION_GAP_MS = 30 * MINUTE_MS
# Stores that were offline deliver up to eight hours late.
SESSION_LATENESS_MS = 9 * HOUR_MS
# Copies of a message have its publish time, so they arrive close to it.
REDELIVERY_MS = 10 * MINUTE_MS

PIECE_COLUMNS = "ordering_key string, lo long, hi long, n long"


def read_store_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions so far: the closed ones, and as they stand now the open ones."""
    stored = spark.read.schema(f"{PIECE_COLUMNS}, batch_id long, closed boolean").parquet(out_dir)
    newest = stored.agg(F.max("batch_id")).first()[0]
    return session_rows(stored.where(F.col("closed") | (F.col("batch_id") == F.lit(newest))))


class SessionStream:
    """``foreachBatch`` function that continues the open sessions of the micro-batch before.

    A message is too late when its event time is more than `lateness_ms` behind the
    greatest one of earlier micro-batches. Each message id counts once.
    """

    def __init__(self, out_dir: str, late_dir: str, state_dir: str, gap_ms: int = SESSION_GAP_MS,
                 lateness_ms: int = SESSION_LATENESS_MS):
        self.out_dir = out_dir
        self.late_dir = late_dir
        self.state_dir = state_dir
        self.gap_ms = gap_ms
        self.lateness_ms = lateness_ms
        self.written: set[int] = set()

    def _open_dir(self, batch_id: int) -> str:
        return f"{batch_path(self.out_dir, batch_id)}/closed=false"

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession

        def saved(path: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

        before = saved(self._open_dir(batch_id - 1), PIECE_COLUMNS)
        seen = saved(batch_path(self.state_dir, batch_id - 1), "message_id string, publish_ms long")
        # The session with the greatest event time is always open.
        greatest = before.agg(F.max("hi")).first()[0]
        late = F.lit(False) if greatest is None else F.col("event_ms") < F.lit(greatest - self.lateness_ms)
        arrived = (batch_df.select("message_id", "publish_time", "ordering_key", "event_time", "event_ms", "publish_ms")
                   .dropDuplicates(["message_id"]).join(seen, "message_id", "left_anti")
                   .withColumn("late", late).persist())
        sessions = join_pieces(session_pieces(arrived.where("not late"), self.gap_ms).unionByName(before),
                               self.gap_ms).persist()
        try:
            write_batch(arrived.where("late").select("message_id", "publish_time", "ordering_key", "event_time"),
                        self.late_dir, batch_id)
            greatest = sessions.agg(F.max("hi")).first()[0]
            closed = F.col("hi") + F.lit(self.gap_ms + self.lateness_ms) <= F.lit(greatest)
            write_batch(sessions.withColumn("closed", closed), self.out_dir, batch_id, ["closed"])
            ids = seen.unionByName(arrived.select("message_id", "publish_ms"))
            newest = ids.agg(F.max("publish_ms")).first()[0]
            write_batch(ids.where(F.col("publish_ms") >= F.lit(newest) - REDELIVERY_MS), self.state_dir, batch_id)
        finally:
            sessions.unpersist()
            arrived.unpersist()
        self.written.add(batch_id)
        if batch_id - 2 in self.written:  # a replay of this micro-batch reads the one before it
            delete_folder(spark, self._open_dir(batch_id - 2))
            delete_folder(spark, batch_path(self.state_dir, batch_id - 2))
