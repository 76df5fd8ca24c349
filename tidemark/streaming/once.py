"""Taking each message once, with state that does not grow with the log.

Both functions here keep their state in one folder per micro-batch. Batch n reads that
of batch n-1 and writes its own with overwrite, so a replayed batch finds what it found
the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.messages import messages_of_broker
from tidemark.sources.tables import delete_folder, path_exists
from tidemark.streaming.sinks import TableAppender, batch_path, write_batch

# A redelivery repeats its message's publish time; ids are remembered this long behind the newest one.
REDELIVERY_MS = 600_000


class Versioned:
    """State of the micro-batch before this one."""

    def __init__(self, state_dir: str, schema: str):
        self.state_dir, self.schema, self.written = state_dir, schema, set()

    def before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        spark, path = batch_df.sparkSession, batch_path(self.state_dir, batch_id - 1)
        return spark.read.schema(self.schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], self.schema)

    def save(self, state: DataFrame, batch_id: int) -> None:
        write_batch(state.coalesce(1), self.state_dir, batch_id)
        self.written.add(batch_id)
        if batch_id - 2 in self.written:  # a replay of this micro-batch reads the one before it
            delete_folder(state.sparkSession, batch_path(self.state_dir, batch_id - 2))


class ExactlyOnceOrders:
    """``foreachBatch`` function that appends rows to a table at most once per message id.

    Ids of the last `horizon_ms` of publish time are remembered. Only if a batch holds
    messages published before that does it look their ids up in the table.
    """

    def __init__(self, table: str, commits_dir: str, state_dir: str, horizon_ms: int = REDELIVERY_MS):
        self.table = table
        self.appender = TableAppender(table, commits_dir)
        self.ids = Versioned(state_dir, "message_id string, publish_ms long")
        self.horizon_ms = horizon_ms

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        known = self.ids.before(batch_df, batch_id)
        newest = known.agg(F.max("publish_ms")).first()[0]
        recent = F.lit(True) if newest is None else F.col("publish_ms") >= F.lit(newest - self.horizon_ms)
        once = batch_df.dropDuplicates(["message_id"]).withColumn("recent", recent).persist()
        try:
            fresh = once.where("recent").join(known, "message_id", "left_anti")
            older = once.where("not recent")
            if not older.isEmpty():
                fresh = fresh.unionByName(older.join(batch_df.sparkSession.table(self.table).select("message_id"), "message_id", "left_anti"))
            self.appender(fresh, batch_id)
            ids = known.unionByName(once.select("message_id", "publish_ms")).distinct()
            newest = ids.agg(F.max("publish_ms")).first()[0]
            self.ids.save(ids.where(F.col("publish_ms") >= F.lit(newest) - self.horizon_ms), batch_id)
        finally:
            once.unpersist()


class BrokerIngest:
    """``foreachBatch`` function that lands broker records in the message log, each once.

    A partition's records arrive in the order of their offsets, so of each only the
    greatest offset is remembered: a record at or below it was fetched again. Records
    that cannot be mapped go to the quarantine folder, in the log's columns too.
    """

    def __init__(self, log_dir: str, quarantine_dir: str, state_dir: str):
        self.log_dir, self.quarantine_dir = log_dir, quarantine_dir
        self.offsets = Versioned(state_dir, "topic string, partition int, reached long")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        source = ["topic", "partition"]
        before = self.offsets.before(batch_df, batch_id)
        new = (batch_df.dropDuplicates([*source, "offset"]).join(F.broadcast(before), source, "left")
               .where("reached is null or offset > reached").drop("reached").persist())
        try:
            mapped = messages_of_broker(new)
            write_batch(mapped.where("mapped").drop("mapped"), self.log_dir, batch_id)
            write_batch(mapped.where("not mapped").drop("mapped"), self.quarantine_dir, batch_id)
            reached = before.unionByName(new.select(*source, F.col("offset").alias("reached")))
            self.offsets.save(reached.groupBy(*source).agg(F.max("reached").alias("reached")), batch_id)
        finally:
            new.unpersist()
