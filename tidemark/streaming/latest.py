"""A table of each store's latest event, kept by a stream of broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.record import decode_record, type_name
from tidemark.sources.messages import BROKER_SCHEMA
from tidemark.sources.tables import delete_folder, require_table, require_text
from tidemark.streaming.jobs import start_batches
from tidemark.streaming.once import Versioned
from tidemark.streaming.sinks import batch_path, write_batch

# Of a store's records the greatest in this order is the latest.
ORDER = ["timestamp", "offset", "partition", "topic"]
STATE = ("store string, latest struct<timestamp:timestamp,offset:bigint,partition:int,topic:string,"
         "event:struct<id:string,type_code:int,timestamp:bigint>>")


class LatestPerStore:
    """``foreachBatch`` function that updates and deletes rows of a table of stores.

    A record without a value removes its store until a later event comes. What is known
    of removed stores stays in the state, so records that come late or again change
    nothing. The table is pointed at each micro-batch's rows when they are complete.
    Records whose key or value cannot be read are set aside; those without a key are
    ignored.
    """

    def __init__(self, table: str, folder: str):
        self.table = table
        self.folder = folder.rstrip("/")
        self.state = Versioned(f"{self.folder}/state", STATE)
        self.written: set[int] = set()

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        readable = F.is_valid_utf8(F.col("key").cast("string")) & (F.col("value").isNull() | F.col("event.type_code").isNotNull())
        records = batch_df.where("key is not null").withColumn("event", decode_record(F.col("value"))).withColumn("readable", readable).persist()
        try:
            write_batch(records.where("not readable").drop("event", "readable"), f"{self.folder}/quarantine", batch_id)
            event = F.when(F.col("value").isNotNull(), F.col("event")).alias("event")
            arrived = records.where("readable").select(F.col("key").cast("string").alias("store"), F.struct(*ORDER, event).alias("latest"))
            known = self.state.before(batch_df, batch_id).unionByName(arrived).groupBy("store").agg(F.max("latest").alias("latest"))
            self.state.save(known, batch_id)
            stored = self.state.before(batch_df, batch_id + 1)
            live = stored.where("latest.event is not null").select(
                "store", "latest.event.id", type_name(F.col("latest.event.type_code")).alias("type"), "latest.event.type_code",
                F.col("latest.event.timestamp").alias("event_ms"), F.col("latest.timestamp").alias("published_at"))
            write_batch(live, f"{self.folder}/table", batch_id)
        finally:
            records.unpersist()
        spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{batch_path(f'{self.folder}/table', batch_id)}'")
        spark.catalog.refreshTable(self.table)
        self.written.add(batch_id)
        if batch_id - 2 in self.written:  # readers that have just listed the table before may still read it
            delete_folder(spark, batch_path(f"{self.folder}/table", batch_id - 2))


def start_latest_per_store(spark: SparkSession, records: DataFrame, table: str, checkpoint: str, trigger: str = "1 minute") -> StreamingQuery:
    """Keep an existing Parquet table (store, id, type, type_code, event_ms, published_at) up to date with a stream of broker records."""
    require_table(spark, table)
    ck = require_text(checkpoint, "checkpoint").rstrip("/")
    return start_batches(records.select(*BROKER_SCHEMA.names), f"{ck}/query", trigger, fn=LatestPerStore(table, f"{ck}/stores"))
