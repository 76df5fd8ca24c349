"""The message log as a source and a sink.

A message is ``(data BINARY, attributes MAP<STRING,STRING>)`` plus broker
fields. The log is stored as Parquet files in a folder; the stream jobs read
it with ``readStream`` (each new file is new input), and backfills append to
it. `messages_of_broker` maps a broker's records to the log's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.record import encode_record
from tidemark.functions.times import iso_millis
from tidemark.sources.tables import keep_unions_apart, require_text

LOG_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

# What Spark's Kafka source gives with headers included.
BROKER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
])


def messages_of_broker(records: DataFrame) -> DataFrame:
    """Broker records in the log's columns, and `mapped`: whether a record can be one of its rows.

    The id is topic:partition:offset. Headers become attributes: those without a key
    or value are left out, and the last of equal keys wins. A record without a value,
    or with a key or header value that is not UTF-8, is not mapped.
    """
    headers = F.filter(F.coalesce("headers", F.array().cast(BROKER_SCHEMA["headers"].dataType)),
                       lambda h: h["key"].isNotNull() & h["value"].isNotNull())
    rows = records.withColumn("headers", headers)
    valid = (F.col("value").isNotNull() & F.coalesce(F.is_valid_utf8(F.col("key").cast("string")), F.lit(True))
             & F.forall("headers", lambda h: F.is_valid_utf8(h["value"].cast("string"))))
    keys = F.array_distinct(F.transform("headers", lambda h: h["key"]))
    attributes = F.map_from_arrays(keys, F.transform(keys, lambda key: F.element_at(
        F.filter("headers", lambda h: h["key"] == key), -1)["value"].cast("string")))
    return rows.select(
        F.concat_ws(":", "topic", "partition", "offset").alias("message_id"), F.col("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"), F.col("value").alias("data"), attributes.alias("attributes"),
        valid.alias("mapped"))


def read_message_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """The log as an unbounded DataFrame: every file that lands in `location` is new input."""
    require_text(location, "message log location")
    keep_unions_apart(spark)
    reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(location)


def messages_of(events: DataFrame) -> DataFrame:
    """Typed events as log messages: serialised record and an ISO ``timestamp`` attribute.

    The record holds fields 1, 2, 3 with defaults left out; the attribute is
    the event time (the ``timestamp`` column, epoch ms) as UTC RFC 3339 text.
    """
    return events.select(
        encode_record(F.col("id"), F.col("type_code"), F.col("timestamp")).alias("data"),
        F.create_map(F.lit("timestamp"), iso_millis(F.col("timestamp"))).alias("attributes"))


def publish_events(events: DataFrame, location: str) -> DataFrame:
    """Append typed events to the message log folder; returns the messages written.

    Each message gets a fresh message id and the publish time of the write,
    as a broker would assign them.
    """
    require_text(location, "message log location")
    out = messages_of(events).select(
        F.uuid().alias("message_id"), F.current_timestamp().alias("publish_time"),
        F.lit(None).cast("string").alias("ordering_key"), "data", "attributes")
    out.write.mode("append").parquet(location)
    return out
