"""The message log: decoding, validity and delivery analytics.

A log row carries a broker ``message_id``, ``publish_time``, an optional
``ordering_key`` (the publishing store), the record bytes in ``data`` and a
string map ``attributes`` whose ``timestamp`` entry is the event time.

Decoding is done once per row; every other operator here works on the typed
columns with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.record import decode_record, spread_for_decoding, to_base64_line, type_name
from tidemark.functions.times import (
    EPOCH_DIGITS, MINUTE_MS, attribute_millis, floor_ms, millis_to_timestamp, rfc3339_millis,
    timestamp_to_millis, utc_date,
)

BAD_PAYLOAD = "bad_payload"
NO_TIMESTAMP = "no_timestamp"
BAD_TIMESTAMP = "bad_timestamp"

DELIVERY_COLUMNS = ["message_id", "publish_time", "ordering_key"]


def timestamp_attribute(attributes: Column) -> Column:
    return F.try_element_at(attributes, F.lit("timestamp"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every log row with its decoded record, event time and, if unusable, the reason.

    Added columns: id, type_code, type, timestamp (payload epoch ms), event_ms,
    event_time, publish_ms, reason (null for a usable row). A row is unusable
    when its bytes do not decode (bad_payload), it has no timestamp attribute
    (no_timestamp) or the attribute is neither RFC 3339 nor epoch-ms digits
    (bad_timestamp). An unknown type number is not a failure.
    """
    rec = decode_record(F.col("data"))
    attr = timestamp_attribute(F.col("attributes"))
    has_key = F.map_contains_key("attributes", F.lit("timestamp"))
    out = spread_for_decoding(messages).withColumn("_rec", rec).withColumn("_attr", attr)
    event_ms = attribute_millis(F.col("_attr"))
    reason = (F.when(F.col("_rec.type_code").isNull(), F.lit(BAD_PAYLOAD))
              .when(~has_key, F.lit(NO_TIMESTAMP))
              .when(event_ms.isNull(), F.lit(BAD_TIMESTAMP)))
    return (out
            .withColumn("id", F.col("_rec.id"))
            .withColumn("type_code", F.col("_rec.type_code"))
            .withColumn("timestamp", F.col("_rec.timestamp"))
            .withColumn("type", F.when(F.col("type_code").isNotNull(), type_name(F.col("type_code"))))
            .withColumn("event_ms", event_ms)
            .withColumn("event_time", millis_to_timestamp(F.col("event_ms")))
            .withColumn("publish_ms", timestamp_to_millis(F.col("publish_time")))
            .withColumn("reason", reason)
            .drop("_rec", "_attr"))


def valid_events(messages: DataFrame) -> DataFrame:
    """Log rows that decode and carry a parseable event time, redeliveries included."""
    return decode_messages(messages).where(F.col("reason").isNull())


def decodable_events(messages: DataFrame) -> DataFrame:
    """Log rows whose bytes decode, whatever their timestamp attribute."""
    return (spread_for_decoding(messages)
            .withColumn("_rec", decode_record(F.col("data")))
            .where(F.col("_rec.type_code").isNotNull())
            .select(*messages.columns,
                    F.col("_rec.id").alias("id"),
                    F.col("_rec.type_code").alias("type_code"),
                    type_name(F.col("_rec.type_code")).alias("type"),
                    F.col("_rec.timestamp").alias("timestamp")))


def typed_events(messages: DataFrame) -> DataFrame:
    """The typed event table: one row per usable log row, delivery fields kept."""
    return valid_events(messages).select(
        "message_id", "publish_time", "ordering_key", "id", "type", "type_code", "timestamp",
        "event_time")


def quarantine(messages: DataFrame) -> DataFrame:
    """One row per unusable log row (repeats each reported), with its reason."""
    return decode_messages(messages).where(F.col("reason").isNotNull()).select(
        "message_id", "reason")


def quarantined_rows(messages: DataFrame) -> DataFrame:
    """Unusable log rows in full, with the reason, for a quarantine table."""
    return decode_messages(messages).where(F.col("reason").isNotNull()).select(
        *messages.columns, "reason")


# ---------------------------------------------------------------------------
# Delivery analytics (no decoding needed)
# ---------------------------------------------------------------------------

def redelivery_dedup(messages: DataFrame) -> DataFrame:
    """One row per message_id with its number of deliveries.

    Redeliveries are exact copies, so any row of a message id stands for all.
    The aggregate combines map-side, so a hot id never reaches one task whole.
    """
    return messages.groupBy("message_id").agg(
        F.first("publish_time").alias("publish_time"),
        F.first("ordering_key").alias("ordering_key"),
        F.first("data").alias("data"),
        F.first("attributes").alias("attributes"),
        F.count(F.lit(1)).alias("deliveries"))


def store_volume(messages: DataFrame) -> DataFrame:
    """Rows, distinct messages and share of the log per ordering key (null is one group)."""
    per_store = messages.groupBy("ordering_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("message_id").alias("messages"))
    total = Window.partitionBy()
    return per_store.withColumn("share", F.col("rows") / F.sum("rows").over(total))


def top_stores(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the most distinct messages; ties by key in code-point order."""
    per_store = (messages.where(F.col("ordering_key").isNotNull())
                 .groupBy("ordering_key").agg(F.count_distinct("message_id").alias("messages")))
    ranked = per_store.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("messages"), F.col("ordering_key").cast("binary"))))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "ordering_key", "messages")


def peak_minutes(messages: DataFrame) -> DataFrame:
    """Per UTC day of publish time, the minute with the most rows (earliest on ties)."""
    minute_ms = floor_ms(timestamp_to_millis(F.col("publish_time")), MINUTE_MS)
    per_minute = messages.groupBy(minute_ms.alias("minute_ms")).agg(F.count(F.lit(1)).alias("rows"))
    per_minute = per_minute.withColumn("day", utc_date(F.col("minute_ms")))
    best = Window.partitionBy("day").orderBy(F.desc("rows"), F.asc("minute_ms"))
    return (per_minute.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select("day", millis_to_timestamp(F.col("minute_ms")).alias("minute_start"), "rows"))


def publish_rate(messages: DataFrame) -> DataFrame:
    """Rows and distinct stores per UTC minute of publish time."""
    minute_ms = floor_ms(timestamp_to_millis(F.col("publish_time")), MINUTE_MS)
    return (messages.groupBy(millis_to_timestamp(minute_ms).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ordering_key").alias("stores")))


def timestamp_attribute_formats(messages: DataFrame) -> DataFrame:
    """How the timestamp attribute is spelled: format class and fraction digits, with row counts."""
    attr = timestamp_attribute(F.col("attributes"))
    has_key = F.map_contains_key("attributes", F.lit("timestamp"))
    rfc_ok = rfc3339_millis(attr).isNotNull()
    zone = F.regexp_extract(attr, r"(Z|[+-]\d{2}:\d{2})\z", 1)
    fmt = (F.when(~has_key, F.lit("missing"))
           .when(attr.rlike(EPOCH_DIGITS), F.lit("epoch_ms"))
           .when(rfc_ok & (zone == "Z"), F.lit("rfc3339_utc"))
           .when(rfc_ok, F.lit("rfc3339_offset"))
           .otherwise(F.lit("unparseable")))
    frac = F.when(fmt.startswith("rfc3339"),
                  F.length(F.regexp_extract(attr, r"T\d{2}:\d{2}:\d{2}(\.(\d+))?", 2)).cast("int"))
    return (messages.select(fmt.alias("format"), frac.alias("frac_digits"))
            .groupBy("format", "frac_digits").agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# Typed analytics over valid events
# ---------------------------------------------------------------------------

def hourly_type_counts(events: DataFrame) -> DataFrame:
    """Per event-time hour and type: rows, distinct message ids, distinct event ids."""
    hour = millis_to_timestamp(floor_ms(F.col("event_ms"), 3_600_000)).alias("hour_start")
    return events.groupBy(hour, "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct("id").alias("events"))


def retry_duplicates(events: DataFrame) -> DataFrame:
    """Payloads published under two or more distinct message ids."""
    groups = events.groupBy("data").agg(
        F.first("id").alias("id"), F.first("type").alias("type"),
        F.count_distinct("message_id").alias("message_ids"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"))
    return groups.where(F.col("message_ids") >= 2).select(
        to_base64_line(F.col("data")).alias("payload"), "id", "type", "message_ids",
        "first_publish", "last_publish")


def time_source_disagreement(events: DataFrame) -> DataFrame:
    """Messages whose payload time differs from their timestamp attribute, in ms."""
    diff = events.where(F.col("timestamp") != F.col("event_ms")).select(
        "message_id", F.col("event_ms"), F.col("timestamp").alias("payload_ms"))
    return (diff.dropDuplicates(["message_id"])
            .withColumn("diff_ms", F.col("payload_ms") - F.col("event_ms")))


def unknown_type_messages(events: DataFrame) -> DataFrame:
    """Messages whose type number the record format does not define."""
    return (events.where(~F.col("type_code").isin(0, 1, 2))
            .select("message_id", "type_code", "id", "ordering_key")
            .dropDuplicates(["message_id"]))


def store_type_mix(decoded: DataFrame) -> DataFrame:
    """Per store: messages of each type (repeats of a message id once) and the refund share."""
    once = decoded.select("message_id", "ordering_key", "type_code").dropDuplicates(["message_id"])
    counts = once.groupBy("ordering_key").agg(
        F.count(F.when(F.col("type_code") == 0, 1)).alias("orders"),
        F.count(F.when(F.col("type_code") == 1, 1)).alias("sells"),
        F.count(F.when(F.col("type_code") == 2, 1)).alias("refunds"),
        F.count(F.when(~F.col("type_code").isin(0, 1, 2), 1)).alias("unknown"))
    total = F.col("orders") + F.col("sells") + F.col("refunds") + F.col("unknown")
    return counts.withColumn("refund_share", F.col("refunds") / total)


def daily_refund_ratio(events: DataFrame) -> DataFrame:
    """Per UTC day of event time: distinct orders, sales, refunds and refunds per sale."""
    day = utc_date(F.col("event_ms")).alias("day")
    counts = events.groupBy(day).agg(
        F.count_distinct(F.when(F.col("type_code") == 0, F.col("message_id"))).alias("orders"),
        F.count_distinct(F.when(F.col("type_code") == 1, F.col("message_id"))).alias("sells"),
        F.count_distinct(F.when(F.col("type_code") == 2, F.col("message_id"))).alias("refunds"))
    return counts.withColumn(
        "refund_ratio", F.when(F.col("sells") > 0, F.col("refunds") / F.col("sells")))


def sliding_hour_counts(events: DataFrame) -> DataFrame:
    """Distinct messages per type in one-hour windows starting every 15 minutes.

    A message's rows meet once, sorted by time, and each adds only the windows that the row
    before it is not in. So the windows just count rows, and no task keeps a set of message ids.
    """
    step = 15 * MINUTE_MS
    quarters = events.select("message_id", "type", floor_ms(F.col("event_ms"), step).alias("quarter"))
    before = F.lag("quarter").over(Window.partitionBy("message_id", "type").orderBy("quarter"))
    added = quarters.withColumn("before", before).where("before is null or before < quarter")
    starts = F.sequence(F.greatest(F.col("quarter") - 3 * step, F.col("before") + step), F.col("quarter"), F.lit(step).cast("long"))
    return (added.select("message_id", "type", F.explode(starts).alias("start_ms"))
            .groupBy(millis_to_timestamp(F.col("start_ms")).alias("window_start"), "type")
            .agg(F.count("message_id").alias("messages")))


def first_seen_events(events: DataFrame) -> DataFrame:
    """Per decoded id, its earliest-arriving row (least publish time, then message id)."""
    earliest = F.min(F.struct("publish_time", "message_id", "type")).alias("first")
    return (events.groupBy("id").agg(earliest)
            .select("id", "first.message_id", "first.publish_time", "first.type"))


def quarantine_by_hour(messages: DataFrame) -> DataFrame:
    """Rows set aside per UTC hour of publish time and reason, to spot a publisher gone bad."""
    hour = millis_to_timestamp(floor_ms(F.col("publish_ms"), 3_600_000)).alias("hour_start")
    return (decode_messages(messages).where(F.col("reason").isNotNull())
            .groupBy(hour, "reason").agg(F.count(F.lit(1)).alias("rows")))
