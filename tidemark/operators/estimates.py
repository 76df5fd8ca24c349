"""Approximate and statistical views of the message log.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
which merge fixed-size register sets map-side, so memory per group does not
grow with the data; with 2^k registers the relative standard error is about
1.04 / sqrt(2^k). Small groups stay in the sketch's exact list mode. Quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``), whose rank error is 1 / accuracy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import HOUR_MS, MINUTE_MS, as_utc, floor_ms, millis_to_timestamp, utc_date
from tidemark.sources.tables import cut_lineage


def distinct_estimate(value, lg_k: int) -> F.Column:
    """Estimated number of distinct values with a 2^lg_k-register HLL sketch.

    The sketch skips empty strings, so every value gets the same prefix
    first; that keeps values distinct and counts the empty id as one value.
    """
    tagged = F.concat(F.lit("v:"), value)
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k))).cast("long")


def approx_distinct_ids_per_hour(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct decoded ids per event-time hour (about 0.8% relative error)."""
    hour = millis_to_timestamp(floor_ms(F.col("event_ms"), HOUR_MS)).alias("hour_start")
    return events.groupBy(hour).agg(distinct_estimate(F.col("id"), lg_k).alias("distinct_ids"))


def approx_distinct_ids_total(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct decoded ids in the whole log (about 0.4% relative error)."""
    return events.agg(distinct_estimate(F.col("id"), lg_k).alias("distinct_ids"))


def approx_distinct_per_store(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct decoded ids per store (about 0.8% relative error)."""
    return events.groupBy("ordering_key").agg(distinct_estimate(F.col("id"), lg_k).alias("distinct_ids"))


def lateness_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay (seconds) per UTC day of event time."""
    delay = (F.unix_micros("publish_time") - F.col("event_ms") * 1000) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (events.groupBy(utc_date(F.col("event_ms")).alias("day")).agg(q.alias("q"))
            .select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_stores(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Stores holding at least `share` of all rows, with their row counts.

    Counting per store combines map-side, so each task ships one partial count
    per store it saw; the total includes rows without a store.
    """
    per_store = messages.groupBy("ordering_key").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return (per_store.withColumn("_n", total)
            .where(F.col("ordering_key").isNotNull() & (F.col("rows") >= F.col("_n") * share))
            .select("ordering_key", F.col("rows").alias("rows_estimate")))


def hourly_volume(events: DataFrame) -> DataFrame:
    """Distinct message ids per event-time hour (hours with rows only)."""
    return (events.groupBy(floor_ms(F.col("event_ms"), HOUR_MS).alias("h"))
            .agg(F.count_distinct("message_id").alias("volume")))


def _hours(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    lo = int(as_utc(start).timestamp() * 1000)
    hi = int(as_utc(end).timestamp() * 1000)
    return spark.range(lo, hi, HOUR_MS).select(F.col("id").alias("h"))


def hourly_count_anomalies(events: DataFrame, start: dt.datetime, end: dt.datetime,
                           threshold: float = 3.0) -> DataFrame:
    """Hours whose volume is more than `threshold` population std. devs from its hour-of-day mean."""
    spark = events.sparkSession
    volume = (_hours(spark, start, end).join(hourly_volume(events), "h", "left")
              .na.fill(0, ["volume"]))
    volume = volume.withColumn("hod", F.pmod(F.floor(F.col("h") / F.lit(HOUR_MS)), F.lit(24)))
    by_hod = Window.partitionBy("hod")
    stats = (volume.withColumn("mean", F.avg("volume").over(by_hod))
             .withColumn("std", F.stddev_pop("volume").over(by_hod)))
    return (stats.where((F.col("std") > 0) & (F.abs(F.col("volume") - F.col("mean")) > threshold * F.col("std")))
            .select(millis_to_timestamp(F.col("h")).alias("hour_start"),
                    F.col("volume").cast("long").alias("volume"), "mean",
                    ((F.col("volume") - F.col("mean")) / F.col("std")).alias("z")))


def hourly_volume_forecast(events: DataFrame, forecast_start: dt.datetime,
                           train_days: int = 23, horizon_days: int = 7) -> DataFrame:
    """Forecast hourly volume for `horizon_days` after `forecast_start`.

    Model: a robust hour-of-day profile learned from the `train_days` before
    `forecast_start`: the mean volume of each UTC hour of day, leaving out
    hours more than three std. devs from it (one-off peaks such as a sale
    hour), so a single spike does not leak into every later day.
    """
    spark = events.sparkSession
    start = as_utc(forecast_start)
    train = (_hours(spark, start - dt.timedelta(days=train_days), start)
             .join(hourly_volume(events), "h", "left").na.fill(0, ["volume"]))
    train = train.withColumn("hod", F.pmod(F.floor(F.col("h") / F.lit(HOUR_MS)), F.lit(24)))
    by_hod = Window.partitionBy("hod")
    train = (train.withColumn("_m", F.avg("volume").over(by_hod))
             .withColumn("_s", F.stddev_pop("volume").over(by_hod)))
    typical = train.where((F.col("_s") == 0) | (F.abs(F.col("volume") - F.col("_m")) <= 3 * F.col("_s")))
    profile = typical.groupBy("hod").agg(F.avg("volume").alias("base"))
    horizon = _hours(spark, start, start + dt.timedelta(days=horizon_days))
    horizon = horizon.withColumn("hod", F.pmod(F.floor(F.col("h") / F.lit(HOUR_MS)), F.lit(24)))
    return horizon.join(profile, "hod", "left").select(
        millis_to_timestamp(F.col("h")).alias("hour_start"),
        F.greatest(F.lit(0.0), F.coalesce(F.col("base"), F.lit(0.0))).alias("predicted"))


def store_sessions(events: DataFrame, gap_ms: int = 30 * MINUTE_MS,
                   bucket_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Activity sessions per store: a new session starts after a silence of gap_ms or more.

    Built in two steps so a hot store never lands in one task: messages are first
    counted per store and time bucket, then the buckets, one row each, are joined
    to sessions per store.
    """
    return session_rows(join_pieces(session_pieces(events, gap_ms, bucket_ms), gap_ms))


def session_pieces(events: DataFrame, gap_ms: int, bucket_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Messages of each store and time bucket: ordering_key, first (lo) and last (hi) event ms, messages (n).

    A bucket is no longer than the gap, so no session ends within one.
    """
    rows = (events.where(F.col("ordering_key").isNotNull())
            .select("ordering_key", "message_id", "event_ms")
            .dropDuplicates(["message_id"])
            .withColumn("bucket", F.floor(F.col("event_ms") / F.lit(min(bucket_ms, gap_ms)))))
    return (rows.groupBy("ordering_key", "bucket")
            .agg(F.min("event_ms").alias("lo"), F.max("event_ms").alias("hi"), F.count(F.lit(1)).alias("n"))
            .drop("bucket"))


def join_pieces(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Pieces of a store less than gap_ms apart as one; a piece may lie within another."""
    per_store = Window.partitionBy("ordering_key").orderBy("lo")
    prev_hi = F.max("hi").over(per_store.rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("_new", F.when(prev_hi.isNull() | (F.col("lo") - prev_hi >= gap_ms), 1).otherwise(0))
            .withColumn("_sid", F.sum("_new").over(per_store.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("ordering_key", "_sid")
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"))
            .drop("_sid"))


def session_rows(pieces: DataFrame) -> DataFrame:
    """Joined pieces as sessions: ordering_key, session_start, session_end, messages."""
    return pieces.select("ordering_key",
                         millis_to_timestamp(F.col("lo")).alias("session_start"),
                         millis_to_timestamp(F.col("hi")).alias("session_end"),
                         F.col("n").alias("messages"))


def store_profiles(events: DataFrame) -> DataFrame:
    """Per store: shares of orders, sales, refunds and unknown types, and of each UTC hour of day."""
    once = events.where(F.col("ordering_key").isNotNull()).dropDuplicates(["message_id"])
    hod = F.pmod(F.floor(F.col("event_ms") / F.lit(HOUR_MS)), F.lit(24)).cast("int")
    aggs = [F.count(F.lit(1)).alias("messages"),
            F.avg((F.col("type_code") == 0).cast("double")).alias("order_share"),
            F.avg((F.col("type_code") == 1).cast("double")).alias("sell_share"),
            F.avg((F.col("type_code") == 2).cast("double")).alias("refund_share"),
            F.avg((~F.col("type_code").isin(0, 1, 2)).cast("double")).alias("unknown_share")]
    aggs += [F.avg((hod == h).cast("double")).alias(f"hour_{h:02d}") for h in range(24)]
    return once.groupBy("ordering_key").agg(*aggs)


def store_mix_clusters(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Clusters of stores by type mix and hour-of-day profile (k-means on Spark ML).

    Type shares and hour shares are on the same 0-1 scale; the hour profile is
    weighted so its 24 coordinates count as much as the four type shares. The
    profiles, one row per store, are kept, because fitting reads them many times.
    """
    profiles = cut_lineage(store_profiles(events))
    type_cols = ["order_share", "sell_share", "refund_share", "unknown_share"]
    hour_cols = [f"hour_{h:02d}" for h in range(24)]
    weighted = profiles.select(
        "ordering_key", "messages", *type_cols,
        *[(F.col(c) * F.lit(24 ** 0.5 / 2)).alias(c) for c in hour_cols])
    features = VectorAssembler(inputCols=type_cols + hour_cols, outputCol="features").transform(weighted)
    n_stores = features.count()
    model = KMeans(k=max(1, min(k, n_stores)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    return clustered.select("ordering_key", F.col("cluster").cast("int").alias("cluster"),
                            "messages", *type_cols)

