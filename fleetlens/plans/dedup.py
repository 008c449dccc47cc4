"""Deduplication queries and their data-health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import floor_to
from fleetlens.operators import dedup
from fleetlens.plans.common import feed
from fleetlens.schema import DEVICE


def dedup_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that are not redeliveries of a message ID seen in the last 10 minutes."""
    return dedup.dedup_by_uuid(feed(spark, data_dir))


def dedup_by_device_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that are not resends of a device time seen in the last 10 minutes."""
    return dedup.dedup_by_device_ts(feed(spark, data_dir))


def dedup_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed rows surviving the combined message-ID and device-time checks."""
    return dedup.dedup_measurements(feed(spark, data_dir))


def dedup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant: valid rows, rows dropped, split into message-ID and device-time hits."""
    ann = dedup.annotate_dedup(dedup.filter_range(feed(spark, data_dir)))
    return (ann.groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(~F.col(dedup.KEPT)).alias("dropped"),
                    F.count_if(F.col(dedup.HIT) == "uuid").alias("uuid_hits"),
                    F.count_if(F.col(dedup.HIT) == "ts").alias("ts_hits"))
               .withColumn("hit_rate", F.col("dropped") / F.col("rows")))


def dedup_state_size(spark: SparkSession, data_dir: str, ttl_ms: int = C.DEDUP_TTL_MS,
                     minute_ms: int = 60_000) -> DataFrame:
    """Live deduplication entries at the end of each minute with feed arrivals.

    A kept row is live at minute end `end` when end - ttl < arrival_ts < end.  Rows of one device that are
    live at the same ends count together; a device counts at the ends that its earlier rows don't reach.
    Only the sums of all devices are spread over the (at most ttl / minute) minute ends they cover.
    """
    f = feed(spark, data_dir)
    kept = dedup.dedup_measurements(f)
    a, minute = F.col("arrival_ts"), F.lit(minute_ms).cast("long")
    spans = kept.groupBy(*DEVICE, (floor_to(a, minute_ms) + minute).alias("_first"),
                         floor_to(a + F.lit(ttl_ms - 1), minute_ms).alias("_last")).agg(F.count(F.lit(1)).alias("rows"))
    reached = F.max("_last").over(Window.partitionBy(*DEVICE).orderBy("_first", "_last")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    sums = (spans.withColumn("_new", F.greatest("_first", reached + minute))
                 .groupBy("_first", "_new", "_last").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("devices")))
    live = (sums.withColumn("_end", F.explode(F.sequence("_first", "_last", minute)))
                .groupBy("_end")
                .agg(F.sum("rows").alias("live_rows"),
                     F.sum(F.when(F.col("_end") >= F.col("_new"), F.col("devices")).otherwise(0)).alias("devices")))
    minutes = f.select(floor_to(a, minute_ms).alias("minute_start_ms")).distinct()
    return (minutes.join(live, minutes["minute_start_ms"] + F.lit(minute_ms) == live["_end"], "left")
                   .select("minute_start_ms",
                           F.coalesce("live_rows", F.lit(0)).alias("live_rows"),
                           (F.coalesce("live_rows", F.lit(0)) * 2).alias("entries"),
                           F.coalesce("devices", F.lit(0)).alias("devices")))

