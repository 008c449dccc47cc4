"""Fleet and data-health reports built from aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.schema import DEVICE
from fleetlens.sources.workspace import shared_root


def silent_devices(feed: DataFrame) -> DataFrame:
    """Per device: last ingest time, silence relative to the newest row, row count."""
    per_device = feed.groupBy(*DEVICE).agg(F.max("api_ingest_ts").alias("last_seen_ms"),
                                           F.count(F.lit(1)).alias("rows"))
    newest = feed.agg(F.max("api_ingest_ts")).scalar()
    return per_device.select(
        *DEVICE, "last_seen_ms", (newest - F.col("last_seen_ms")).alias("silent_ms"), "rows")


def lower_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 levels: tuple[int, ...] = (42, 21, 0)) -> DataFrame:
    """Exact lower median (value at position ceil(n / 2)) of a long column per group.

    A radix selection: each level counts values per (group, high-bit prefix)
    with partial aggregation, finds the prefix holding the target position from
    a running count over that small table, and keeps only rows of that prefix
    for the next level (checkpointed, so each level reads only the surviving
    rows).  No group is ever collected into one task.
    """
    shared_root(df.sparkSession)
    v = F.col(value)
    target = (df.groupBy(*keys).agg(F.count(v).alias("_n"))
                .select(*keys, F.ceil(F.col("_n") / 2).cast("long").alias("_k")))
    prefix_cols: list[str] = []
    current = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull())
    chosen = target
    for level, shift in enumerate(levels):
        bucket = F.shiftright("_v", shift) if shift else F.col("_v")
        bcol = f"_p{level}"
        counts = current.withColumn(bcol, bucket).groupBy(*keys, *prefix_cols, bcol).agg(
            F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*keys).orderBy(bcol).rowsBetween(Window.unboundedPreceding, 0)
        counts = (counts.join(chosen, keys + prefix_cols, "inner")
                        .withColumn("_cum", F.sum("_c").over(w)))
        pick = (counts.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
                      .select(*keys, *prefix_cols, bcol,
                              (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k")))
        chosen = pick
        chosen = chosen.checkpoint()
        current = current.withColumn(bcol, bucket).join(
            chosen.select(*keys, *prefix_cols, bcol), keys + prefix_cols + [bcol], "left_semi")
        if shift:
            current = current.checkpoint()
        prefix_cols.append(bcol)
    return chosen.select(*keys, F.col(prefix_cols[-1]).alias(out))


def clock_skew(kept: DataFrame) -> DataFrame:
    """Per device: rows and the min, lower median and max of ts - api_ingest_ts."""
    off = kept.withColumn("_off", F.try_subtract(F.col("ts"), F.col("api_ingest_ts")))
    agg = off.groupBy(*DEVICE).agg(F.count(F.lit(1)).alias("rows"),
                                   F.min("_off").alias("min_offset_ms"),
                                   F.max("_off").alias("max_offset_ms"))
    med = lower_median(off, DEVICE, "_off", "median_offset_ms")
    return agg.join(med, DEVICE, "left").select(*DEVICE, "rows", "min_offset_ms", "max_offset_ms",
                                                "median_offset_ms")
