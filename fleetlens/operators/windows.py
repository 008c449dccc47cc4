"""Per-device event-time windows and the z-score anomaly detector.

A window is all rows of one device `(customer_id, device_id)` whose ingest time
falls in `[start, start + size)`, epoch aligned.  Per-window statistics for
reports are plain aggregations (partial, map-side); scoring uses window
aggregates over one exchange on (device, window start), whose groups are
bounded by one device-minute of traffic.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import alert_message, floor_to, over_threshold, score
from fleetlens.schema import DEVICE
from fleetlens.sources.workspace import shared_root

WS = "window_start_ms"


def assign_windows(df: DataFrame, size_ms: int = C.WINDOW_MS, time_col: str = "api_ingest_ts",
                   out: str = WS) -> DataFrame:
    """Tumbling window start on ingest time; windows are half-open and epoch aligned."""
    return df.withColumn(out, floor_to(time_col, size_ms))


def window_assign(df: DataFrame, size_ms: int = C.WINDOW_MS) -> DataFrame:
    """seq, window_start_ms and window_end_ms of every row."""
    start = floor_to("api_ingest_ts", size_ms)
    return df.select("seq", start.alias(WS), (start + F.lit(size_ms)).alias("window_end_ms"))


def sliding_windows(df: DataFrame, size_ms: int = 60_000, slide_ms: int = 30_000,
                    time_col: str = "api_ingest_ts", out: str = WS) -> DataFrame:
    """One row per (row, window) for windows of `size_ms` starting every `slide_ms`."""
    if size_ms % slide_ms:
        raise ValueError("size_ms must be a multiple of slide_ms")
    k = size_ms // slide_ms
    last = floor_to(time_col, slide_ms)
    starts = F.sequence(last - F.lit((k - 1) * slide_ms), last, F.lit(slide_ms).cast("long"))
    return df.withColumn(out, F.explode(starts))


def stats_by(df: DataFrame, keys: list[str], value: str = "reading") -> DataFrame:
    """n, total, total_sq, mean and population stddev per group of `keys`."""
    x = F.col(value)
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(x).alias("total"),
                   F.sum(x * x).alias("total_sq"),
                   F.avg(x).alias("mean"),
                   F.stddev_pop(x).alias("stddev")))


def window_stats(rows: DataFrame, size_ms: int = C.WINDOW_MS) -> DataFrame:
    """Per device and window: row count, sums, mean and population deviation."""
    return stats_by(assign_windows(rows, size_ms), DEVICE + [WS])


def score_by(rows: DataFrame, keys: list[str], min_count: int | None = None) -> DataFrame:
    """Add n, mean, stddev and z per group of `keys`; groups under `min_count` rows are dropped.

    Statistics are aggregated before they are shuffled and then joined back, so the rows of one
    busy group can be split over tasks.  `rows` is read twice; pass a materialized table.
    """
    stats = stats_by(rows, keys).select(*keys, "n", "mean", "stddev")
    if min_count is not None:
        stats = stats.filter(F.col("n") >= F.lit(min_count))
    scored = rows.join(stats, keys)
    return scored.withColumn("z", score("reading", "mean", "stddev"))


def score_readings(rows: DataFrame, size_ms: int = C.WINDOW_MS) -> DataFrame:
    """Every row with z against its own device window, itself included."""
    return score_by(assign_windows(rows, size_ms), DEVICE + [WS])


def detect_anomalies(rows: DataFrame, threshold: float = C.THRESHOLD_SIGMA,
                     size_ms: int = C.WINDOW_MS) -> DataFrame:
    """Rows whose rounded score is strictly above `threshold`, with the alert line."""
    scored = score_readings(rows, size_ms)
    return (scored.filter(over_threshold("z", threshold))
                  .withColumn("message", alert_message()))


def sliding_anomalies(rows: DataFrame, size_ms: int = 60_000, slide_ms: int = 30_000,
                      threshold: float = C.THRESHOLD_SIGMA) -> DataFrame:
    """The detector over overlapping windows; a reading is judged once per window."""
    scored = score_by(sliding_windows(rows, size_ms, slide_ms), DEVICE + [WS])
    return scored.filter(over_threshold("z", threshold))


def min_sample_anomalies(rows: DataFrame, min_count: int = 30, threshold: float = C.THRESHOLD_SIGMA,
                         size_ms: int = C.WINDOW_MS) -> DataFrame:
    """The detector restricted to windows holding at least `min_count` rows."""
    scored = score_by(assign_windows(rows, size_ms), DEVICE + [WS], min_count=min_count)
    return scored.filter(over_threshold("z", threshold))


def iterative_spikes(rows: DataFrame, threshold: float = C.THRESHOLD_SIGMA,
                     size_ms: int = C.WINDOW_MS) -> DataFrame:
    """Repeat detection per window after removing flagged rows, until a round flags nothing.

    Only windows that flagged something in the previous round are scored again
    (the others' statistics cannot change), so later rounds touch few rows.  Each
    round's remaining rows are checkpointed to keep the lineage short.
    """
    shared_root(rows.sparkSession)
    keys = DEVICE + [WS]
    base = assign_windows(rows, size_ms)
    remaining = base
    found = None
    for rnd in itertools.count(1):
        flagged = (score_by(remaining, keys).filter(over_threshold("z", threshold))
                   .select(*rows.columns, WS, "z").withColumn("round", F.lit(rnd)))
        flagged = flagged.checkpoint()
        empty = flagged.isEmpty()
        if found is None:
            found = flagged
        elif not empty:
            found = found.unionByName(flagged)
        if empty:
            break
        active = flagged.select(*keys).distinct()
        remaining = (remaining.join(active, keys, "left_semi")
                              .join(flagged.select("seq"), "seq", "left_anti")).checkpoint()
    return found
