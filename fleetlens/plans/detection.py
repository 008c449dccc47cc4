"""Detector queries: window statistics, scores, alerts and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import floor_to, over_threshold, score, valid_reading
from fleetlens.operators import dedup, stuck, tenancy, windows
from fleetlens.operators.windows import WS
from fleetlens.plans.common import alerts, alerts_of, feed, kept, kept_shared, table, materialize
from fleetlens.schema import DEVICE
from fleetlens.sources.sinks import write_alert_lines
from fleetlens.sources.workspace import run_folder

ALERT_COLUMNS = ["customer_id", "device_id", WS, "seq", "uuid", "ts", "reading", "z"]


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and ingest minute: n, total, total_sq, mean and population stddev."""
    return windows.window_stats(kept(spark, data_dir))


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated reading with its z against its own device minute."""
    return windows.score_readings(kept_shared(spark, data_dir)).select(*ALERT_COLUMNS)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings more than three deviations from their device minute's mean."""
    return alerts(spark, data_dir).select(*ALERT_COLUMNS, "message")


def format_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The alert line of each detected anomaly, also written as text to `folder` (by default a
    folder of this run)."""
    lines = materialize(alerts(spark, data_dir).select("seq", "message"))
    write_alert_lines(lines, folder or run_folder(spark, "alert_lines"))
    return lines


def sliding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies over one-minute windows starting every 30 seconds."""
    return (windows.sliding_anomalies(kept_shared(spark, data_dir))
            .select("customer_id", "device_id", WS, "seq", "uuid", "reading", "z"))


def min_sample_anomalies(spark: SparkSession, data_dir: str, min_count: int = 30) -> DataFrame:
    """Anomalies only in device windows holding at least `min_count` rows."""
    return (windows.min_sample_anomalies(kept_shared(spark, data_dir), min_count)
            .select("customer_id", "device_id", WS, "n", "seq", "uuid", "reading", "z"))


def iterative_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spikes hidden by larger ones: detection repeated after removing flagged rows."""
    return (windows.iterative_spikes(kept_shared(spark, data_dir))
            .select("customer_id", "device_id", WS, "seq", "reading",
                    F.col("round").cast("int").alias("round"), "z"))


def top_anomalous_devices(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The devices with the most alerts (a top-k report)."""
    order = [F.col("alerts").desc(), F.col("customer_id"), F.col("device_id")]
    counts = alerts(spark, data_dir).groupBy(*DEVICE).agg(F.count(F.lit(1)).alias("alerts"))
    # Distributed top-k: each partition keeps its best `top`, then the few survivors are ranked.
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       *DEVICE, "alerts")


def systemic_anomaly_windows(spark: SparkSession, data_dir: str, systemic_share: float = 0.5) -> DataFrame:
    """Minutes in which at least `systemic_share` of the reporting devices alert."""
    k = kept_shared(spark, data_dir)
    rows = windows.assign_windows(k)
    reporting = rows.groupBy(WS).agg(F.count_distinct(*[F.col(c) for c in DEVICE]).alias("devices"))
    alerting = (alerts_of(k).groupBy(WS)
                .agg(F.count_distinct(*[F.col(c) for c in DEVICE]).alias("alerting")))
    return (reporting.join(alerting, WS, "inner")
            .withColumn("share", F.col("alerting") / F.col("devices"))
            .filter((F.col("alerting") >= 1) & (F.col("share") >= F.lit(systemic_share)))
            .select(WS, "devices", "alerting", "share"))


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day: reading count, range, mean and alert count."""
    day = floor_to("api_ingest_ts", C.DAY_MS).alias("day_start_ms")
    k = kept_shared(spark, data_dir)
    summary = (k.groupBy(*DEVICE, day)
               .agg(F.count(F.lit(1)).alias("rows"), F.min("reading").alias("min_reading"),
                    F.max("reading").alias("max_reading"), F.avg("reading").alias("mean_reading")))
    per_day = (alerts_of(k).groupBy(*DEVICE, floor_to(WS, C.DAY_MS).alias("day_start_ms"))
               .agg(F.count(F.lit(1)).alias("alerts")))
    return (summary.join(per_day, DEVICE + ["day_start_ms"], "left")
            .withColumn("alerts", F.coalesce("alerts", F.lit(0)).cast("long")))


def detect_stuck_sensors(spark: SparkSession, data_dir: str, min_run: int = 5) -> DataFrame:
    """Runs of at least `min_run` identical consecutive readings per device."""
    return stuck.stuck_runs(kept_shared(spark, data_dir), min_run)


def remove_stuck_readings(spark: SparkSession, data_dir: str, min_run: int = 5) -> DataFrame:
    """Deduplicated rows that are not part of a stuck-sensor run."""
    return stuck.remove_stuck(kept_shared(spark, data_dir), min_run)


def apply_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies for every device type with its own valid range, unit and threshold."""
    typed = tenancy.with_device_profile(feed(spark, data_dir), table(spark, data_dir, "device_registry"),
                                        table(spark, data_dir, "device_profiles"))
    valid = typed.filter(valid_reading("reading", F.col("lo"), F.col("hi")))
    ann = dedup.annotate_dedup(valid)
    rows = materialize(windows.assign_windows(ann.filter(F.col(dedup.KEPT))))
    keys = DEVICE + [WS]
    stats = windows.stats_by(rows, keys).select(*keys, "mean", "stddev")
    scored = rows.join(stats, keys, "inner").withColumn("z", score("reading", "mean", "stddev"))
    return (scored.filter(over_threshold("z", F.col("threshold")))
            .select("customer_id", "device_id", "device_type", "unit", WS, "seq", "reading", "z"))


