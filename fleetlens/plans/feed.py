"""Feed-level queries: scans, filters and per-device summaries over the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import device_key, record_text
from fleetlens.operators import dedup, reports, windows
from fleetlens.plans.common import feed, kept_shared
from fleetlens.schema import DEVICE
from fleetlens.sources.tables import scan_measurements as scan, table_path


def scan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with its fixed schema plus `event_time`, the ingest time as a timestamp."""
    return scan(spark, table_path(data_dir, "measurements"))


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose reading is a number within -100..200, both ends inclusive."""
    return dedup.filter_range(feed(spark, data_dir))


def window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute tumbling window on ingest time of every feed row."""
    return windows.window_assign(feed(spark, data_dir))


def format_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed record as its one-line record text."""
    return feed(spark, data_dir).select("seq", record_text().alias("text"))


def device_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device with its display key and row count; colliding keys stay separate rows."""
    return (feed(spark, data_dir).groupBy(*DEVICE).agg(F.count(F.lit(1)).alias("rows"))
            .select(*DEVICE, device_key().alias("device_key"), "rows"))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device last sent data and how long it has been silent."""
    return reports.silent_devices(feed(spark, data_dir))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: how far its own clock lies from ingest time (min, lower median, max)."""
    return reports.clock_skew(kept_shared(spark, data_dir))
