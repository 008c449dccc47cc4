"""Shared building blocks of the queries: typed table loads and the standard stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import dedup, lateness, windows
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed measurement feed with its declared schema."""
    return read_table(spark, data_dir, "measurements")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the session's shared checkpoint folder and continue from the files.

    Used where one intermediate feeds several branches of a query, so the
    shuffles that produced it run once; the files survive executor loss.
    """
    return checkpoint(df)


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated feed rows."""
    return dedup.dedup_measurements(feed(spark, data_dir))


def kept_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated feed rows, materialized for queries that read them twice."""
    return materialize(kept(spark, data_dir))


def label_feed(rows: DataFrame) -> DataFrame:
    """Deduplicated rows of the feed `rows` with window_start_ms and their lateness label.

    The watermark is computed over all of `rows` (invalid rows and duplicates
    advance it too) before validation and deduplication drop rows.
    """
    return lateness.classify_lateness(materialize(dedup.dedup_measurements(lateness.with_max_before(rows))))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed, deduplicated and labelled."""
    return label_feed(feed(spark, data_dir))


def alerts_of(kept_rows: DataFrame) -> DataFrame:
    """detect_anomalies rows: lateness ignored, end of input closes every window."""
    return windows.detect_anomalies(kept_rows)


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts_of(kept_shared(spark, data_dir))


def hour(c: str) -> F.Column:
    from fleetlens.functions.columns import floor_to
    from fleetlens.config import HOUR_MS
    return floor_to(c, HOUR_MS)
