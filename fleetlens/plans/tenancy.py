"""Tenancy queries: tiers, routing, rate limits, blocks and usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import floor_to
from fleetlens.operators import capacity, tenancy
from fleetlens.operators.windows import WS
from fleetlens.plans.common import alerts_of, feed, hour, kept_shared, materialize, table
from fleetlens.schema import DEVICE


def route_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier and tier topic of every feed row; unknown tenants are light."""
    return (tenancy.with_tier(feed(spark, data_dir), table(spark, data_dir, "tier_catalog"))
            .select("seq", "customer_id", "tier", "topic"))


def rate_limit(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Each row's place among its tenant's rows of the ingest minute, and whether it is admitted."""
    return (tenancy.rate_limit(feed(spark, data_dir), limit)
            .select("seq", "customer_id", "minute_start_ms", "position", "admitted"))


def block_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose share of invalid readings marks them faulty."""
    return tenancy.faulty_devices(feed(spark, data_dir)).select(
        *DEVICE, "rows", "invalid_rows", "invalid_share")


def apply_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows not covered by a manual block at their ingest time."""
    return tenancy.apply_block_list(feed(spark, data_dir), table(spark, data_dir, "block_list"))


def tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a tenant's traffic-share tier differs from its previous active hour."""
    return tenancy.tier_moves(feed(spark, data_dir))


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per tenant and hour (HyperLogLog++), exact row counts."""
    return (feed(spark, data_dir)
            .groupBy("customer_id", hour("api_ingest_ts").alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("device_id", rsd=0.01).cast("double").alias("devices")))


def tenant_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and UTC day: raw rows, kept rows, active devices, alerts and tier."""
    def day(c: str) -> F.Column:
        return floor_to(c, C.DAY_MS).alias("day_start_ms")

    raw = feed(spark, data_dir).groupBy("customer_id", day("api_ingest_ts")).agg(
        F.count(F.lit(1)).alias("raw_rows"))
    kept_rows = kept_shared(spark, data_dir)
    k = kept_rows.groupBy("customer_id", day("api_ingest_ts")).agg(
        F.count(F.lit(1)).alias("kept_rows"), F.count_distinct("device_id").alias("devices"))
    a = alerts_of(kept_rows).groupBy("customer_id", day(WS)).agg(F.count(F.lit(1)).alias("alerts"))
    out = (raw.join(k, ["customer_id", "day_start_ms"], "left")
              .join(a, ["customer_id", "day_start_ms"], "left"))
    out = tenancy.with_tier(out, table(spark, data_dir, "tier_catalog"))
    return out.select("customer_id", "day_start_ms", "tier", "raw_rows",
                      F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
                      F.coalesce("devices", F.lit(0)).alias("devices"),
                      F.coalesce("alerts", F.lit(0)).alias("alerts"))


def anomaly_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly rate per tenant tier and hour, with reporting and alerting device counts."""
    catalog = table(spark, data_dir, "tier_catalog")
    kept_rows = kept_shared(spark, data_dir)
    rows = tenancy.with_tier(kept_rows, catalog)
    per = (rows.groupBy("tier", hour("api_ingest_ts").alias("hour_start_ms"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(*[F.col(c) for c in DEVICE]).alias("devices")))
    al = tenancy.with_tier(alerts_of(kept_rows), catalog)
    per_alerts = (al.groupBy("tier", hour("api_ingest_ts").alias("hour_start_ms"))
                    .agg(F.count(F.lit(1)).alias("alerts"),
                         F.count_distinct(*[F.col(c) for c in DEVICE]).alias("alerting_devices")))
    out = per.join(per_alerts, ["tier", "hour_start_ms"], "left")
    return out.select("tier", "hour_start_ms", "rows",
                      F.coalesce("alerts", F.lit(0)).alias("alerts"),
                      (F.coalesce("alerts", F.lit(0)) / F.col("rows")).alias("anomaly_rate"),
                      "devices", F.coalesce("alerting_devices", F.lit(0)).alias("alerting_devices"))


def tenant_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's next-hour row count forecast from its recent and same-hour-yesterday load."""
    return tenancy.load_forecast(tenancy.hourly_load(feed(spark, data_dir)))


def tier_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier of each tenant per hour, starting from the catalog and kept within the tiers' capacity."""
    load = materialize(tenancy.hourly_load(feed(spark, data_dir)))
    return capacity.rebalance(load, table(spark, data_dir, "tier_catalog"), table(spark, data_dir, "tier_capacity"))


def tier_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows of each tier against its consumers' capacity, with what is left waiting."""
    load = capacity.tier_load(tenancy.hourly_load(feed(spark, data_dir)), table(spark, data_dir, "tier_catalog"))
    return capacity.backlog(materialize(load), table(spark, data_dir, "tier_capacity"))
