"""Tenancy: tier lookup and assignment, rate limits, circuit breaking, device blocks and profiles.

Dimension tables (tier catalog, device registry and profiles, block list) are
reduced to one row per key first.  They are broadcast only when their row count
is checked to be under a bound; above it the join is a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import floor_to
from fleetlens.schema import DEVICE


def clean_tier(c: str | Column) -> Column:
    """Trimmed, lower-cased tier text (null stays null)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(x, r"^\s+|\s+$", ""))


def latest_tiers(catalog: DataFrame) -> DataFrame:
    """customer_id, cleaned tier of its latest version (largest updated_at_ms), onboarded_at_ms."""
    return (catalog.groupBy("customer_id")
                   .agg(F.max_by("tier", "updated_at_ms").alias("_raw"),
                        F.min("onboarded_at_ms").alias("onboarded_at_ms"))
                   .select("customer_id", clean_tier("_raw").alias("catalog_tier"), "onboarded_at_ms"))


def routed_tier(c: str | Column = "catalog_tier") -> Column:
    """The catalog tier if it is a known tier, else the default tier."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isin(*C.TIERS), x).otherwise(F.lit(C.DEFAULT_TIER))


def with_tier(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `tier` and `topic`; tenants missing from the catalog or with unknown tiers are light."""
    tiers = (latest_tiers(catalog).select("customer_id", "catalog_tier"))
    return (df.join(tiers, "customer_id", "left")
              .withColumn("tier", routed_tier("catalog_tier"))
              .withColumn("topic", F.concat(F.lit(C.TOPIC_PREFIX), F.col("tier")))
              .drop("catalog_tier"))


def tier_for_share(share: Column, heavy: float = 0.05, medium: float = 0.01) -> Column:
    return (F.when(share >= F.lit(heavy), F.lit("heavy"))
             .when(share >= F.lit(medium), F.lit("medium")).otherwise(F.lit("light")))


def tier_assignment(feed: DataFrame, catalog: DataFrame, heavy: float = 0.05,
                    medium: float = 0.01) -> DataFrame:
    """Tier per sending tenant from its share of all rows, against its catalog tier."""
    per = feed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    per = per.withColumn("share", F.col("rows") / feed.agg(F.count(F.lit(1))).scalar())
    prev = (latest_tiers(catalog).select("customer_id", F.col("catalog_tier")))
    out = (per.join(prev, "customer_id", "left")
              .withColumn("tier", tier_for_share(F.col("share"), heavy, medium))
              .withColumn("previous_tier", F.col("catalog_tier"))
              .withColumn("changed", F.coalesce(F.col("previous_tier") != F.col("tier"), F.lit(True))))
    return out.select("customer_id", "rows", "share", "tier", "previous_tier", "changed")


def tier_moves(feed: DataFrame, heavy: float = 0.05, medium: float = 0.01,
               period_ms: int = C.HOUR_MS) -> DataFrame:
    """Per tenant, the periods whose load tier differs from its previous active period."""
    p = floor_to("api_ingest_ts", period_ms).alias("hour_start_ms")
    per = feed.groupBy("customer_id", p).agg(F.count(F.lit(1)).alias("rows"))
    per_hour = Window.partitionBy("hour_start_ms")
    per = per.withColumn("tier", tier_for_share(F.col("rows") / F.sum("rows").over(per_hour),
                                                heavy, medium))
    w = Window.partitionBy("customer_id").orderBy("hour_start_ms")
    per = per.withColumn("from_tier", F.lag("tier").over(w))
    return (per.filter(F.col("from_tier").isNotNull() & (F.col("from_tier") != F.col("tier")))
               .select("customer_id", "hour_start_ms", "from_tier", F.col("tier").alias("to_tier")))


def rate_limit(feed: DataFrame, limit: int = 50, per_ms: int = C.WINDOW_MS, slice_ms: int = 1000) -> DataFrame:
    """Position of each row among its tenant's rows of the interval, in arrival order.

    A busy tenant's minute is split by arrival second: rows are numbered inside
    each (tenant, minute, second) slice, and the counts of earlier slices come
    from a small per-slice table with a running sum, so no task numbers a whole
    tenant-minute.  Copies of one row take consecutive places.
    """
    d = (feed.withColumn("minute_start_ms", floor_to("api_ingest_ts", per_ms))
             .withColumn("_slice", floor_to("arrival_ts", slice_ms)))
    keys = ["customer_id", "minute_start_ms"]
    counts = d.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                    .select(*keys, "_slice", "_before"))
    w = Window.partitionBy(*keys, "_slice").orderBy("arrival_ts", "seq")
    return (d.withColumn("_pos", F.row_number().over(w))
             .join(before, keys + ["_slice"], "inner")
             .withColumn("position", (F.col("_before") + F.col("_pos")).cast("long"))
             .withColumn("admitted", F.col("position") <= F.lit(limit))
             .drop("_slice", "_pos", "_before"))


def device_types(registry: DataFrame, profiles: DataFrame) -> DataFrame:
    """customer_id, device_id and the type of its latest registration, if that type has a profile."""
    latest = (registry.groupBy(*DEVICE)
                      .agg(F.max_by("device_type", "registered_at_ms").alias("device_type")))
    return latest.join((profiles.select("device_type")), "device_type", "left_semi")


def with_device_profile(feed: DataFrame, registry: DataFrame, profiles: DataFrame,
                        default_type: str = "temperature") -> DataFrame:
    """Add device_type, unit, lo, hi, threshold and min_count to every row.

    Unregistered devices and types missing from the profiles use `default_type`.
    """
    known = (device_types(registry, profiles))
    typed = (feed.join(known, DEVICE, "left")
                 .withColumn("device_type", F.coalesce("device_type", F.lit(default_type))))
    return typed.join((profiles), "device_type", "inner")


def apply_block_list(feed: DataFrame, block_list: DataFrame) -> DataFrame:
    """Feed rows that no block entry covers at the row's ingest time; copies kept.

    Device entries join on the device pair, tenant-wide entries (null device_id)
    on the tenant alone, each with the time test as the join's residual condition.
    """
    entries = block_list.select("customer_id", "device_id", F.col("blocked_at_ms").alias("_from"),
                                F.col("unblocked_at_ms").alias("_to")).distinct()
    t = F.col("api_ingest_ts")
    in_force = (F.col("_from") <= t) & (F.col("_to").isNull() | (t < F.col("_to")))
    per_device = (
        entries.filter(F.col("device_id").isNotNull())
               .select(F.col("customer_id").alias("_bc"), F.col("device_id").alias("_bd"), "_from", "_to"))
    per_tenant = (
        entries.filter(F.col("device_id").isNull())
               .select(F.col("customer_id").alias("_bc"), "_from", "_to"))
    out = feed.join(per_device, (F.col("customer_id") == F.col("_bc"))
                    & (F.col("device_id") == F.col("_bd")) & in_force, "left_anti")
    return out.join(per_tenant, (F.col("customer_id") == F.col("_bc")) & in_force, "left_anti")


def faulty_devices(feed: DataFrame, max_invalid_share: float = 0.2, min_rows: int = 20,
                   valid: Column | None = None) -> DataFrame:
    """Devices whose share of invalid readings reaches `max_invalid_share` (with enough rows)."""
    from fleetlens.functions.columns import valid_reading
    ok = valid if valid is not None else valid_reading("reading")
    per = feed.groupBy(*DEVICE).agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(~ok).alias("invalid_rows"))
    return (per.withColumn("invalid_share", F.col("invalid_rows") / F.col("rows"))
               .filter((F.col("rows") >= F.lit(min_rows))
                       & (F.col("invalid_share") >= F.lit(max_invalid_share))))


def circuit_breaker(classified: DataFrame, per_ms: int = 600_000, max_reject_rate: float = 0.5,
                    min_requests: int = 10) -> DataFrame:
    """Requests with a tenant, flagged `blocked` when the tenant's previous interval tripped."""
    d = (classified.filter(F.col("customer_id").isNotNull())
                   .withColumn("interval_start_ms", floor_to("received_at_ms", per_ms)))
    stats = (d.groupBy("customer_id", "interval_start_ms")
              .agg(F.count(F.lit(1)).alias("_req"),
                   F.count_if(F.col("status") != F.lit(C.STATUS_ACCEPTED)).alias("_rej")))
    tripped = (stats.filter((F.col("_req") >= F.lit(min_requests))
                            & (F.col("_rej") / F.col("_req") > F.lit(max_reject_rate)))
                    .select("customer_id", (F.col("interval_start_ms") + F.lit(per_ms))
                            .alias("interval_start_ms"), F.lit(True).alias("_trip")))
    return (d.join(tripped, ["customer_id", "interval_start_ms"], "left")
             .withColumn("blocked", F.coalesce("_trip", F.lit(False)))
             .drop("_trip"))


def hourly_load(feed: DataFrame, period_ms: int = C.HOUR_MS) -> DataFrame:
    """Rows per tenant and ingest hour (one row per active tenant hour)."""
    return (feed.groupBy("customer_id", floor_to("api_ingest_ts", period_ms).alias("hour_start_ms"))
                .agg(F.count(F.lit(1)).alias("rows")))


def load_forecast(load: DataFrame, recent: int = 3, period_ms: int = C.HOUR_MS,
                  season_ms: int = C.DAY_MS, weight: float = 0.5) -> DataFrame:
    """Next-period row forecast per tenant and period from its own history.

    The forecast blends the mean of the tenant's last `recent` periods (this one
    included) with the same period one season earlier (the daily profile) when
    that period was active; otherwise it is the recent mean.  Missing periods
    count as zero load.  `actual_next_rows` is the next period's observed load
    (0 if none, null after the last period), so the error can be tracked.
    """
    # Dense per-tenant timeline between its first and last active period (bounded: tenants x periods).
    span = load.groupBy("customer_id").agg(F.min("hour_start_ms").alias("_first"),
                                           F.max("hour_start_ms").alias("_last"))
    grid = span.select("customer_id", F.explode(F.sequence("_first", "_last", F.lit(period_ms).cast("long")))
                       .alias("hour_start_ms"))
    dense = (grid.join(load, ["customer_id", "hour_start_ms"], "left")
                 .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long")))
    w = Window.partitionBy("customer_id").orderBy("hour_start_ms")
    recent_mean = F.avg("rows").over(w.rowsBetween(-(recent - 1), 0))
    seasonal = F.lag("rows", int(season_ms // period_ms) - 1).over(w)
    forecast = F.when(seasonal.isNotNull(), F.lit(weight) * recent_mean + F.lit(1 - weight) * seasonal) \
                .otherwise(recent_mean)
    out = (dense.withColumn("forecast_next_rows", forecast)
                .withColumn("actual_next_rows", F.lead("rows").over(w))
                .withColumn("abs_error", F.abs(F.col("forecast_next_rows") - F.col("actual_next_rows"))))
    return out.select("customer_id", "hour_start_ms", "rows", "forecast_next_rows", "actual_next_rows", "abs_error")
