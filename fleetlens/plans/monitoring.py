"""Operations reports on the feed: consumer lag, firmware rollouts, feed health and alert storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import floor_to, over_threshold
from fleetlens.operators import dedup, tenancy, windows
from fleetlens.operators.lateness import LABEL, ON_TIME
from fleetlens.operators.windows import WS
from fleetlens.plans.common import feed, hour, kept_shared, labelled, materialize, table
from fleetlens.plans.lateness import job_alerts
from fleetlens.schema import DEVICE
from fleetlens.sources import sinks
from fleetlens.sources.workspace import run_folder

MINUTE_MS = 60_000


def consumer_lag(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows taken in but not yet delivered at the end of each minute, per tier.

    Only minutes in which something arrives are reported.  Rows that wait over the same minutes
    are counted together before they are spread over those minutes, so the spread table grows
    with tenants and delays and not with the rows.
    """
    first_end = floor_to("api_ingest_ts", MINUTE_MS) + F.lit(MINUTE_MS)
    last_end = floor_to("arrival_ts", MINUTE_MS)
    waits = (rows.groupBy("customer_id", first_end.alias("_first"), last_end.alias("_last"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.min("api_ingest_ts").alias("_oldest"))
                 .filter(F.col("_first") <= F.col("_last")))
    ends = F.explode(F.sequence("_first", "_last", F.lit(MINUTE_MS).cast("long")))
    per_tenant = (waits.select("customer_id", "_n", "_oldest", ends.alias("_end"))
                       .groupBy("customer_id", "_end")
                       .agg(F.sum("_n").alias("_n"), F.min("_oldest").alias("_oldest")))
    active = rows.select((last_end + F.lit(MINUTE_MS)).alias("_end")).distinct()
    largest = F.struct(-F.col("_n"), F.col("customer_id"))
    return (tenancy.with_tier(per_tenant.join(active, "_end", "left_semi"), catalog)
            .groupBy("_end", "tier")
            .agg(F.sum("_n").alias("waiting_rows"), F.min("_oldest").alias("_oldest"),
                 F.min_by("customer_id", largest).alias("top_customer_id"), F.max("_n").alias("top_rows"))
            .select((F.col("_end") - F.lit(MINUTE_MS)).alias("minute_start_ms"), "tier", "waiting_rows",
                    (F.col("_end") - F.col("_oldest")).alias("oldest_wait_ms"), "top_customer_id", "top_rows"))


def consumer_lag_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each tier's consumer is behind intake, and which tenant holds most of the backlog."""
    return consumer_lag(feed(spark, data_dir), table(spark, data_dir, "tier_catalog"))


def with_firmware(rows: DataFrame, updates: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the firmware each row's device ran at the row's ingest time.

    An update holds until the device's next one.  Before its first update a device runs the
    version of its latest registration; a version stored as null stays null.
    """
    order = Window.partitionBy(*DEVICE).orderBy("installed_at_ms")
    spans = (updates.dropDuplicates(DEVICE + ["installed_at_ms"])
                    .withColumn("_until", F.lead("installed_at_ms").over(order))
                    .select(*DEVICE, F.col("installed_at_ms").alias("_since"), "_until",
                            F.col("firmware").alias("_updated")))
    registered = registry.groupBy(*DEVICE).agg(F.max_by("firmware", "registered_at_ms").alias("_registered"))
    r, s = rows.alias("r"), spans.alias("s")
    same_device = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in DEVICE]
    at = F.col("r.api_ingest_ts")
    running = (at >= F.col("s._since")) & (F.col("s._until").isNull() | (at < F.col("s._until")))
    return (r.join(s, [*same_device, running], "left")
             .select("r.*", "s._since", "s._updated")
             .join(registered, DEVICE, "left")
             .withColumn("firmware", F.when(F.col("_since").isNotNull(), F.col("_updated"))
                                      .otherwise(F.col("_registered")))
             .drop("_since", "_updated", "_registered"))


def device_firmware_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly rate per firmware version and hour, to spot a bad rollout."""
    scored = windows.score_readings(kept_shared(spark, data_dir)).select(
        *DEVICE, "api_ingest_ts", over_threshold("z").alias("_alert"))
    rows = with_firmware(scored, table(spark, data_dir, "firmware_updates"),
                         table(spark, data_dir, "device_registry"))
    per_device = (rows.groupBy("firmware", hour("api_ingest_ts").alias("hour_start_ms"), *DEVICE)
                      .agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_alert").alias("_alerts")))
    return (per_device.groupBy("firmware", "hour_start_ms")
                      .agg(F.sum("_rows").alias("rows"), F.sum("_alerts").alias("alerts"),
                           F.count(F.lit(1)).alias("devices"),
                           F.count_if(F.col("_alerts") > 0).alias("alerting_devices"))
                      .select("firmware", "hour_start_ms", "rows", "alerts",
                              (F.col("alerts") / F.col("rows")).alias("anomaly_rate"),
                              "devices", "alerting_devices"))


def rate_jumps(rates: DataFrame, lookback: int = 6, min_history: int = 3, min_rows: int = 10,
               min_rate: float = 0.05, warn: float = 2.0, page: float = 4.0) -> DataFrame:
    """Hours whose rate reaches `warn` times the mean of the tenant's preceding active hours.

    `rates` holds metric, customer_id, hour_start_ms, rows and hits.  Hours with fewer than
    `min_history` predecessors have no baseline and raise nothing.
    """
    before = Window.partitionBy("metric", "customer_id").orderBy("hour_start_ms").rowsBetween(-lookback, -1)
    rated = (rates.filter(F.col("rows") > 0).withColumn("rate", F.col("hits") / F.col("rows"))
                  .withColumn("_hours", F.count(F.lit(1)).over(before))
                  .withColumn("baseline", F.avg("rate").over(before)))

    def reaches(limit: F.Column) -> F.Column:
        return F.round("rate", C.SCORE_DECIMALS) >= F.round(limit, C.SCORE_DECIMALS)

    return (rated.filter((F.col("_hours") >= min_history) & (F.col("rows") >= min_rows)
                         & reaches(F.lit(min_rate)) & reaches(F.col("baseline") * warn))
                 .select("metric", "customer_id", "hour_start_ms", "rows", "hits", "rate", "baseline",
                         F.when(reaches(F.col("baseline") * page), "page").otherwise("warn").alias("severity")))


def feed_health_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant hours whose duplicate, late-data or anomaly rate jumps above its recent baseline."""
    keys = ["customer_id", "hour_start_ms"]
    at = hour("api_ingest_ts").alias("hour_start_ms")
    valid = (dedup.filter_range(feed(spark, data_dir)).groupBy("customer_id", at)
             .agg(F.count(F.lit(1)).alias("_valid")))
    scored = windows.score_by(labelled(spark, data_dir), DEVICE + [WS])
    kept = (scored.groupBy("customer_id", at)
                  .agg(F.count(F.lit(1)).alias("_kept"), F.count_if(F.col(LABEL) != ON_TIME).alias("_late"),
                       F.count_if(over_threshold("z")).alias("_alerts")))
    counts = valid.join(kept, keys, "left").na.fill(0, ["_kept", "_late", "_alerts"])
    metrics = F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), rows.alias("rows"), hits.alias("hits")) for name, rows, hits in [
            ("duplicate", F.col("_valid"), F.col("_valid") - F.col("_kept")),
            ("late", F.col("_kept"), F.col("_late")),
            ("anomaly", F.col("_kept"), F.col("_alerts"))]]))
    return rate_jumps(counts.select(*keys, metrics))


def number_repeats(alerts: DataFrame) -> DataFrame:
    """Add each alert's place among the firings that raised it; all but the first are suppressed."""
    order = Window.partitionBy(*DEVICE, WS, "seq").orderBy("firing")
    return (alerts.withColumn("repeat", F.row_number().over(order))
                  .withColumn("suppressed", F.col("repeat") > 1))


def alert_storm_suppression(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every alert line with whether it is a repeat.

    First alerts are written as text lines below `folder` (by default a folder of this run), with
    the number of suppressed lines per device window beside them.
    """
    out = folder or run_folder(spark, "alert_storm_suppression")
    numbered = materialize(number_repeats(job_alerts(spark, data_dir)).select(
        *DEVICE, WS, "firing", "seq", "repeat", "suppressed", "message"))
    sinks.write_alert_lines(numbered.filter(~F.col("suppressed")), f"{out}/lines")
    sinks.append_table(numbered.groupBy(*DEVICE, WS).agg(F.count_if("suppressed").alias("suppressed_lines")),
                       f"{out}/suppressed")
    return numbered
