"""Lateness-aware queries and the batch detection job with its sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import floor_to, utc_date
from fleetlens.operators import dedup, lateness, windows
from fleetlens.operators.lateness import LABEL, LATE_ACCEPTED, LATE_DROPPED, ON_TIME
from fleetlens.operators.windows import WS
from fleetlens.plans.common import feed, label_feed, labelled, materialize
from fleetlens.schema import DEVICE, FEED_COLUMNS
from fleetlens.sources import sinks
from fleetlens.sources.workspace import run_folder

JOB_ALERT_COLUMNS = ["customer_id", "device_id", WS, "firing", "seq", "uuid", "ts", "reading", "z", "message"]


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-time watermark in force when each feed row arrives."""
    return lateness.watermark_progress(feed(spark, data_dir))


def classify_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated row labelled on time, late but accepted, or late and dropped."""
    return labelled(spark, data_dir).select("seq", *DEVICE, WS, LABEL)


def late_data_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of on-time, late-accepted and late-dropped rows per one-minute window."""
    lab = F.col(LABEL)
    return (labelled(spark, data_dir).groupBy(WS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lab == ON_TIME).alias("on_time"),
                 F.count_if(lab == LATE_ACCEPTED).alias("late_accepted"),
                 F.count_if(lab == LATE_DROPPED).alias("late_dropped"))
            .withColumn("late_share", (F.col("late_accepted") + F.col("late_dropped")) / F.col("rows")))


def window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of every device window with the rows scored and alerts raised."""
    return lateness.window_firings(labelled(spark, data_dir), materialize=materialize)


def feed_alerts(rows: DataFrame) -> DataFrame:
    """Alert lines of every firing, with `rows` as the whole feed."""
    return lateness.alert_lines(label_feed(rows), materialize=materialize)


def job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert lines of every firing, with the time each firing is emitted (`_trigger_at`)."""
    return feed_alerts(feed(spark, data_dir))


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole detection job: alert lines written to an alert folder and table.

    Validation, deduplication, per-device minute windows with lateness, scoring
    and one alert line per firing.  Lines are appended (never retracted); the
    typed alerts are read back from the table.
    """
    out = run_folder(spark, "anomaly_detection_job")
    alerts = job_alerts(spark, data_dir).select(*JOB_ALERT_COLUMNS).checkpoint()
    sinks.write_alert_lines(alerts, f"{out}/lines")
    sinks.append_table(alerts, f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts").select(*JOB_ALERT_COLUMNS)


def firing_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert lines with `latency_ms`: emission time of their firing minus their ingest time."""
    f = feed(spark, data_dir)
    al = materialize(job_alerts(spark, data_dir))
    ends = al.filter(F.col("_trigger_at").isNull()).select((F.col(WS) + F.lit(C.WINDOW_MS)).alias("window_end_ms"))
    emit = lateness.on_time_emit_times(f, ends)
    al = al.withColumn("window_end_ms", F.col(WS) + F.lit(C.WINDOW_MS))
    return (al.join(emit, "window_end_ms", "left")
              .withColumn("latency_ms", F.coalesce("_trigger_at", "emit_ms") - F.col("api_ingest_ts")))


def throughput_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per ingest minute and ingest-to-alert latency of windows starting then."""
    rows = (feed(spark, data_dir).groupBy(floor_to("api_ingest_ts", C.WINDOW_MS).alias("minute_start_ms"))
            .agg(F.count(F.lit(1)).alias("rows")))
    lat = (firing_latencies(spark, data_dir).groupBy(F.col(WS).alias("minute_start_ms"))
           .agg(F.count(F.lit(1)).alias("alerts"), F.min("latency_ms").alias("min_latency_ms"),
                F.avg("latency_ms").alias("mean_latency_ms"), F.max("latency_ms").alias("max_latency_ms")))
    return (rows.join(lat, "minute_start_ms", "left")
                .select("minute_start_ms", "rows", F.coalesce("alerts", F.lit(0)).alias("alerts"),
                        "min_latency_ms", "mean_latency_ms", "max_latency_ms"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingest-to-alert latency."""
    lat = firing_latencies(spark, data_dir)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10000)
    return lat.agg(F.count(F.lit(1)).alias("alerts"), q.alias("_q")).select(
        "alerts", F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p95_ms"), F.col("_q")[2].cast("long").alias("p99_ms"))


def alert_id() -> F.Column:
    """Stable alert ID from device, window start and message ID."""
    return F.sha2(F.to_json(F.struct("customer_id", "device_id", WS, "uuid")), 256)


def keep_first_firing(alerts: DataFrame) -> DataFrame:
    """One row per (device, window, uuid): the values of the earliest firing that alerted it."""
    keys = DEVICE + [WS, "uuid"]
    first = alerts.groupBy(*keys).agg(F.min_by(F.struct("seq", "ts", "reading", "z", "firing"),
                                               "firing").alias("_f"))
    return first.select(alert_id().alias("alert_id"), *keys, "_f.seq", "_f.ts", "_f.reading", "_f.z",
                        F.col("_f.firing").cast("int").alias("first_firing"))


def idempotent_alert_sink_job(spark: SparkSession, data_dir: str,
                              store: str | None = None) -> DataFrame:
    """Alerts stored under stable IDs; writing the same alerts again adds no row.

    `store` names the table's folder; a rerun or replay with the same store skips every ID
    already there.  It is partitioned by the date of the window, and a run reads only the
    dates of its own alerts.  Without `store` the run gets a folder of its own.
    """
    out = store or run_folder(spark, "idempotent_alert_sink_job")
    found = keep_first_firing(job_alerts(spark, data_dir))
    dated = found.withColumn("window_date", utc_date(WS))
    sinks.append_new(dated, out, ["window_date", "alert_id"], ["window_date"])
    return spark.read.schema(dated.schema).parquet(out).select(*found.columns)


def write_feed_store(feed_df: DataFrame, path: str) -> None:
    """Store the feed partitioned by UTC date of ingest time."""
    (feed_df.withColumn("ingest_date", utc_date("api_ingest_ts"))
            .write.mode("overwrite").partitionBy("ingest_date").parquet(path))


def replay_range(spark: SparkSession, store: str, start_ms: int, end_ms: int) -> DataFrame:
    """Alerts of the stored feed rows with start_ms <= api_ingest_ts < end_ms, from empty memory.

    The ingest-date predicate prunes the store to the partitions the range touches.
    """
    d0 = utc_date(F.lit(start_ms))
    d1 = utc_date(F.lit(end_ms - 1))
    stored = spark.read.parquet(store)
    rows = (stored.filter((F.col("ingest_date") >= d0) & (F.col("ingest_date") <= d1))
                  .filter((F.col("api_ingest_ts") >= F.lit(start_ms)) & (F.col("api_ingest_ts") < F.lit(end_ms)))
                  .select(*FEED_COLUMNS))
    return windows.detect_anomalies(dedup.dedup_measurements(rows))


def replay_job(spark: SparkSession, data_dir: str, start_ms: int = 1741586400000,
               end_ms: int = 1741593600000) -> DataFrame:
    """Store the feed by ingest date, then replay one ingest-time range into alerts."""
    store = run_folder(spark, "replay_store")
    write_feed_store(feed(spark, data_dir), store)
    return replay_range(spark, store, start_ms, end_ms).select(
        "customer_id", "device_id", WS, "seq", "uuid", "ts", "reading", "z")


def close_idle_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device windows closed because the whole source fell silent for 15 seconds."""
    f = feed(spark, data_dir)
    return lateness.idle_closures(f, dedup.dedup_measurements(f))


