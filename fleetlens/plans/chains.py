"""Jobs that chain whole stages: guarded intake, raw calls to alerts, and detection per tenant tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import alert_message, over_threshold, utc_date
from fleetlens.operators import dedup, intake, tenancy, topics, windows
from fleetlens.plans.common import feed, materialize, table
from fleetlens.plans.intake import requests
from fleetlens.plans.lateness import JOB_ALERT_COLUMNS, feed_alerts
from fleetlens.schema import FEED_COLUMNS
from fleetlens.sources import sinks
from fleetlens.sources.workspace import run_folder


def intake_to_alert_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Where every intake call ended: rejected, duplicate, normal or alert.

    Rejected calls are quarantined and alert lines written below `folder` (by default a folder of
    this run).  Calls arrive in order of their ingest time, so no record is late.
    """
    out = folder or run_folder(spark, "intake_to_alert_job")
    classified = materialize(intake.classify(requests(spark, data_dir)))
    sinks.append_table(intake.rejected(classified), f"{out}/dead_letters")
    records = (intake.to_measurements(classified)
               .withColumn("arrival_ts", F.col("api_ingest_ts")).withColumn("seq", F.col("request_id"))
               .select(*FEED_COLUMNS))
    scored = windows.score_readings(materialize(dedup.dedup_measurements(records)))
    judged = scored.select(F.col("seq").alias("request_id"), "z", F.lit(True).alias("_kept"),
                           F.when(over_threshold("z"), alert_message()).alias("message"))
    outcome = (F.when(F.col("status") != C.STATUS_ACCEPTED, "rejected").when(F.col("_kept").isNull(), "duplicate")
                .when(F.col("message").isNotNull(), "alert").otherwise("normal"))
    ended = materialize(classified.join(judged, "request_id", "left").select(
        "request_id", "customer_id", "device_id", outcome.alias("outcome"), "reason", "z", "message"))
    sinks.write_alert_lines(ended.filter(F.col("outcome") == "alert"), f"{out}/lines")
    return ended


def tiered_detection_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The detection job run once per tier, each over its own tenants and with its own watermark.

    Each tier's alerts go to their own table and text lines below `folder` (by default a folder
    of this run).  A tier without rows leaves an empty table.
    """
    out = folder or run_folder(spark, "tiered_detection_job")
    routed = tenancy.with_tier(feed(spark, data_dir), table(spark, data_dir, "tier_catalog")).drop("topic")
    routed.write.partitionBy("tier").parquet(f"{out}/feed")
    stored = spark.read.schema(routed.schema).parquet(f"{out}/feed")
    for tier in C.TIERS:
        rows = stored.filter(F.col("tier") == tier).select(*FEED_COLUMNS)
        alerts = materialize(feed_alerts(rows).select(*JOB_ALERT_COLUMNS))
        sinks.append_table(alerts, f"{out}/alerts/tier={tier}")
        sinks.write_alert_lines(alerts, f"{out}/lines/{tier}")
    return spark.read.parquet(f"{out}/alerts").select("tier", *JOB_ALERT_COLUMNS)


def stopped_by_tenant_controls(calls: DataFrame, block_list: DataFrame, limit: int = 50) -> DataFrame:
    """request_id and `stop` of the calls that the circuit breaker, rate limit or block list stops.

    Calls without a tenant pass.  A call that the breaker stops takes no place in its minute.
    """
    checked = tenancy.circuit_breaker(calls)
    let_in = checked.filter(~F.col("blocked")).select(
        "request_id", "customer_id", "device_id", "api_ingest_ts", F.col("api_ingest_ts").alias("arrival_ts"),
        F.col("request_id").alias("seq"))
    ranked = materialize(tenancy.rate_limit(let_in, limit))
    admitted = ranked.filter("admitted")
    blocked = admitted.join(tenancy.apply_block_list(admitted, block_list).select("request_id"),
                            "request_id", "left_anti")
    stops = [(checked.filter("blocked"), "circuit_open"), (ranked.filter(~F.col("admitted")), "rate_limited"),
             (blocked, "device_blocked")]
    first, *others = [rows.select("request_id", F.lit(stop).alias("stop")) for rows, stop in stops]
    for rows in others:
        first = first.unionByName(rows)
    return first


def guarded_intake_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """What stopped each intake call, or the tier topic that it was published to.

    Calls pass the tenant's circuit breaker and rate limit, the block list, the size check and
    validation, in this order.  Stopped calls, accepted records and topic messages are stored below
    `folder` (by default a folder of this run); a rerun with the same folder writes nothing twice.
    """
    out = folder or run_folder(spark, "guarded_intake_job")
    stamped = requests(spark, data_dir).withColumn("api_ingest_ts", F.col("received_at_ms"))
    calls = materialize(intake.classify(stamped).withColumn("ingest_date", utc_date("api_ingest_ts")))
    outcome = (F.when(F.col("stop").isNotNull(), F.col("stop")).when(~intake.payload_fits(), "bad_size")
                .when(F.col("status") != C.STATUS_ACCEPTED, "rejected").otherwise("accepted"))
    stops = stopped_by_tenant_controls(calls, table(spark, data_dir, "block_list"))
    judged = calls.join(stops, "request_id", "left").withColumn("outcome", outcome)
    judged = materialize(tenancy.with_tier(judged, table(spark, data_dir, "tier_catalog"))
                         .withColumn("reason", F.when(F.col("outcome") == "rejected", F.col("reason")))
                         .withColumn("topic", F.when(F.col("outcome") == "accepted", F.col("topic"))))
    accepted = judged.filter(F.col("outcome") == "accepted")
    dated = ["ingest_date", "request_id"]
    stopped = judged.filter(F.col("outcome") != "accepted").select(
        *dated, "api_ingest_ts", "customer_id", "device_id", "method", "body", "outcome", "reason")
    records = intake.to_measurements(accepted).withColumn("ingest_date", utc_date("api_ingest_ts"))
    ingested = F.get_json_object("value", "$.apiIngestTs").cast("long")
    messages = topics.encode(records.join(accepted.select("request_id", "tier"), "request_id"))
    for name, rows in [("stopped", stopped), ("measurements", records),
                       ("messages", messages.withColumn("ingest_date", utc_date(ingested)))]:
        sinks.append_new(rows, f"{out}/{name}", dated, ["ingest_date"])
    return judged.select("request_id", "customer_id", "device_id", "outcome", "reason", "topic")
