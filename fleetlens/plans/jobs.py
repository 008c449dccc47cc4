"""Jobs with sinks: intake, dead letters, topic publishing and ingestion, tier catalog.

Each job writes its tables under a fresh run folder of the session's shared
checkpoint folder and returns the rows it produced, read back from its store.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from fleetlens.functions.columns import utc_date
from fleetlens.operators import intake, tenancy, topics
from fleetlens.plans.common import feed, hour, table
from fleetlens.plans.intake import requests
from fleetlens.sources import sinks
from fleetlens.sources.workspace import run_folder

RECORD_COLUMNS = ["request_id", "uuid", "customer_id", "device_id", "ts", "api_ingest_ts", "reading"]
DEAD_LETTER_COLUMNS = ["request_id", "method", "body", "received_at_ms", "customer_id", "status", "reason"]


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted calls as measurement records with their ingest date."""
    return intake.to_measurements(classified).withColumn("ingest_date", utc_date("api_ingest_ts"))


def run_intake(classified: DataFrame, store: str, dead_letter_store: str) -> tuple[int, int]:
    """Append accepted records and rejected calls; a rerun over the same input adds nothing."""
    records = accepted_records(classified)
    dead = intake.rejected(classified)
    added = sinks.append_new(records, store, ["ingest_date", "request_id"], ["ingest_date"])
    dropped = sinks.append_new(dead, dead_letter_store, ["request_id"])
    return added, dropped


def intake_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Validated measurement records of accepted calls, written to the measurement store.

    Rejected calls go to the dead-letter table with status and reason.  `store`
    names the folder of both; a rerun with the same store writes nothing twice.  Without it the
    run gets a folder of its own.
    """
    out = store or run_folder(spark, "intake_job")
    classified = intake.classify(requests(spark, data_dir)).checkpoint()
    run_intake(classified, f"{out}/measurements", f"{out}/dead_letters")
    stored = spark.read.schema(accepted_records(classified).schema)
    return stored.parquet(f"{out}/measurements").select(*RECORD_COLUMNS)


def dead_letter_counts(dead: DataFrame) -> DataFrame:
    """Rejections per reason and UTC hour of receipt."""
    return (dead.groupBy("reason", hour("received_at_ms").alias("hour_start_ms"))
                .agg(F.count(F.lit(1)).alias("requests")))


def dead_letter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected call with body, status, reason and tenant; counts per reason and hour."""
    out = run_folder(spark, "dead_letter_job")
    dead = intake.rejected(intake.classify(requests(spark, data_dir)))
    sinks.append_table(dead, f"{out}/dead_letters")
    stored = spark.read.parquet(f"{out}/dead_letters")
    sinks.append_table(dead_letter_counts(stored), f"{out}/counts")
    return stored.select(*DEAD_LETTER_COLUMNS)


def filter_payload_size_job(spark: SparkSession, data_dir: str, lo: int = 10, hi: int = 100) -> DataFrame:
    """Calls within the body size bounds; the others are reported with their reason."""
    out = run_folder(spark, "filter_payload_size")
    r = requests(spark, data_dir)
    sinks.append_table(intake.payload_size_rejects(r, lo, hi), f"{out}/rejected")
    return intake.filter_payload_size(r, lo, hi)


def tenant_circuit_breaker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with their tenant's breaker state; blocked requests are logged."""
    out = run_folder(spark, "tenant_circuit_breaker")
    flagged = tenancy.circuit_breaker(intake.classify(requests(spark, data_dir))).select(
        "request_id", "customer_id", "interval_start_ms", "blocked", "method", "body", "status", "reason")
    flagged = flagged.checkpoint()
    sinks.append_table(flagged.filter(F.col("blocked")), f"{out}/blocked")
    return flagged.select("request_id", "customer_id", "interval_start_ms", "blocked")


def rate_limit_job(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Positions and admission of every feed row; rows over the limit go to an overflow table."""
    out = run_folder(spark, "rate_limit")
    ranked = tenancy.rate_limit(feed(spark, data_dir), limit).checkpoint()
    sinks.append_table(ranked.filter(~F.col("admitted")), f"{out}/overflow")
    return ranked.select("seq", "customer_id", "minute_start_ms", "position", "admitted")


def route_by_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier topic of every feed row, written partitioned by tier."""
    out = run_folder(spark, "route_by_tier")
    routed = tenancy.with_tier(feed(spark, data_dir), table(spark, data_dir, "tier_catalog"))
    routed.write.mode("append").partitionBy("tier").parquet(out)
    return spark.read.parquet(out).select("seq", "customer_id", "tier", "topic")


def tier_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted intake records encoded as topic messages on their tenant's tier topic."""
    out = run_folder(spark, "tier_publish_job")
    records = intake.to_measurements(intake.classify(requests(spark, data_dir)))
    routed = tenancy.with_tier(records, table(spark, data_dir, "tier_catalog"))
    messages = topics.encode(routed)
    messages.write.mode("append").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("request_id", "key", "value", "topic")


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that do not decode, with the first failing reason; counts per reason and hour."""
    out = run_folder(spark, "topic_dead_letters")
    dead = topics.decode(table(spark, data_dir, "topic_records")).filter(F.col("reason").isNotNull())
    dead = dead.select("topic", "partition", "offset", "reason", "value", "timestamp").checkpoint()
    sinks.append_table(dead, f"{out}/dead_letters")
    counts = dead.groupBy("reason", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"))
    sinks.append_table(counts, f"{out}/counts")
    return dead.select("topic", "partition", "offset", "reason", "value")


def tier_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tier per sending tenant; changed tenants get a new catalog version.

    The catalog read here is treated as read-only input: new versions go to a
    catalog-updates table with the run time as updated_at_ms.
    """
    out = run_folder(spark, "tier_catalog_job")
    catalog = table(spark, data_dir, "tier_catalog")
    assigned = tenancy.tier_assignment(feed(spark, data_dir), catalog).checkpoint()
    run_ms = int(time.time() * 1000)
    onboarded = tenancy.latest_tiers(catalog).select("customer_id", "onboarded_at_ms")
    updates = (assigned.filter(F.col("changed")).join(onboarded, "customer_id", "left")
               .select("customer_id", "tier",
                       F.coalesce("onboarded_at_ms", F.lit(run_ms)).alias("onboarded_at_ms"),
                       F.lit(run_ms).alias("updated_at_ms")))
    sinks.append_table(updates, f"{out}/catalog_updates")
    return assigned


