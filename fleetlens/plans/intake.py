"""Intake queries: field extraction, validation, message IDs and intake health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.payload import pair_keys
from fleetlens.operators import intake, tenancy
from fleetlens.plans.common import hour, table
from fleetlens.sources.tables import ingest_requests, table_path


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_requests(spark, table_path(data_dir, "requests"))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """customerId, deviceId, ts and reading text of every body, by the lenient pair matcher."""
    return intake.extract_fields(requests(spark, data_dir))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose four extracted fields are all present and not blank."""
    return intake.require_fields(intake.extract_fields(requests(spark, data_dir)))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with all fields whose ts parses as a 64-bit integer and reading as a double."""
    return intake.coerce_numeric(intake.require_fields(intake.extract_fields(requests(spark, data_dir))))


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and reason of every intake call; the first failing check wins."""
    return intake.classify_requests(requests(spark, data_dir))


def assign_message_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stable message ID of each accepted request."""
    return intake.to_measurements(intake.classify(requests(spark, data_dir))).select("request_id", "uuid")


def filter_payload_size(spark: SparkSession, data_dir: str, lo: int = 10, hi: int = 100) -> DataFrame:
    """Requests whose body has between `lo` and `hi` characters."""
    return intake.filter_payload_size(requests(spark, data_dir), lo, hi)


def reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and reject rate per tenant and hour."""
    c = intake.classify(requests(spark, data_dir))
    return (c.groupBy("customer_id", hour("received_at_ms").alias("hour_start_ms"))
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.count_if(F.col("status") != F.lit(C.STATUS_ACCEPTED)).alias("rejected"))
             .withColumn("reject_rate", F.col("rejected") / F.col("requests")))


def reject_reasons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake outcomes per status and reason each hour."""
    c = intake.classify(requests(spark, data_dir))
    return (c.groupBy(hour("received_at_ms").alias("hour_start_ms"), "status", "reason")
             .agg(F.count(F.lit(1)).alias("requests")))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload field names per hour: requests holding each name and its occurrences."""
    r = requests(spark, data_dir)
    per_request = (r.select("request_id", hour("received_at_ms").alias("hour_start_ms"),
                            F.explode(pair_keys("body")).alias("field"))
                    .groupBy("hour_start_ms", "request_id", "field").agg(F.count(F.lit(1)).alias("_n")))
    return (per_request.groupBy("hour_start_ms", "field")
                       .agg(F.count(F.lit(1)).alias("requests"), F.sum("_n").alias("occurrences")))


def tenant_circuit_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of tenants blocked after an interval in which most of their calls failed."""
    c = intake.classify(requests(spark, data_dir))
    return tenancy.circuit_breaker(c).select("request_id", "customer_id", "interval_start_ms", "blocked")


def health_alerts(classified: DataFrame, catalog: DataFrame, lookback: int = 6, min_history: int = 3,
                  min_requests: int = 10, min_rate: float = 0.2, jump: float = 2.0,
                  new_tenant_ms: int = 30 * C.DAY_MS) -> DataFrame:
    """Tenant hours whose reject rate jumps above the mean of the tenant's preceding active hours."""
    per = (classified.filter(F.col("customer_id").isNotNull())
                     .groupBy("customer_id", hour("received_at_ms").alias("hour_start_ms"))
                     .agg(F.count(F.lit(1)).alias("requests"),
                          F.count_if(F.col("status") != F.lit(C.STATUS_ACCEPTED)).alias("_rej"))
                     .withColumn("rate", F.col("_rej") / F.col("requests")))
    w = Window.partitionBy("customer_id").orderBy("hour_start_ms").rowsBetween(-lookback, -1)
    per = (per.withColumn("_hist", F.count(F.lit(1)).over(w))
              .withColumn("baseline", F.when(F.col("_hist") >= F.lit(min_history), F.avg("rate").over(w))))
    onboard = tenancy.latest_tiers(catalog).select("customer_id", "onboarded_at_ms")
    hits = per.filter(F.col("baseline").isNotNull() & (F.col("requests") >= F.lit(min_requests))
                      & (F.col("rate") >= F.lit(min_rate)) & (F.col("rate") >= F.lit(jump) * F.col("baseline")))
    sev = F.when(F.col("onboarded_at_ms").isNull()
                 | (F.col("onboarded_at_ms") > F.col("hour_start_ms") - F.lit(new_tenant_ms)),
                 F.lit("warn")).otherwise(F.lit("page"))
    return (hits.join(onboard, "customer_id", "left").withColumn("severity", sev)
                .select("customer_id", "hour_start_ms", "requests", "rate", "baseline", "severity"))


def health_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-health alerts: warn for new tenants, page for established ones."""
    c = intake.classify(requests(spark, data_dir))
    return health_alerts(c, table(spark, data_dir, "tier_catalog"))
