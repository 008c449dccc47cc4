"""Jobs that follow up on alerts: incidents, missed and false alerts, drifting sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import alert_message, over_threshold
from fleetlens.operators import followup, lateness, windows
from fleetlens.operators.lateness import LABEL
from fleetlens.operators.windows import WS
from fleetlens.plans.common import alerts, kept_shared, labelled, materialize
from fleetlens.schema import DEVICE
from fleetlens.sources.sinks import write_alert_lines
from fleetlens.sources.workspace import run_folder


def alert_incident_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A tenant's alerts that follow each other within ten minutes as one incident.

    One notice line per incident is written to `folder` (by default a folder of this run).
    """
    found = materialize(followup.incidents(materialize(alerts(spark, data_dir))))
    notice = F.format_string("Tenant %s: %d alerts from %d devices, highest: %s",
                             "customer_id", "alerts", "devices", "top_message")
    write_alert_lines(found.withColumn("message", notice), folder or run_folder(spark, "alert_incident_job"))
    return found


def alert_reconciliation_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Live alerts checked against the complete data: confirmed, false alarm or missed.

    The lines of missed alerts are written to `folder` (by default a folder of this run), so that
    they can still be sent.
    """
    rows = materialize(labelled(spark, data_dir))
    live = lateness.alert_lines(rows, materialize=materialize)
    checked = materialize(followup.reconcile(windows.score_readings(rows), live).select(
        "seq", *DEVICE, WS, "verdict", "live_firings", F.col("z").alias("full_z"), F.col(LABEL).alias("label"),
        "late_rows", alert_message().alias("message")))
    write_alert_lines(checked.filter(F.col("verdict") == "missed"),
                      folder or run_folder(spark, "alert_reconciliation_job"))
    return checked


def sensor_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose level shifts from day to day, judged without their anomalous readings."""
    scored = windows.score_readings(kept_shared(spark, data_dir))
    return followup.drifts(scored.filter(~over_threshold("z")))
