"""What happens to alerts after detection: incidents, checks against complete data, slow drifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import floor_to, over_threshold
from fleetlens.operators.lateness import LABEL, ON_TIME
from fleetlens.operators.windows import WS
from fleetlens.schema import DEVICE


def incidents(alerts: DataFrame, gap_ms: int = 10 * C.WINDOW_MS) -> DataFrame:
    """One row per run of a tenant's alerts whose windows start at most `gap_ms` apart.

    Only the distinct windows of a tenant are put in order; its alerts, which can be far more, are
    aggregated.  `alerts` is read twice; pass a materialized table.
    """
    in_order = Window.partitionBy("customer_id").orderBy(WS)
    before = F.lag(WS).over(in_order)
    opened = F.when(before.isNull() | (F.col(WS) - before > F.lit(gap_ms)), F.col(WS))
    opening = (alerts.select("customer_id", WS).distinct().withColumn("_opened", opened)
                     .select("customer_id", WS, F.last("_opened", True).over(in_order).alias("first_window_ms")))
    worst = F.struct(-F.round("z", C.SCORE_DECIMALS), F.col("seq"))
    return (alerts.join(opening, ["customer_id", WS]).groupBy("customer_id", "first_window_ms")
                  .agg(F.max(WS).alias("last_window_ms"), F.count(F.lit(1)).alias("alerts"),
                       F.count_distinct("device_id").alias("devices"),
                       F.min_by(F.struct("seq", "message"), worst).alias("_top"))
                  .select("customer_id", "first_window_ms", "last_window_ms", "alerts", "devices",
                          F.col("_top.seq").alias("top_seq"), F.col("_top.message").alias("top_message")))


def reconcile(scored: DataFrame, live: DataFrame) -> DataFrame:
    """Readings that alerted live or alert in the complete data, with a verdict.

    `scored` holds every kept reading with its lateness label and its score in the complete window;
    `live` holds one row per alert line sent.
    """
    sent = live.groupBy("seq").agg(F.count(F.lit(1)).alias("live_firings"))
    late = (scored.filter(F.col(LABEL) != ON_TIME).groupBy(*DEVICE, WS)
                  .agg(F.count(F.lit(1)).alias("late_rows")))
    holds = over_threshold("z")
    verdict = (F.when(F.col("live_firings").isNull(), "missed").when(holds, "confirmed")
                .otherwise("false_alarm"))
    return (scored.join(sent, "seq", "left").filter(holds | F.col("live_firings").isNotNull())
                  .withColumn("verdict", verdict).join(late, DEVICE + [WS], "left")
                  .withColumn("live_firings", F.coalesce("live_firings", F.lit(0)))
                  .withColumn("late_rows", F.coalesce("late_rows", F.lit(0))))


def drifts(rows: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Mean change of each device's level from one day to the next.

    Hourly means are compared with the same hour of the day before, which leaves the daily cycle out.
    A device drifts if its mean change exceeds three standard errors.
    """
    hourly = (rows.groupBy(*DEVICE, floor_to("api_ingest_ts", C.HOUR_MS).alias("hour_start_ms"))
                  .agg(F.avg("reading").alias("level")))
    day_before = Window.partitionBy(*DEVICE).orderBy("hour_start_ms").rangeBetween(-C.DAY_MS, -C.DAY_MS)
    shift = F.col("level") - F.first("level").over(day_before)
    error = F.stddev_samp("shift") / F.sqrt(F.count("shift"))
    return (hourly.withColumn("shift", shift).groupBy(*DEVICE)
                  .agg(F.count("shift").alias("pairs"),
                       F.round(F.avg("shift"), C.SCORE_DECIMALS).alias("shift_per_day"),
                       F.round(error, C.SCORE_DECIMALS).alias("std_error"))
                  .filter(F.col("pairs") >= min_pairs)
                  .withColumn("drifting", F.abs("shift_per_day") > 3 * F.col("std_error")))
