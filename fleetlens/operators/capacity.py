"""Tier capacity: what each tier's consumers can take, what piles up, and which tenants have to move."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import floor_to
from fleetlens.operators.tenancy import latest_tiers, routed_tier

HOUR = "hour_start_ms"


def tier_load(load: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows per tier and hour, from rows per tenant and hour."""
    routed = load.join(latest_tiers(catalog), "customer_id", "left").withColumn("tier", routed_tier())
    return routed.groupBy("tier", HOUR).agg(F.sum("rows").alias("rows"))


def hourly_capacity(wanted: DataFrame, consumers: DataFrame) -> DataFrame:
    """Rows an hour that a tier's consumers can take, for each (tier, hour_start_ms) of `wanted`.

    A consumer counts in the hours that start while it runs.  Its start and its stop become changes
    at the next full hour, which a running sum per tier adds up; hours without consumers have 0.
    """
    def next_hour(column: str) -> Column:
        return floor_to(F.col(column) + F.lit(C.HOUR_MS - 1), C.HOUR_MS).alias(HOUR)

    stopped, rate = F.col("stopped_at_ms"), F.col("rows_per_hour")
    ran = consumers.filter(stopped.isNull() | (stopped > F.col("started_at_ms")))
    changes = (ran.select("tier", next_hour("started_at_ms"), rate.alias("_change"))
                  .unionByName(ran.filter(stopped.isNotNull())
                                  .select("tier", next_hour("stopped_at_ms"), (-rate).alias("_change")))
                  .withColumn("_wanted", F.lit(False)))
    asked = (wanted.select("tier", HOUR).distinct()
                   .withColumn("_change", F.lit(0).cast("long")).withColumn("_wanted", F.lit(True)))
    until_now = Window.partitionBy("tier").orderBy(HOUR)
    return (changes.unionByName(asked).withColumn("capacity", F.sum("_change").over(until_now))
                   .filter("_wanted").select("tier", HOUR, "capacity"))


def backlog(load: DataFrame, consumers: DataFrame) -> DataFrame:
    """Rows of each tier still waiting at the end of each hour with rows.

    What a tier cannot take in one hour waits for the next; spare capacity is not saved.  The backlog
    is the running sum of rows less capacity, measured from the lowest point that it has reached.
    """
    span = load.groupBy("tier").agg(F.min(HOUR).alias("_first"), F.max(HOUR).alias("_last"))
    hours = span.select("tier", F.explode(F.sequence("_first", "_last", F.lit(C.HOUR_MS).cast("long"))).alias(HOUR))
    so_far = Window.partitionBy("tier").orderBy(HOUR).rowsBetween(Window.unboundedPreceding, 0)
    excess = F.coalesce("rows", F.lit(0)) - F.col("capacity")
    return (hourly_capacity(hours, consumers).join(load, ["tier", HOUR], "left")
            .withColumn("_excess", F.sum(excess).over(so_far))
            .withColumn("backlog_rows", F.col("_excess") - F.least(F.min("_excess").over(so_far), F.lit(0)))
            .filter(F.col("rows").isNotNull()).select("tier", HOUR, "rows", "capacity", "backlog_rows"))


def rebalance(load: DataFrame, catalog: DataFrame, consumers: DataFrame, default_capacity: int = 1000,
              headroom: float = 1.25, memory_ms: int = 6 * C.HOUR_MS) -> DataFrame:
    """Each tenant's tier per hour, kept within capacity with few moves.

    A tenant is planned for with `planned_rows`: its busiest hour within `memory_ms`, rounded up to a
    power of `headroom`, so that small changes of its load change nothing.  It stays in its catalog
    tier while that tier has room.  Beyond that the smallest tenants stay, which moves the fewest, and
    the others go to extra tiers of the same capacity (`heavy-2`, `heavy-3`, ...), which exist only
    while they are needed.  A tenant larger than a whole tier gets one to itself.  A tier without
    consumers in the hour is taken to hold `default_capacity` rows.

    `tiers` is the number of tiers in use in the hour.  `moved` marks a tenant whose tier differs from
    its previous active hour, or in its first hour from its catalog tier.
    """
    recent = Window.partitionBy("customer_id").orderBy(HOUR).rangeBetween(C.HOUR_MS - memory_ms, 0)
    steps = F.ceil(F.log(F.max("rows").over(recent)) / F.lit(math.log(headroom)))
    planned = F.greatest(F.ceil(F.pow(F.lit(headroom), steps)), F.max("rows").over(recent))
    tenants = (load.withColumn("planned_rows", planned.cast("long"))
                   .join(latest_tiers(catalog), "customer_id", "left").withColumn("home", routed_tier()))
    rooms = (hourly_capacity(tenants.select(F.col("home").alias("tier"), HOUR), consumers)
             .select(F.col("tier").alias("home"), HOUR,
                     F.when(F.col("capacity") > 0, F.col("capacity")).otherwise(default_capacity).alias("capacity")))
    # Tenants are laid end to end and the line is cut every `capacity` rows.  Those between two cuts
    # share a tier; one that lies across a cut gets its own.  So no shared tier exceeds its capacity.
    line = Window.partitionBy("home", HOUR).orderBy("planned_rows", "customer_id")
    end = F.sum("planned_rows").over(line.rowsBetween(Window.unboundedPreceding, 0))
    placed = (tenants.join(rooms, ["home", HOUR]).withColumn("_end", end)
              .withColumn("_from", F.floor((F.col("_end") - F.col("planned_rows")) / F.col("capacity")))
              .withColumn("_to", F.floor((F.col("_end") - 1) / F.col("capacity")))
              .withColumn("_place", 2 * F.col("_from") + (F.col("_from") != F.col("_to")).cast("int"))
              .withColumn("_number", F.dense_rank().over(Window.partitionBy("home", HOUR).orderBy("_place")))
              .withColumn("tier", F.when(F.col("_number") == 1, F.col("home"))
                                   .otherwise(F.concat_ws("-", "home", "_number"))))
    before = F.lag("tier").over(Window.partitionBy("customer_id").orderBy(HOUR))
    used = placed.groupBy(HOUR).agg(F.count_distinct("tier").alias("tiers"))
    return (placed.withColumn("moved", F.col("tier") != F.coalesce(before, "home")).join(used, HOUR)
            .select("customer_id", HOUR, "rows", "planned_rows", F.col("home").alias("catalog_tier"), "tier",
                    "capacity", "tiers", "moved"))
