"""Stuck-sensor runs: maximal sequences of identical consecutive readings per device.

A device's timeline is cut into minutes of ingest time, so that even one busy
device spreads over all tasks.  Runs are numbered inside each chunk with a lag/running-sum window and
summarised as pieces (one per chunk-local run).  A small per-chunk summary
(first and last reading, local run count) is stitched in order per device to
turn local run numbers into global ones, and pieces of one run are merged with
an aggregation.  Time gaps never break a run.  The same pieces serve the
streaming job, which rebuilds only the chunks a micro-batch touched.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import floor_to
from fleetlens.schema import DEVICE

ORDER = ["api_ingest_ts", "seq"]
CHUNK = "_chunk"
CHUNK_MS = 60_000


def local_runs(rows: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add `_chunk` and `_local`, the run number inside the device's chunk."""
    d = rows.withColumn(CHUNK, floor_to("api_ingest_ts", chunk_ms))
    w = Window.partitionBy(*DEVICE, CHUNK).orderBy(*ORDER)
    prev = F.lag("reading").over(w)
    change = F.when(prev.isNull() | ~F.col("reading").eqNullSafe(prev), 1).otherwise(0)
    return d.withColumn("_local", F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def pieces(rows: DataFrame, chunk_ms: int = CHUNK_MS, min_run: int = 1) -> DataFrame:
    """One row per chunk-local run: start, end, length and reading.

    Runs shorter than `min_run` are left out unless they touch an edge of their chunk, where they may
    continue.  All of it follows from one sort of the rows.
    """
    order = Window.partitionBy(*DEVICE, CHUNK).orderBy(*ORDER)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = rows.select(*DEVICE, *ORDER, "reading", floor_to("api_ingest_ts", chunk_ms).alias(CHUNK))
    before = F.lag("reading").over(order)
    starts = (d.withColumn("_starts", before.isNull() | ~F.col("reading").eqNullSafe(before))
               .withColumn("_at", F.row_number().over(order))
               .withColumn("_before", F.lag("api_ingest_ts").over(order))
               .withColumn("_rows", F.count(F.lit(1)).over(whole))
               .withColumn("_end", F.last("api_ingest_ts").over(whole))
               .filter("_starts"))
    following = F.lead("_at").over(order)
    found = (starts.withColumn("_local", F.row_number().over(order).cast("long"))
                   .withColumn("_is_last", following.isNull())
                   .withColumn("run_length", F.coalesce(following, F.col("_rows") + 1) - F.col("_at"))
                   .withColumn("run_end_ms", F.coalesce(F.lead("_before").over(order), "_end")))
    return (found.filter((F.col("run_length") >= F.lit(min_run)) | (F.col("_local") == 1) | F.col("_is_last"))
                 .select(*DEVICE, CHUNK, "_local", F.col("api_ingest_ts").alias("run_start_ms"), "run_end_ms",
                         "run_length", "reading"))


def chunk_offsets(piece_rows: DataFrame) -> DataFrame:
    """Per (device, chunk): the offset that turns local run numbers into global ones.

    A chunk whose first reading equals the previous chunk's last reading
    continues that chunk's last run.
    """
    summary = piece_rows.groupBy(*DEVICE, CHUNK).agg(
        F.min_by("reading", "_local").alias("_first_r"), F.max_by("reading", "_local").alias("_last_r"),
        F.max("_local").alias("_runs"))
    per_device = Window.partitionBy(*DEVICE).orderBy(CHUNK)
    cont = F.coalesce(F.col("_first_r").eqNullSafe(F.lag("_last_r").over(per_device)), F.lit(False))
    return (summary.withColumn("_cont", cont.cast("long"))
                   .withColumn("_runs_before", F.coalesce(
                       F.sum("_runs").over(per_device.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                   .withColumn("_cont_upto", F.sum("_cont").over(per_device.rowsBetween(Window.unboundedPreceding, 0)))
                   .select(*DEVICE, CHUNK, (F.col("_runs_before") - F.col("_cont_upto")).alias("_offset")))


def runs_from_pieces(piece_rows: DataFrame, min_run: int = 5) -> DataFrame:
    """Merge pieces into runs and keep those of at least `min_run` rows."""
    runs = (piece_rows.join(chunk_offsets(piece_rows), DEVICE + [CHUNK], "inner")
                      .withColumn("_run", F.col("_offset") + F.col("_local"))
                      .groupBy(*DEVICE, "_run")
                      .agg(F.min("run_start_ms").alias("run_start_ms"), F.max("run_end_ms").alias("run_end_ms"),
                           F.sum("run_length").alias("run_length"), F.first("reading").alias("reading")))
    return (runs.filter(F.col("run_length") >= F.lit(min_run))
                .select(*DEVICE, "run_start_ms", "run_end_ms", F.col("run_length").cast("long"), "reading"))


def with_run_ids(rows: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add `_run`, a per-device run number increasing in (api_ingest_ts, seq) order."""
    local = local_runs(rows, chunk_ms)
    return (local.join(chunk_offsets(pieces(rows, chunk_ms, min_run=sys.maxsize)), DEVICE + [CHUNK], "inner")
                 .withColumn("_run", F.col("_offset") + F.col("_local"))
                 .drop(CHUNK, "_local", "_offset"))


def stuck_runs(rows: DataFrame, min_run: int = 5, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """One row per run of at least `min_run` equal readings: start, end, length, reading."""
    return runs_from_pieces(pieces(rows, chunk_ms, min_run), min_run)


def remove_stuck(rows: DataFrame, min_run: int = 5, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Rows that are not part of a run of at least `min_run` equal readings."""
    ided = with_run_ids(rows, chunk_ms)
    long_runs = (ided.groupBy(*DEVICE, "_run").agg(F.count(F.lit(1)).alias("_len"))
                     .filter(F.col("_len") >= F.lit(min_run)).select(*DEVICE, "_run"))
    return ided.join(long_runs, DEVICE + ["_run"], "left_anti").select(*rows.columns)
