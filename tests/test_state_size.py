"""What jobs keep and sort must not grow with rows that no longer matter.  All feeds here are made up."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import dedup, stuck
from fleetlens.plans import dedup as reports
from fleetlens.schema import DEVICE, MEASUREMENTS
from fleetlens.sources.workspace import run_folder
from fleetlens.streaming import detection as sd

MINUTE = 60_000


def made_up_feed(spark, rows, tenants=1):
    """A row a minute for each of `tenants`, with readings that never repeat."""
    at = F.floor(F.col("id") / tenants) * MINUTE
    return spark.range(rows * tenants).select(
        F.concat(F.lit("u"), "id").alias("uuid"), F.concat(F.lit("t"), F.col("id") % tenants).alias("customer_id"),
        F.lit("d").alias("device_id"), at.alias("ts"), at.alias("api_ingest_ts"),
        (F.col("id") % 97).cast("double").alias("reading"), (at + 5).alias("arrival_ts"),
        F.col("id").alias("seq")).to(MEASUREMENTS)


@pytest.fixture
def folders(spark):
    root = run_folder(spark, "state_size")
    return f"{root}/landing", f"{root}/out", f"{root}/checkpoint"


def test_deduplication_remembers_one_ttl(spark, folders):
    source, out, checkpoint = folders
    made_up_feed(spark, 100).write.parquet(source)
    sd.run_detection(spark, source, sd.WindowDetector(out), checkpoint)
    assert spark.read.parquet(f"{out}/state/memory").count() == 10


def test_detector_stores_only_open_windows(spark, folders):
    source, out, checkpoint = folders
    made_up_feed(spark, 100).write.parquet(source)
    sd.run_detection(spark, source, sd.WindowDetector(out), checkpoint)
    assert spark.read.parquet(f"{out}/state/rows").count() == 2


def test_stuck_tracker_stores_no_message_ids(spark, folders):
    source, out, checkpoint = folders
    made_up_feed(spark, 10).write.parquet(source)
    sd.run_detection(spark, source, sd.StuckRunTracker(out), checkpoint)
    assert "uuid" not in spark.read.parquet(f"{out}/chunk_rows").columns


def test_short_runs_inside_a_chunk_are_left_out(spark):
    feed = made_up_feed(spark, 60)
    found = stuck.pieces(feed, 60 * MINUTE, min_run=5).select("_local", "run_length").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (60, 1)]


def test_deduplication_sorts_once_for_each_outcome(spark):
    judged = dedup.annotate_ttl_chain(made_up_feed(spark, 10), [*DEVICE, "ts"])
    plan = judged._jdf.queryExecution().sparkPlan().toString()
    ordered = judged._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan
    assert ordered.count(" Sort [") <= 3  # one for early rows; one for later ones and one to judge them


def test_state_size_sums_up_before_it_spreads(spark, tmp_path):
    made_up_feed(spark, 10).write.parquet(str(tmp_path / "measurements.parquet"))
    report = reports.dedup_state_size(spark, str(tmp_path))
    lines = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    spread = next(i for i, line in enumerate(lines) if "Generate explode" in line)
    assert "Aggregate" in lines[spread + 1]
    assert [r["live_rows"] for r in report.orderBy("minute_start_ms").collect()] == [*range(1, 11)]
