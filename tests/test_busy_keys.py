"""Deduplication when one key holds most rows; all rows are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import dedup
from fleetlens.schema import DEVICE
from tests import models as M
from tests.conftest import rows_of
from tests.test_semantics import feed_df, kept_seqs


def stuck_clock(seed, longest_pause):
    """Rows of a device that always sends the same time, between those of healthy devices."""
    rng = random.Random(seed)
    rows, at = [], 0
    for seq in range(1500):
        at += rng.choice([0, 1, 1000, rng.randrange(longest_pause)])
        healthy = rng.random() < 0.1
        rows.append(dict(uuid=f"h{seq}" if healthy else f"u{rng.randrange(40)}", customer_id="c0",
                         device_id=f"d{seq % 5 + 1}" if healthy else "d0", ts=seq if healthy else 5,
                         reading=20.0, api_ingest_ts=at, arrival_ts=at, seq=seq))
    return rows


@pytest.fixture
def slices(monkeypatch):
    monkeypatch.setattr(dedup, "BUSY_ROWS", 20)


@pytest.mark.parametrize("longest_pause", [3_000, 90_000, 1_500_000])
def test_busy_device_time_follows_the_sequential_rule(spark, slices, longest_pause):
    rows = stuck_clock(longest_pause, longest_pause)
    df = feed_df(spark, rows)
    assert len(dedup.busy_buckets(df, DEVICE + ["ts"])) == 1
    kept, _ = M.dedup(rows, "ts")
    assert kept_seqs(dedup.dedup_by_device_ts(df)) == [r["seq"] for r in kept]
    _, hits = M.dedup(rows)
    got = {r["seq"]: r[dedup.HIT] for r in rows_of(dedup.annotate_dedup(df))}
    assert got == {r["seq"]: hits.get(id(r)) for r in rows}


def test_busy_message_id_follows_the_sequential_rule(spark, slices):
    rows = [dict(r, uuid="same") for r in stuck_clock(1, 200_000)]
    kept, _ = M.dedup(rows, "uuid")
    assert kept_seqs(dedup.dedup_by_uuid(feed_df(spark, rows))) == [r["seq"] for r in kept]


def test_rows_of_a_busy_key_spread_over_tasks(spark, slices):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        df = feed_df(spark, [r for r in stuck_clock(2, 90_000) if r["device_id"] == "d0"])
        per_task = (dedup.dedup_by_device_ts(df).groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.unset(name)
    assert len(per_task) >= 4


def test_linked_message_ids_expire_like_the_sequential_rule(spark):
    rng, at, rows = random.Random(3), 0, []
    for seq in range(600):
        at += rng.randrange(120_000)
        rows.append(dict(uuid=f"u{rng.randrange(9)}", customer_id="c0", device_id="d0", reading=20.0,
                         ts=rng.randrange(9), api_ingest_ts=at, arrival_ts=at, seq=seq))
    _, hits = M.dedup(rows)
    got = {r["seq"]: r[dedup.HIT] for r in rows_of(dedup.annotate_dedup(feed_df(spark, rows)))}
    assert got == {r["seq"]: hits.get(id(r)) for r in rows}
