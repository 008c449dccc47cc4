"""Tier capacity, backlogs and tenant moves."""

from collections import defaultdict

from fleetlens.operators import capacity
from fleetlens.plans import tenancy
from fleetlens.schema import TIER_CAPACITY, TIER_CATALOG
from fleetlens.sources.tables import read_table
from tests.conftest import rows_of
from tests.test_monitoring import hour_of, tier_of

HOUR = 3_600_000
LOAD = "customer_id string, hour_start_ms long, rows long"


def capacity_at(consumers, tier, hour):
    return sum(c["rows_per_hour"] for c in consumers if c["tier"] == tier and c["started_at_ms"] <= hour
               and (c["stopped_at_ms"] is None or c["stopped_at_ms"] > hour))


def test_backlog_of_the_feed(spark, small_dir, feed_rows, tier_of):
    consumers = rows_of(read_table(spark, small_dir, "tier_capacity"))
    load = defaultdict(int)
    for r in feed_rows:
        load[tier_of(r["customer_id"]), hour_of(r["api_ingest_ts"])] += 1
    want = {}
    for tier in {t for t, _ in load}:
        hours = [h for t, h in load if t == tier]
        waiting = 0
        for hour in range(min(hours), max(hours) + HOUR, HOUR):
            room = capacity_at(consumers, tier, hour)
            waiting = max(0, waiting + load.get((tier, hour), 0) - room)
            if (tier, hour) in load:
                want[tier, hour] = (load[tier, hour], room, waiting)
    got = {(r["tier"], r["hour_start_ms"]): (r["rows"], r["capacity"], r["backlog_rows"])
           for r in rows_of(tenancy.tier_backlog_job(spark, small_dir))}
    assert want and got == want


def test_quiet_hours_work_off_the_backlog_and_save_nothing(spark):
    load = spark.createDataFrame([("light", 1 * HOUR, 25), ("light", 3 * HOUR, 10), ("light", 9 * HOUR, 12)],
                                 "tier string, hour_start_ms long, rows long")
    # The second consumer starts and stops within an hour, so it counts in none; the third stops at 9.
    consumers = spark.createDataFrame([(1, "light", 10, 0, None), (2, "light", 99, HOUR + 1, HOUR + 9),
                                       (3, "light", 1, 2 * HOUR, 9 * HOUR)], TIER_CAPACITY)
    got = [(r["hour_start_ms"] // HOUR, r["capacity"], r["backlog_rows"])
           for r in rows_of(capacity.backlog(load, consumers).orderBy("hour_start_ms"))]
    assert got == [(1, 10, 15), (3, 11, 3), (9, 10, 2)]


def placements(spark, load, consumers=((1, "light", 100, 0, None),), catalog=()):
    rows = capacity.rebalance(spark.createDataFrame(load, LOAD), spark.createDataFrame(list(catalog), TIER_CATALOG),
                              spark.createDataFrame(list(consumers), TIER_CAPACITY))
    return {(r["customer_id"], r["hour_start_ms"] // HOUR): r for r in rows_of(rows)}


def test_small_changes_move_nobody(spark):
    load = [(tenant, h * HOUR, rows + h % 3) for tenant, rows in [("a", 40), ("b", 41), ("c", 42)] for h in range(9)]
    got = placements(spark, load)
    # Each is planned for with 45 rows, so two of them share the tier of 100.
    assert {(t, r["tier"]) for (t, _), r in got.items()} == {("a", "light"), ("b", "light"), ("c", "light-2")}
    assert not any(r["moved"] for (_, h), r in got.items() if h)


def test_tiers_are_added_only_while_they_are_needed(spark):
    catalog = [("a", "Heavy ", 0, 0)]
    load = [("a", 0, 60), ("b", 0, 20), ("c", 0, 20), ("b", HOUR, 70), ("c", HOUR, 60), ("b", 9 * HOUR, 20)]
    got = placements(spark, load, catalog=catalog)
    assert {k: (r["tier"], r["tiers"], r["moved"]) for k, r in got.items()} == {
        ("a", 0): ("heavy", 2, False), ("b", 0): ("light", 2, False), ("c", 0): ("light", 2, False),
        ("c", 1): ("light", 2, False), ("b", 1): ("light-2", 2, True), ("b", 9): ("light", 1, True)}
    assert got["a", 0]["capacity"] == 1000  # no consumers in this tier


def test_no_shared_tier_exceeds_its_capacity(spark, small_dir, feed_rows):
    rows = rows_of(tenancy.tier_rebalance(spark, small_dir))
    load, shared = defaultdict(int), defaultdict(list)
    for r in feed_rows:
        load[r["customer_id"], hour_of(r["api_ingest_ts"])] += 1
    assert {(r["customer_id"], r["hour_start_ms"]): r["rows"] for r in rows} == load
    for r in rows:
        shared[r["hour_start_ms"], r["tier"]].append(r)
    assert all(len(group) == 1 or sum(r["rows"] for r in group) <= group[0]["capacity"] for group in shared.values())
    tiers = defaultdict(set)
    for hour, tier in shared:
        tiers[hour].add(tier)
    assert all(r["tiers"] == len(tiers[r["hour_start_ms"]]) for r in rows)


def test_no_load_no_rows(spark):
    assert rows_of(capacity.backlog(spark.createDataFrame([], "tier string, hour_start_ms long, rows long"),
                                    spark.createDataFrame([], TIER_CAPACITY))) == []
