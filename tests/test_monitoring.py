"""Monitoring reports and chained jobs against sequential code."""

from collections import defaultdict

import pytest

from fleetlens.plans import chains, monitoring
from fleetlens.schema import MEASUREMENTS, TIER_CATALOG
from fleetlens.sources.tables import read_table
from tests import models as M
from tests.conftest import rows_of

MINUTE, HOUR = 60_000, 3_600_000


def hour_of(ms):
    return ms - ms % HOUR


def device(r):
    return r["customer_id"], r["device_id"]


@pytest.fixture(scope="module")
def tier_of(spark, small_dir):
    latest = {}
    for r in rows_of(read_table(spark, small_dir, "tier_catalog")):
        latest[r["customer_id"]] = max(latest.get(r["customer_id"], (0, "")),
                                       (r["updated_at_ms"], (r["tier"] or "").strip().lower()))
    tiers = {c: t for c, (_, t) in latest.items()}
    return lambda c: tiers[c] if tiers.get(c) in ("heavy", "medium", "light") else "light"


def expected_lines(feed):
    """(device, window, firing, seq) of every alert line when `feed` is all there is."""
    kept, _ = M.dedup([r for r in feed if M.valid(r)])
    return {(*key, n, r["seq"]) for key, n, _, alerts in M.firings(kept, M.max_before(feed)) for r, _ in alerts}


def line_key(r):
    return (*device(r), r["window_start_ms"], r["firing"], r["seq"])


def test_consumer_lag(spark, small_dir, feed_rows, tier_of):
    active = {r["arrival_ts"] - r["arrival_ts"] % MINUTE for r in feed_rows}
    waiting = defaultdict(lambda: defaultdict(list))
    for r in feed_rows:
        minute = r["api_ingest_ts"] - r["api_ingest_ts"] % MINUTE
        while minute + MINUTE <= r["arrival_ts"]:
            if minute in active:
                waiting[minute, tier_of(r["customer_id"])][r["customer_id"]].append(r["api_ingest_ts"])
            minute += MINUTE
    want = {}
    for (minute, tier), tenants in waiting.items():
        top = min(tenants, key=lambda c: (-len(tenants[c]), c.encode()))
        want[minute, tier] = (sum(map(len, tenants.values())), minute + MINUTE - min(map(min, tenants.values())),
                              top, len(tenants[top]))
    got = {(r["minute_start_ms"], r["tier"]): (r["waiting_rows"], r["oldest_wait_ms"], r["top_customer_id"],
                                               r["top_rows"])
           for r in rows_of(monitoring.consumer_lag_by_tier(spark, small_dir))}
    assert want and got == want


def test_firmware_rates(spark, small_dir, feed_rows):
    updates, registered = defaultdict(dict), {}
    for u in rows_of(read_table(spark, small_dir, "firmware_updates")):
        updates[device(u)][u["installed_at_ms"]] = u["firmware"]
    for r in rows_of(read_table(spark, small_dir, "device_registry")):
        if device(r) not in registered or registered[device(r)][0] < r["registered_at_ms"]:
            registered[device(r)] = (r["registered_at_ms"], r["firmware"])
    kept, _ = M.dedup([r for r in feed_rows if M.valid(r)])
    alerts = {r["seq"] for _, r, _ in M.detect(kept)}
    want = defaultdict(lambda: [0, 0, set(), set()])
    for r in kept:
        installed = [t for t in updates[device(r)] if t <= r["api_ingest_ts"]]
        version = (updates[device(r)][max(installed)] if installed else registered.get(device(r), (0, None))[1])
        group = want[version, hour_of(r["api_ingest_ts"])]
        group[0] += 1
        group[2].add(device(r))
        if r["seq"] in alerts:
            group[1] += 1
            group[3].add(device(r))
    got = {(r["firmware"], r["hour_start_ms"]): (r["rows"], r["alerts"], r["devices"], r["alerting_devices"])
           for r in rows_of(monitoring.device_firmware_anomaly_rate(spark, small_dir))}
    assert got == {k: (n, a, len(d), len(x)) for k, (n, a, d, x) in want.items()}


def test_feed_health(spark, small_dir, feed_rows):
    valid = [r for r in feed_rows if M.valid(r)]
    kept, _ = M.dedup(valid)
    before = M.max_before(feed_rows)
    alerts = {r["seq"] for _, r, _ in M.detect(kept)}
    rows, hits = defaultdict(int), defaultdict(int)
    for r in valid:
        rows["duplicate", r["customer_id"], hour_of(r["api_ingest_ts"])] += 1
        hits["duplicate", r["customer_id"], hour_of(r["api_ingest_ts"])] += 1
    for r in kept:
        tenant, hour = r["customer_id"], hour_of(r["api_ingest_ts"])
        hits["duplicate", tenant, hour] -= 1
        rows["late", tenant, hour] += 1
        rows["anomaly", tenant, hour] += 1
        hits["late", tenant, hour] += M.label(before[r["seq"]], M.window_start(r["api_ingest_ts"])) != "on_time"
        hits["anomaly", tenant, hour] += r["seq"] in alerts
    want, history = {}, defaultdict(list)
    for metric, tenant, hour in sorted(rows):
        key = metric, tenant, hour
        rate, past = hits[key] / rows[key], history[metric, tenant][-6:]
        if len(past) >= 3:
            base = sum(past) / len(past)
            if rows[key] >= 10 and rate >= 0.05 and round(rate, 9) >= round(2 * base, 9):
                want[key] = (rows[key], hits[key], "page" if round(rate, 9) >= round(4 * base, 9) else "warn")
        history[metric, tenant].append(rate)
    got = {(r["metric"], r["customer_id"], r["hour_start_ms"]): (r["rows"], r["hits"], r["severity"])
           for r in rows_of(monitoring.feed_health_alert_job(spark, small_dir))}
    assert want and got == want


def test_rate_jumps_need_history_rows_and_a_jump(spark):
    def hours(tenant, *hits, rows=100):
        return [("late", tenant, h * HOUR, rows, n) for h, n in enumerate(hits)]

    rates = spark.createDataFrame(
        hours("new", 1, 1, 90) + hours("warned", 5, 5, 5, 10) + hours("paged", 5, 5, 5, 20)
        + hours("steady", 5, 5, 5, 9) + hours("clean", 0, 0, 0, 4) + hours("small", 0, 0, 0, 9, rows=9),
        "metric string, customer_id string, hour_start_ms long, rows long, hits long")
    got = {r["customer_id"]: r["severity"] for r in rows_of(monitoring.rate_jumps(rates))}
    assert got == {"warned": "warn", "paged": "page"}


def test_repeated_alerts_are_suppressed(spark, small_dir, feed_rows, tmp_path):
    got = rows_of(monitoring.alert_storm_suppression(spark, small_dir, str(tmp_path)))
    assert {line_key(r) for r in got} == expected_lines(feed_rows)
    seen = defaultdict(int)
    for r in sorted(got, key=line_key):
        alert = (*device(r), r["window_start_ms"], r["seq"])
        seen[alert] += 1
        assert (r["repeat"], r["suppressed"]) == (seen[alert], seen[alert] > 1)
    lines = [r["value"] for r in rows_of(spark.read.text(f"{tmp_path}/lines"))]
    assert sorted(lines) == sorted(r["message"] for r in got if not r["suppressed"])
    counted = rows_of(spark.read.parquet(f"{tmp_path}/suppressed"))
    assert sum(r["suppressed_lines"] for r in counted) == len(got) - len(seen)


def test_tiers_are_detected_apart(spark, small_dir, feed_rows, tier_of, tmp_path):
    got = rows_of(chains.tiered_detection_job(spark, small_dir, str(tmp_path)))
    for tier in ("heavy", "medium", "light"):
        rows = [r for r in feed_rows if tier_of(r["customer_id"]) == tier]
        assert {line_key(r) for r in got if r["tier"] == tier} == expected_lines(rows)


def test_tiers_without_rows_give_no_alerts(spark, tmp_path):
    spark.createDataFrame([], MEASUREMENTS).write.parquet(f"{tmp_path}/measurements.parquet")
    spark.createDataFrame([], TIER_CATALOG).write.parquet(f"{tmp_path}/tier_catalog.parquet")
    assert rows_of(chains.tiered_detection_job(spark, str(tmp_path), f"{tmp_path}/out")) == []


def test_every_call_ends_somewhere(spark, small_dir, tmp_path):
    calls = {q["request_id"]: q for q in rows_of(read_table(spark, small_dir, "requests"))}
    want, records = {}, []
    for i, q in calls.items():
        status, reason, fields, ts, reading = M.classify(q["method"], q["body"])
        want[i] = ["duplicate" if status == 202 else "rejected", reason]
        if status == 202:
            records.append({"customer_id": fields["customer_id"], "device_id": fields["device_id"], "uuid": i,
                            "ts": ts, "reading": reading, "api_ingest_ts": q["received_at_ms"],
                            "arrival_ts": q["received_at_ms"], "seq": i})
    kept, _ = M.dedup(records)
    for r in kept:
        want[r["seq"]][0] = "normal"
    for _, r, _ in M.detect(kept):
        want[r["seq"]][0] = "alert"
    got = rows_of(chains.intake_to_alert_job(spark, small_dir, str(tmp_path)))
    assert {r["request_id"]: [r["outcome"], r["reason"]] for r in got} == want
    assert all((r["message"] is not None) == (r["outcome"] == "alert") for r in got)
    assert spark.read.parquet(f"{tmp_path}/dead_letters").count() == sum(o == "rejected" for o, _ in want.values())
