"""Report and tenancy queries against brute-force computations on the smallest sample."""

import math
import os
from collections import defaultdict

import pytest

from fleetlens.operators import intake
from fleetlens.plans import dedup as qd
from fleetlens.plans import detection as qdet
from fleetlens.plans import feed as qf
from fleetlens.plans import intake as qi
from fleetlens.plans import jobs as qj
from fleetlens.plans import lateness as ql
from fleetlens.plans import tenancy as qt
from fleetlens.schema import MEASUREMENTS
from fleetlens.sources.tables import SchemaMismatch, read_table, scan_measurements
from tests import models as M
from tests.conftest import rows_of

HOUR = 3_600_000


@pytest.fixture(scope="module")
def catalog(spark, small_dir):
    latest = {}
    for r in rows_of(read_table(spark, small_dir, "tier_catalog")):
        cur = latest.get(r["customer_id"])
        if cur is None or r["updated_at_ms"] > cur["updated_at_ms"]:
            latest[r["customer_id"]] = r
    return {c: (None if r["tier"] is None else r["tier"].strip().lower()) for c, r in latest.items()}


def routed(catalog, customer):
    t = catalog.get(customer)
    return t if t in ("heavy", "medium", "light") else "light"


def test_route_by_tier(spark, small_dir, feed_rows, catalog):
    got = rows_of(qj.route_by_tier_job(spark, small_dir))
    assert len(got) == len(feed_rows)
    for r in got:
        assert r["tier"] == routed(catalog, r["customer_id"])
        assert r["topic"] == "measurements-" + r["tier"]


def test_tier_catalog_job(spark, small_dir, feed_rows, catalog):
    per = defaultdict(int)
    for r in feed_rows:
        per[r["customer_id"]] += 1
    total = len(feed_rows)
    got = {r["customer_id"]: r for r in rows_of(qj.tier_catalog_job(spark, small_dir))}
    assert set(got) == set(per)
    for c, n in per.items():
        share = n / total
        tier = "heavy" if share >= 0.05 else "medium" if share >= 0.01 else "light"
        prev = catalog.get(c)
        assert (got[c]["rows"], got[c]["tier"], got[c]["previous_tier"]) == (n, tier, prev)
        assert got[c]["changed"] == (prev is None or prev != tier)


def test_block_devices(spark, small_dir, feed_rows):
    per = defaultdict(lambda: [0, 0])
    for r in feed_rows:
        p = per[(r["customer_id"], r["device_id"])]
        p[0] += 1
        p[1] += 0 if M.valid(r) else 1
    want = {k for k, (n, bad) in per.items() if n >= 20 and bad / n >= 0.2}
    assert {(r["customer_id"], r["device_id"]) for r in rows_of(qt.block_devices(spark, small_dir))} == want


def test_apply_block_list(spark, small_dir, feed_rows):
    entries = rows_of(read_table(spark, small_dir, "block_list"))

    def blocked(r):
        t = r["api_ingest_ts"]
        return any(e["customer_id"] == r["customer_id"] and (e["device_id"] is None or e["device_id"] == r["device_id"])
                   and e["blocked_at_ms"] <= t and (e["unblocked_at_ms"] is None or t < e["unblocked_at_ms"])
                   for e in entries)
    want = sorted(r["seq"] for r in feed_rows if not blocked(r))
    assert sorted(r["seq"] for r in rows_of(qt.apply_block_list(spark, small_dir))) == want


def test_reject_rate_and_reasons(spark, small_dir):
    reqs = rows_of(read_table(spark, small_dir, "requests"))
    per, reasons = defaultdict(lambda: [0, 0]), defaultdict(int)
    for q in reqs:
        status, reason, f, *_ = M.classify(q["method"], q["body"])
        h = q["received_at_ms"] - q["received_at_ms"] % HOUR
        per[(f["customer_id"], h)][0] += 1
        per[(f["customer_id"], h)][1] += status != 202
        reasons[(h, status, reason)] += 1
    got = {(r["customer_id"], r["hour_start_ms"]): [r["requests"], r["rejected"]]
           for r in rows_of(qi.reject_rate(spark, small_dir))}
    assert got == {k: v for k, v in per.items()}
    got = {(r["hour_start_ms"], r["status"], r["reason"]): r["requests"]
           for r in rows_of(qi.reject_reasons_by_hour(spark, small_dir))}
    assert got == dict(reasons)


def test_payload_key_census(spark, small_dir):
    reqs = rows_of(read_table(spark, small_dir, "requests"))
    want = defaultdict(lambda: [0, 0])
    for q in reqs:
        keys = [m.group(1) for m in M.PAIR.finditer(q["body"])]
        h = q["received_at_ms"] - q["received_at_ms"] % HOUR
        for k in set(keys):
            want[(h, k)][0] += 1
        for k in keys:
            want[(h, k)][1] += 1
    got = {(r["hour_start_ms"], r["field"]): [r["requests"], r["occurrences"]]
           for r in rows_of(qi.payload_key_census(spark, small_dir))}
    assert got == dict(want)


def test_tenant_circuit_breaker(spark, small_dir):
    reqs = rows_of(read_table(spark, small_dir, "requests"))
    per = defaultdict(lambda: [0, 0])
    info = []
    for q in reqs:
        status, _, f, *_ = M.classify(q["method"], q["body"])
        if f["customer_id"] is None:
            continue
        i = q["received_at_ms"] - q["received_at_ms"] % 600_000
        per[(f["customer_id"], i)][0] += 1
        per[(f["customer_id"], i)][1] += status != 202
        info.append((q["request_id"], f["customer_id"], i))
    want = {}
    for rid, c, i in info:
        n, bad = per.get((c, i - 600_000), (0, 0))
        want[rid] = n >= 10 and bad / n > 0.5
    got = {r["request_id"]: r["blocked"] for r in rows_of(qj.tenant_circuit_breaker_job(spark, small_dir))}
    assert got == want


def test_systemic_and_daily(spark, small_dir, feed_rows):
    kept, _ = M.dedup([r for r in feed_rows if M.valid(r)])
    alerts = M.detect(kept)
    devices, alerting = defaultdict(set), defaultdict(set)
    for r in kept:
        devices[M.window_start(r["api_ingest_ts"])].add((r["customer_id"], r["device_id"]))
    for k, r, _ in alerts:
        alerting[k[2]].add((k[0], k[1]))
    want = {w for w in devices if alerting[w] and len(alerting[w]) / len(devices[w]) >= 0.5}
    got = {r["window_start_ms"] for r in rows_of(qdet.systemic_anomaly_windows(spark, small_dir))}
    assert got == want
    daily = {(r["customer_id"], r["device_id"], r["day_start_ms"]): (r["rows"], r["alerts"])
             for r in rows_of(qdet.device_daily_summary(spark, small_dir))}
    assert sum(v[0] for v in daily.values()) == len(kept)
    assert sum(v[1] for v in daily.values()) == len(alerts)


def test_dedup_state_size(spark, small_dir, feed_rows):
    kept, _ = M.dedup([r for r in feed_rows if M.valid(r)])
    minutes = {r["arrival_ts"] - r["arrival_ts"] % 60_000 for r in feed_rows}
    got = {r["minute_start_ms"]: (r["live_rows"], r["devices"]) for r in rows_of(qd.dedup_state_size(spark, small_dir))}
    assert set(got) == minutes
    for m in minutes:
        end = m + 60_000
        live = [r for r in kept if end - 600_000 < r["arrival_ts"] < end]
        assert got[m] == (len(live), len({(r["customer_id"], r["device_id"]) for r in live}))


def test_silent_devices_and_keys(spark, small_dir, feed_rows):
    newest = max(r["api_ingest_ts"] for r in feed_rows)
    last = defaultdict(int)
    for r in feed_rows:
        k = (r["customer_id"], r["device_id"])
        last[k] = max(last[k], r["api_ingest_ts"])
    got = {(r["customer_id"], r["device_id"]): r["silent_ms"] for r in rows_of(qf.silent_devices(spark, small_dir))}
    assert got == {k: newest - v for k, v in last.items()}
    keys = rows_of(qf.device_key_query(spark, small_dir))
    assert all(r["device_key"] == r["device_id"] + "@" + r["customer_id"] for r in keys)


def test_load_forecast_matches_formula(spark, small_dir, feed_rows):
    load = defaultdict(int)
    for r in feed_rows:
        load[(r["customer_id"], r["api_ingest_ts"] - r["api_ingest_ts"] % HOUR)] += 1
    got = {(r["customer_id"], r["hour_start_ms"]): r for r in rows_of(qt.tenant_load_forecast(spark, small_dir))}
    by_tenant = defaultdict(dict)
    for (c, h), n in load.items():
        by_tenant[c][h] = n
    for c, hours in by_tenant.items():
        lo, hi = min(hours), max(hours)
        line = [hours.get(h, 0) for h in range(lo, hi + HOUR, HOUR)]
        for i, h in enumerate(range(lo, hi + HOUR, HOUR)):
            recent = line[max(0, i - 2): i + 1]
            f = sum(recent) / len(recent)
            if i - 23 >= 0:
                f = 0.5 * f + 0.5 * line[i - 23]
            assert math.isclose(got[(c, h)]["forecast_next_rows"], f, rel_tol=1e-9)
            assert got[(c, h)]["actual_next_rows"] == (line[i + 1] if i + 1 < len(line) else None)


def latency_model(feed_rows):
    """(window start, latency) of every alert line."""
    ahead = M.max_before(feed_rows)
    kept, _ = M.dedup([r for r in feed_rows if M.valid(r)])
    arrivals = sorted(feed_rows, key=M.arrival_key)
    for key, _, rows, alerts in M.firings(kept, ahead):
        late = [r["arrival_ts"] for r in rows if M.label(ahead[r["seq"]], key[2]) == "late_accepted"]
        emitted = max(late) if late else next(
            (r["arrival_ts"] for r in arrivals if r["api_ingest_ts"] >= key[2] + 65_000), arrivals[-1]["arrival_ts"])
        yield from ((key[2], emitted - r["api_ingest_ts"]) for r, _ in alerts)


def test_throughput_latency_and_percentiles(spark, small_dir, feed_rows):
    found = defaultdict(list)
    for minute, latency in latency_model(feed_rows):
        found[minute].append(latency)
    assert found
    got = {r["minute_start_ms"]: r for r in rows_of(ql.throughput_latency(spark, small_dir))}
    for minute, r in got.items():
        lat = found.pop(minute, [])
        assert (r["alerts"], r["min_latency_ms"], r["max_latency_ms"]) == (
            len(lat), min(lat, default=None), max(lat, default=None))
        assert r["mean_latency_ms"] == (pytest.approx(sum(lat) / len(lat)) if lat else None)
    assert not found
    lat = sorted(latency for _, latency in latency_model(feed_rows))
    got = rows_of(ql.approx_latency_percentiles(spark, small_dir))[0]
    assert got["alerts"] == len(lat)
    for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
        positions = [i + 1 for i, v in enumerate(lat) if v == got[col]]
        assert positions and min(abs(q - math.ceil(p * len(lat))) for q in positions) <= max(1, 0.01 * len(lat))


def test_health_alerts_on_a_jump(spark):
    # Invented calls: ten an hour, with this many rejected.
    rejected = {"old": [1, 1, 2, 5, 1], "new": [1, 1, 1, 9, 0], "short": [1, 9], "steady": [5, 5, 5, 5], "mild": [1, 1, 1, 1]}
    rows = [(tenant, 400 if i < bad else 202, hour * HOUR + i)
            for tenant, hours in rejected.items() for hour, bad in enumerate(hours) for i in range(10)]
    calls = spark.createDataFrame(rows, "customer_id string, status int, received_at_ms long")
    catalog = spark.createDataFrame([("old", "light", -40 * 24 * HOUR, 0), ("new", "light", 0, 0)],
                                    "customer_id string, tier string, onboarded_at_ms long, updated_at_ms long")
    got = {(r["customer_id"], r["hour_start_ms"] // HOUR): (r["rate"], round(r["baseline"], 6), r["severity"])
           for r in rows_of(qi.health_alerts(calls, catalog))}
    assert got == {("old", 3): (0.5, 0.133333, "page"), ("new", 3): (0.9, 0.1, "warn")}


def test_filter_payload_size_counts_characters(spark):
    bodies = ["x" * n for n in (0, 9, 10, 11, 99, 100, 101, 5000)] + ["é" * 10, "é" * 100, "é" * 101]
    calls = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    assert sorted(r["request_id"] for r in rows_of(intake.filter_payload_size(calls))) == [2, 3, 4, 5, 8, 9]


@pytest.mark.parametrize("streaming", [False, True])
def test_a_file_without_a_column_fails_by_name(spark, tmp_path, feed_rows, streaming):
    folder = str(tmp_path / "a feed.parquet")
    rows = spark.createDataFrame(feed_rows[:20], MEASUREMENTS)
    rows.coalesce(1).write.parquet(folder)

    def scan():
        return scan_measurements(spark, folder, streaming=streaming)

    assert scan().columns[-1] == "event_time"
    for odd, named in ((rows.drop("reading"), "reading is missing"),
                       (rows.withColumn("ts", rows["ts"].cast("string")), "ts is string")):
        before = set(os.listdir(folder))
        odd.coalesce(1).write.mode("append").parquet(folder)
        added = next(f for f in set(os.listdir(folder)) - before if f.endswith(".parquet") and f[0] != ".")
        with pytest.raises(SchemaMismatch, match=f"{added}: {named}"):
            scan()
        os.remove(os.path.join(folder, added))


def test_approx_distinct_devices(spark, small_dir, feed_rows):
    exact = defaultdict(set)
    for r in feed_rows:
        exact[(r["customer_id"], r["api_ingest_ts"] - r["api_ingest_ts"] % HOUR)].add(r["device_id"])
    for r in rows_of(qt.approx_distinct_devices(spark, small_dir)):
        n = len(exact[(r["customer_id"], r["hour_start_ms"])])
        assert abs(r["devices"] - n) <= (1 if n < 20 else 0.05 * n)
