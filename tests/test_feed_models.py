"""Feed queries against the sequential models on the smallest sample."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from fleetlens.plans import dedup as qd
from fleetlens.plans import detection as qdet
from fleetlens.plans import feed as qf
from fleetlens.plans import lateness as ql
from fleetlens.plans import tenancy as qt
from fleetlens.plans import jobs as qj
from fleetlens.sources.tables import read_table
from tests import models as M
from tests.conftest import rows_of


ALERT = "Device {device_id}@{customer_id}, measurement {shown} C, time {ts}"


def seqs(df):
    return sorted(r["seq"] for r in rows_of(df.select("seq")))


def valid_rows(feed_rows):
    return [r for r in feed_rows if M.valid(r)]


def test_dedup_by_uuid(spark, small_dir, feed_rows):
    kept, _ = M.dedup(feed_rows, "uuid")
    assert seqs(qd.dedup_by_uuid(spark, small_dir)) == sorted(r["seq"] for r in kept)


def test_dedup_by_device_ts(spark, small_dir, feed_rows):
    kept, _ = M.dedup(feed_rows, "ts")
    assert seqs(qd.dedup_by_device_ts(spark, small_dir)) == sorted(r["seq"] for r in kept)


def test_dedup_measurements(spark, small_dir, feed_rows):
    kept, _ = M.dedup(valid_rows(feed_rows))
    got = qd.dedup_measurements(spark, small_dir)
    assert seqs(got) == sorted(r["seq"] for r in kept)
    assert got.columns == ["uuid", "customer_id", "device_id", "ts", "api_ingest_ts", "reading",
                           "arrival_ts", "seq"]


def test_dedup_hit_rate(spark, small_dir, feed_rows):
    v = valid_rows(feed_rows)
    kept, hits = M.dedup(v)
    want = {}
    for r in v:
        w = want.setdefault(r["customer_id"], [0, 0, 0, 0])
        w[0] += 1
        if id(r) in hits:
            w[1] += 1
            w[2 if hits[id(r)] == "uuid" else 3] += 1
    got = {r["customer_id"]: [r["rows"], r["dropped"], r["uuid_hits"], r["ts_hits"]]
           for r in rows_of(qd.dedup_hit_rate(spark, small_dir))}
    assert got == want


def test_watermark_progress(spark, small_dir, feed_rows):
    m = M.max_before(feed_rows)
    got = rows_of(ql.watermark_progress(spark, small_dir))
    assert len(got) == len(feed_rows)
    for r in got:
        assert r["max_before_ms"] == m[r["seq"]]
        assert r["watermark_ms"] == (None if m[r["seq"]] is None else m[r["seq"]] - 5001)


def test_classify_lateness(spark, small_dir, feed_rows):
    m = M.max_before(feed_rows)
    kept, _ = M.dedup(valid_rows(feed_rows))
    want = {r["seq"]: M.label(m[r["seq"]], M.window_start(r["api_ingest_ts"])) for r in kept}
    got = {r["seq"]: r["label"] for r in rows_of(ql.classify_lateness(spark, small_dir))}
    assert got == want


def test_detect_anomalies(spark, small_dir, feed_rows):
    kept, _ = M.dedup(valid_rows(feed_rows))
    want = {r["seq"]: z for _, r, z in M.detect(kept)}
    got = {r["seq"]: r for r in rows_of(qdet.detect_anomalies(spark, small_dir))}
    assert set(got) == set(want)
    for s, r in got.items():
        assert math.isclose(r["z"], want[s], rel_tol=1e-9)
        shown = Decimal(repr(r["reading"])).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert r["message"] == ALERT.format(**r, shown=shown)


def firing_model(feed_rows):
    m = M.max_before(feed_rows)
    kept, _ = M.dedup(valid_rows(feed_rows))
    return M.firings(kept, m)


def test_window_firings(spark, small_dir, feed_rows):
    want = {(k[0], k[1], k[2], n): (len(rows), len(al)) for k, n, rows, al in firing_model(feed_rows)}
    got = {(r["customer_id"], r["device_id"], r["window_start_ms"], r["firing"]): (r["rows"], r["alerts"])
           for r in rows_of(ql.window_firings(spark, small_dir))}
    assert got == want


def test_anomaly_detection_job(spark, small_dir, feed_rows):
    want = {(k[0], k[1], k[2], n, r["seq"]) for k, n, _, al in firing_model(feed_rows) for r, _ in al}
    got = {(r["customer_id"], r["device_id"], r["window_start_ms"], r["firing"], r["seq"])
           for r in rows_of(ql.anomaly_detection_job(spark, small_dir))}
    assert got == want


def test_stuck_sensors(spark, small_dir, feed_rows):
    kept, _ = M.dedup(valid_rows(feed_rows))
    runs = M.stuck_runs(kept)
    want = {(d[0], d[1], run[0]["api_ingest_ts"], run[-1]["api_ingest_ts"], len(run)) for d, run in runs}
    got = {(r["customer_id"], r["device_id"], r["run_start_ms"], r["run_end_ms"], r["run_length"])
           for r in rows_of(qdet.detect_stuck_sensors(spark, small_dir))}
    assert got == want
    removed = {r["seq"] for _, run in runs for r in run}
    assert seqs(qdet.remove_stuck_readings(spark, small_dir)) == sorted(
        r["seq"] for r in kept if r["seq"] not in removed)


def test_device_clock_skew(spark, small_dir, feed_rows):
    kept, _ = M.dedup(valid_rows(feed_rows))
    per = {}
    for r in kept:
        per.setdefault((r["customer_id"], r["device_id"]), []).append(r["ts"] - r["api_ingest_ts"])
    want = {}
    for d, offs in per.items():
        offs.sort()
        want[d] = (len(offs), offs[0], offs[-1], offs[math.ceil(len(offs) / 2) - 1])
    got = {(r["customer_id"], r["device_id"]): (r["rows"], r["min_offset_ms"], r["max_offset_ms"],
                                                r["median_offset_ms"])
           for r in rows_of(qf.device_clock_skew(spark, small_dir))}
    assert got == want


def test_rate_limit(spark, small_dir, feed_rows):
    per = {}
    for r in sorted(feed_rows, key=M.arrival_key):
        k = (r["customer_id"], M.window_start(r["api_ingest_ts"]))
        per[k] = per.get(k, 0) + 1
    got = rows_of(qj.rate_limit_job(spark, small_dir))
    assert len(got) == len(feed_rows)
    counts = {}
    for r in got:
        k = (r["customer_id"], r["minute_start_ms"])
        counts.setdefault(k, []).append(r["position"])
        assert r["admitted"] == (r["position"] <= 50)
    for k, ps in counts.items():
        assert sorted(ps) == list(range(1, per[k] + 1))


def test_iterative_spikes_round_one_is_detection(spark, small_dir):
    it = rows_of(qdet.iterative_spike_detection(spark, small_dir))
    first = {r["seq"] for r in it if r["round"] == 1}
    assert first == set(seqs(qdet.detect_anomalies(spark, small_dir)))
    assert len({r["seq"] for r in it}) == len(it)


def test_throughput_latency_alert_counts(spark, small_dir, feed_rows):
    model = firing_model(feed_rows)
    per_minute = {}
    for k, _, _, al in model:
        per_minute[k[2]] = per_minute.get(k[2], 0) + len(al)
    got = {r["minute_start_ms"]: r["alerts"] for r in rows_of(ql.throughput_latency(spark, small_dir))}
    for mnt, n in per_minute.items():
        assert got.get(mnt, 0) == n


def tiers(spark, small_dir):
    latest = {}
    for r in rows_of(read_table(spark, small_dir, "tier_catalog")):
        latest[r["customer_id"]] = max(latest.get(r["customer_id"], (-1, "")),
                                       (r["updated_at_ms"], (r["tier"] or "").strip().lower()))
    return defaultdict(lambda: "light", {c: t if t in ("heavy", "medium") else "light"
                                         for c, (_, t) in latest.items()})


def test_tenant_daily_usage(spark, small_dir, feed_rows):
    kept, _ = M.dedup(valid_rows(feed_rows))
    want, day, tier = defaultdict(lambda: [0, 0, set(), 0]), 86_400_000, tiers(spark, small_dir)
    for place, rows in enumerate((feed_rows, kept, kept, [r for _, r, _ in M.detect(kept)])):
        for r in rows:
            entry = want[r["customer_id"], r["api_ingest_ts"] // day * day]
            if place == 2:
                entry[2].add(r["device_id"])
            else:
                entry[place] += 1
    got = {(r["customer_id"], r["day_start_ms"]): r for r in rows_of(qt.tenant_daily_usage(spark, small_dir))}
    assert set(got) == set(want)
    for key, (raw, kept_rows, devices, alerts) in want.items():
        r = got[key]
        assert (r["raw_rows"], r["kept_rows"], r["devices"], r["alerts"], r["tier"]) == (
            raw, kept_rows, len(devices), alerts, tier[key[0]])


def test_anomaly_rate_by_tier(spark, small_dir, feed_rows):
    kept, _ = M.dedup(valid_rows(feed_rows))
    tier, rows, alerts = tiers(spark, small_dir), defaultdict(int), defaultdict(int)
    for counts, found in ((rows, kept), (alerts, [r for _, r, _ in M.detect(kept)])):
        for r in found:
            counts[tier[r["customer_id"]], r["api_ingest_ts"] // 3_600_000 * 3_600_000] += 1
    got = {(r["tier"], r["hour_start_ms"]): (r["rows"], r["alerts"])
           for r in rows_of(qt.anomaly_rate_by_tier(spark, small_dir))}
    assert got == {k: (n, alerts[k]) for k, n in rows.items()} and sum(alerts.values()) > 0
