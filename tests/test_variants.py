"""Detector variants, record text, replay, idempotent sink and topic publishing against brute force."""

import json
import math
from collections import defaultdict

from fleetlens.plans import detection as qdet
from fleetlens.plans import feed as qf
from fleetlens.plans import jobs as qj
from fleetlens.plans import lateness as ql
from fleetlens.sources.tables import read_table
from tests import models as M
from tests.conftest import rows_of


def kept_rows(feed_rows):
    return M.dedup([r for r in feed_rows if M.valid(r)])[0]


def test_sliding_anomalies(spark, small_dir, feed_rows):
    groups = defaultdict(list)
    for r in kept_rows(feed_rows):
        last = r["api_ingest_ts"] - r["api_ingest_ts"] % 30_000
        for s in (last - 30_000, last):
            groups[(r["customer_id"], r["device_id"], s)].append(r)
    want = {(k[2], r["seq"]) for k, g in groups.items() for r, _ in M.alerts_of(g)}
    got = {(r["window_start_ms"], r["seq"]) for r in rows_of(qdet.sliding_anomalies(spark, small_dir))}
    assert got == want


def test_min_sample_anomalies(spark, small_dir, feed_rows):
    want = {r["seq"] for k, g in M.by_window(kept_rows(feed_rows)).items() if len(g) >= 30
            for r, _ in M.alerts_of(g)}
    got = {r["seq"] for r in rows_of(qdet.min_sample_anomalies(spark, small_dir))}
    assert got == want


def test_iterative_spikes(spark, small_dir, feed_rows):
    want = {}
    for k, g in M.by_window(kept_rows(feed_rows)).items():
        rest, rnd = list(g), 1
        while True:
            flagged = M.alerts_of(rest)
            if not flagged:
                break
            for r, _ in flagged:
                want[r["seq"]] = rnd
            gone = {r["seq"] for r, _ in flagged}
            rest = [r for r in rest if r["seq"] not in gone]
            rnd += 1
    got = {r["seq"]: r["round"] for r in rows_of(qdet.iterative_spike_detection(spark, small_dir))}
    assert got == want


def test_apply_device_profiles(spark, small_dir, feed_rows):
    profiles = {p["device_type"]: p for p in rows_of(read_table(spark, small_dir, "device_profiles"))}
    latest = {}
    for r in rows_of(read_table(spark, small_dir, "device_registry")):
        k = (r["customer_id"], r["device_id"])
        if k not in latest or r["registered_at_ms"] > latest[k]["registered_at_ms"]:
            latest[k] = r
    def kind(r):
        t = latest.get((r["customer_id"], r["device_id"]))
        return t["device_type"] if t and t["device_type"] in profiles else "temperature"
    valid = [r for r in feed_rows if M.valid(r, profiles[kind(r)]["lo"], profiles[kind(r)]["hi"])]
    kept, _ = M.dedup(valid)
    want = {}
    for k, g in M.by_window(kept).items():
        th = profiles[kind(g[0])]["threshold"]
        for r, z in M.alerts_of(g, th):
            want[r["seq"]] = kind(r)
    got = {r["seq"]: r["device_type"] for r in rows_of(qdet.apply_device_profiles(spark, small_dir))}
    assert got == want


def java_one_decimal(x):
    if x is None:
        return "null"
    if math.isnan(x):
        return "NaN"
    from decimal import ROUND_HALF_UP, Decimal
    return str(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_format_measurements(spark, small_dir, feed_rows):
    got = sorted((r["seq"], r["text"]) for r in rows_of(qf.format_measurements(spark, small_dir)))
    want = sorted((r["seq"], f"Measurement{{uuid={r['uuid']}, key={r['device_id']}@{r['customer_id']}, "
                             f"ts={r['ts']}, apiIngestTs={r['api_ingest_ts']}, "
                             f"reading={java_one_decimal(r['reading'])}}}") for r in feed_rows)
    assert got == want


def test_scan_measurements_event_time(spark, small_dir, feed_rows):
    rows = rows_of(qf.scan_measurements(spark, small_dir).select("seq", "api_ingest_ts", "event_time"))
    assert len(rows) == len(feed_rows)
    for r in rows:
        assert round(r["event_time"].timestamp() * 1000) == r["api_ingest_ts"]


def test_replay_job(spark, small_dir, feed_rows):
    start, end = 1741586400000, 1741593600000
    part = [r for r in feed_rows if start <= r["api_ingest_ts"] < end]
    want = {r["seq"] for _, r, _ in M.detect(kept_rows(part))}
    got = {r["seq"] for r in rows_of(ql.replay_job(spark, small_dir))}
    assert got == want


def test_idempotent_alert_sink(spark, small_dir):
    stored = rows_of(ql.idempotent_alert_sink_job(spark, small_dir))
    keys = [(r["customer_id"], r["device_id"], r["window_start_ms"], r["uuid"]) for r in stored]
    assert len(keys) == len(set(keys))
    assert len({r["alert_id"] for r in stored}) == len(stored)
    alerts = rows_of(ql.anomaly_detection_job(spark, small_dir))
    first = {}
    for a in alerts:
        k = (a["customer_id"], a["device_id"], a["window_start_ms"], a["uuid"])
        first[k] = min(first.get(k, a["firing"]), a["firing"])
    assert {k: r["first_firing"] for k, r in zip(keys, stored)} == first


def test_tier_publish_job(spark, small_dir):
    records = {r["request_id"]: r for r in rows_of(qj.intake_job(spark, small_dir))}
    msgs = rows_of(qj.tier_publish_job(spark, small_dir))
    assert {m["request_id"] for m in msgs} == set(records)
    for m in msgs:
        r = records[m["request_id"]]
        assert m["key"] == f"{r['device_id']}@{r['customer_id']}"
        v = json.loads(m["value"])
        assert set(v) == {"uuid", "ts", "apiIngestTs", "reading"}
        assert (v["uuid"], v["ts"], v["apiIngestTs"], v["reading"]) == (r["uuid"], r["ts"], r["api_ingest_ts"],
                                                                       r["reading"])
        assert m["topic"].startswith("measurements-")


def test_close_idle_windows(spark, small_dir, feed_rows):
    arrivals = sorted({r["arrival_ts"] for r in feed_rows})
    idle_points = [a for a, b in zip(arrivals, arrivals[1:]) if b - a >= 15_000] + [arrivals[-1]]
    kept = kept_rows(feed_rows)
    firsts = {}
    for r in kept:
        k = (r["customer_id"], r["device_id"], M.window_start(r["api_ingest_ts"]))
        firsts[k] = min(firsts.get(k, r["arrival_ts"]), r["arrival_ts"])
    want = set()
    for k, first in firsts.items():
        g = min(p for p in idle_points if p >= first)
        seen = max(r["api_ingest_ts"] for r in feed_rows if r["arrival_ts"] <= g)
        if seen < k[2] + 65_000:
            want.add((k, g + 15_000))
    got = {((r["customer_id"], r["device_id"], r["window_start_ms"]), r["closed_at_ms"])
           for r in rows_of(ql.close_idle_windows(spark, small_dir))}
    assert got == want
