"""Incidents, reconciled alerts, drifting sensors and guarded intake against sequential code."""

import math
from collections import defaultdict

from fleetlens.operators import followup
from fleetlens.plans import chains
from fleetlens.plans import followup as jobs
from fleetlens.sources.tables import read_table
from tests import models as M
from tests.conftest import rows_of
from tests.test_monitoring import device, tier_of

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


def test_incidents_of_the_feed(spark, small_dir, feed_rows, tmp_path):
    kept, _ = M.dedup([r for r in feed_rows if M.valid(r)])
    want = []
    for key, r, z in sorted(M.detect(kept), key=lambda a: (a[0][0], a[0][2])):
        if not want or want[-1][0] != key[0] or key[2] - want[-1][2] > 10 * MINUTE:
            want.append([key[0], key[2], key[2], 0, set(), []])
        want[-1][2] = key[2]
        want[-1][3] += 1
        want[-1][4].add(key[1])
        want[-1][5].append((-round(z, 9), r["seq"]))
    got = rows_of(jobs.alert_incident_job(spark, small_dir, f"{tmp_path}/notices"))
    assert want and sorted((r["customer_id"], r["first_window_ms"], r["last_window_ms"], r["alerts"], r["devices"],
                            r["top_seq"]) for r in got) == [(c, a, b, n, len(d), min(t)[1]) for c, a, b, n, d, t in want]
    lines = [r["value"] for r in rows_of(spark.read.text(f"{tmp_path}/notices"))]
    assert len(lines) == len(got) and all(any(line.endswith(r["top_message"]) for line in lines) for r in got)


def test_an_incident_ends_after_a_pause(spark):
    alerts = spark.createDataFrame(
        [("t", d, m * MINUTE, z, s, f"line {s}") for s, (d, m, z) in enumerate(
            [("a", 0, 4.0), ("b", 10, 5.0), ("a", 20, 5.0), ("a", 31, 3.5)])] + [("u", "a", 20 * MINUTE, 9.0, 7, "line 7")],
        "customer_id string, device_id string, window_start_ms long, z double, seq long, message string")
    got = {(r["customer_id"], r["first_window_ms"] // MINUTE): (r["last_window_ms"] // MINUTE, r["alerts"], r["devices"],
                                                              r["top_message"])
           for r in rows_of(followup.incidents(alerts))}
    assert got == {("t", 0): (20, 3, 2, "line 1"), ("t", 31): (31, 1, 1, "line 3"), ("u", 20): (20, 1, 1, "line 7")}


def test_live_alerts_are_reconciled(spark, small_dir, feed_rows, tmp_path):
    kept, _ = M.dedup([r for r in feed_rows if M.valid(r)])
    before = M.max_before(feed_rows)
    live, late = defaultdict(int), defaultdict(int)
    for _, _, _, alerts in M.firings(kept, before):
        for r, _ in alerts:
            live[r["seq"]] += 1
    full = {r["seq"] for _, r, _ in M.detect(kept)}
    labels = {r["seq"]: M.label(before[r["seq"]], M.window_start(r["api_ingest_ts"])) for r in kept}
    window = {r["seq"]: (*device(r), M.window_start(r["api_ingest_ts"])) for r in kept}
    for seq, label in labels.items():
        late[window[seq]] += label != "on_time"
    want = {s: ("confirmed" if s in full and live[s] else "missed" if s in full else "false_alarm", live[s], labels[s],
                late[window[s]]) for s in full | {s for s in live if live[s]}}
    got = rows_of(jobs.alert_reconciliation_job(spark, small_dir, f"{tmp_path}/missed"))
    assert {r["seq"]: (r["verdict"], r["live_firings"], r["label"], r["late_rows"]) for r in got} == want
    assert len(got) == len(want)
    lines = [r["value"] for r in rows_of(spark.read.text(f"{tmp_path}/missed"))]
    assert sorted(lines) == sorted(r["message"] for r in got if r["verdict"] == "missed")


def test_verdicts(spark):
    scored = spark.createDataFrame(
        [("t", "d", 0, 1, "on_time", 4.0), ("t", "d", 0, 2, "on_time", 2.0), ("t", "d", 0, 3, "late_dropped", 5.0),
         ("t", "d", 0, 4, "on_time", None)],
        "customer_id string, device_id string, window_start_ms long, seq long, lateness string, z double")
    scored = scored.withColumnRenamed("lateness", followup.LABEL)
    live = spark.createDataFrame([(1,), (1,), (2,)], "seq long")
    got = {r["seq"]: (r["verdict"], r["live_firings"], r["late_rows"]) for r in rows_of(followup.reconcile(scored, live))}
    assert got == {1: ("confirmed", 2, 1), 2: ("false_alarm", 1, 1), 3: ("missed", 0, 1)}


def test_drifting_sensors(spark):
    """A rising, a steady, a noisy and a young sensor, all with a daily cycle."""
    def rows(name, days, level):
        return [("t", name, d * DAY + h * HOUR + m, math.sin(h) + level(d, h)) for d in range(days)
                for h in (3, 4, 9) for m in (1, 2)]

    data = (rows("rising", 4, lambda d, h: 0.5 * d + 0.01 * (h % 2)) + rows("steady", 4, lambda d, h: 0.1)
            + rows("noisy", 4, lambda d, h: (d * 7 + h) % 5) + rows("young", 2, lambda d, h: d))
    got = {r["device_id"]: r for r in rows_of(followup.drifts(spark.createDataFrame(
        data, "customer_id string, device_id string, api_ingest_ts long, reading double")))}
    assert {k: (r["pairs"], r["drifting"]) for k, r in got.items()} == {
        "rising": (9, True), "steady": (9, False), "noisy": (9, False)}
    assert (got["rising"]["shift_per_day"], got["steady"]["std_error"]) == (0.5, 0)
    steps = [(d * 7 + 7 + h) % 5 - (d * 7 + h) % 5 for d in range(3) for h in (3, 4, 9)]
    mean = sum(steps) / 9
    assert math.isclose(got["noisy"]["shift_per_day"], mean, abs_tol=1e-8)
    assert math.isclose(got["noisy"]["std_error"], math.sqrt(sum((s - mean) ** 2 for s in steps) / 8 / 9), abs_tol=1e-8)


def test_drift_leaves_anomalies_out(spark, small_dir, feed_rows):
    kept, _ = M.dedup([r for r in feed_rows if M.valid(r)])
    alerts = {r["seq"] for _, r, _ in M.detect(kept)}
    levels = defaultdict(list)
    for r in kept:
        if r["seq"] not in alerts:
            levels[(*device(r), r["api_ingest_ts"] // HOUR)].append(r["reading"])
    shifts = defaultdict(list)
    for (c, d, h), values in levels.items():
        if (c, d, h - 24) in levels:
            day_before = levels[c, d, h - 24]
            shifts[c, d].append(sum(values) / len(values) - sum(day_before) / len(day_before))
    got = {device(r): (r["pairs"], r["shift_per_day"]) for r in rows_of(jobs.sensor_drift_job(spark, small_dir))}
    want = {k: (len(s), sum(s) / len(s)) for k, s in shifts.items() if len(s) >= 5}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], mean, abs_tol=1e-8) for k, (n, mean) in want.items())


def test_guarded_intake(spark, small_dir, tier_of, tmp_path):
    entries = rows_of(read_table(spark, small_dir, "block_list"))
    calls = sorted(rows_of(read_table(spark, small_dir, "requests")), key=lambda q: (q["received_at_ms"], q["request_id"]))
    judged = {q["request_id"]: M.classify(q["method"], q["body"]) for q in calls}
    per, places, want = defaultdict(lambda: [0, 0]), defaultdict(int), {}
    for q in calls:
        count = per[judged[q["request_id"]][2]["customer_id"], q["received_at_ms"] // 600_000]
        count[0] += 1
        count[1] += judged[q["request_id"]][0] != 202
    for q in calls:
        status, reason, fields, *_ = judged[q["request_id"]]
        tenant, sensor, t = fields["customer_id"], fields["device_id"], q["received_at_ms"]
        n, bad = per.get((tenant, t // 600_000 - 1), (0, 0))
        outcome = None
        if tenant is not None:
            if n >= 10 and bad / n > 0.5:
                outcome = "circuit_open"
            else:
                places[tenant, t // MINUTE] += 1
                if places[tenant, t // MINUTE] > 50:
                    outcome = "rate_limited"
                elif any(e["customer_id"] == tenant and e["device_id"] in (None, sensor) and e["blocked_at_ms"] <= t
                         and (e["unblocked_at_ms"] is None or t < e["unblocked_at_ms"]) for e in entries):
                    outcome = "device_blocked"
        outcome = outcome or ("bad_size" if not 10 <= len(q["body"]) <= 100 else "rejected" if status != 202 else "accepted")
        want[q["request_id"]] = (outcome, reason if outcome == "rejected" else None,
                                 f"measurements-{tier_of(tenant)}" if outcome == "accepted" else None)
    for _ in range(2):  # the second run must store nothing again
        got = rows_of(chains.guarded_intake_job(spark, small_dir, str(tmp_path)))
        assert {r["request_id"]: (r["outcome"], r["reason"], r["topic"]) for r in got} == want and len(got) == len(want)
        accepted = sum(o == "accepted" for o, *_ in want.values())
        stored = [spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("stopped", "measurements", "messages")]
        assert stored == [len(want) - accepted, accepted, accepted]


def test_tenant_controls_in_order(spark):
    """Made-up calls: a tenant over its limit with one blocked device, and a call without a tenant."""
    calls = spark.createDataFrame(
        [(i, "t", "d1" if i == 1 else "d2", i, i, 202) for i in range(5)] + [(9, None, "d1", 1, 1, 400)],
        "request_id long, customer_id string, device_id string, received_at_ms long, api_ingest_ts long, status int")
    blocks = spark.createDataFrame([("t", "d1", 0, None, "")], "customer_id string, device_id string, "
                                   "blocked_at_ms long, unblocked_at_ms long, reason string")
    got = {r["request_id"]: r["stop"] for r in rows_of(chains.stopped_by_tenant_controls(calls, blocks, limit=3))}
    assert got == {1: "device_blocked", 3: "rate_limited", 4: "rate_limited"}
