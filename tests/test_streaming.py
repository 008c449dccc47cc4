"""Streaming jobs give the batch results, also when stopped and resumed midway."""

import os
import statistics
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from fleetlens.plans import detection as qdet
from fleetlens.plans import intake as qi
from fleetlens.plans import jobs as qj
from fleetlens.sources.tables import read_table
from fleetlens.streaming import detection as sd
from tests import models as M
from tests.conftest import rows_of

SLICES = 3


def land(src_file, order, folder, first, last):
    """Write slices [first, last) of the table, ordered by `order`, as one file each."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(src_file)
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    n = t.num_rows
    cuts = [0]
    col = t.column(order).to_pylist()
    for k in range(1, SLICES):
        c = n * k // SLICES
        while 0 < c < n and col[c] == col[c - 1]:
            c += 1
        cuts.append(c)
    cuts.append(n)
    for i in range(first, last):
        path = os.path.join(folder, f"slice-{i}.parquet")
        pq.write_table(t.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def two_phase(small_dir, table, order, run):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = os.path.join(small_dir, f"{table}.parquet")
    landing, out, ck = (os.path.join(root, p) for p in ("landing", "out", "ck"))
    land(src, order, landing, 0, 1)
    run(landing, out, ck)
    land(src, order, landing, 1, SLICES)
    run(landing, out, ck)
    return out


def seqs(df):
    return sorted(r["seq"] for r in rows_of(df.select("seq")))


def run_job(spark, small_dir, kind, **options):
    jobs = []

    def run(source, out, checkpoint):
        # A new object each time, as after a restart.
        jobs.append(kind(out, **options))
        sd.run_detection(spark, source, jobs[-1], checkpoint, max_files=1)

    two_phase(small_dir, "measurements", "arrival_ts", run)
    return jobs[-1]


def run_detector(spark, small_dir, **options):
    job = run_job(spark, small_dir, sd.WindowDetector, **options)
    job.flush(spark)
    return job


def surviving(feed_rows, deduplicate=True):
    m = M.max_before(feed_rows)
    rows = [r for r in feed_rows if M.valid(r)]
    if deduplicate:
        rows, _ = M.dedup(rows)
    return [r for r in rows if M.label(m[r["seq"]], M.window_start(r["api_ingest_ts"])) != "late_dropped"]


def test_streaming_anomaly_job(spark, small_dir, feed_rows):
    det = run_detector(spark, small_dir)
    got = sorted(r["seq"] for r in rows_of(det.alerts(spark)))
    want = sorted(r["seq"] for _, r, _ in M.detect(surviving(feed_rows)))
    assert got == want


def test_stream_anomalies_without_dedup(spark, small_dir, feed_rows):
    det = run_detector(spark, small_dir, deduplicate=False)
    got = sorted(r["seq"] for r in rows_of(det.alerts(spark)))
    want = sorted(r["seq"] for _, r, _ in M.detect(surviving(feed_rows, deduplicate=False)))
    assert got == want


def test_incremental_window_stats(spark, small_dir, feed_rows):
    job = run_job(spark, small_dir, sd.RunningStats)
    got = {(r["customer_id"], r["device_id"], r["window_start_ms"]): r for r in rows_of(job.result(spark))}
    groups = M.by_window(surviving(feed_rows))
    assert set(got) == set(groups)
    for k, rows in groups.items():
        readings = [r["reading"] for r in rows]
        assert (got[k]["n"], got[k]["min_reading"], got[k]["max_reading"]) == (
            len(rows), min(readings), max(readings))
        assert got[k]["mean"] == pytest.approx(statistics.fmean(readings), abs=1e-9)
        assert got[k]["stddev"] == pytest.approx(statistics.pstdev(readings), abs=1e-9)
        assert got[k]["has_anomaly"] == bool(M.alerts_of(rows))
    stored = {name for _, _, files in os.walk(job.out) for name in files if name.endswith(".parquet")}
    columns = {c for d, _, files in os.walk(f"{job.out}/state") for f in files if f in stored
               for c in pq.read_schema(os.path.join(d, f)).names}
    assert columns and "reading" not in columns  # no window row is kept


def test_stream_stuck_sensors(spark, small_dir):
    job = run_job(spark, small_dir, sd.StuckRunTracker)
    got = sorted(tuple(r) for r in job.runs(spark).collect())
    want = sorted(tuple(r) for r in qdet.detect_stuck_sensors(spark, small_dir).collect())
    assert got == want


def live_model(feed_rows, idle=15_000):
    """(seq, closed_at_ms, closed_by) of every alert, one feed row after the other."""
    ahead = M.max_before(feed_rows)
    kept = {r["seq"] for r in M.dedup([r for r in feed_rows if M.valid(r)])[0]}
    windows, closed, alerts, last = {}, set(), [], None

    def close(key, at, by):
        closed.add(key)
        alerts.extend((r["seq"], at, by) for r, _ in M.alerts_of(windows.pop(key)))

    for r in sorted({r["seq"]: r for r in feed_rows}.values(), key=lambda r: (r["arrival_ts"], r["seq"])):
        if last is not None and r["arrival_ts"] - last >= idle:
            for key in list(windows):
                close(key, last + idle, "silence")
        last = r["arrival_ts"]
        for key in [k for k in windows if r["api_ingest_ts"] >= k[2] + 65_000]:
            close(key, last, "watermark")
        start = M.window_start(r["api_ingest_ts"])
        key = (r["customer_id"], r["device_id"], start)
        if r["seq"] in kept and M.label(ahead[r["seq"]], start) == "on_time" and key not in closed:
            windows.setdefault(key, []).append(r)
    for key in list(windows):
        close(key, last + idle, "silence")
    return sorted(alerts)


def sensor_rows(first, count, device="d", start=0, every=10):
    """Equal readings with a spike at the end; made up for the tests."""
    return [(f"u{first + i}", "c", device, first + i, start + i * every, 20.0 if i < count - 1 else 90.0,
             start + i * every, first + i) for i in range(count)]


@pytest.mark.parametrize("unused", [0])
def test_intake_batch_and_dead_letters_cover_all(spark, small_dir, unused):
    total = read_table(spark, small_dir, "requests").count()
    assert qj.intake_job(spark, small_dir).count() + qj.dead_letter_job(spark, small_dir).count() == total
    assert qi.classify_requests(spark, small_dir).count() == total


def test_retried_micro_batch_writes_nothing_twice(spark, small_dir, feed_rows):
    # A micro-batch that fails after writing and is run again with the same ID must not duplicate.
    feed = read_table(spark, small_dir, "measurements")
    cut = sorted(r["arrival_ts"] for r in feed_rows)[len(feed_rows) // 2]
    first, second = feed.filter(feed.arrival_ts < cut), feed.filter(feed.arrival_ts >= cut)
    root = tempfile.mkdtemp(prefix="retry-", dir="/tmp")
    det = sd.WindowDetector(os.path.join(root, "out"))
    det(first, 0)
    det(first, 0)
    det(second, 1)
    det(second, 1)
    det.flush(spark)
    got = sorted(r["seq"] for r in rows_of(det.alerts(spark)))
    assert got == sorted(r["seq"] for _, r, _ in M.detect(surviving(feed_rows)))
