"""Hand-built cases for the rules that are easy to get wrong.

All rows here are made up for the test; several are deliberately malformed.
"""

import math
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_date
from fleetlens import schema as S
from fleetlens.functions.columns import alert_message, one_decimal
from fleetlens.operators import dedup, intake, lateness, topics, windows
from fleetlens.sources import sinks
from tests import models as M
from tests.conftest import rows_of


def feed_df(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {"uuid": "u", "customer_id": "c0", "device_id": "d0", "ts": 0, "api_ingest_ts": 0,
             "reading": 20.0, "arrival_ts": 0, "seq": i}
        d.update(r)
        full.append(tuple(d[c] for c in S.FEED_COLUMNS))
    return spark.createDataFrame(full, S.MEASUREMENTS)


def kept_seqs(df):
    return sorted(r["seq"] for r in rows_of(df.select("seq")))


# --- deduplication --------------------------------------------------------------------

def test_dropped_rows_are_not_remembered(spark):
    df = feed_df(spark, [dict(uuid="u1", ts=1, arrival_ts=0), dict(uuid="u2", ts=1, arrival_ts=1),
                         dict(uuid="u2", ts=2, arrival_ts=2)])
    assert kept_seqs(dedup.dedup_measurements(df)) == [0, 2]


def test_ttl_runs_from_last_kept_row(spark):
    minute = 60_000
    df = feed_df(spark, [dict(uuid=f"u{i}", ts=7, arrival_ts=i * 6 * minute) for i in range(3)])
    assert kept_seqs(dedup.dedup_measurements(df)) == [0, 2]
    df = feed_df(spark, [dict(uuid=f"u{i}", ts=7, arrival_ts=a) for i, a in enumerate([0, 599_999, 600_000])])
    assert kept_seqs(dedup.dedup_measurements(df)) == [0, 2]


def test_same_device_id_under_two_tenants(spark):
    df = feed_df(spark, [dict(customer_id="a", ts=5), dict(customer_id="b", ts=5, arrival_ts=1)])
    assert kept_seqs(dedup.dedup_measurements(df)) == [0, 1]


def test_whole_copies_keep_one(spark):
    df = feed_df(spark, [dict(uuid="x", ts=3, arrival_ts=10, seq=4), dict(uuid="x", ts=3, arrival_ts=10, seq=4)])
    assert kept_seqs(dedup.dedup_by_uuid(df)) == [4]


def test_invalid_rows_do_not_hide_valid_ones(spark):
    df = feed_df(spark, [dict(ts=1, reading=float("nan")), dict(ts=1, reading=21.0, arrival_ts=5)])
    assert kept_seqs(dedup.dedup_measurements(df)) == [1]


def test_rebound_message_ids_use_the_general_fold(spark):
    # A message ID that reappears with another device time links two ts groups.
    rows = [dict(uuid="u1", ts=1, arrival_ts=0), dict(uuid="u1", ts=2, arrival_ts=1),
            dict(uuid="u3", ts=2, arrival_ts=2), dict(uuid="u4", ts=9, arrival_ts=3)]
    df = feed_df(spark, rows)
    assert dedup.profile(df)[0]
    model, _ = M.dedup([dict(r, customer_id="c0", device_id="d0", seq=i) for i, r in enumerate(rows)])
    assert kept_seqs(dedup.dedup_measurements(df)) == sorted(r["seq"] for r in model)


row_strategy = st.fixed_dictionaries({
    "uuid": st.sampled_from(["a", "b", "c", "d"]),
    "device_id": st.sampled_from(["d0", "d1"]),
    "ts": st.integers(0, 3),
    "arrival_ts": st.integers(0, 4) .map(lambda k: k * 300_000),
})


@settings(max_examples=8, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_dedup_matches_sequential_model(spark, rows):
    rows = [dict(r, customer_id="c0", api_ingest_ts=r["arrival_ts"], reading=20.0, seq=i)
            for i, r in enumerate(rows)]
    model, hits = M.dedup(rows)
    df = feed_df(spark, rows)
    assert kept_seqs(dedup.dedup_measurements(df)) == sorted(r["seq"] for r in model)
    ann = {r["seq"]: r[dedup.HIT] for r in rows_of(dedup.annotate_dedup(df))}
    assert ann == {r["seq"]: hits.get(id(r)) for r in rows}
    # The result does not depend on how the input is partitioned.
    assert kept_seqs(dedup.dedup_measurements(df.repartition(5, "uuid"))) == sorted(r["seq"] for r in model)


# --- windows and the detector ---------------------------------------------------------

def test_window_edges(spark):
    df = feed_df(spark, [dict(api_ingest_ts=59_999), dict(api_ingest_ts=60_000)])
    got = {r["seq"]: r["window_start_ms"] for r in rows_of(windows.window_assign(df))}
    assert got == {0: 0, 1: 60_000}


def readings_window(spark, values, ts_of=None):
    return feed_df(spark, [dict(uuid=f"u{i}", ts=(ts_of or {}).get(i, 100 + i), reading=v, arrival_ts=i,
                                api_ingest_ts=1000 + i) for i, v in enumerate(values)])


@pytest.mark.parametrize("values,alerts", [
    ([20.0], 0), ([21.1] * 100, 0), ([20.0] * 9 + [80.0], 0), ([20.0] * 18 + [80.0] * 2, 0),
    ([20.0] * 19 + [80.0] * 2, 2),
])
def test_detector_thresholds(spark, values, alerts):
    assert windows.detect_anomalies(readings_window(spark, values)).count() == alerts


def test_alert_line(spark):
    got = rows_of(windows.detect_anomalies(readings_window(spark, [20.0] * 10 + [80.0], {10: 7})))
    assert len(got) == 1
    assert math.isclose(got[0]["z"], 3.16227766, rel_tol=1e-8)
    assert got[0]["message"] == "Device d0@c0, measurement 80.0 C, time 7"


def test_one_decimal_rounds_half_up(spark):
    df = spark.createDataFrame([(0.15,), (21.45,), (-0.04,), (80.0,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(one_decimal("x")).collect()] == ["0.2", "21.5", "-0.0", "80.0", "NaN", "null"]


def test_alert_message_keeps_ids(spark):
    df = spark.createDataFrame([("a@b", "c", 1.25, 9)], "device_id string, customer_id string, reading double, ts long")
    assert df.select(alert_message()).first()[0] == "Device a@b@c, measurement 1.3 C, time 9"


# --- lateness --------------------------------------------------------------------------

@pytest.mark.parametrize("m,label", [(None, "on_time"), (64_999, "on_time"), (65_000, "late_accepted"),
                                     (74_999, "late_accepted"), (75_000, "late_dropped")])
def test_lateness_labels(spark, m, label):
    df = spark.createDataFrame([(30_000, m)], "api_ingest_ts long, max_before_ms long")
    assert lateness.classify_lateness(df).first()["label"] == label


def test_max_before_excludes_copies_and_later_rows(spark):
    df = feed_df(spark, [dict(arrival_ts=5, api_ingest_ts=100, seq=1), dict(arrival_ts=5, api_ingest_ts=100, seq=1),
                         dict(arrival_ts=5, api_ingest_ts=300, seq=2), dict(arrival_ts=9, api_ingest_ts=50, seq=3),
                         dict(arrival_ts=2500, api_ingest_ts=10, seq=4)])
    got = {(r["seq"], r["max_before_ms"]) for r in rows_of(lateness.watermark_progress(df, bucket_ms=1000))}
    assert got == {(1, None), (2, 100), (3, 300), (4, 300)}


# --- intake ----------------------------------------------------------------------------

BODIES = [  # made-up payloads, several deliberately malformed
    ("GET", '{"customerId":"c","deviceId":"d","ts":1,"reading":20}', 405),
    ("POST", '{"customerId":"c","ts":1,"reading":20}', 400),
    ("POST", '{"customerId":"","deviceId":"d","ts":1,"reading":20}', 400),
    ("POST", '{"CustomerID":"c","deviceId":"d","ts":1,"reading":20}', 400),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1.5,"reading":20}', 400),
    ("POST", '{"customerId":"c","deviceId":"d","ts":9223372036854775808,"reading":20}', 400),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":"abc"}', 400),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":inf}', 400),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":200.1}', 400),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":NaN}', 400),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":Infinity}', 400),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":200}', 202),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":-100}', 202),
    ("POST", '{"customerId":"c","deviceId":"d","ts":"7","reading":"21.5"}', 202),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":21.5d}', 202),
    ("POST", '{"customerId":"c","deviceId":"d","ts":1,"reading":1,"reading":2}', 202),
    ("POST", '{"customerId":null,"deviceId":"d","ts":1,"reading":2}', 202),
    ("POST", '{"customerId":"a,b","deviceId":"d","ts":1,"reading":2}', 202),
    ("POST", '{"customerId":"c","deviceId":" \t","ts":1,"reading":2}', 400),
    ("post", '{"customerId":"c","deviceId":"d","ts":1,"reading":2}', 405),
    ("POST", "", 400),
]


def test_intake_outcomes(spark):
    df = spark.createDataFrame([(i, m, b, 1000 + i) for i, (m, b, _) in enumerate(BODIES)], S.REQUESTS)
    got = {r["request_id"]: r for r in rows_of(intake.classify(df))}
    for i, (m, b, status) in enumerate(BODIES):
        assert got[i]["status"] == status, b
        assert got[i]["status"] == M.classify(m, b)[0], b
    assert got[15]["reading"] == 2.0
    assert got[16]["customer_id"] == "null"
    assert got[17]["customer_id"] == "a"


def test_message_ids_are_stable_and_distinct(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("request_id"))
    a = {r[0]: r[1] for r in df.select("request_id", intake.message_id()).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("request_id", intake.message_id()).collect()}
    assert a == b and len(set(a.values())) == len(a)


# --- topics -----------------------------------------------------------------------------

MESSAGES = [  # made-up topic messages, most of them deliberately broken
    (b"d@c", b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":3.5}', None),
    (None, b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":3.5}', "null key"),
    (b"dc", b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":3.5}', "bad key"),
    (b"d@", b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":3.5}', "bad key"),
    (b"\xff@c", b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":3.5}', "bad key"),
    (b"a@b@c", b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":3}', None),
    (b"d@c", b'\xff\xfe', "invalid utf-8"),
    (b"d@c", b'{"uuid":"u","ts":1', "not json"),
    (b"d@c", b'u;1;2;3.5', "not json"),
    (b"d@c", b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":3.5} x', "not json"),
    (b"d@c", b'{"uuid":"u","ts":1,"apiIngestTs":2}', "missing field"),
    (b"d@c", b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":null}', "missing field"),
    (b"d@c", b'{"uuid":"u","ts":1,"apiIngestTs":2,"reading":"3.5"}', "wrong type"),
    (b"d@c", b'{"uuid":"u","ts":1.5,"apiIngestTs":2,"reading":3.5}', "wrong type"),
    (b"d@c", b'{"uuid":7,"ts":1,"apiIngestTs":2,"reading":3.5}', "wrong type"),
    (b"d@c", b'{"reading":3.5,"unit":"C","apiIngestTs":2,"ts":1,"uuid":"u"}', None),
]


def test_topic_reasons(spark):
    rows = [(k, v, "measurements-light", 0, i, None, 0) for i, (k, v, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, S.TOPIC_RECORDS)
    got = {r["offset"]: r for r in rows_of(topics.decode(df))}
    for i, (k, v, reason) in enumerate(MESSAGES):
        assert got[i]["reason"] == reason, (k, v)
        assert M.decode_topic(k, v)[0] == reason
    assert (got[5]["device_id"], got[5]["customer_id"]) == ("a@b", "c")


def test_shuffled_input_gives_same_alerts(spark):
    rnd = random.Random(7)
    rows = [dict(uuid=f"u{i}", ts=i, reading=20.0 + rnd.random(), arrival_ts=i, api_ingest_ts=1000 + i)
            for i in range(40)] + [dict(uuid="spike", ts=99, reading=90.0, arrival_ts=50, api_ingest_ts=1050)]
    df = feed_df(spark, rows)
    a = kept_seqs(windows.detect_anomalies(dedup.dedup_measurements(df)))
    b = kept_seqs(windows.detect_anomalies(dedup.dedup_measurements(df.repartition(3))))
    assert a == b == [40]


def test_long_resend_chain_matches_model(spark):
    # One device time resent every 7 minutes for three hours, plus copies and a second uuid per step.
    rows = []
    for i in range(26):
        rows.append(dict(uuid=f"a{i}", ts=5, arrival_ts=i * 420_000))
        if i % 4 == 0:
            rows.append(dict(uuid=f"a{i}", ts=5, arrival_ts=i * 420_000))
        rows.append(dict(uuid=f"b{i}", ts=5, arrival_ts=i * 420_000 + 599_999))
    full = [dict(r, customer_id="c0", device_id="d0", api_ingest_ts=r["arrival_ts"], reading=20.0, seq=i)
            for i, r in enumerate(rows)]
    model, hits = M.dedup(full)
    df = feed_df(spark, full)
    ann = {r["seq"]: (r[dedup.KEPT], r[dedup.HIT]) for r in rows_of(dedup.annotate_dedup(df))}
    assert ann == {r["seq"]: (id(r) not in hits, hits.get(id(r))) for r in full}


def test_long_groups(spark):
    # Resends of one device time spread over hours without a pause.
    rows = [dict(uuid=f"r{i}", ts=1 + (i % 2), arrival_ts=i * 250_000) for i in range(30)]
    rows += [dict(uuid="r3", ts=2, arrival_ts=750_000, seq=3)]
    full = [dict(r, customer_id="c0", device_id="d0", api_ingest_ts=r["arrival_ts"], reading=20.0,
                 seq=r.get("seq", i)) for i, r in enumerate(rows)]
    df = feed_df(spark, full)
    keys = ["customer_id", "device_id", "ts"]
    got = {r["seq"]: r[dedup.KEPT] for r in rows_of(dedup.annotate_ttl_chain(df, keys))
           if r[dedup.KEPT]}
    model, _ = M.dedup(full, "ts")
    assert sorted(got) == sorted(r["seq"] for r in model)


def test_long_chain_of_linked_device_times(spark):
    # Each message ID returns once with the next device time: 90 device times hang together.
    full = [dict(uuid=f"u{(i + 1) // 2}", ts=i // 2, arrival_ts=i * 1000, seq=i, customer_id="c0",
                 device_id="d0", api_ingest_ts=i * 1000, reading=20.0) for i in range(180)]
    model, _ = M.dedup(full)
    got = [r["seq"] for r in rows_of(dedup.dedup_measurements(feed_df(spark, full)))]
    assert sorted(got) == sorted(r["seq"] for r in model)


@pytest.mark.parametrize("value", [21.1, 0.1, -3.3])
def test_constant_window_never_alerts(spark, value):
    rows = [dict(uuid=f"u{i}", ts=i, arrival_ts=i * 100, seq=i, customer_id="c0", device_id="d0",
                 api_ingest_ts=i * 100, reading=value) for i in range(100)]
    # Two rows of the next window move the watermark past the first one, then a late row follows.
    rows += [dict(rows[0], uuid=f"n{i}", ts=200 + i, seq=100 + i, arrival_ts=66_000 + i,
                  api_ingest_ts=66_000) for i in range(2)]
    rows += [dict(rows[0], uuid="late", ts=300, seq=102, arrival_ts=67_000, api_ingest_ts=30_000)]
    labelled = lateness.classify_lateness(lateness.with_max_before(feed_df(spark, rows)))
    fires, candidates = lateness.firings(labelled)
    assert fires.count() == 3 and fires.where("stddev > 0").count() == 0
    assert lateness.firing_alerts(fires, candidates).count() == 0


@pytest.mark.parametrize("tail", ["", "]", "] junk", ", 1", '] "x"'])
def test_topic_value_is_one_object(spark, tail):
    value = '{"uuid":"u","ts":1,"apiIngestTs":2,"reading":3.5}' + tail
    df = spark.createDataFrame([(b"d@c", value.encode())], "key binary, value binary")
    assert topics.decode(df).first()["reason"] == ("not json" if tail else None)


def test_utc_date_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        day = spark.range(1).select(utc_date(F.lit(86_400_000 - 1)).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == "1970-01-01"


def test_stored_ids_are_read_by_partition(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = [("2025-03-10", "a", 1), ("2025-03-10", "b", 2), ("2025-03-11", "a", 3)]
    key, schema = ["day", "id"], "day string, id string, value int"
    assert sinks.append_new(spark.createDataFrame(rows + rows[:1], schema), path, key, ["day"]) == 3
    # A damaged file on a date that the run doesn't touch goes unread.
    for file in (tmp_path / "store" / "day=2025-03-11").glob("*.parquet"):
        file.write_bytes(b"damaged")
    later = [("2025-03-10", "b", 9), ("2025-03-10", "c", 4), ("2025-03-12", "a", 5)]
    assert sinks.append_new(spark.createDataFrame(later, schema), path, key, ["day"]) == 2
    assert sinks.append_new(spark.createDataFrame(later, schema), path, key, ["day"]) == 0


def test_running_summaries_over_slices(spark):
    readings = [20.0, 20.5, 19.0, 90.0, 20.1, 20.1, 3.3]
    rows = [("k", 1000 + 400 * i, i, x) for i, x in enumerate(readings)] + [("one", 5, 9, 7.0)]
    table = spark.createDataFrame(rows, "key string, arrival_ts long, seq long, reading double")
    got = {r["seq"]: (r["position"], r["upto"]) for r in lateness.running_summaries(table, ["key"]).collect()}
    for i in range(len(readings)):
        position, upto = got[i]
        so_far = readings[:i + 1]
        assert (position, upto["n"], upto["low"], upto["high"]) == (i + 1, i + 1, min(so_far), max(so_far))
        assert upto["mean"] == pytest.approx(statistics.fmean(so_far))
        assert upto["squares"] == pytest.approx(statistics.pvariance(so_far) * len(so_far), abs=1e-9)
    assert got[9][1]["squares"] == 0
