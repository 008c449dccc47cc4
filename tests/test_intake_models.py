"""Intake and topic queries against the sequential models."""

import math
import re

import pytest

from fleetlens.operators import topics
from fleetlens.plans import intake as qi
from fleetlens.plans import jobs as qj
from fleetlens.sources.tables import read_table
from tests import models as M
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def request_rows(spark, small_dir):
    return rows_of(read_table(spark, small_dir, "requests"))


def test_extract_fields(spark, small_dir, request_rows):
    got = {r["request_id"]: r for r in rows_of(qi.extract_fields(spark, small_dir))}
    assert len(got) == len(request_rows)
    for req in request_rows:
        want = M.extract(req["body"])
        row = got[req["request_id"]]
        assert {k: row[k] for k in want} == want, req["body"]


def test_classify_requests(spark, small_dir, request_rows):
    got = {r["request_id"]: (r["status"], r["reason"]) for r in rows_of(qi.classify_requests(spark, small_dir))}
    for req in request_rows:
        status, reason, *_ = M.classify(req["method"], req["body"])
        assert got[req["request_id"]] == (status, reason), req["body"]


def test_coerce_numeric(spark, small_dir, request_rows):
    got = {r["request_id"]: r for r in rows_of(qi.coerce_numeric(spark, small_dir))}
    want = {}
    for req in request_rows:
        f = M.extract(req["body"])
        if any(M.blank(f[k]) for k in f):
            continue
        ts, rd = M.parse_long(f["ts_text"]), M.parse_double(f["reading_text"])
        if ts is not None and rd is not None:
            want[req["request_id"]] = (ts, rd)
    assert set(got) == set(want)
    for k, (ts, rd) in want.items():
        assert got[k]["ts"] == ts
        assert (math.isnan(rd) and math.isnan(got[k]["reading"])) or got[k]["reading"] == rd


UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


def test_intake_job(spark, small_dir, request_rows):
    got = {r["request_id"]: r for r in rows_of(qj.intake_job(spark, small_dir))}
    want = {}
    for req in request_rows:
        status, _, f, ts, rd = M.classify(req["method"], req["body"])
        if status == 202:
            want[req["request_id"]] = (f["customer_id"], f["device_id"], ts, req["received_at_ms"], rd)
    assert set(got) == set(want)
    for k, v in want.items():
        r = got[k]
        assert (r["customer_id"], r["device_id"], r["ts"], r["api_ingest_ts"], r["reading"]) == v
        assert UUID.fullmatch(r["uuid"])
    assert len({r["uuid"] for r in got.values()}) == len(got)
    again = {r["request_id"]: r["uuid"] for r in rows_of(qi.assign_message_id(spark, small_dir))}
    assert again == {k: r["uuid"] for k, r in got.items()}


def test_dead_letter_job(spark, small_dir, request_rows):
    got = {r["request_id"]: r for r in rows_of(qj.dead_letter_job(spark, small_dir))}
    for req in request_rows:
        status, reason, f, *_ = M.classify(req["method"], req["body"])
        if status == 202:
            assert req["request_id"] not in got
        else:
            r = got[req["request_id"]]
            assert (r["status"], r["reason"], r["body"], r["customer_id"]) == (status, reason, req["body"],
                                                                               f["customer_id"])


def test_topic_decoding(spark, small_dir):
    msgs = rows_of(read_table(spark, small_dir, "topic_records"))
    good = {(r["topic"], r["partition"], r["offset"]): r
            for r in rows_of(topics.decoded_records(read_table(spark, small_dir, "topic_records")))}
    dead = {(r["topic"], r["partition"], r["offset"]): r["reason"]
            for r in rows_of(qj.topic_dead_letters(spark, small_dir))}
    for m in msgs:
        k = (m["topic"], m["partition"], m["offset"])
        reason, rec = M.decode_topic(m["key"], m["value"])
        if reason is None:
            assert k in good and k not in dead
            assert {c: good[k][c] for c in rec} == rec
        else:
            assert dead.get(k) == reason, (m["key"], m["value"])
