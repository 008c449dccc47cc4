"""Plain sequential models of the engine's semantics, used as test oracles.

They process rows one at a time in arrival order, the way the specification
is written, with no attempt at scale.  Rows are dicts with the feed columns.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

TTL = 600_000
WINDOW = 60_000
DELAY = 5_000
GRACE = 10_000


def arrival_key(r):
    return (r["arrival_ts"], r["seq"])


def valid(r, lo=-100.0, hi=200.0):
    x = r["reading"]
    return x is not None and not (isinstance(x, float) and math.isnan(x)) and lo <= x <= hi


def dedup(rows, mode="both", ttl=TTL):
    """Kept rows and, for dropped rows, the hit kind ('uuid' or 'ts')."""
    seen_u, seen_t = {}, {}
    kept, hits = [], {}
    for r in sorted(rows, key=arrival_key):
        dev = (r["customer_id"], r["device_id"])
        a = r["arrival_ts"]
        ku, kt = (dev, r["uuid"]), (dev, r["ts"])
        uh = mode in ("both", "uuid") and ku in seen_u and 0 <= a - seen_u[ku] < ttl
        th = mode in ("both", "ts") and kt in seen_t and 0 <= a - seen_t[kt] < ttl
        if uh or th:
            hits[id(r)] = "uuid" if uh else "ts"
            continue
        kept.append(r)
        seen_u[ku] = a
        seen_t[kt] = a
    return kept, hits


def max_before(rows):
    """seq -> largest api_ingest_ts among rows strictly earlier in arrival order (copies excluded)."""
    out, best = {}, None
    distinct = {}
    for r in rows:
        distinct[r["seq"]] = r
    for r in sorted(distinct.values(), key=arrival_key):
        out[r["seq"]] = best
        best = r["api_ingest_ts"] if best is None else max(best, r["api_ingest_ts"])
    return out


def window_start(t, size=WINDOW):
    return t - t % size


def label(m, ws, size=WINDOW):
    end = ws + size
    if m is None or m < end + DELAY:
        return "on_time"
    if m < end + DELAY + GRACE:
        return "late_accepted"
    return "late_dropped"


def zscores(readings):
    n = len(readings)
    mean = sum(readings) / n
    var = sum((x - mean) ** 2 for x in readings) / n
    sd = math.sqrt(var)
    return [None if sd == 0 else abs(x - mean) / sd for x in readings]


def alerts_of(rows, threshold=3.0):
    zs = zscores([r["reading"] for r in rows])
    return [(r, z) for r, z in zip(rows, zs) if z is not None and round(z, 9) > threshold]


def by_window(rows, size=WINDOW):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["customer_id"], r["device_id"], window_start(r["api_ingest_ts"], size))].append(r)
    return groups


def detect(rows, threshold=3.0):
    out = []
    for key, grp in by_window(rows).items():
        out += [(key, r, z) for r, z in alerts_of(grp, threshold)]
    return out


def firings(kept, m):
    """(window key, firing number, rows scored, alerts) for every firing, with lateness."""
    result = []
    for key, grp in by_window(kept).items():
        ws = key[2]
        labelled = [(r, label(m[r["seq"]], ws)) for r in sorted(grp, key=arrival_key)]
        on_time = [r for r, lab in labelled if lab == "on_time"]
        late = [r for r, lab in labelled if lab == "late_accepted"]
        fires = []
        if on_time:
            fires.append(list(on_time))
        for i in range(len(late)):
            fires.append(on_time + late[: i + 1])
        for n, rows in enumerate(fires, start=1):
            result.append((key, n, rows, alerts_of(rows)))
    return result


def stuck_runs(kept, min_run=5):
    per = defaultdict(list)
    for r in kept:
        per[(r["customer_id"], r["device_id"])].append(r)
    runs = []
    for dev, rows in per.items():
        rows.sort(key=lambda r: (r["api_ingest_ts"], r["seq"]))
        cur = [rows[0]]
        for r in rows[1:]:
            if r["reading"] == cur[-1]["reading"]:
                cur.append(r)
            else:
                runs.append((dev, cur))
                cur = [r]
        runs.append((dev, cur))
    return [(dev, run) for dev, run in runs if len(run) >= min_run]


# --- intake ------------------------------------------------------------------------

PAIR = re.compile(r'"([A-Za-z0-9_]+)"[ \t\n\x0b\f\r]*:[ \t\n\x0b\f\r]*"?([^,"}]+)"?')
FLOAT = re.compile(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                   r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)")


def extract(body):
    fields = {}
    for m in PAIR.finditer(body):
        fields[m.group(1)] = m.group(2)
    return {"customer_id": fields.get("customerId"), "device_id": fields.get("deviceId"),
            "ts_text": fields.get("ts"), "reading_text": fields.get("reading")}


def blank(s):
    return s is None or all(ord(c) <= 0x20 for c in s)


def strip_low(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def parse_long(s):
    s = strip_low(s)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**63 <= v < 2**63 else None


def parse_double(s):
    s = strip_low(s)
    if not FLOAT.fullmatch(s):
        return None
    t = s.rstrip("fFdD") if not s.endswith(("NaN", "Infinity")) else s
    if t.lstrip("+-") == "NaN":
        return float("nan")
    if t.lstrip("+-") == "Infinity":
        return float("-inf") if t.startswith("-") else float("inf")
    if "x" in t.lower():
        return float.fromhex(t)
    return float(t)


def classify(method, body):
    f = extract(body)
    if method != "POST":
        return 405, "Only POST is supported", f, None, None
    if any(blank(f[k]) for k in ("customer_id", "device_id", "ts_text", "reading_text")):
        return 400, "Missing required field(s)", f, None, None
    ts, reading = parse_long(f["ts_text"]), parse_double(f["reading_text"])
    if ts is None or reading is None:
        return 400, "ts and reading must be numeric", f, ts, reading
    if math.isnan(reading) or reading < -100 or reading > 200:
        return 400, "Reading out of valid range", f, ts, reading
    return 202, "Accepted", f, ts, reading


# --- topics -------------------------------------------------------------------------

def decode_topic(key, value):
    """(reason or None, decoded dict or None)."""
    if key is None:
        return "null key", None
    try:
        k = bytes(key).decode("utf-8")
    except UnicodeDecodeError:
        return "bad key", None
    if "@" not in k:
        return "bad key", None
    dev, _, cust = k.rpartition("@")
    if not dev or not cust:
        return "bad key", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid utf-8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not json", None
    if not isinstance(obj, dict):
        return "not json", None
    names = ("uuid", "ts", "apiIngestTs", "reading")
    if any(obj.get(n) is None for n in names):
        return "missing field", None
    u, ts, api, rd = (obj[n] for n in names)
    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63

    if not isinstance(u, str) or not is_int(ts) or not is_int(api) or \
            not (isinstance(rd, (int, float)) and not isinstance(rd, bool)):
        return "wrong type", None
    return None, {"uuid": u, "customer_id": cust, "device_id": dev, "ts": ts, "api_ingest_ts": api,
                  "reading": float(rd)}
