"""Order-dependent deduplication with a time-to-live memory.

Rows are judged in arrival order `(arrival_ts, seq)`.  A device remembers the
message IDs (`uuid`) and device times (`ts`) of the rows it *kept*; a later row
that repeats either within `ttl_ms` of arrival time is dropped.  A dropped row
records nothing and a hit does not extend the memory, so the result depends on
order: for `(u1,t1) (u2,t1) (u2,t2)` rows 1 and 3 survive, and copies of one ts
at minutes 0, 6 and 12 keep minutes 0 and 12.

Plan shape.  Rows interact only through a shared `(device, ts)` or
`(device, uuid)`.  When every message ID of a device carries a single device
time (as intake guarantees), a uuid hit is always also a ts hit, and the job
reduces to an independent TTL chain per `(device, ts)` group:

* one hash exchange on `(customer_id, device_id, ts)` -- this spreads even the
  busiest device over all tasks, since its readings carry distinct times;
* each group is cut wherever a row arrives a TTL or more after the row before it;
  of the rows within a TTL of a run's start, exactly the first is kept (the common case);
* only rows that arrive later in their run (repeats without a pause) are judged one
  after the other, in sorted order and with one remembered row;
* keys that hold far more rows than others, such as the one device time of a sensor whose
  clock stands still, are cut into slices of arrival time that are judged side by side.

If some message ID is seen with several device times, the affected rows are
connected through those IDs; their components are found by star
contraction and judged in arrival order, with one TTL of kept rows in memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import config as C
from fleetlens.functions.columns import floor_to
from fleetlens.schema import DEVICE
from fleetlens.operators.components import connected_components
from fleetlens.sources.workspace import materialize

ORDER = ["arrival_ts", "seq"]

RUN = "_run"
KEPT = "_kept"
HIT = "_hit"  # 'uuid' or 'ts' for dropped rows, null for kept rows

BUCKETS = 65_536  # groups of keys whose rows are counted together
BUSY_ROWS = 1_000_000  # a bucket with more rows, and four times the average, is judged in slices
SLICE = "_slice"
SLICE_TTLS = 2  # length of a slice of arrival time


def filter_range(df: DataFrame, lo: float = C.MIN_VALID_READING,
                 hi: float = C.MAX_VALID_READING, col: str = "reading") -> DataFrame:
    """Keep rows whose reading is a number within [lo, hi]; NaN and null fail.

    Written as plain comparisons so the null and bound tests reach the parquet
    scan as pushed filters (row groups outside the range are skipped).
    """
    x = F.col(col)
    return df.filter(x.isNotNull() & (x >= F.lit(float(lo))) & (x <= F.lit(float(hi))) & ~F.isnan(x))


def _judge_in_order(keys: list[str], ttl_ms: int):
    """Judges rows that arrive sorted by `keys` and arrival, remembering only the last kept row.

    The last two columns, which are not returned, hold the arrival and message ID of the row that
    was kept last before the first of these `keys`, or nulls.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = last = hit = None
        for batch in batches:
            kept, hits = [], []
            names = [*keys, "arrival_ts", "uuid", "_seen", "_seen_uuid"]
            for *key, arrival, uuid, seen, seen_uuid in zip(*(batch[n].to_pylist() for n in names)):
                if key != group:
                    group, last, hit = key, seen, seen_uuid
                keep = last is None or arrival - last >= ttl_ms
                if keep:
                    last, hit = arrival, uuid
                kept.append(keep)
                hits.append(None if keep else hit)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(kept, pa.bool_()), pa.array(hits, pa.string())],
                [*batch.schema.names[:-2], KEPT, "_hit_uuid"])
    return run


def _judged(rows: DataFrame, columns: list[str], keys: list[str], ttl_ms: int) -> DataFrame:
    """`columns`, `_kept` and `_hit_uuid` of rows with `_seen` and `_seen_uuid`, judged per `keys`."""
    inner = list(dict.fromkeys([*columns, *keys]))
    schema = T.StructType([*rows.select(*inner).schema.fields, T.StructField(KEPT, T.BooleanType()),
                           T.StructField("_hit_uuid", T.StringType())])
    return (rows.select(*inner, "_seen", "_seen_uuid").repartition(*keys)
                .sortWithinPartitions(*keys, *ORDER)
                .mapInArrow(_judge_in_order(keys, ttl_ms), schema).select(*columns, KEPT, "_hit_uuid"))


def _steps(keys: list[str], ttl_ms: int):
    """Sums up a slice: which row is kept last in it, given when the memory from before runs out.

    Takes the slice's distinct arrival times.  Returns steps in order: if the memory runs out by
    `_until` (and after the step before), the row that arrived at `_last` is the last one kept.
    """
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("arrival_ts", ignore_index=True)
        times = frame["arrival_ts"].to_numpy()
        after = np.searchsorted(times, times + ttl_ms)  # the row kept next after each row
        last = np.where(after < len(times), after, np.arange(len(times)))
        while (last[last] != last).any():
            last = last[last]
        last = last[:np.searchsorted(times, frame[SLICE].iloc[0] + ttl_ms) + 1]
        ends = np.flatnonzero(np.append(last[1:] != last[:-1], True))
        kept = last[ends]
        return frame.loc[ends, [*keys, SLICE]].assign(
            _until=times[ends], _last=times[kept], _last_uuid=frame["_uuid"].to_numpy()[kept])
    return run


def _carry(keys: list[str], ttl_ms: int):
    """Follows the steps of each key's slices in order; returns what is remembered as each begins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = part = seen = seen_uuid = runs_out = None
        waiting = False
        for batch in batches:
            begins, memory = [], []
            names = [*keys, SLICE, "_until", "_last", "_last_uuid"]
            for at, (*key, start, until, last, uuid) in enumerate(
                    zip(*(batch[n].to_pylist() for n in names))):
                if key != group:
                    group, part, seen, seen_uuid = key, None, None, None
                if start != part:
                    part, waiting = start, True
                    runs_out = None if seen is None else seen + ttl_ms
                    begins.append(at)
                    memory.append((seen, seen_uuid))
                if waiting and (runs_out is None or until >= runs_out):
                    seen, seen_uuid, waiting = last, uuid, False
            first = batch.take(pa.array(begins, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(first[n] for n in [*keys, SLICE]), pa.array([m[0] for m in memory], pa.int64()),
                 pa.array([m[1] for m in memory], pa.string())], [*keys, SLICE, "_seen", "_seen_uuid"])
    return run


def _judge_in_slices(df: DataFrame, keys: list[str], ttl_ms: int) -> DataFrame:
    """The marks of `annotate_ttl_chain` with the rows of one key spread over many tasks.

    Each slice of arrival time is first summed up on its own.  Only these short summaries are
    followed in order per key; then every slice knows what was remembered as it began, and its rows
    are judged independently of the others.  A summary grows with the distinct milliseconds of one
    TTL at most, never with the rows.
    """
    rows = df.withColumn(SLICE, floor_to(F.col("arrival_ts"), SLICE_TTLS * ttl_ms))
    arrivals = (rows.groupBy(*keys, SLICE, "arrival_ts").agg(F.min(F.struct("seq", "uuid")).alias("_row"))
                    .select(*keys, SLICE, "arrival_ts", F.col("_row.uuid").alias("_uuid")))
    group = rows.select(*keys, SLICE).schema.fields
    long, text = T.LongType(), T.StringType()
    steps = arrivals.groupBy(*keys, SLICE).applyInPandas(_steps(keys, ttl_ms), T.StructType(
        [*group, T.StructField("_until", long), T.StructField("_last", long),
         T.StructField("_last_uuid", text)]))
    memory = (steps.repartition(*keys).sortWithinPartitions(*keys, SLICE, "_until")
                   .mapInArrow(_carry(keys, ttl_ms), T.StructType(
                       [*group, T.StructField("_seen", long), T.StructField("_seen_uuid", text)])))
    return _judged(rows.join(memory, [*keys, SLICE]), df.columns, [*keys, SLICE], ttl_ms)


def _bucket(keys: list[str]) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("bucket")


def _busy(buckets: pa.Table) -> list[int]:
    """Buckets that hold far more rows than others, from (bucket, rows); at most a quarter of all."""
    rows = buckets["rows"].to_numpy()
    limit = max(BUSY_ROWS, 4 * rows.sum() / BUCKETS)
    return buckets["bucket"].to_numpy()[rows > limit].tolist()


def busy_buckets(df: DataFrame, keys: list[str]) -> list[int]:
    """Buckets of `keys` that one task should not judge alone; counted before any shuffle."""
    return _busy(df.groupBy(_bucket(keys)).agg(F.count(F.lit(1)).alias("rows")).toArrow())


def annotate_ttl_chain(df: DataFrame, keys: list[str], ttl_ms: int = C.DEDUP_TTL_MS,
                       busy: list[int] | None = None) -> DataFrame:
    """Mark each row kept or dropped by a per-`keys` memory of kept rows' arrival times.

    Adds `_kept` (boolean) and `_hit_uuid` (for a dropped row, the uuid of the kept
    row whose memory it hit; null for kept rows).  Key columns must not be null.

    A row that arrives at least a TTL after the row before it is kept whatever came
    earlier, so every group falls into independent runs there.  A run keeps its first row
    and drops what arrives within a TTL of it, all of which one sort in arrival order tells.
    The rows that a run holds beyond that, repeats without a pause of a TTL, are rare; they
    are judged one after the other, which holds one row in memory however long a run is.  Keys in the buckets `busy` (see
    `busy_buckets`) are judged in slices of time instead, with the same result.
    """
    if busy:
        apart = _bucket(keys).isin(busy)
        return (annotate_ttl_chain(df.filter(~apart), keys, ttl_ms)
                .unionByName(_judge_in_slices(df.filter(apart), keys, ttl_ms)))
    cols = df.columns
    order = Window.partitionBy(*keys).orderBy(*ORDER)
    gap = F.col("arrival_ts") - F.lag("arrival_ts").over(order)
    first = F.struct(F.col("arrival_ts").alias("a"), F.col("uuid").alias("u"))
    d = (df.withColumn("_starts", gap.isNull() | (gap >= F.lit(ttl_ms)))
           .withColumn(RUN, F.last(F.when(F.col("_starts"), first), ignorenulls=True).over(order)))
    age = F.col("arrival_ts") - F.col(f"{RUN}.a")
    early = (d.filter(age < F.lit(ttl_ms))
              .select(*cols, F.col("_starts").alias(KEPT),
                      F.when(~F.col("_starts"), F.col(f"{RUN}.u")).alias("_hit_uuid")))
    rest = d.filter(age >= F.lit(ttl_ms)).select(
        *cols, F.col(f"{RUN}.a").alias("_seen"), F.col(f"{RUN}.u").alias("_seen_uuid"), F.col(f"{RUN}.a").alias(RUN))
    return early.unionByName(_judged(rest, cols, [*keys, RUN], ttl_ms))


def _kept_rows(annotated: DataFrame, columns: list[str]) -> DataFrame:
    return annotated.filter(F.col(KEPT)).select(*columns)


def dedup_by_uuid(df: DataFrame, ttl_ms: int = C.DEDUP_TTL_MS) -> DataFrame:
    """Drop redeliveries: a message ID the same device already delivered within the TTL."""
    keys = DEVICE + ["uuid"]
    return _kept_rows(annotate_ttl_chain(df, keys, ttl_ms, busy_buckets(df, keys)), df.columns)


def dedup_by_device_ts(df: DataFrame, ttl_ms: int = C.DEDUP_TTL_MS) -> DataFrame:
    """Drop device resends: a device time the same device already sent within the TTL."""
    keys = DEVICE + ["ts"]
    return _kept_rows(annotate_ttl_chain(df, keys, ttl_ms, busy_buckets(df, keys)), df.columns)


def profile(df: DataFrame) -> tuple[bool, list[int]]:
    """Whether some message ID of a device has several device times, and the busy buckets of
    device times, from one pass.

    Message IDs are told apart by a hash, so that little is shuffled.  Should two of them share one, they
    count as an ID with several device times, for which deduplication looks at the IDs themselves."""
    ids = df.groupBy(F.xxhash64(*DEVICE, "uuid").alias("id")).agg(
        F.min("ts").alias("ts"), F.max("ts").alias("_hi"), F.min(_bucket(DEVICE + ["ts"])).alias("bucket"),
        F.count(F.lit(1)).alias("_n"))
    found = (ids.groupBy("bucket")
                .agg(F.sum("_n").alias("rows"), F.bool_or(F.col("ts") != F.col("_hi")).alias("rebound"))
                .toArrow())
    return any(found["rebound"].to_pylist()), _busy(found)


def _rebound_links(df: DataFrame) -> DataFrame:
    """Per message ID with several device times: the smallest of them."""
    return (df.groupBy(*DEVICE, "uuid").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
              .filter(F.col("_lo") != F.col("_hi")).select(*DEVICE, "uuid", "_lo"))


def _linked_times(df: DataFrame) -> DataFrame:
    """(customer_id, device_id, ts, _comp) for device times linked by rebound message IDs."""
    def node(ts: str) -> F.Column:
        return F.struct(*DEVICE, F.col(ts).alias("ts"))

    links = df.join(_rebound_links(df), DEVICE + ["uuid"]).select(node("ts").alias("a"),
                                                                  node("_lo").alias("b"))
    links = materialize(links.distinct(), "linked_times")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    named = nodes.join(connected_components(links), "node", "left")
    return named.select("node.*", F.coalesce("component", "node")["ts"].alias("_comp"))


def _judge_linked(ttl_ms: int):
    """Judges rows that arrive sorted by device, component and arrival by both checks together.

    Remembers the rows kept within one TTL.  The last column, the component, is not returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, recent, ids, times = None, deque(), set(), set()
        for batch in batches:
            hits = []
            names = [*DEVICE, "_comp", "arrival_ts", "uuid", "ts"]
            for *key, arrival, uuid, ts in zip(*(batch[n].to_pylist() for n in names)):
                if key != group:
                    group, recent, ids, times = key, deque(), set(), set()
                while recent and arrival - recent[0][0] >= ttl_ms:
                    _, old_uuid, old_ts = recent.popleft()
                    ids.remove(old_uuid)
                    times.remove(old_ts)
                hits.append("uuid" if uuid in ids else "ts" if ts in times else None)
                if hits[-1] is None:
                    recent.append((arrival, uuid, ts))
                    ids.add(uuid)
                    times.add(ts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([h is None for h in hits], pa.bool_()),
                 pa.array(hits, pa.string())], [*batch.schema.names[:-1], KEPT, HIT])
    return run


def annotate_dedup(valid: DataFrame, ttl_ms: int = C.DEDUP_TTL_MS) -> DataFrame:
    """Mark each row kept or dropped by the combined uuid-or-ts memory.

    Adds `_kept` and `_hit` ('uuid' when the dropped row repeats a remembered
    message ID, whether or not its ts also matches; 'ts' otherwise).
    """
    cols = valid.columns
    rebound, busy = profile(valid)

    def fast(df: DataFrame) -> DataFrame:
        ann = annotate_ttl_chain(df, DEVICE + ["ts"], ttl_ms, busy)
        hit = (F.when(F.col(KEPT), F.lit(None).cast("string"))
                .when(F.col("_hit_uuid") == F.col("uuid"), F.lit("uuid")).otherwise(F.lit("ts")))
        return ann.withColumn(HIT, hit).select(*cols, KEPT, HIT)

    if not rebound:
        return fast(valid)

    comps = materialize(_linked_times(valid), "linked_times")
    linked = valid.join(comps, DEVICE + ["ts"], "inner")
    plain = valid.join(comps, DEVICE + ["ts"], "left_anti")
    out_schema = T.StructType(
        [f for f in valid.schema.fields]
        + [T.StructField(KEPT, T.BooleanType()), T.StructField(HIT, T.StringType())])
    component = [*DEVICE, "_comp"]
    judged = (linked.select(*cols, "_comp").repartition(*component)
                    .sortWithinPartitions(*component, *ORDER).mapInArrow(_judge_linked(ttl_ms), out_schema))
    return fast(plain).unionByName(judged)


def dedup_measurements(feed: DataFrame, ttl_ms: int = C.DEDUP_TTL_MS,
                       lo: float = C.MIN_VALID_READING, hi: float = C.MAX_VALID_READING) -> DataFrame:
    """Valid feed rows that survive both duplicate checks, all columns unchanged."""
    valid = filter_range(feed, lo, hi)
    return _kept_rows(annotate_dedup(valid, ttl_ms), feed.columns)
