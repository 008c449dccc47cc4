"""Event-time watermark, lateness labels and window firings, for batch replays.

The watermark a row sees is the largest ingest time among all rows that arrived
before it (arrival order `(arrival_ts, seq)`, over every device), minus the
disorder bound.  A running maximum over one global order would run in a single
task, so the feed is cut into arrival-time buckets: each bucket's maximum goes
into a small table whose prefix maximum is joined back, and only the running
maximum inside a bucket is a window (partitioned by bucket).

Relative to its window end `E`, a row is `on_time` while `M < E + delay`,
`late_accepted` while `M < E + delay + grace`, and `late_dropped` after that.
A window fires once over its on-time rows, then again after each accepted late
row over all its rows so far; earlier alerts are never retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.columns import alert_message, floor_to, over_threshold
from fleetlens.operators.windows import WS, assign_windows
from fleetlens.schema import DEVICE

M = "max_before_ms"
LABEL = "label"
ON_TIME, LATE_ACCEPTED, LATE_DROPPED = "on_time", "late_accepted", "late_dropped"


def with_max_before(feed: DataFrame, bucket_ms: int = 1000) -> DataFrame:
    """Add `max_before_ms`: the largest api_ingest_ts of rows strictly earlier in arrival order.

    Copies of one row (same seq) are not before each other.  Null for the first arrival.
    """
    b = floor_to("arrival_ts", bucket_ms)
    rows = feed.withColumn("_bucket", b)
    per_bucket = rows.groupBy("_bucket").agg(F.max("api_ingest_ts").alias("_bmax"))
    # One row per non-empty arrival bucket: bounded by the time span, not the data.
    prefix = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    in_bucket = Window.partitionBy("_bucket").orderBy("arrival_ts").rangeBetween(
        Window.unboundedPreceding, -1)
    same_arrival = Window.partitionBy("_bucket", "arrival_ts").orderBy("seq").rangeBetween(
        Window.unboundedPreceding, -1)
    rows = (rows.withColumn("_a", F.max("api_ingest_ts").over(in_bucket))
                .withColumn("_b", F.max("api_ingest_ts").over(same_arrival)))
    return (rows.join(prefix, "_bucket", "left")
                .withColumn(M, F.greatest("_prior", "_a", "_b"))
                .drop("_bucket", "_prior", "_a", "_b"))


def watermark_progress(feed: DataFrame, delay_ms: int = C.WATERMARK_DELAY_MS,
                       bucket_ms: int = 1000) -> DataFrame:
    """seq, max_before_ms and the watermark in force when each row arrives."""
    return (with_max_before(feed, bucket_ms)
            .select("seq", M, (F.col(M) - F.lit(delay_ms + 1)).alias("watermark_ms")))


def lateness_label(window_start: str = WS, size_ms: int = C.WINDOW_MS,
                   delay_ms: int = C.WATERMARK_DELAY_MS,
                   grace_ms: int = C.ALLOWED_LATENESS_MS) -> F.Column:
    end = F.col(window_start) + F.lit(size_ms)
    m = F.col(M)
    return (F.when(m.isNull() | (m < end + F.lit(delay_ms)), F.lit(ON_TIME))
             .when(m < end + F.lit(delay_ms + grace_ms), F.lit(LATE_ACCEPTED))
             .otherwise(F.lit(LATE_DROPPED)))


def classify_lateness(rows: DataFrame, size_ms: int = C.WINDOW_MS,
                      delay_ms: int = C.WATERMARK_DELAY_MS,
                      grace_ms: int = C.ALLOWED_LATENESS_MS) -> DataFrame:
    """Add window_start_ms and `label` to rows that carry `max_before_ms`."""
    return (assign_windows(rows, size_ms)
            .withColumn(LABEL, lateness_label(WS, size_ms, delay_ms, grace_ms)))


SUMMARY = "struct<n:bigint,mean:double,squares:double,low:double,high:double>"


def _summary(n: F.Column, mean: F.Column, squares: F.Column, low: F.Column, high: F.Column) -> F.Column:
    return F.struct(n.alias("n"), mean.alias("mean"), squares.alias("squares"), low.alias("low"),
                    high.alias("high")).cast(SUMMARY)


def _summarise(over=None) -> F.Column:
    """Count, mean, sum of squared deviations, minimum and maximum of the readings."""
    parts = [F.count("reading"), F.avg("reading"), F.var_pop("reading"), F.min("reading"), F.max("reading")]
    n, mean, variance, low, high = parts if over is None else [p.over(over) for p in parts]
    return _summary(n, mean, variance * n, low, high)


def _merge(a: F.Column, b: F.Column) -> F.Column:
    """The summary of two disjoint sets of readings; null stands for an empty set."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    both = _summary(n, a["mean"] + apart * b["n"] / n,
                    a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n,
                    F.least(a["low"], b["low"]), F.greatest(a["high"], b["high"]))
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(both)


def _deviation(summary: F.Column) -> F.Column:
    # Equal readings deviate by nothing; merging rounded means would say otherwise.
    return F.when(summary["low"] == summary["high"], 0.0).otherwise(
        F.sqrt(F.greatest(summary["squares"] / summary["n"], F.lit(0.0))))


def running_summaries(rows: DataFrame, keys: list[str], slice_ms: int = 1000) -> DataFrame:
    """Add `position` (from 1) and `upto`, the summary of the readings so far, in arrival order per `keys`.

    A prefix scan in segments: slices of arrival time are summarised, the few summaries of a group are
    combined in order, and only the rows of one slice are ever walked through in one task.
    """
    keys = list(keys)
    sliced = rows.withColumn("_slice", floor_to("arrival_ts", slice_ms))
    inside = Window.partitionBy(*keys, "_slice").orderBy("arrival_ts", "seq").rowsBetween(
        Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sliced.groupBy(*keys, "_slice").agg(_summarise().alias("_all"))
              .withColumn("_earlier", F.aggregate(F.collect_list("_all").over(earlier),
                                                  F.lit(None).cast(SUMMARY), _merge)).drop("_all"))
    return (sliced.withColumn("_own", _summarise(inside)).join(slices, [*keys, "_slice"])
            .withColumn("upto", _merge(F.col("_earlier"), F.col("_own")))
            .withColumn("position", F.col("upto")["n"]).drop("_slice", "_own", "_earlier"))


def firings(labelled: DataFrame, threshold: float = C.THRESHOLD_SIGMA,
            materialize=None) -> tuple[DataFrame, DataFrame]:
    """`(fires, candidates)`: one row per firing, and the rows that may alert in some firing.

    The on-time firing scores the on-time rows, which a plain aggregation summarises; the n-th accepted
    late row fires again over those and the first n late rows.  A firing scores the rows whose `_idx` (0
    for on-time rows, else the late row's position) is at most its `_cut`.  Rows within the narrowest
    band of their window's firings cannot alert and are no candidates.

    Labelled rows are read several times; `materialize` (for example a checkpoint) computes them once.
    """
    keys = DEVICE + [WS]
    live = labelled.filter(F.col(LABEL) != F.lit(LATE_DROPPED))
    if materialize is not None:
        live = materialize(live)
    on_rows = live.filter(F.col(LABEL) == F.lit(ON_TIME))
    late_rows = running_summaries(live.filter(F.col(LABEL) == F.lit(LATE_ACCEPTED)), keys)
    on = on_rows.groupBy(*keys).agg(_summarise().alias("_on"))

    def fired(rows: DataFrame, summary: F.Column, number: F.Column, cut: F.Column, at: F.Column) -> DataFrame:
        return rows.select(*keys, number.cast("int").alias("firing"), cut.cast("int").alias("_cut"),
                           summary["n"].alias("rows"), summary["mean"].alias("mean"),
                           _deviation(summary).alias("stddev"), at.cast("long").alias("_trigger_at"))

    again = late_rows.select(*keys, "arrival_ts", "upto", "position").join(on, keys, "left")
    fires = fired(on, F.col("_on"), F.lit(1), F.lit(0), F.lit(None)).unionByName(
        fired(again, _merge(F.col("_on"), F.col("upto")), F.col("position") + F.col("_on").isNotNull().cast("int"),
              F.col("position"), F.col("arrival_ts")))
    if materialize is not None:
        fires = materialize(fires)
    reach = F.lit(threshold - 1e-6) * F.col("stddev")
    bands = fires.filter(F.col("stddev") > 0).groupBy(*keys).agg(
        F.min(F.col("mean") + reach).alias("_hi"), F.max(F.col("mean") - reach).alias("_lo"))
    numbered = on_rows.withColumn("_idx", F.lit(0)).unionByName(
        late_rows.withColumn("_idx", F.col("position").cast("int")).drop("upto", "position"))
    candidates = numbered.join(bands, keys).filter(
        (F.col("reading") > F.col("_hi")) | (F.col("reading") < F.col("_lo"))).drop("_hi", "_lo")
    return fires, candidates


def firing_alerts(fires: DataFrame, candidates: DataFrame, threshold: float = C.THRESHOLD_SIGMA) -> DataFrame:
    """One row per firing and scored row whose rounded z is above `threshold`."""
    keys = DEVICE + [WS]
    row_cols = [c for c in ("uuid", "ts", "api_ingest_ts", "reading", "arrival_ts", "seq", M, LABEL, "_idx")
                if c in candidates.columns]
    paired = (candidates.select(*keys, *row_cols).alias("r")
              .join(fires.filter(F.col("stddev") > 0).alias("f"), keys, "inner")
              .filter(F.col("r._idx") <= F.col("f._cut")))
    z = F.abs(F.col("r.reading") - F.col("f.mean")) / F.col("f.stddev")
    out = paired.select(*keys, F.col("f.firing").alias("firing"), F.col("f._trigger_at").alias("_trigger_at"),
                        *[F.col(f"r.{c}").alias(c) for c in row_cols], z.alias("z"))
    return out.filter(over_threshold("z", threshold))


def alert_lines(labelled: DataFrame, threshold: float = C.THRESHOLD_SIGMA, materialize=None) -> DataFrame:
    """Alerts of every firing, with `firing` and the alert `message`."""
    fires, candidates = firings(labelled, threshold, materialize)
    return firing_alerts(fires, candidates, threshold).withColumn("message", alert_message())


def window_firings(labelled: DataFrame, threshold: float = C.THRESHOLD_SIGMA, materialize=None) -> DataFrame:
    """One row per firing: rows scored and alerts raised."""
    keys = DEVICE + [WS]
    fires, candidates = firings(labelled, threshold, materialize)
    counts = (firing_alerts(fires, candidates, threshold)
              .groupBy(*keys, "firing").agg(F.count(F.lit(1)).alias("alerts")))
    return (fires.join(counts, keys + ["firing"], "left")
                 .select(*keys, "firing", "rows", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")))


def on_time_emit_times(feed: DataFrame, ends: DataFrame, size_ms: int = C.WINDOW_MS,
                       delay_ms: int = C.WATERMARK_DELAY_MS) -> DataFrame:
    """For each `window_end_ms` in `ends`: when its on-time firing is emitted.

    That is the arrival_ts of the first feed row (by arrival order) whose ingest
    time reaches E + delay, or the feed's last arrival_ts if no row does.  A row
    qualifies for every window end up to floor((api_ingest_ts - delay) / size) *
    size, so the feed collapses to one entry per such end; the requested ends are
    merged in as probes and a suffix minimum over this small table answers all.
    """
    e_max = floor_to(F.col("api_ingest_ts") - F.lit(delay_ms), size_ms)
    per_end = (feed.groupBy(e_max.alias("_end"))
                   .agg(F.min(F.struct("arrival_ts", "seq")).alias("_first"),
                        F.max("arrival_ts").alias("_last"))
                   .withColumn("_probe", F.lit(False)))
    probes = (ends.select(F.col("window_end_ms").alias("_end")).distinct()
                  .withColumn("_first", F.lit(None).cast(per_end.schema["_first"].dataType))
                  .withColumn("_last", F.lit(None).cast("long"))
                  .withColumn("_probe", F.lit(True)))
    later = Window.orderBy(F.col("_end").desc(), F.col("_probe").asc()).rowsBetween(
        Window.unboundedPreceding, 0)
    everything = Window.orderBy(F.col("_end")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    found = (per_end.unionByName(probes)
                    .withColumn("_emit", F.min("_first").over(later)["arrival_ts"])
                    .withColumn("_feed_last", F.max("_last").over(everything))
                    .filter(F.col("_probe")))
    return found.select(F.col("_end").alias("window_end_ms"),
                        F.coalesce("_emit", "_feed_last").alias("emit_ms"))


def idle_closures(feed: DataFrame, rows: DataFrame, idle_ms: int = C.IDLE_TIMEOUT_MS,
                  size_ms: int = C.WINDOW_MS, delay_ms: int = C.WATERMARK_DELAY_MS,
                  bucket_ms: int = 1000) -> DataFrame:
    """Device windows that an idle source closes before the watermark would fire them.

    The source is idle once no row has arrived for `idle_ms`.  Arrivals are cut
    into `bucket_ms` buckets (smaller than the timeout, so a silence never falls
    inside one); consecutive buckets further apart than the timeout end a
    segment, whose last arrival plus the timeout is the idle point.  A window
    whose first row arrives in a segment is closed at that segment's idle point
    if the watermark has not passed its end by then; the last segment is closed
    by end of input.  Returns customer_id, device_id, window_start_ms,
    closed_at_ms, closed_by ('idle' or 'end_of_input') and rows (rows received
    by then).
    """
    if bucket_ms >= idle_ms:
        raise ValueError("bucket_ms must be smaller than idle_ms")
    b = floor_to("arrival_ts", bucket_ms)
    buckets = feed.groupBy(b.alias("_bucket")).agg(F.max("arrival_ts").alias("_last"),
                                                  F.min("arrival_ts").alias("_first"),
                                                  F.max("api_ingest_ts").alias("_bmax"))
    order = Window.orderBy("_bucket")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    buckets = (buckets.withColumn("_gap_after", F.coalesce(F.lead("_first").over(order) - F.col("_last")
                                                           >= F.lit(idle_ms), F.lit(True)))
                      .withColumn("_is_last", F.lead("_first").over(order).isNull())
                      .withColumn("_seg", F.coalesce(F.sum(F.col("_gap_after").cast("int")).over(
                          order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                      .withColumn("_max_upto", F.max("_bmax").over(upto)))
    seg = Window.partitionBy("_seg")
    buckets = buckets.select(
        "_bucket", "_seg",
        F.max("_last").over(seg).alias("_idle_at"),
        F.max("_max_upto").over(seg).alias("_seg_max"),
        F.max(F.col("_is_last").cast("int")).over(seg).alias("_final"))
    keys = DEVICE + [WS]
    w = assign_windows(rows, size_ms).withColumn("_bucket", b)
    per_window = w.groupBy(*keys).agg(F.min("_bucket").alias("_bucket"))
    located = per_window.join(buckets, "_bucket", "inner")
    closed = located.filter(F.col("_seg_max") < F.col(WS) + F.lit(size_ms + delay_ms))
    counts = (w.join(closed.select(*keys, "_idle_at"), keys, "inner")
               .filter(F.col("arrival_ts") <= F.col("_idle_at"))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")))
    return (closed.join(counts, keys, "inner")
                  .select(*keys, (F.col("_idle_at") + F.lit(idle_ms)).alias("closed_at_ms"),
                          F.when(F.col("_final") == 1, F.lit("end_of_input")).otherwise(F.lit("idle"))
                          .alias("closed_by"), "rows"))
