"""Streaming detection: dedup, lateness, windows closed once, alerts exactly once.

Each micro-batch is processed as a bounded DataFrame with the batch operators.  What must outlive it
is kept in a `StreamState` under the job's output folder:

* the largest ingest time seen, which is the watermark's input, and the last arrival;
* `memory`: message IDs and device times of the rows that deduplication kept, until they are
  `ttl_ms` of arrival time old;
* `rows`: the rows of windows that are still open (not for running statistics, which need none).

A retried micro-batch overwrites its own folders and reads only what earlier ones committed, so a
restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import config as C
from fleetlens.operators import dedup, lateness, stuck, windows
from fleetlens.operators.lateness import LABEL, LATE_DROPPED, M, ON_TIME
from fleetlens.functions.columns import floor_to
from fleetlens.operators.windows import WS
from fleetlens.schema import DEVICE, FEED_COLUMNS, MEASUREMENTS
from fleetlens.sources.tables import scan_measurements
from fleetlens.streaming.common import (BATCH, StreamState, latest_version, read_batches, read_stored,
                                        run_until_done, start_foreach, write_batch)

ALERT_COLUMNS = ["customer_id", "device_id", WS, "seq", "uuid", "ts", "reading", "z", "message"]
MEMORY = "customer_id string, device_id string, uuid string, ts long, arrival_ts long"
FEED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MEASUREMENTS.fields)


class FeedJob:
    """The steps that all jobs on the live feed share; `settle` says what happens to a micro-batch.

    Rows must arrive in order of `arrival_ts` from one micro-batch to the next.  With
    `deduplicate=False` every valid row counts, repeated rows included.  Jobs that take rows however late
    they are leave out the `labels`.
    """

    labels = True

    def __init__(self, out: str, deduplicate: bool = True, ttl_ms: int = C.DEDUP_TTL_MS,
                 size_ms: int = C.WINDOW_MS, delay_ms: int = C.WATERMARK_DELAY_MS,
                 grace_ms: int = C.ALLOWED_LATENESS_MS, threshold: float = C.THRESHOLD_SIGMA):
        self.out, self.deduplicate, self.ttl_ms = out, deduplicate, ttl_ms
        self.size_ms, self.delay_ms, self.grace_ms = size_ms, delay_ms, grace_ms
        self.threshold = threshold
        self.state = StreamState(f"{out}/state")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbers, slices = self.state.before(spark, batch_id)
        feed = batch.select(*FEED_COLUMNS).persist()
        first, last, top = feed.agg(F.min("arrival_ts"), F.max("arrival_ts"), F.max("api_ingest_ts")).first()
        if last is None:
            self.rest(spark, batch_id, numbers, slices)
            return
        seen = numbers.get("top")
        rows = lateness.with_max_before(feed) if self.labels else feed
        if self.labels and seen is not None:
            rows = rows.withColumn(M, F.greatest(F.col(M), F.lit(seen)))
        kept = dedup.filter_range(rows)
        if self.deduplicate:
            kept = self._drop_repeats(kept, slices.get("memory", {}), first)
        kept = kept.persist()
        if self.deduplicate:
            recent = kept.where(F.col("arrival_ts") > last - self.ttl_ms)
            self.state.write(recent.select(*DEVICE, "uuid", "ts", "arrival_ts"), "memory", batch_id)
            slices.setdefault("memory", {})[batch_id] = last
            slices["memory"] = {b: at for b, at in slices["memory"].items() if at > last - self.ttl_ms}
        after = numbers | {"top": top if seen is None else max(seen, top), "last": last}
        labelled = (lateness.classify_lateness(kept, self.size_ms, self.delay_ms, self.grace_ms)
                    if self.labels else kept)
        self.settle(feed, labelled, batch_id, numbers, after, slices)
        self.state.commit(spark, batch_id, after, slices)
        kept.unpersist()
        feed.unpersist()

    def _drop_repeats(self, valid: DataFrame, batches: dict[int, int], first: int) -> DataFrame:
        """The rows that neither this micro-batch nor the memory has had within the last `ttl_ms`."""
        memory = self.state.read(valid.sparkSession, "memory", batches, MEMORY).where(
            F.col("arrival_ts") > first - self.ttl_ms).withColumn("seq", F.lit(-1 << 63))  # before all new ones
        both = valid.withColumn("_new", F.lit(True)).unionByName(memory, allowMissingColumns=True)
        judged = dedup.annotate_dedup(both, self.ttl_ms)
        return judged.where(F.col("_new") & F.col(dedup.KEPT)).select(*valid.columns)

    def rest(self, spark: SparkSession, batch_id: int, numbers: dict, slices: dict) -> None:
        """A micro-batch without feed rows."""
        self.state.commit(spark, batch_id, numbers, slices)

    def settle(self, feed: DataFrame, labelled: DataFrame, batch_id: int, before: dict, after: dict,
               slices: dict) -> None:
        raise NotImplementedError


class WindowDetector(FeedJob):
    """Scores every window once: when no further row of it can be accepted, or at the end of input.

    That is when the largest ingest time seen reaches the window's end plus the disorder bound plus the
    grace period.  Windows still open when the input ends are closed by `flush`.
    """

    columns = ALERT_COLUMNS

    @property
    def close_after_ms(self) -> int:
        return self.size_ms + self.delay_ms + self.grace_ms

    def _open_rows(self, spark: SparkSession, batches) -> DataFrame:
        return self.state.read(spark, "rows", batches, f"{FEED}, {WS} long")

    def settle(self, feed, labelled, batch_id, before, after, slices):
        rows, spark = slices.setdefault("rows", {}), feed.sparkSession
        new = labelled.where(F.col(LABEL) != LATE_DROPPED).select(*FEED_COLUMNS, WS)
        closes = F.col(WS) <= after["top"] - self.close_after_ms
        closing = self._open_rows(spark, rows).unionByName(new).where(closes)
        self.state.write(new.where(~closes), "rows", batch_id)
        rows[batch_id] = after["top"]
        if "top" in before:
            closing = closing.where(F.col(WS) > before["top"] - self.close_after_ms)
        write_batch(self._score(closing), self.out, "alerts", batch_id)
        # The newest window of a slice starts at most one window before the largest ingest time then.
        slices["rows"] = {b: top for b, top in rows.items() if top > after["top"] - self.close_after_ms}

    def _score(self, rows: DataFrame) -> DataFrame:
        return windows.detect_anomalies(rows, self.threshold, self.size_ms).select(*self.columns)

    def flush(self, spark: SparkSession) -> None:
        """End of input: score every window that has not closed yet (idempotent)."""
        numbers, slices = self.state.before(spark)
        left = self._open_rows(spark, slices.get("rows", {})).where(
            F.col(WS) > numbers.get("top", 0) - self.close_after_ms)
        self._score(left).write.mode("overwrite").parquet(f"{self.out}/alerts_at_end")

    def alerts(self, spark: SparkSession) -> DataFrame:
        parts = [read_stored(spark, f"{self.out}/{name}") for name in ("alerts", "alerts_at_end")]
        found = [p.select(*self.columns) for p in parts if p is not None]
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])


class LiveAlerts(WindowDetector):
    """Scores every window over its on-time rows, as soon as it closes.

    A window opens with its first on-time row.  It closes when a feed row shows that the watermark has
    passed its end, or once the whole source has been silent for `idle_ms`, whichever comes first; rows
    that come later are ignored.  Arrivals between two silences are one stretch of the feed, so a window
    belongs to the stretch it opened in.  `clock` tells the current time on the scale of `arrival_ts`:
    it ends a stretch when nothing arrives.
    """

    columns = ["customer_id", "device_id", WS, "closed_at_ms", "closed_by", "seq", "uuid", "ts", "reading",
               "z", "message"]

    def __init__(self, out: str, idle_ms: int = C.IDLE_TIMEOUT_MS,
                 clock: Callable[[], float] = lambda: time.time() * 1000, **options):
        super().__init__(out, **options)
        self.idle_ms, self.clock = idle_ms, clock
        self.second_ms = min(1000, idle_ms)  # shorter than a silence, so none falls inside

    def _stretches(self, feed: DataFrame, before: dict) -> DataFrame:
        """(second, stretch, until): one row for every second with arrivals, and the stretch's last one."""
        seconds = feed.groupBy(floor_to("arrival_ts", self.second_ms).alias("second")).agg(
            F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
        order = Window.orderBy("second")  # as many rows as the micro-batch spans seconds
        previous = F.coalesce(F.lag("last").over(order), F.lit(before.get("last")).cast("long"))
        starts = F.coalesce(F.col("first") - previous >= self.idle_ms, F.lit(False))
        if before.get("silent"):
            starts = starts | F.lag("last").over(order).isNull()
        numbered = seconds.withColumn("starts", starts).withColumn(
            "stretch", F.lit(before.get("stretch", 0)) + F.sum(F.col("starts").cast("long")).over(order))
        return numbered.withColumn("until", F.max("last").over(Window.partitionBy("stretch"))).select(
            "second", "stretch", "until")

    def settle(self, feed, labelled, batch_id, before, after, slices):
        rows, spark = slices.setdefault("rows", {}), feed.sparkSession
        stretches = self._stretches(feed, before).persist()
        after |= {"stretch": stretches.agg(F.max("stretch")).first()[0], "silent": False}
        on_time = labelled.where(F.col(LABEL) == ON_TIME).withColumn(
            "second", floor_to("arrival_ts", self.second_ms)).join(stretches, "second")
        new = on_time.select(*FEED_COLUMNS, WS, "stretch").persist()
        write_batch(self._close(spark, rows, before, after, stretches, feed, new), self.out, "alerts", batch_id)
        self.state.write(new.where(F.col(WS) + self.size_ms + self.delay_ms > after["top"]), "rows", batch_id)
        rows[batch_id] = after["top"]
        new.unpersist()
        slices["rows"] = {b: top for b, top in rows.items() if top >= after["top"] - self.size_ms - self.delay_ms}
        stretches.unpersist()

    def rest(self, spark, batch_id, numbers, slices):
        """Nothing arrived: if that has lasted for `idle_ms`, all open windows close."""
        if "last" in numbers and not numbers["silent"] and self.clock() - numbers["last"] >= self.idle_ms:
            write_batch(self._close(spark, slices["rows"], numbers, numbers | {"silent": True}),
                        self.out, "alerts", batch_id)
            numbers = numbers | {"silent": True}
        super().rest(spark, batch_id, numbers, slices)

    def _close(self, spark: SparkSession, batches, before: dict, after: dict, stretches: DataFrame | None = None,
               feed: DataFrame | None = None, new: DataFrame | None = None) -> DataFrame:
        """The alerts of the windows that close between two states of the stream, over stored and `new` rows."""
        reach = self.size_ms + self.delay_ms
        rows = self.state.read(spark, "rows", batches, f"{FEED}, {WS} long, stretch long")
        if new is not None:
            rows = rows.unionByName(new)
        if "top" in before:
            rows = rows.where(F.col(WS) + reach > before["top"])
        opened = rows.groupBy(*DEVICE, WS).agg(F.min("stretch").alias("stretch"))
        opened = opened.where(F.col("stretch") >= before.get("stretch", 0) + int(before.get("silent", False)))
        ends = spark.createDataFrame([(before.get("stretch", 0), before.get("last"))], "stretch long, until long")
        emitted = spark.createDataFrame([], f"{WS} long, passed long")
        if feed is not None:
            ends = ends.unionByName(stretches.select("stretch", "until")).groupBy("stretch").agg(
                F.max("until").alias("until"))
            starts = opened.where(F.col(WS) + reach <= after["top"]).select(
                (F.col(WS) + self.size_ms).alias("window_end_ms"))
            emitted = lateness.on_time_emit_times(feed, starts, self.size_ms, self.delay_ms).select(
                (F.col("window_end_ms") - self.size_ms).alias(WS), F.col("emit_ms").alias("passed"))
        passed = F.coalesce(F.col("passed") <= F.col("until"), F.lit(False))
        over = F.col("stretch") < after["stretch"] + int(after["silent"])
        closed = opened.join(ends, "stretch").join(emitted, WS, "left").where(passed | over).select(
            *DEVICE, WS, "stretch", F.when(passed, F.col("passed")).otherwise(F.col("until") + self.idle_ms)
            .alias("closed_at_ms"), F.when(passed, "watermark").otherwise("silence").alias("closed_by"))
        return self._score(rows.join(closed, [*DEVICE, WS, "stretch"]))

    def flush(self, spark):
        """End of input, which is a silence that never ends (idempotent)."""
        numbers, slices = self.state.before(spark)
        if numbers:
            self._close(spark, slices["rows"], numbers, numbers | {"silent": True}).write.mode(
                "overwrite").parquet(f"{self.out}/alerts_at_end")


class RunningStats(FeedJob):
    """Count, mean, deviation, minimum and maximum of every window, without keeping its rows.

    A micro-batch adds one partial aggregate for each window it touches; `result` merges them.
    """

    def settle(self, feed, labelled, batch_id, before, after, slices):
        parts = labelled.where(F.col(LABEL) != LATE_DROPPED).groupBy(*DEVICE, WS).agg(
            F.count("*").alias("n"), F.avg("reading").alias("mean"),
            (F.var_pop("reading") * F.count("*")).alias("squares"),
            F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"))
        write_batch(parts, self.out, "stats", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        keys = [*DEVICE, WS]
        parts = read_batches(spark, self.out, "stats")
        whole = parts.groupBy(*keys).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("middle"))
        squares = F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("middle"), F.lit(2)))
        merged = parts.join(whole, keys).groupBy(*keys).agg(
            F.sum("n").alias("n"), F.first("middle").alias("middle"), squares.alias("squares"),
            F.min("min_reading").alias("min_reading"), F.max("max_reading").alias("max_reading"))
        # Equal readings deviate by nothing; merging rounded means would say otherwise.
        same = F.col("min_reading") == F.col("max_reading")
        merged = merged.select(*keys, "n", F.when(same, F.col("min_reading")).otherwise(F.col("middle")).alias("mean"),
                               F.when(same, 0.0).otherwise(F.sqrt(F.col("squares") / F.col("n"))).alias("stddev"),
                               "min_reading", "max_reading")
        spread = F.greatest(F.col("max_reading") - F.col("mean"), F.col("mean") - F.col("min_reading"))
        has = (F.col("stddev") > 0) & (F.round(spread / F.col("stddev"), C.SCORE_DECIMALS) > self.threshold)
        return merged.withColumn("has_anomaly", has)


def run_detection(spark: SparkSession, source: str, job: FeedJob, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Run the job over the landed feed until everything landed so far is processed."""
    s = scan_measurements(spark, source, streaming=True, max_files_per_trigger=max_files).drop("event_time")
    run_until_done(start_foreach(s, job, checkpoint, "append", "window_detector"))


def start_live(spark: SparkSession, source: str, job: FeedJob, checkpoint: str, every: str | None = "10 seconds",
               max_files: int | None = None) -> StreamingQuery:
    """Start the job on the landed feed, with a micro-batch and a checkpoint `every` so often until the
    caller stops the query; with `every=None` it ends with the input that has landed.

    A clock stream beside the feed starts micro-batches when nothing arrives, so that a job can act on
    silence.  Runs with and without an end can follow each other on one checkpoint.
    """
    feed = scan_measurements(spark, source, streaming=True, max_files_per_trigger=max_files).select(
        *FEED_COLUMNS, F.lit(False).alias("tick"))
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load().select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in MEASUREMENTS.fields), F.lit(True).alias("tick"))
    return start_foreach(feed.unionByName(ticks), lambda batch, number: job(batch.where("not tick"), number),
                         checkpoint, "append", "live_alerts", every)


# --- stuck sensors ----------------------------------------------------------------------

class StuckRunTracker(FeedJob):
    """Runs of identical readings.

    What a run needs of the deduplicated rows is stored per micro-batch; the pieces
    of every (device, chunk) a micro-batch touched are rebuilt from its own and the
    stored rows of that chunk and stored under the batch ID (the newest version of a
    chunk wins).  Late rows therefore land in the right place of a device's sequence.
    Runs are stitched from the small pieces table.
    """

    labels = False

    def __init__(self, out: str, ttl_ms: int = C.DEDUP_TTL_MS, chunk_ms: int = 3_600_000):
        super().__init__(out, ttl_ms=ttl_ms)
        self.chunk_ms = chunk_ms

    def settle(self, feed, labelled, batch_id, before, after, slices):
        spark = feed.sparkSession
        new = labelled.select(*DEVICE, *stuck.ORDER, "reading", floor_to("api_ingest_ts", self.chunk_ms).alias("chunk"))
        write_batch(new, self.out, "chunk_rows", batch_id, ["chunk"])
        touched = new.select(*DEVICE, "chunk").distinct()
        stored = read_batches(spark, self.out, "chunk_rows", schema=new.schema).filter(F.col(BATCH) < batch_id)
        # The join on the partition column lets dynamic partition pruning skip untouched chunks.
        rows = stored.join(touched, DEVICE + ["chunk"], "left_semi").drop(BATCH).unionByName(new)
        write_batch(stuck.pieces(rows, self.chunk_ms), self.out, "pieces", batch_id)

    def runs(self, spark: SparkSession, min_run: int = 5) -> DataFrame:
        piece_rows = latest_version(read_batches(spark, self.out, "pieces"), DEVICE + [stuck.CHUNK])
        return stuck.runs_from_pieces(piece_rows, min_run)
