"""Scalar column expressions: time buckets, validity, keys and text rendering.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import config as C


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: str | Column, size_ms: int) -> Column:
    """Round an epoch-millisecond column down to a multiple of `size_ms` (exact for negatives)."""
    x = col(c)
    return x - F.pmod(x, F.lit(size_ms).cast("long"))


def valid_reading(c: str | Column = "reading", lo: float | Column = C.MIN_VALID_READING,
                  hi: float | Column = C.MAX_VALID_READING) -> Column:
    """True for a non-null, non-NaN reading within [lo, hi]; false otherwise (never null)."""
    x = col(c)
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= lo_c) & (x <= hi_c), F.lit(False))


def device_key(device: str | Column = "device_id", customer: str | Column = "customer_id") -> Column:
    """Display key `deviceId@customerId`.  Only for display: it can collide across tenants."""
    return F.concat(col(device), F.lit("@"), col(customer))


def one_decimal(c: str | Column) -> Column:
    """A double with one decimal, rounded half up from its shortest decimal form.

    `%.1f` formatting gives 0.15 -> 0.2, 21.45 -> 21.5, -0.04 -> -0.0, NaN -> NaN;
    a null reading renders as `null`.
    """
    x = col(c)
    return F.when(x.isNull(), F.lit("null")).otherwise(F.format_string("%.1f", x))


def alert_message(device: str | Column = "device_id", customer: str | Column = "customer_id",
                  reading: str | Column = "reading", ts: str | Column = "ts") -> Column:
    """The alert line: `Device <deviceId@customerId>, measurement <R> C, time <device ts>`."""
    return F.concat(
        F.lit("Device "), device_key(device, customer),
        F.lit(", measurement "), one_decimal(reading),
        F.lit(" C, time "), col(ts).cast("string"),
    )


def record_text() -> Column:
    """The one-line record text of a measurement."""
    return F.concat(
        F.lit("Measurement{uuid="), F.col("uuid"),
        F.lit(", key="), device_key(),
        F.lit(", ts="), F.col("ts").cast("string"),
        F.lit(", apiIngestTs="), F.col("api_ingest_ts").cast("string"),
        F.lit(", reading="), one_decimal("reading"),
        F.lit("}"),
    )


def score(reading: str | Column, mean: str | Column, stddev: str | Column) -> Column:
    """|reading - mean| / stddev; null when the deviation is zero (or missing)."""
    sd = col(stddev)
    return F.when(sd > 0, F.abs(col(reading) - col(mean)) / sd)


def over_threshold(z: str | Column, threshold: float | Column = C.THRESHOLD_SIGMA) -> Column:
    """Strict threshold test on the score rounded to a fixed number of decimals."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce(F.round(col(z), C.SCORE_DECIMALS) > t, F.lit(False))


def utc_date(ms: str | Column) -> Column:
    """The UTC date of epoch milliseconds, whatever the session's time zone."""
    days = F.floor((F.col(ms) if isinstance(ms, str) else ms) / F.lit(86_400_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
