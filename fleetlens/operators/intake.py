"""Intake validation: raw calls to measurement records, with a status and reason each.

Checks run in a fixed order and the first failure wins: method, required
fields, numeric parsing, reading range.  Everything is one narrow projection,
so it fuses into a single codegen stage with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import config as C
from fleetlens.functions.payload import (
    PAYLOAD_FIELDS, is_blank, last_value, pair_keys, pair_values, parse_double, parse_long,
)

FIELD_COLUMNS = list(PAYLOAD_FIELDS.values())


def with_fields(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add customer_id, device_id, ts_text and reading_text from the lenient pair matcher."""
    keys, values = pair_keys(body), pair_values(body)
    # The pair arrays come out of a one-row generator: filters on the fields derived
    # from them cannot be pushed below it, so each body is matched once, not once
    # per reference to a field.
    df = requests.select("*", F.inline(F.array(F.struct(keys.alias("_k"), values.alias("_v")))))
    for name, out in PAYLOAD_FIELDS.items():
        df = df.withColumn(out, last_value(F.col("_k"), F.col("_v"), name))
    return df.drop("_k", "_v")


def extract_fields(requests: DataFrame) -> DataFrame:
    """request_id plus the four extracted texts (null where a key never matches)."""
    return with_fields(requests).select("request_id", *FIELD_COLUMNS)


def fields_present() -> Column:
    return ~(is_blank("customer_id") | is_blank("device_id") | is_blank("ts_text")
             | is_blank("reading_text"))


def require_fields(fields: DataFrame) -> DataFrame:
    """Rows whose four extracted fields are all present and not blank."""
    return fields.filter(fields_present())


def with_numbers(fields: DataFrame) -> DataFrame:
    """Add ts (64-bit integer) and reading (double) parsed from the texts; null if unparsable."""
    parsed = F.struct(parse_long("ts_text").alias("ts"), parse_double("reading_text").alias("reading"))
    # Parsed once per row behind a one-row generator (see `with_fields`).
    return fields.drop("ts", "reading").select("*", F.inline(F.array(parsed)))


def coerce_numeric(fields: DataFrame) -> DataFrame:
    """Rows whose ts and reading both parse; NaN and infinities are kept here."""
    return (with_numbers(fields)
            .filter(F.col("ts").isNotNull() & F.col("reading").isNotNull())
            .select("request_id", "customer_id", "device_id", "ts", "reading"))


def classify(requests: DataFrame, lo: float = C.MIN_VALID_READING,
             hi: float = C.MAX_VALID_READING) -> DataFrame:
    """Add extracted fields, parsed numbers, `status` and `reason` to every request."""
    df = with_numbers(with_fields(requests))
    r = F.col("reading")
    bad_method = F.coalesce(F.col("method") != F.lit("POST"), F.lit(True))
    missing = ~fields_present()
    not_numeric = F.col("ts").isNull() | r.isNull()
    out_of_range = F.isnan(r) | (r < F.lit(lo)) | (r > F.lit(hi))
    status = (F.when(bad_method, F.lit(C.STATUS_METHOD))
               .when(missing, F.lit(C.STATUS_BAD))
               .when(not_numeric, F.lit(C.STATUS_BAD))
               .when(out_of_range, F.lit(C.STATUS_BAD))
               .otherwise(F.lit(C.STATUS_ACCEPTED)))
    reason = (F.when(bad_method, F.lit(C.REASON_METHOD))
               .when(missing, F.lit(C.REASON_MISSING))
               .when(not_numeric, F.lit(C.REASON_NOT_NUMERIC))
               .when(out_of_range, F.lit(C.REASON_RANGE))
               .otherwise(F.lit(C.REASON_ACCEPTED)))
    return df.withColumn("status", status.cast("int")).withColumn("reason", reason)


def classify_requests(requests: DataFrame) -> DataFrame:
    """request_id, status and reason of every intake call."""
    return classify(requests).select("request_id", "status", "reason")


def message_id(request_id: str | Column = "request_id") -> Column:
    """A lower-case 8-4-4-4-12 hexadecimal ID that depends only on the request ID.

    The first half is a hash (for spread), the second half the request ID's own
    64 bits in hexadecimal, so different request IDs never share a message ID and
    reruns or task retries give the same value.
    """
    rid = F.col(request_id) if isinstance(request_id, str) else request_id
    h = F.concat(F.substring(F.md5(rid.cast("string")), 1, 16),
                 F.lower(F.lpad(F.hex(rid.cast("long")), 16, "0")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def assign_message_id(accepted: DataFrame) -> DataFrame:
    return accepted.withColumn("uuid", message_id("request_id"))


def to_measurements(classified: DataFrame) -> DataFrame:
    """Accepted requests as measurement records (ingest time = receive time)."""
    return (classified.filter(F.col("status") == F.lit(C.STATUS_ACCEPTED))
                      .select("request_id", message_id("request_id").alias("uuid"),
                              "customer_id", "device_id", "ts",
                              F.col("received_at_ms").alias("api_ingest_ts"), "reading"))


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected calls with body, status and reason, kept byte for byte."""
    return (classified.filter(F.col("status") != F.lit(C.STATUS_ACCEPTED))
                      .select("request_id", "method", "body", "received_at_ms", "customer_id",
                              "status", "reason"))


def payload_fits(lo: int = 10, hi: int = 100) -> Column:
    """Whether the body's length in code points is within [lo, hi]; false without a body."""
    return F.coalesce(F.length("body").between(lo, hi), F.lit(False))


def filter_payload_size(requests: DataFrame, lo: int = 10, hi: int = 100) -> DataFrame:
    """Calls whose body length in code points is within [lo, hi]."""
    return requests.filter(payload_fits(lo, hi))


def payload_size_rejects(requests: DataFrame, lo: int = 10, hi: int = 100) -> DataFrame:
    """Calls the size filter drops, with the reason."""
    return requests.filter(~payload_fits(lo, hi)).withColumn("reason", F.lit(C.REASON_PAYLOAD_SIZE))
