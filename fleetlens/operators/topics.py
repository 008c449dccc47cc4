"""Topic messages: decode key and value into measurement records, or say why not; encode back.

The key is UTF-8 `deviceId@customerId`, split at its last '@'.  The value is
UTF-8 JSON holding one object with `uuid` (string), `ts` and `apiIngestTs`
(64-bit integers) and `reading` (a JSON number).  Parsing uses Spark's variant
type, which keeps JSON token types, so a quoted reading or a fractional ts is
told apart from a well-typed one without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import config as C

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_PREFIXES = INTEGER_TYPES + ("DOUBLE", "FLOAT", "DECIMAL")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_integer(v: Column) -> Column:
    return _kind(v).isin(*INTEGER_TYPES)


def _is_number(v: Column) -> Column:
    k = _kind(v)
    return F.coalesce(k.isin(*INTEGER_TYPES) | k.startswith("DOUBLE") | k.startswith("FLOAT")
                      | k.startswith("DECIMAL"), F.lit(False))


def decode(messages: DataFrame) -> DataFrame:
    """Add decoded columns and `reason` (null when the message decodes) to every message."""
    # Key text and parsed value come out of a one-row generator, so the JSON parser
    # runs once per message however often the checks below refer to its result.
    parsed = F.struct(
        F.col("key").cast("string").alias("_key"),
        F.col("value").cast("string").alias("_text"),
        # The text becomes the first of two array elements, the second being a seal it can't
        # contain; any text that is more than one JSON value moves or loses the seal.
        F.md5("value").alias("_seal"),
        F.try_parse_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit(',"'),
                                  F.md5("value"), F.lit('"]'))).alias("_wrapped"))
    d = messages.select("*", F.inline(F.array(parsed)))
    key_text = F.col("_key")
    key_ok = F.is_valid_utf8(key_text)
    at = F.length(key_text) - F.locate("@", F.reverse(key_text)) + 1  # 1-based position of the last '@'
    has_at = F.locate("@", key_text) > 0
    device = F.when(has_at, F.substr(key_text, F.lit(1), at - 1))
    customer = F.when(has_at, F.substr(key_text, at + 1))
    value_ok = F.is_valid_utf8(F.col("_text"))
    wrapped = F.col("_wrapped")
    obj = F.try_variant_get(wrapped, "$[0]", "variant")
    one_object = (wrapped.isNotNull() & F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == F.col("_seal"), F.lit(False))
                  & F.coalesce(_kind(obj).startswith("OBJECT"), F.lit(False)))

    def field(name: str) -> Column:
        return F.try_variant_get(obj, f"$.{name}", "variant")

    fields = {n: field(n) for n in ("uuid", "ts", "apiIngestTs", "reading")}
    missing = F.lit(False)
    for v in fields.values():
        missing = missing | v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(True))
    wrong = ~(F.coalesce(_kind(fields["uuid"]) == "STRING", F.lit(False))
              & F.coalesce(_is_integer(fields["ts"]), F.lit(False))
              & F.coalesce(_is_integer(fields["apiIngestTs"]), F.lit(False))
              & _is_number(fields["reading"]))
    bad_key = (~key_ok | ~has_at | (F.coalesce(F.length(device), F.lit(0)) == 0)
               | (F.coalesce(F.length(customer), F.lit(0)) == 0))
    reason = (F.when(F.col("key").isNull(), F.lit("null key"))
               .when(bad_key, F.lit("bad key"))
               .when(~value_ok, F.lit("invalid utf-8"))
               .when(~one_object, F.lit("not json"))
               .when(missing, F.lit("missing field"))
               .when(wrong, F.lit("wrong type")))
    return (d
            .withColumn("reason", reason)
            .withColumn("device_id", device)
            .withColumn("customer_id", customer)
            .withColumn("uuid", F.try_variant_get(obj, "$.uuid", "string"))
            .withColumn("ts", F.try_variant_get(obj, "$.ts", "long"))
            .withColumn("api_ingest_ts", F.try_variant_get(obj, "$.apiIngestTs", "long"))
            .withColumn("reading", F.try_variant_get(obj, "$.reading", "double"))
            .drop("_key", "_text", "_seal", "_wrapped"))


DECODED_COLUMNS = ["topic", "partition", "offset", "uuid", "customer_id", "device_id", "ts",
                   "api_ingest_ts", "reading"]


def decoded_records(messages: DataFrame) -> DataFrame:
    """Typed records of the messages that decode, with topic, partition and offset."""
    return decode(messages).filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that do not decode: topic, partition, offset, first failing reason, raw value."""
    return (decode(messages).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "value"))


def encode(records: DataFrame) -> DataFrame:
    """Topic messages for records carrying `tier`: key deviceId@customerId, JSON value, tier topic."""
    value = F.to_json(F.struct(F.col("uuid").alias("uuid"), F.col("ts").alias("ts"),
                               F.col("api_ingest_ts").alias("apiIngestTs"),
                               F.col("reading").alias("reading")))
    return records.select(
        "request_id",
        F.concat(F.col("device_id"), F.lit("@"), F.col("customer_id")).alias("key"),
        value.alias("value"),
        F.concat(F.lit(C.TOPIC_PREFIX), F.col("tier")).alias("topic"))
