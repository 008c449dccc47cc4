"""Fixed schemas of every table the engine reads.

Schemas are declared, never inferred: a file whose columns or types differ
from these is rejected when it is opened.
"""

from pyspark.sql import types as T

DEVICE = ["customer_id", "device_id"]

MEASUREMENT_FIELDS = ["uuid", "customer_id", "device_id", "ts", "api_ingest_ts", "reading"]

MEASUREMENTS = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("api_ingest_ts", T.LongType()),
    T.StructField("reading", T.DoubleType()),
    T.StructField("arrival_ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

FEED_COLUMNS = [f.name for f in MEASUREMENTS.fields]

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at_ms", T.LongType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TIER_CATALOG = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("onboarded_at_ms", T.LongType()),
    T.StructField("updated_at_ms", T.LongType()),
])

TIER_CAPACITY = T.StructType([
    T.StructField("consumer_id", T.LongType()),
    T.StructField("tier", T.StringType()),
    T.StructField("rows_per_hour", T.LongType()),
    T.StructField("started_at_ms", T.LongType()),
    T.StructField("stopped_at_ms", T.LongType()),
])

DEVICE_REGISTRY = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("registered_at_ms", T.LongType()),
    T.StructField("firmware", T.StringType()),
])

FIRMWARE_UPDATES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("installed_at_ms", T.LongType()),
])

DEVICE_PROFILES = T.StructType([
    T.StructField("device_type", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("min_count", T.IntegerType()),
])

BLOCK_LIST = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("blocked_at_ms", T.LongType()),
    T.StructField("unblocked_at_ms", T.LongType()),
    T.StructField("reason", T.StringType()),
])

# Decoded topic message value: {"uuid","ts","apiIngestTs","reading"}.
TOPIC_VALUE_FIELDS = ("uuid", "ts", "apiIngestTs", "reading")

TABLES = {
    "measurements": MEASUREMENTS,
    "requests": REQUESTS,
    "topic_records": TOPIC_RECORDS,
    "tier_catalog": TIER_CATALOG,
    "tier_capacity": TIER_CAPACITY,
    "device_registry": DEVICE_REGISTRY,
    "firmware_updates": FIRMWARE_UPDATES,
    "device_profiles": DEVICE_PROFILES,
    "block_list": BLOCK_LIST,
}
