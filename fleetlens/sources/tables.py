"""Typed readers for the engine's tables, batch or streaming.

Every reader passes an explicit schema.  The footers of parquet files are checked
first, so a file whose columns or types differ from the declared schema fails by
name instead of being silently coerced or read as null.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schema as S

FOOTER_READERS = 32
_CHECKED: set[tuple[str, str]] = set()


class SchemaMismatch(ValueError):
    """A source file does not carry the schema the engine declares for it."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (one parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def _problems(found: T.StructType, file: str, expected: T.StructType) -> list[str]:
    got = {f.name: f.dataType for f in found.fields}
    in_path = {part.partition("=")[0] for part in file.split("/") if "=" in part}
    return [f"{f.name} is {got[f.name].simpleString() if f.name in got else 'missing'}, not "
            f"{f.dataType.simpleString()}"
            for f in expected.fields if f.name not in in_path and got.get(f.name) != f.dataType]


def _check_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Refuse `path` if any file lacks a column or has one of another type, naming the file.

    Only footers are read, several files at a time.  A folder's files are never rewritten, so this
    process checks each of them once, however often the folder is read while it grows.
    """
    files = [unquote(f) for f in spark.read.schema(expected).parquet(path).inputFiles()]
    new = [f for f in files if len(files) == 1 or (f, expected.json()) not in _CHECKED]
    with ThreadPoolExecutor(FOOTER_READERS) as readers:
        for file, found in zip(new, readers.map(lambda f: spark.read.parquet(f).schema, new)):
            if problems := _problems(found, file, expected):
                raise SchemaMismatch(f"{file}: {'; '.join(problems)}")
            _CHECKED.add((file, expected.json()))


def read_table(spark: SparkSession, base_dir: str, name: str, *, streaming: bool = False,
               fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one of the engine's tables with its declared schema."""
    schema = S.TABLES[name]
    path = table_path(base_dir, name) if fmt == "parquet" else base_dir
    return read_path(spark, path, schema, streaming=streaming, fmt=fmt,
                     max_files_per_trigger=max_files_per_trigger)


def read_path(spark: SparkSession, path: str, schema: T.StructType, *, streaming: bool = False,
              fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read `path` as a batch or streaming DataFrame with an explicit schema.

    A stream checks the files that have landed when it starts."""
    if fmt == "parquet":
        _check_schema(spark, path, schema)
    if streaming:
        reader = spark.readStream.schema(schema).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if fmt == "csv":
            reader = reader.option("header", "true")
        return reader.load(path)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*[f.name for f in schema.fields])


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time`, the ingest time as a UTC timestamp with millisecond precision."""
    return df.withColumn("event_time", F.timestamp_millis("api_ingest_ts"))


def scan_measurements(spark: SparkSession, path: str, *, fmt: str = "parquet",
                      streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """The measurement feed with its fixed schema plus the event time every later step uses.

    `path` is a parquet file or folder (or JSON/CSV folder with `fmt`).  The device
    clock `ts` stays an integer: it is a deduplication key and an alert label, never
    a time axis.
    """
    df = read_path(spark, path, S.MEASUREMENTS, streaming=streaming, fmt=fmt,
                   max_files_per_trigger=max_files_per_trigger)
    return with_event_time(df)


def ingest_requests(spark: SparkSession, path: str, *, fmt: str = "parquet",
                    streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed intake calls, with the ingest time stamped before any other check.

    A request that landed without a receive time is stamped with the current time
    as it enters the engine, which is the earliest point the engine sees it.
    """
    df = read_path(spark, path, S.REQUESTS, streaming=streaming, fmt=fmt,
                   max_files_per_trigger=max_files_per_trigger)
    return df.withColumn(
        "received_at_ms",
        F.coalesce(F.col("received_at_ms"), F.unix_millis(F.current_timestamp())),
    )
