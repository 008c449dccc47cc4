"""Result writers: alert lines, append-only tables and idempotent keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from fleetlens.sources.workspace import shared_root


def write_alert_lines(alerts: DataFrame, path: str, message: str = "message") -> None:
    """Append one text line per alert to the folder `path` (at-least-once; nothing is retracted)."""
    alerts.select(F.col(message).alias("value")).write.mode("append").text(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> int:
    """Append the rows of `df` whose `key` is not stored at `path` yet; returns rows added.

    A rerun over the same input, or a replay that repeats rows, adds nothing.  If the
    key holds the partition columns, only the partitions that the new rows touch are
    read, so a run's cost doesn't grow with the age of the table.
    """
    spark = df.sparkSession
    shared_root(spark)
    new = df.dropDuplicates(key).checkpoint()
    stored = read_if_exists(spark, path, df.schema)
    if stored is not None:
        if partition_by and set(partition_by) <= set(key):
            # As many rows as the run touches partitions, for example dates.
            touched = new.select(*partition_by).distinct().collect()
            for column in partition_by:
                stored = stored.where(F.col(column).isin(list({row[column] for row in touched})))
        new = new.join(stored.select(*key), key, "left_anti").select(*df.columns).checkpoint()
    n = new.count()
    if n or stored is None:
        append_table(new, path, partition_by)
    return n
