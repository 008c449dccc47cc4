"""Output locations for jobs that write tables.

Jobs write under the shared folder the session names in `spark.checkpoint.dir`, so every
executor sees the same files and lineage can be cut with a written table.  A session without
that setting is refused: on a cluster a machine-local folder is not shared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder to write job outputs under."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the SparkContext if only configured.

    A session that runs in one process (`local[...]`) may leave the setting out: its warehouse
    folder then serves, since there is no other machine to share it with.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise NoSharedFolder(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_fleetlens_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def checkpoint(df):
    """Reliable checkpoint of `df` into the shared folder (cuts lineage, survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, under the shared root."""
    return "/".join([shared_root(spark).rstrip("/"), "fleetlens", job, uuid.uuid4().hex])


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once as parquet into the shared folder and read it back.

    Cuts lineage like a checkpoint, and the file size tells the optimizer how large the table
    is, so that it broadcasts the table only when that is safe.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
