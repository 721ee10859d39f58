"""Intermediate tables on storage that every executor shares."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from shiftpanel.session import CHECKPOINT_CONF, materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one for a local session without it."""
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, so a lost executor costs no recomputation.

    Spark drops what it shuffled for the table as soon as that is written; else those files
    stay on the executors' disks until the driver happens to collect its garbage.
    """
    shared_folder(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
