"""Session helpers: the shared checkpoint folder of the cluster."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OPEN_PARTS = 64
"""Parts of a table that one task writes side by side; a task that meets more sorts the rest."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also made the context's checkpoint dir.

    Lineage is cut there, never on executor-local disks, so a lost executor
    does not lose the materialised data. A session on one machine that names no
    folder gets a temporary one; a cluster has to name it.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="shiftpanel-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the data once and
    stores it columnar and compressed; a lost executor re-reads the files
    instead of recomputing upstream stages.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def write_parts(rows: DataFrame, column: str, path: str) -> None:
    """Write ``rows`` under ``path`` by ``column``, replacing only the parts that they have rows for.

    A task keeps one file open for each part that it meets, up to ``OPEN_PARTS``, instead of
    sorting its rows by part first, which spills large tables to disk.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name, None)
    conf.set(name, str(OPEN_PARTS))
    try:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(path))
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; without rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
