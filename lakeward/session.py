"""Session settings the warehouse relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of the session, if one is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the configuration.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``.
    Only a local session without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeward-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    return sc.getCheckpointDir()


def balance_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    A single large row group is read by one task; per-row work after the scan
    (typing, parsing) would then run on one core. Scans of many files already
    yield enough partitions and are returned unchanged. Rows are dealt out by ``keys``,
    which few rows may share: dealing them in turn would sort the whole scan first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df
