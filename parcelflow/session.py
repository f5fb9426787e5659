"""Session-level helpers: the shared work folder and session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting that remembers the private work folder of a local session.
_LOCAL_ROOT = "parcelflow.local.work.root"


def work_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, checkpoints and published tables.

    The cluster names a shared folder in ``spark.checkpoint.dir``; everything this library
    writes goes below it so that lost executors never take intermediate results with them.
    Only a local session without that setting gets a private temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get(_LOCAL_ROOT, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="parcelflow-")
        spark.conf.set(_LOCAL_ROOT, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the work root, for one run's output."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder below the work root and read it back.

    This cuts lineage like ``checkpoint()`` but computes the plan only once, and the
    result lives on the shared folder, so it survives lost executors.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
