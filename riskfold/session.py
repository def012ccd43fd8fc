"""Session-level helpers: the shared work folder, new locations in it, and reliable checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, run outputs and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh temporary folder, because a machine-local folder is not
    visible to the executors of a real cluster.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="riskfold-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work folder, never reused by another run."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and continue from there."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
