"""Where jobs keep tables and checkpoints: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    When neither is set and Spark runs in local mode, a fresh folder is made and
    registered as the checkpoint folder; on a cluster the setting is required,
    since executors cannot see one machine's disk.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    base = conf or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="extlog-")
    sc.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared root for one job's tables and state."""
    return os.path.join(shared_root(spark), "extlog", *parts)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder of the shared root for one run of a job, so that no run touches the results of another."""
    return job_dir(spark, f"{name}-{uuid.uuid4().hex}")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, its lineage cut.

    Used for small intermediate tables that several later stages read, so their
    plan is run once and survives the loss of executors.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_root(spark), "rdd"))
    return df.checkpoint(eager=True)
