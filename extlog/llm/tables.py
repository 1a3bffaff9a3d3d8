"""Reading the text tables and keeping intermediate ones on the cluster's shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..plans.workspace import job_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a collection, from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder, and read back.

    Later stages read the files, so an expensive step runs once and losing an
    executor costs no recomputation.  Compressed columns take far less room
    than a checkpoint of the same rows.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"{label}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
