"""All-or-nothing loading of landed batches.

A batch is what one server landed on one UTC day.  If the header of any of its files
breaks the format, nothing of the batch is loaded, and the report names the file and
its violation.  All batches are judged from the small header table in one pass, so
only lines of batches that will be loaded are parsed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeparse as tp
from ..operators import headers as hd
from ..operators import records as rc
from ..operators.joins import SizedSide
from .ingest import ENTRY_COLUMNS, Collection
from .parsing import LogFormatError
from .workspace import materialized, run_dir

BATCH = ("server_id", "landed_day")


def judged_files(c: Collection) -> DataFrame:
    """Current deliveries that have lines: ``file_id, path, server_id, landed_day, violation``."""
    files = c.table("log_files").select("file_id", "path", "server_id", tp.utc_day("landed_at").alias("landed_day"))
    return c.headers.select("file_id", hd.violation().alias("violation")).join(files, "file_id")


def judged_batches(files: DataFrame) -> DataFrame:
    """Per batch: ``files``, and the first file in path order that breaks the format with its violation."""
    broken = F.min(F.when(F.col("violation").isNotNull(), F.struct("path", "violation")))
    return files.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("files"), broken.alias("broken")).select(
        *BATCH, "files", F.col("broken").isNull().alias("loaded"),
        F.col("broken.path").alias("failed_path"), F.col("broken.violation").alias("violation"),
    )


def load_batches(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Load every sound batch into ``out_dir``, a new folder, and report on all batches.

    Entries are partitioned by server and landing day, so a batch is a folder of its own.
    """
    c = Collection(spark, tables_dir)
    files = materialized(judged_files(c))
    batches = materialized(judged_batches(files))
    sound = files.join(batches.where("loaded").select(*BATCH), list(BATCH), "left_semi")
    side = SizedSide(sound.select("file_id", F.col("server_id").alias("batch_server"), "landed_day"))
    lines = c.lines.join(side.hinted(), "file_id")
    entries = rc.entries(lines, c.outline, keep=("path", "server_id", "batch_server", "landed_day"))
    path = os.path.join(out_dir, "entries")
    entries.select(*ENTRY_COLUMNS, "batch_server", "landed_day").hint("rebalance", "batch_server", "landed_day").write.partitionBy(
        "batch_server", "landed_day"
    ).parquet(path)
    written = spark.read.schema(entries.select("datetime", "batch_server", "landed_day").schema).parquet(path)
    counts = written.groupBy(F.col("batch_server").alias("server_id"), "landed_day").agg(
        F.count("datetime").alias("records"), F.count_if(F.col("datetime").isNull()).alias("errors")
    )
    zero = F.lit(0).cast("bigint")
    return batches.join(counts, list(BATCH), "left").select(
        *BATCH, "files", "loaded", F.coalesce("records", zero).alias("records"), F.coalesce("errors", zero).alias("errors"), "failed_path", "violation"
    )


def read_batch(spark: SparkSession, tables_dir: str, server_id: int, landed_day: dt.date) -> DataFrame:
    """Entries of one batch; raises :class:`LogFormatError` with file and violation if any of its files is broken."""
    c = Collection(spark, tables_dir)
    files = judged_files(c).where((F.col("server_id") == server_id) & (F.col("landed_day") == F.lit(landed_day)))
    files = materialized(files)
    broken = judged_batches(files).where("not loaded").first()
    if broken:
        raise LogFormatError(f"{broken.failed_path}: {broken.violation}")
    lines = c.lines.join(SizedSide(files.select("file_id")).hinted(), "file_id", "left_semi")
    return rc.entries(lines, c.outline, keep=("path", "server_id")).select(*ENTRY_COLUMNS)


def daily_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each server's daily landing whole or not at all, into a new folder; one report row per batch."""
    return load_batches(spark, tables_dir, run_dir(spark, "strict-load"))
