"""Jobs that keep the run-updated entries table in step with the deliveries."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import collection as col
from . import entries_table as et
from .workspace import job_dir


def _fresh_table(spark: SparkSession, name: str) -> et.EntriesTable:
    return et.EntriesTable(spark, job_dir(spark, name, uuid.uuid4().hex[:8]))


def log_ingest_incremental(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingest deliveries one UTC landing day per run until none is left; the final table.

    With ``table_dir`` the table is kept there: a job that was stopped, or is run again
    after more deliveries landed, goes on from the last committed run.
    """
    root = table_dir or _fresh_table(spark, "incremental").root
    return et.ingest_incrementally(spark, tables_dir, root).entries()


def log_redelivery_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace earlier deliveries of re-delivered paths by the latest one; one report row per path.

    The table starts holding the earlier deliveries' rows (as an ingest that
    ran before the re-deliveries landed would have left it).
    """
    table = _fresh_table(spark, "redelivery")
    files = col.table(spark, tables_dir, "log_files")
    stale = files.join(col.current_deliveries(files).select("file_id"), "file_id", "left_anti")
    table.commit_run(0, tables_dir, stale, None)
    return et.merge_redeliveries(spark, tables_dir, table)


def log_partition_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None,
                           last_day: dt.date | None = None) -> DataFrame:
    """Full ingest, then re-ingest the paths with deliveries landed in [first_day, last_day].

    Without days given, the range is the middle third of the landing days.
    """
    files = col.table(spark, tables_dir, "log_files")
    table = _fresh_table(spark, "backfill")
    table.commit_run(0, tables_dir, col.current_deliveries(files), None)
    if first_day is None or last_day is None:
        days = files.select(F.unix_micros("landed_at").alias("t")).agg(F.min("t"), F.max("t")).first()
        lo, hi = days[0] // 86_400_000_000, days[1] // 86_400_000_000
        epoch = dt.date(1970, 1, 1)
        first_day = epoch + dt.timedelta(days=lo + (hi - lo) // 3)
        last_day = epoch + dt.timedelta(days=lo + 2 * (hi - lo) // 3)
    return et.backfill(spark, tables_dir, table, first_day, last_day).entries()
