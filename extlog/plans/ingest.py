"""The batch ingest: validate current deliveries, quarantine bad headers, write entries.

The entries table is Parquet partitioned by ``kind`` (``valid`` or ``error``)
and the UTC ``day`` of ``datetime``, so day-bounded queries prune to their
folders and error records stay apart.  Writes replace the whole table (or, for
a backfill, only the partitions they recompute), so a rerun over the same input
leaves the table as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeparse as tp
from ..operators import headers as hd
from ..operators import records as rc
from ..operators import restarts as rs
from ..operators.joins import SizedSide
from ..sources import collection as col
from .workspace import materialized, run_dir

ENTRY_COLUMNS = ("path", "line_no", "server_id", "datetime", "log")


def chosen(entries: DataFrame, condition: Column) -> DataFrame:
    """The parsed entries that meet a condition on what parsing gave.

    Spark would move the condition below the parse by repeating the parse inside it, and so
    read every line twice or more.  It leaves a condition on a row number where it is.
    """
    numbered = entries.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where((F.col("_row") >= 0) & condition).drop("_row")


class Collection:
    """The parsed view of one collection's current deliveries, built lazily and reused.

    With ``deliveries``, manifest rows, those are read instead of the current ones.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, deliveries: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._deliveries = deliveries
        self._lines = None
        self._outline = None
        self._headers = None
        self._entries = None

    def table(self, name: str) -> DataFrame:
        return col.table(self.spark, self.tables_dir, name)

    @property
    def deliveries(self) -> DataFrame:
        """Manifest rows of the deliveries that are read."""
        return col.current_deliveries(self.table("log_files")) if self._deliveries is None else self._deliveries

    @property
    def lines(self) -> DataFrame:
        """Distinct lines of current deliveries with ``path`` and their server's options."""
        if self._lines is None:
            lines = col.lines_of(self.table("log_lines"), self.deliveries)
            self._lines = col.with_options(col.distinct_lines(lines), self.table("log_servers"))
        return self._lines

    @property
    def outline(self) -> DataFrame:
        """Directive lines and extent of each current delivery, from one pass over the lines as shipped."""
        if self._outline is None:
            lines = col.lines_of(col.shipped_lines(self.table("log_lines")), self.deliveries)
            self._outline = hd.outline(col.with_options(lines, self.table("log_servers")))
        return self._outline

    @property
    def headers(self) -> DataFrame:
        """One header row per current delivery with lines, computed once: later stages reuse it."""
        if self._headers is None:
            self._headers = materialized(hd.header_catalog(self.outline))
        return self._headers

    def quarantine(self) -> DataFrame:
        """Current deliveries whose header breaks the format: ``file_id, violation``."""
        return self.headers.select("file_id", hd.violation().alias("violation")).where(
            F.col("violation").isNotNull()
        )

    @property
    def entries(self) -> DataFrame:
        """``path, line_no, server_id, datetime, log`` plus ``line``, ``received_at``, ``local_time``."""
        if self._entries is None:
            keep = ("path", "server_id", "line", "received_at", "local_time")
            self._entries = rc.entries(self.lines, self.outline, keep=keep)
        return self._entries

    def entries_with(self, *keep: str) -> DataFrame:
        """Entries keeping extra columns of the parse (``values``, ``field_count``, ``line``, ...)."""
        return rc.entries(self.lines, self.outline, keep=keep)

    def restarted_entries(self, *keep: str, compare: bool = False) -> DataFrame:
        """Entries with every line bound to the field list in force at its position; see :mod:`operators.restarts`."""
        return rs.entries(self.lines, self.outline, keep=("path", "server_id", *keep), compare=compare)

    def valid(self) -> DataFrame:
        """Valid records only."""
        return chosen(self.entries, F.col("datetime").isNotNull())

    def errors(self) -> DataFrame:
        """Error records only."""
        return chosen(self.entries, F.col("datetime").isNull())


def write_entries(entries: DataFrame, path: str, extra: tuple[str, ...] = ()) -> None:
    """Write entries partitioned by kind and UTC day, with any ``extra`` columns.

    Rows are gathered by day so that files follow the size of the data; large days
    are split over several tasks.
    """
    out = entries.select(*ENTRY_COLUMNS, *extra).withColumn(
        "kind", F.when(F.col("datetime").isNull(), F.lit("error")).otherwise(F.lit("valid"))
    ).withColumn("day", tp.utc_day("datetime"))
    out.hint("rebalance", "kind", "day").write.mode("overwrite").partitionBy("kind", "day").parquet(path)


def read_entries(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The entries table as written by :func:`write_entries`."""
    return spark.read.parquet(path).select(*ENTRY_COLUMNS, *extra)


def write_quarantine(c: Collection, path: str) -> None:
    """List rejected deliveries with path and violation code."""
    files = c.table("log_files").select("file_id", "path", "server_id")
    rejected = c.quarantine().join(files, "file_id").select("file_id", "path", "server_id", "violation")
    rejected.write.mode("overwrite").parquet(path)


def ingest(spark: SparkSession, tables_dir: str, out_dir: str, *, restarts: bool = False) -> DataFrame:
    """Run the batch ingest into ``out_dir``; returns the written entries table.

    ``out_dir/quarantine`` lists rejected deliveries with path and violation code,
    ``out_dir/entries`` holds the entries.  Headers are validated in their own
    pass before any record is parsed.  With ``restarts``, field lists that change in
    mid-file are followed, and a column ``changed`` marks the lines that this alters.
    """
    c = Collection(spark, tables_dir)
    write_quarantine(c, os.path.join(out_dir, "quarantine"))
    extra = ("changed",) if restarts else ()
    write_entries(c.restarted_entries(compare=True) if restarts else c.entries, os.path.join(out_dir, "entries"), extra)
    return read_entries(spark, os.path.join(out_dir, "entries"), extra)


def ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch ingest into a new folder of the session's shared folder."""
    return ingest(spark, tables_dir, run_dir(spark, "ingest"))


def ingest_with_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch ingest that also reads records written after a restart changed the field list."""
    return ingest(spark, tables_dir, run_dir(spark, "ingest-restarts"), restarts=True)


def error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error records of accepted current deliveries with their raw line."""
    c = Collection(spark, tables_dir)
    return c.errors().select("path", "line_no", "server_id", F.col("line").alias("raw"))


def local_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with their local time and the UTC instant under the server's zone."""
    c = Collection(spark, tables_dir)
    zones = SizedSide(c.table("log_servers").select("server_id", "zone"))
    v = c.valid().join(zones.hinted(), "server_id")
    return v.select("path", "line_no", "zone", "local_time", "datetime")
