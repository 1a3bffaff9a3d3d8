"""An entries table updated by runs: incremental ingest, re-delivery merge, backfill.

Each run parses a set of deliveries and writes

* ``data/run=<id>/``: their entries, with ``file_id``;
* ``log/run=<id>/``: one row per delivery it parsed (``file_id, path,
  landed_at, violation``) and the run's landed-at high-water mark (``mark``,
  microseconds since the epoch).

The log folder is written last: a run counts only once its log is there, so
a run stopped at any point is invisible and simply run again (its folders are
overwritten).  Readers resolve the table on read: per path, the delivery in
force is the latest ``landed_at`` (ties: larger ``file_id``) among committed
deliveries, and its rows are taken from the latest run that parsed it.  A
re-delivered path therefore replaces the earlier rows of that path without
rewriting any other path, and repeating a run changes nothing.

The log has one row per parsed delivery: the size of the manifest, not of the
data.  The resolution is a semi-join of the entries with the (file_id, run)
pairs in force, broadcast when their measured size allows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import timeparse as tp
from ..operators import headers as hd
from ..operators import records as rc
from ..operators.joins import SizedSide
from ..sources import collection as col
from . import client_files, erasure
from .workspace import materialized, run_dir

LOG_SCHEMA = "file_id BIGINT, path STRING, landed_at TIMESTAMP, violation STRING, mark BIGINT"
DATA_SCHEMA = "file_id BIGINT, path STRING, line_no INT, server_id BIGINT, datetime TIMESTAMP, log MAP<STRING, STRING>"


class EntriesTable:
    """The run-updated entries table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, *, by_client: bool = False):
        """``by_client`` keeps each client's rows of a run together, in few files, and records where they are."""
        self.spark = spark
        self.root = root
        self.by_client = by_client
        self._written: set[int] = set()

    def _dir(self, name: str, run: int | None = None) -> str:
        base = os.path.join(self.root, name)
        return base if run is None else os.path.join(base, f"run={run}")

    def log(self) -> DataFrame:
        """Committed deliveries with the run that parsed them."""
        try:
            return self.spark.read.parquet(self._dir("log"))
        except Exception as e:  # no run committed yet
            if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
            return self.spark.createDataFrame([], f"{LOG_SCHEMA}, run INT")

    def last_run(self) -> tuple[int, int | None]:
        """(id, high-water mark) of the last committed run; (-1, None) before the first."""
        row = self.log().agg(F.max(F.struct("run", "mark")).alias("m")).first()["m"]
        return (-1, None) if row is None else (int(row["run"]), row["mark"])

    def in_force(self, as_of: int | None = None) -> DataFrame:
        """Per path, the delivery in force and the run whose rows count: ``file_id, run``.

        ``as_of`` gives the state after an earlier run.
        """
        log = self.log() if as_of is None else self.log().where(F.col("run") <= as_of)
        per_file = log.groupBy("file_id", "path", "landed_at").agg(F.max("run").alias("run"))
        w = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
        return per_file.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("file_id", "run")

    def data(self, files: list[str] | None = None) -> DataFrame:
        """The rows of all runs, replaced ones and those of a stopped run among them; or only those of some data files."""
        reader = self.spark.read.schema(f"{DATA_SCHEMA}, run INT").option("basePath", self._dir("data"))
        if files is not None and not files:
            return self.spark.createDataFrame([], f"{DATA_SCHEMA}, run INT")
        return reader.parquet(*(files or [self._dir("data")]))

    def entries(self, as_of: int | None = None) -> DataFrame:
        """The table as readers see it: ``path, line_no, server_id, datetime, log``; see :meth:`in_force` for ``as_of``."""
        force = SizedSide(self.in_force(as_of))
        return self.data().join(force.hinted(), ["file_id", "run"], "left_semi").select(
            "path", "line_no", "server_id", "datetime", "log"
        )

    def commit_run(self, run: int, tables_dir: str, deliveries: DataFrame, mark: int | None, lines: DataFrame | None = None) -> None:
        """Parse ``deliveries`` (manifest rows) as run ``run``: write its rows, then its log.

        ``lines`` are rows of ``log_lines`` that hold all lines of these deliveries; by default the whole table.
        """
        spark = self.spark
        ids = SizedSide(deliveries.select("file_id", "path", "landed_at"))
        # Only this run's deliveries are de-duplicated, not the whole history.
        lines = col.table(spark, tables_dir, "log_lines") if lines is None else lines
        shipped = lines.join(ids.hinted().select("file_id", "path"), "file_id")
        servers = col.table(spark, tables_dir, "log_servers")
        outline = hd.outline(col.with_options(col.shipped_lines(shipped), servers))
        headers = materialized(hd.header_catalog(outline))
        entries = rc.entries(col.with_options(col.distinct_lines(shipped), servers), outline, keep=("path", "server_id"), headers=headers)
        self.write_rows(run, entries)
        bad = headers.select("file_id", hd.violation(headers).alias("violation"))
        log = ids.df.join(bad, "file_id", "left").withColumn("mark", F.lit(mark).cast("bigint"))
        self.write_log(run, log)

    def write_log(self, run: int, log: DataFrame) -> None:
        """Commit a run whose rows are written."""
        log.select("file_id", "path", "landed_at", "violation", "mark").coalesce(1).write.mode("overwrite").parquet(self._dir("log", run))

    def path(self, name: str) -> str:
        """The folder of one of the table's parts: ``data``, ``log``, ``clients``, ``readers`` or ``erased``."""
        return self._dir(name)

    def _file_system(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def exists(self, name: str) -> bool:
        """Whether a part of the table has been written."""
        files, target = self._file_system(self._dir(name))
        return files.exists(target)

    def delete_run(self, run: int) -> list[str]:
        """Delete a run's rows if this object wrote them; returns their folders if it didn't."""
        folders = [self._dir(name, run) for name in (("data", "clients") if self.by_client else ("data",))]
        if run not in self._written:
            return folders
        for folder in folders:
            files, target = self._file_system(folder)
            files.delete(target, True)
        return []

    def write_rows(self, run: int, entries: DataFrame) -> None:
        """Write a run's rows, which count once its log is written, too; records of erased clients are left out."""
        rows = erasure.without_erased(self, entries.select("file_id", "path", "line_no", "server_id", "datetime", "log"))
        if self.by_client:
            rows = client_files.gathered(rows)
        rows.write.mode("overwrite").parquet(self._dir("data", run))
        self._written.add(run)
        if self.by_client:
            written = self.spark.read.schema(DATA_SCHEMA).parquet(self._dir("data", run))
            client_files.client_bits(written).write.mode("overwrite").parquet(self._dir("clients", run))

    def quarantined(self) -> DataFrame:
        """Deliveries recorded with a header violation."""
        return self.log().where(F.col("violation").isNotNull()).select("file_id", "path", "violation").dropDuplicates(["file_id"])


def landed_after(files: DataFrame, mark: int | None) -> DataFrame:
    """The manifest rows that landed after a high-water mark; all of them without one."""
    return files if mark is None else files.where(F.unix_micros("landed_at") > F.lit(mark))


def lines_by_day(spark: SparkSession, tables_dir: str, files: DataFrame) -> DataFrame:
    """The lines of the given deliveries, kept in one folder per UTC ``landing_day``, so that a run reads its day only."""
    days = SizedSide(files.select("file_id", tp.utc_day("landed_at").alias("landing_day")).distinct())
    path = run_dir(spark, "landed-lines")
    lines = col.table(spark, tables_dir, "log_lines").join(days.hinted(), "file_id")
    lines.write.partitionBy("landing_day").parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def ingest_next_day(spark: SparkSession, tables_dir: str, table: EntriesTable, files: DataFrame, lines: DataFrame) -> bool:
    """One incremental run: the deliveries among ``files`` of the next UTC landing day after the mark.

    ``lines`` are :func:`lines_by_day` of the files.  Returns False when no delivery is left.
    """
    run, mark = table.last_run()
    pending = landed_after(files, mark)
    day = pending.agg(F.min(tp.utc_day("landed_at")).alias("d")).first()["d"]
    if day is None:
        return False
    todo = pending.where(tp.utc_day("landed_at") == F.lit(day))
    new_mark = todo.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    table.commit_run(run + 1, tables_dir, todo, int(new_mark), lines.where(F.col("landing_day") == F.lit(day)).drop("landing_day"))
    return True


def ingest_incrementally(spark: SparkSession, tables_dir: str, root: str, max_runs: int | None = None) -> EntriesTable:
    """Run daily increments until every delivery is in (or ``max_runs`` runs were made).

    Deliveries that land meanwhile are left to the next call.
    """
    table = EntriesTable(spark, root)
    files = materialized(landed_after(col.table(spark, tables_dir, "log_files"), table.last_run()[1]))
    lines = lines_by_day(spark, tables_dir, files)
    n = 0
    while (max_runs is None or n < max_runs) and ingest_next_day(spark, tables_dir, table, files, lines):
        n += 1
    return table


def merge_redeliveries(spark: SparkSession, tables_dir: str, table: EntriesTable) -> DataFrame:
    """Merge every re-delivered path into ``table`` and report each replacement.

    Deliveries of those paths that no run has parsed yet are parsed, as one run; rows of
    the others are counted where they are.  Readers then find the kept delivery's rows
    for each path and none of the replaced ones'.  Repeating the merge parses nothing.
    """
    files = col.table(spark, tables_dir, "log_files")
    multi = files.groupBy("path").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("path")
    redelivered = files.join(multi, "path", "left_semi")
    new = materialized(redelivered.join(table.log().select("file_id"), "file_id", "left_anti"))
    if not new.isEmpty():
        run, mark = table.last_run()
        table.commit_run(run + 1, tables_dir, new, mark)
    latest = table.log().join(multi, "path", "left_semi").groupBy("file_id", "path", "landed_at").agg(
        F.max(F.struct("run", "violation")).alias("last")
    ).select("file_id", "path", "landed_at", "last.*")
    rows = table.data().groupBy("file_id", "run").agg(F.count(F.lit(1)).alias("rows"))
    per = latest.join(rows, ["file_id", "run"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    w = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    per = per.withColumn("_kept", F.row_number().over(w) == 1)
    return per.groupBy("path").agg(
        F.max(F.when(F.col("_kept"), F.col("file_id"))).alias("kept_file_id"),
        F.count(F.when(~F.col("_kept"), 1)).cast("int").alias("replaced"),
        F.sum(F.when(~F.col("_kept"), F.col("rows")).otherwise(0)).cast("bigint").alias("rows_before"),
        F.sum(F.when(F.col("_kept"), F.col("rows")).otherwise(0)).cast("bigint").alias("rows_after"),
        F.max(F.when(F.col("_kept"), F.col("violation").isNotNull())).alias("kept_quarantined"),
    )


def backfill(spark: SparkSession, tables_dir: str, table: EntriesTable, first_day, last_day) -> EntriesTable:
    """Re-parse the paths with a delivery landed in [first_day, last_day] (UTC) from their current delivery.

    Only those paths change; a delivery in force elsewhere keeps its rows.  A
    path whose current delivery is empty or quarantined ends with no rows.
    """
    files = col.table(spark, tables_dir, "log_files")
    day = tp.utc_day("landed_at")
    touched = files.where((day >= F.lit(first_day)) & (day <= F.lit(last_day))).select("path").distinct()
    current = col.current_deliveries(files).join(touched, "path", "left_semi")
    run, mark = table.last_run()
    table.commit_run(run + 1, tables_dir, current, mark)
    return table
