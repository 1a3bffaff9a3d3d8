"""Deleting replaced rows of the entries table from disk.

A run's rows lie in one folder.  Folders that hold rows which no state of the table needs
any more are written again without them, as a new run; only once that run is committed
are they deleted.  A vacuum that stops midway leaves the table as readers know it, and the
next one finishes the work.

A reader that opened the table earlier keeps its state: the folders that this state
reads from stay until the reader is closed, then the next vacuum takes them.

Only folders that this table object wrote itself are deleted.  Others are reported, for
whoever keeps the storage to remove.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import SizedSide
from .entries_table import EntriesTable
from .workspace import materialized


@dataclass
class Reader:
    """A state of the table that stays readable until it is closed."""

    table: EntriesTable
    run: int
    name: str

    def entries(self) -> DataFrame:
        """The table as it was when the reader opened it."""
        return self.table.entries(as_of=self.run)

    def close(self) -> None:
        """Let later vacuums delete what only this reader needed."""
        _note(self.table, "closed", self.name, self.run)


def _note(table: EntriesTable, kind: str, name: str, run: int) -> None:
    row = table.spark.createDataFrame([(name, run)], "reader string, run int")
    row.coalesce(1).write.parquet(os.path.join(table.path("readers"), f"kind={kind}", f"reader_name={name}"))


def open_reader(table: EntriesTable) -> Reader:
    """Register a reader of the table's newest state."""
    name, (run, _) = uuid.uuid4().hex, table.last_run()
    _note(table, "open", name, run)
    return Reader(table, run, name)


def open_states(table: EntriesTable) -> list[int]:
    """The runs whose states open readers still read; one number per reader."""
    if not table.exists("readers"):
        return []
    notes = table.spark.read.parquet(table.path("readers"))
    left = notes.groupBy("reader").agg(F.max("run").alias("run"), F.max(F.col("kind") == "closed").alias("closed")).where("NOT closed")
    return [r.run for r in left.select("run").distinct().collect()]


def vacuum(table: EntriesTable) -> list[str]:
    """Delete every folder with replaced rows that no open reader needs; returns folders left for others to delete."""
    newest = materialized(table.in_force())
    held = {r.run for state in open_states(table) for r in table.in_force(state).select("run").distinct().collect()}
    stored = table.data().select("file_id", "run").distinct()
    replaced = stored.join(newest, ["file_id", "run"], "left_anti").select("run").distinct()
    return rewrite(table, sorted({r.run for r in replaced.collect()} - held))


def rewrite(table: EntriesTable, stale: list[int]) -> list[str]:
    """Write the rows of some runs that readers still find again, as a new run, and delete those runs.

    Returns the folders left for others to delete.
    """
    if not stale:
        return []
    last, mark = table.last_run()
    kept = SizedSide(table.in_force().where(F.col("run").isin(stale)))
    rows = table.data().where(F.col("run").isin(stale)).join(kept.hinted(), ["file_id", "run"], "left_semi")
    if not rows.isEmpty():
        run = last + 1
        table.write_rows(run, rows)
        log = table.log().join(kept.df, ["file_id", "run"], "left_semi").withColumn("mark", F.lit(mark).cast("bigint"))
        table.write_log(run, log)
    return [path for run in stale for path in table.delete_run(run)]
