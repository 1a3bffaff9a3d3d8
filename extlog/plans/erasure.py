"""Erasing clients from the entries table for good.

The table keeps the list of erased addresses beside its rows, and every later write leaves
their records out, so a new ingest of the same deliveries brings none back.  Rows written
before are removed from disk: the runs that hold any are written again without them, and
then deleted.  An erasure that stops midway is finished by the next one.

A valid record belongs to a client if the value of any of its fields is the client's address.
An error record does if a piece of its line is, cut at spaces, tabs and double quotes.
Letter case doesn't matter.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import SizedSide
from ..operators.records import ERROR_KEY

if TYPE_CHECKING:
    from .entries_table import EntriesTable

#: The part of the table that holds the erased addresses.
LIST = "erased"


def erased_clients(table: EntriesTable) -> DataFrame:
    """The table's erased addresses in lower case, as ``client``."""
    if not table.exists(LIST):
        return table.spark.createDataFrame([], "client string")
    return table.spark.read.schema("client string").parquet(table.path(LIST)).distinct()


def _pieces() -> Column:
    """What of a record may be a client's address: the values of its fields, or the pieces of an error record's line."""
    return F.when(F.col("datetime").isNotNull(), F.map_values("log")).otherwise(F.split(F.try_element_at("log", F.lit(ERROR_KEY)), '[ \t"]'))


def records_of(rows: DataFrame, clients: SizedSide, *keep: str) -> DataFrame:
    """The ``keep`` columns of rows that belong to any of the clients, each combination once."""
    held = rows.select(*keep, F.explode(_pieces()).alias("client")).withColumn("client", F.lower("client"))
    return held.join(clients.hinted(), "client", "left_semi").select(*keep).distinct()


def _without_listed(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """``rows`` without the records of a few clients, in one pass that moves no row.

    Every task gets the clients as one array, each at a place that follows from its address.
    """
    places = max(1, clients.count())
    place = lambda client: F.pmod(F.xxhash64(client), F.lit(places)).cast("int")
    at = clients.sparkSession.range(places).select(F.col("id").cast("int").alias("place"))
    held = at.join(clients.withColumn("place", place("client")), "place", "left").groupBy("place").agg(F.collect_list("client").alias("clients"))
    listed = held.agg(F.array_sort(F.collect_list(F.struct("place", "clients"))).alias("_listed"))
    found = F.exists(F.transform(_pieces(), F.lower), lambda p: F.array_contains(F.get("_listed", place(p))["clients"], p))
    return rows.join(F.broadcast(listed), found, "left_anti")


def without_erased(table: EntriesTable, rows: DataFrame) -> DataFrame:
    """``rows`` without the records of erased clients."""
    if not table.exists(LIST):
        return rows
    clients = SizedSide(erased_clients(table))
    if clients.small:
        return _without_listed(rows, clients.df)
    gone = SizedSide(records_of(rows, clients, "file_id", "line_no"))
    return rows.join(gone.hinted(), ["file_id", "line_no"], "left_anti")


def erase(table: EntriesTable, clients: DataFrame) -> list[str]:
    """Erase the given clients (column ``client_ip``) and keep them out of later writes.

    Null and empty addresses and ``-`` are ignored.  Returns folders with erased rows that another
    process wrote and may now delete.  Raises ``ValueError``, and erases nothing, while a
    reader of an earlier state is open, since its rows would have to stay.
    """
    from .vacuum import open_states, rewrite

    if open_states(table):
        raise ValueError("close the table's open readers before erasing clients")
    asked = clients.select(F.lower("client_ip").alias("client")).where("client NOT IN ('', '-')").distinct()
    new = SizedSide(asked.join(erased_clients(table), "client", "left_anti"))
    if not new.df.isEmpty():
        new.df.write.mode("append").parquet(table.path(LIST))
    runs = records_of(table.data(), SizedSide(erased_clients(table)), "run")
    return rewrite(table, sorted(r.run for r in runs.collect()))
