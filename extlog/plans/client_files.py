"""Which data files can hold a client, so that a lookup opens few of them.

Every data file has a bitmap with one bit for each of about a million hash values of
its clients' addresses.  A clear bit proves that a client is not in the file; a set bit
may be another client's.  The bitmaps take a fixed small room per file, whatever
number of records it holds, and are written with each run's rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..operators.joins import SizedSide
from ..sources import collection as col

if TYPE_CHECKING:
    from .entries_table import EntriesTable

#: Bits of one bitmap as Spark's bitmap functions build them, and bitmaps per file.
BITS, BITMAPS = 32_768, 32
#: Groups of clients that a run's rows are gathered in.
GROUPS = 1024


def hash_place(client: Column) -> Column:
    """An address's place among all bits of a file."""
    return F.pmod(F.xxhash64(client), F.lit(BITS * BITMAPS))


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to files by client; a client with very many rows gets several files."""
    group = F.coalesce(hash_place(fd.get(fd.CLIENT_IP)) % GROUPS, F.lit(-1))
    return rows.withColumn("_group", group).hint("rebalance", "_group").sortWithinPartitions("_group").drop("_group")


def client_bits(rows: DataFrame) -> DataFrame:
    """``file, part, bits``: the bitmaps of each file that ``rows`` were read from."""
    at = rows.select(F.col("_metadata.file_path").alias("file"), hash_place(fd.get(fd.CLIENT_IP)).alias("at"), fd.get(fd.CLIENT_IP).alias("client"))
    at = at.where(F.col("client").isNotNull())
    return at.groupBy("file", F.floor(F.col("at") / BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("at") % BITS).alias("bits"))


def has_bit(bits: Column, at: Column) -> Column:
    """Whether a bitmap's bit is set."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.get(F.array(*[byte.bitwiseAND(F.lit(1 << i)) != 0 for i in range(8)]), (at % 8).cast("int"))


@dataclass
class Lookup:
    """Rows found, with the number of data files opened for them and of all data files."""

    rows: DataFrame
    files_opened: int
    files_total: int


def look_up(table: EntriesTable, clients: DataFrame) -> Lookup:
    """All valid records of the given clients (column ``client_ip``) in a table kept by client.

    Addresses are compared as written; null ones and repeated ones change nothing.
    """
    spark = table.spark
    wanted = SizedSide(clients.select("client_ip").where("client_ip IS NOT NULL").distinct())
    at = hash_place(F.col("client_ip"))
    # At most one row per bitmap of a file, with a place for each client.
    places = wanted.df.groupBy(F.floor(at / BITS).alias("part")).agg(F.collect_set(at % BITS).alias("places"))
    index = spark.read.parquet(table.path("clients"))
    hits = index.join(F.broadcast(places) if wanted.small else places, "part").where(F.exists("places", lambda p: has_bit(F.col("bits"), p)))
    # File names only, which Spark's own listing holds on the driver as well.
    files = [r.file for r in hits.select("file").distinct().collect()]
    total = index.select("file").distinct().count()
    data = table.data(files)
    force = SizedSide(table.in_force())
    rows = data.withColumn("client_ip", fd.get(fd.CLIENT_IP)).where(F.col("datetime").isNotNull()).join(wanted.hinted(), "client_ip")
    rows = rows.join(force.hinted(), ["file_id", "run"], "left_semi")
    return Lookup(rows.select("client_ip", "path", "line_no", "server_id", "datetime", "log"), len(files), total)


def client_history(spark: SparkSession, tables_dir: str, clients: DataFrame | None = None) -> DataFrame:
    """Everything that given clients ever requested; by default those reported for abuse.

    The current deliveries are ingested into a new table kept by client.
    """
    from .entries_table import EntriesTable
    from .workspace import run_dir

    table = EntriesTable(spark, run_dir(spark, "client-history"), by_client=True)
    table.commit_run(0, tables_dir, col.current_deliveries(col.table(spark, tables_dir, "log_files")), None)
    if clients is None:
        clients = col.table(spark, tables_dir, "client_labels").where(F.col("source") == "abuse_report")
    found = look_up(table, clients)
    logging.getLogger(__name__).info("opened %d of %d data files", found.files_opened, found.files_total)
    return found.rows
