"""A collector's landed log collection as tables: a manifest, every line, servers.

The collection is stored as Parquet tables under one folder:

* ``log_lines``  (file_id, line_no, line, server_id, received_at): every shipped
  line; resent chunks repeat rows, identical in (file_id, line_no);
* ``log_files``  (file_id, path, server_id, codec, size_bytes, landed_at,
  line_count): the manifest of deliveries; a path delivered again has a later
  row;
* ``log_servers`` (server_id, host, site_id, software, sep, zone,
  require_date): how each server writes;
* ``web_sites``, ``geo_blocks``, ``client_labels``: small reference tables.

Functions here turn those into the *lines* table the operators take: one row
per distinct (file_id, line_no), a byte-order mark removed from line 1, and
the server's read options attached as columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..operators.joins import SizedSide


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the collection, read from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shipped_lines(log_lines: DataFrame) -> DataFrame:
    """Every line as it came, resent copies included, the byte-order mark removed from line 1."""
    return log_lines.withColumn("line", lf.strip_bom("line", "line_no"))


def distinct_lines(log_lines: DataFrame) -> DataFrame:
    """Each (file_id, line_no) once, the byte-order mark removed from line 1.

    Copies are identical but for the time of receipt, of which the first is kept;
    with every other column a key, this is a hash aggregate with map-side combining.
    """
    keys = [c for c in log_lines.columns if c != "received_at"]
    received = [F.min("received_at").alias("received_at")] if "received_at" in log_lines.columns else []
    once = log_lines.groupBy(*keys).agg(*received) if received else log_lines.distinct()
    return shipped_lines(once)


def server_options(log_servers: DataFrame) -> DataFrame:
    """Per server: ``sep`` as the character (' ' or tab), ``zone`` (UTC when null), ``with_date_field``."""
    return log_servers.select(
        "server_id",
        F.when(F.col("sep") == "tab", F.lit("\t")).otherwise(F.lit(" ")).alias("sep"),
        F.coalesce(F.col("zone"), F.lit("UTC")).alias("zone"),
        F.coalesce(F.col("require_date"), F.lit(False)).alias("with_date_field"),
    )


def with_options(lines: DataFrame, log_servers: DataFrame, *, zone: str | None = None,
                 with_date_field: bool | None = None) -> DataFrame:
    """Attach each line's read options from its server.

    ``zone`` and ``with_date_field`` override the server's settings when given,
    as a reader configured once for a whole collection would.  The server table
    is a small dimension; it is broadcast only after its size is measured.
    """
    opts = server_options(log_servers)
    if zone is not None:
        opts = opts.withColumn("zone", F.lit(zone))
    if with_date_field is not None:
        opts = opts.withColumn("with_date_field", F.lit(with_date_field))
    side = SizedSide(opts)
    return lines.drop(*[c for c in ("sep", "zone", "with_date_field") if c in lines.columns]).join(
        side.hinted(), "server_id", "inner"
    )


def current_deliveries(log_files: DataFrame) -> DataFrame:
    """The manifest rows still in force: per path the latest ``landed_at``, ties to the larger file_id."""
    latest = log_files.groupBy("path").agg(
        F.max(F.struct("landed_at", "file_id"))["file_id"].alias("file_id")
    )
    return log_files.join(latest, ["path", "file_id"], "left_semi")


def superseded_flag(log_files: DataFrame) -> DataFrame:
    """The manifest with ``current``: true for the delivery in force for its path."""
    w = Window.partitionBy("path")
    best = F.max(F.struct("landed_at", "file_id")).over(w)["file_id"]
    return log_files.withColumn("current", F.col("file_id") == best)


def current_lines(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Lines of current deliveries only, with the delivery's ``path``."""
    return lines_of(lines, current_deliveries(log_files))


def lines_of(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of the given deliveries (manifest rows) only, with the delivery's ``path``."""
    return lines.join(SizedSide(deliveries.select("file_id", "path")).hinted(), "file_id", "inner")
