"""Writing entries as extended-format log files that read back unchanged.

A file holds records of one server with one set of field names, under a header that
declares ``date`` and ``time``, both in UTC.  Since no record depends on the lines
above it, Spark can read such a file in parallel pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..functions import timeparse as tp
from ..operators import records as rc
from ..operators.joins import SizedSide
from .files import positioned_lines, with_read_options

SEPARATOR = "\t"


def header_lines(names: Column) -> Column:
    """The header of a file with these fields.

    Names are parted by tabs: a blank after a name that ends in a colon would end the
    directive's name.  ``time`` comes last, since empty names at the end of a list are lost.
    """
    fields = F.concat(F.lit("#Fields: date\t"), F.array_join(F.concat(names, F.array(F.lit("time"))), "\t"))
    return F.array(F.lit("#Version: 1.0"), fields)


def record_line(datetime: Column, log: Column, names: Column) -> Column:
    """A record as one line: date, the values in the order of ``names``, time to a tenth of a second."""
    text = tp.utc_text(datetime)  # yyyy-MM-ddTHH:mm:ss.SZ
    values = F.transform(names, lambda n: lf.quote_value(F.try_element_at(log, n), SEPARATOR))
    parts = F.concat(F.array(F.substring(text, 1, 10)), values, F.array(F.substring(text, 12, 10)))
    return F.array_join(parts, SEPARATOR)


def write_log_files(records: DataFrame, path: str, most_records: int = 100_000) -> None:
    """Write valid records ``path, line_no, server_id, datetime, log`` as log files below ``path``, a new folder.

    A server's records with one set of field names get as few files as hold ``most_records``
    each, on average.  Records are dealt to the files by a hash of where they came from, so
    no task holds more than about one file.  The files lie in folders ``server_id=<id>/file=<number>``.
    """
    rows = records.withColumn("names", F.array_sort(F.map_keys("log")))
    groups = rows.groupBy("server_id", "names").agg(F.ceil(F.count(F.lit(1)) / most_records).alias("files"))
    # One row per server and layout: few enough to number in one task.
    so_far = F.sum("files").over(Window.orderBy("server_id", "names"))
    groups = SizedSide(groups.withColumn("first", so_far - F.col("files")))
    number = F.col("first") + F.pmod(F.xxhash64("path", "line_no"), F.col("files"))
    lines = rows.join(groups.hinted(), ["server_id", "names"]).select(
        "server_id", number.alias("file"), F.lit(1).alias("at"),
        record_line(F.col("datetime"), F.col("log"), F.col("names")).alias("value"),
    )
    heads = groups.df.select(
        "server_id", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("files") - 1)).alias("file"), F.lit(0).alias("at"),
        F.array_join(header_lines(F.col("names")), "\n").alias("value"),
    )
    write_ordered_lines(lines.unionByName(heads), ["server_id", "file"], "at", path)


def write_ordered_lines(lines: DataFrame, folder: list[str], order: str, path: str) -> None:
    """Write the column ``value`` as text, one file for each value of the ``folder`` columns, lines in order.

    The folder columns must not be nullable: Spark would sort by them once more and could
    mix up the lines.
    """
    gathered = lines.repartition(*folder).sortWithinPartitions(*folder, order)
    gathered.select(*folder, "value").write.partitionBy(*folder).text(path)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Entries of the files that :func:`write_log_files` wrote: ``file, server_id, datetime, log``."""
    text = spark.read.option("lineSep", "\n").text(path)
    lines = positioned_lines(text, id_column="file")
    entries = rc.entries(with_read_options(lines, sep=SEPARATOR, zone="UTC", with_date_field=True), keep=("server_id",))
    return entries.select(F.col("file_id").cast("string").alias("file"), F.col("server_id").cast("bigint").alias("server_id"), "datetime", "log")
