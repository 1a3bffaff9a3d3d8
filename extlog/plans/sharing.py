"""Log files in another form: merged into few files, or anonymized for sharing."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..functions import logformat as lf
from ..functions.addresses import shortened_address
from ..operators.joins import SizedSide
from ..operators.records import ERROR_KEY
from ..sources import log_writer
from .ingest import ENTRY_COLUMNS, Collection, chosen
from .workspace import run_dir

USER_NAME = "cs-username"


def compact(spark: SparkSession, tables_dir: str, out_dir: str, most_records: int = 100_000) -> DataFrame:
    """Merge the valid records of many small deliveries into few dated log files, and read those back.

    ``out_dir/files`` holds the log files, ``out_dir/errors`` the raw lines of error records
    with their path and line number.  Values stay verbatim.
    """
    # Counting, writing and setting errors apart each read the entries, so they are parsed once and kept.
    parsed = run_dir(spark, "parsed")
    Collection(spark, tables_dir).entries.select(*ENTRY_COLUMNS).write.option("compression", "zstd").parquet(parsed)
    entries = spark.read.parquet(parsed)
    files = os.path.join(out_dir, "files")
    log_writer.write_log_files(entries.where(F.col("datetime").isNotNull()), files, most_records)
    errors = entries.where(F.col("datetime").isNull())
    errors.select("path", "line_no", F.try_element_at("log", F.lit(ERROR_KEY)).alias("line")).write.parquet(os.path.join(out_dir, "errors"))
    return log_writer.read_log_files(spark, files)


def compacted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all current deliveries into a new folder; one row per record read back."""
    return compact(spark, tables_dir, run_dir(spark, "compacted"))


def anonymized_line(line: Column, sep: Column, fields: Column) -> Column:
    """A record's line with client addresses shortened and user names removed, all else character for character."""

    def shared(value: Column, i: Column) -> Column:
        name = F.get(fields, i)
        return F.when(name == fd.CLIENT_IP, shortened_address(lf.unquoted(value))).when(name == USER_NAME, F.lit("-")).otherwise(value)

    return F.call_function("array_join", F.transform(lf.raw_values(line, sep), shared), sep)


def anonymized(c: Collection) -> DataFrame:
    """``path, line_no, line``: directives and valid records of accepted files, fit for sharing.

    Each record's values are found by the field list in force at its line.  Error
    records are left out, since addresses in them can't be located.
    """
    records = chosen(c.restarted_entries("line", "sep"), F.col("datetime").isNotNull())
    records = records.select("path", "line_no", anonymized_line(F.col("line"), F.col("sep"), F.col("fields")).alias("line"))
    accepted = c.headers.select("file_id").join(c.quarantine().select("file_id"), "file_id", "left_anti")
    paths = SizedSide(accepted.join(c.table("log_files").select("file_id", "path"), "file_id"))
    directives = c.outline.where(F.col("line").isNotNull()).join(paths.hinted(), "file_id").select("path", "line_no", "line")
    return records.unionByName(directives)


def write_anonymized(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the anonymized copy as ``out_dir/lines``, a table, and ``out_dir/files``, one text file per path."""
    table = os.path.join(out_dir, "lines")
    anonymized(Collection(spark, tables_dir)).write.parquet(table)
    lines = spark.read.parquet(table)
    named = lines.select(F.coalesce("path", F.lit("")).alias("path"), "line_no", F.col("line").alias("value"))
    log_writer.write_ordered_lines(named, ["path"], "line_no", os.path.join(out_dir, "files"))
    return lines


def shareable_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anonymized copy of all current deliveries, written to a new folder."""
    return write_anonymized(spark, tables_dir, run_dir(spark, "anonymized"))
