"""Log files on any Hadoop file system as a *lines* table.

``spark.read.text`` reads plain, gzip and bzip2 files alike (the codec follows
the file name) and splits plain and bzip2 files into pieces that run as
separate tasks.  The parsers need each line's position in its file, which the
text source does not give; it is rebuilt without moving any line:

* the lines are written once to the shared folder, each with the piece it came
  from (``_metadata.file_block_start``) and a row id that grows in reading order
  within its task;
* one small aggregate of that table gives, per piece, its first row id and its line
  count; a running sum over the pieces of a file (ordered by byte offset) gives the
  number of lines before each piece;
* ``line_no`` is then lines-before-piece + position within the piece.

Text and positions come from the same written scan, so it doesn't matter how Spark
cuts the files into pieces, or whether it would cut them otherwise later.  The
per-piece table has one row per split and is broadcast if its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..operators.joins import SizedSide
from ..plans.workspace import run_dir


def text_lines(spark: SparkSession, paths, *, id_column: str | None = None, piece_bytes: int | None = None) -> DataFrame:
    """Lines of log files: ``file_id, path, line_no, line`` and any discovered partition columns.

    ``paths`` is a path, glob, folder or list of them.  ``file_id`` is the file's
    path, or the value of ``id_column`` when the files sit in partition folders
    naming their id (``.../file_id=7/part-0.gz``).  A byte-order mark before the
    first line is removed.  Plain files are read in pieces of at most ``piece_bytes``, if given.
    """
    text = spark.read.text([paths] if isinstance(paths, str) else list(paths))
    return positioned_lines(text, id_column=id_column, piece_bytes=piece_bytes)


def positioned_lines(raw: DataFrame, *, id_column: str | None = None, piece_bytes: int | None = None) -> DataFrame:
    """As :func:`text_lines`, from a text source that was set up by the caller."""
    spark = raw.sparkSession
    extra = [c for c in raw.columns if c != "value"]
    raw = raw.select(
        F.col("value").alias("line"),
        *extra,
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_row"),
    )
    written = run_dir(spark, "text-lines")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    if piece_bytes:
        spark.conf.set(key, str(piece_bytes))
    try:
        raw.write.option("compression", "zstd").parquet(written)
    finally:
        if piece_bytes:  # later reads of the written lines go by the session's size again
            spark.conf.set(key, before)
    raw = spark.read.schema(raw.schema).parquet(written)
    pieces = raw.groupBy("path", "_piece").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    side = SizedSide(pieces.select("path", "_piece", "_first", "_before"))
    lines = raw.join(side.hinted(), ["path", "_piece"], "inner").withColumn(
        "line_no", (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    )
    file_id = F.col(id_column) if id_column else F.col("path")
    return lines.select(
        file_id.alias("file_id"),
        "path",
        "line_no",
        lf.strip_bom("line", "line_no").alias("line"),
        *[c for c in extra if c != id_column],
    )


def with_read_options(lines: DataFrame, *, sep: str = " ", zone: str = "UTC", with_date_field: bool = False) -> DataFrame:
    """Attach one set of read options to every line, as a reader configured for all files."""
    return lines.withColumns(
        {"sep": F.lit(sep), "zone": F.lit(zone), "with_date_field": F.lit(with_date_field)}
    )
