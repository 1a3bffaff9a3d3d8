"""Jobs that expose each parsing stage over a landed collection.

Each function takes a Spark session and the folder holding the collection's
tables and returns a DataFrame; nothing is collected to the driver.  These are
the building blocks a team inspects when a feed misbehaves: which lines are
data, how they split, how they bind to their header, how times are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeparse as tp
from ..operators import headers as hd
from ..operators import records as rc
from ..operators.joins import SizedSide
from ..sources import collection as col
from ..sources import files as fl


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = col.distinct_lines(col.table(spark, tables_dir, "log_lines"))
    return col.with_options(lines, col.table(spark, tables_dir, "log_servers"))


def _outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directive lines and extent of every delivery, read with default options."""
    return hd.outline(col.shipped_lines(col.table(spark, tables_dir, "log_lines")))


# Data lines stated in SQL over the raw log_lines table, for tests: each (file_id, line_no) once,
# a byte-order mark (U+FEFF) removed from line 1, lines starting with '#' dropped.
DATA_LINES_SQL = """
WITH cleaned AS (
    SELECT DISTINCT file_id, line_no,
           CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
    FROM log_lines
)
SELECT file_id, line_no, line
FROM cleaned
WHERE NOT starts_with(line, '#')
"""


def data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's non-directive lines, blank lines kept."""
    lines = col.distinct_lines(col.table(spark, tables_dir, "log_lines"))
    return rc.data_lines(lines).select("file_id", "line_no", "line")


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines split into values by their server's separator, honouring quotes."""
    rows = rc.split_records(rc.data_lines(_lines(spark, tables_dir)), "sep")
    return rows.select("file_id", "line_no", "values")


def _bound(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    outline = _outline(spark, tables_dir)
    heads = rc.layout(hd.header_catalog(outline).where(F.size("fields") > 0))
    heads = heads.select("file_id", "keep_names", "keep_idx", "date_idx", "time_idx", "has_date_field", "field_count")
    rows = rc.split_records(rc.data_lines(_lines(spark, tables_dir)), "sep").join(SizedSide(heads).hinted(), "file_id")
    return rc.bind_fields(rows), outline


def bound_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of files with a field list, their values paired with the header's names."""
    rows, _ = _bound(spark, tables_dir)
    return rows.select("file_id", "line_no", "date", "time", "log")


def local_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local timestamps of records carrying a date value."""
    rows, _ = _bound(spark, tables_dir)
    rows = rc.with_local_time(rows.where(F.col("date").isNotNull()))
    return rows.select("file_id", "line_no", "time_of_day", "local_time")


def date_directive_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed #Date line of every delivery, parsed, with its header flag."""
    return hd.date_directives(_outline(spark, tables_dir))


def governing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line with the nearest #Date line above it in its file."""
    lines = col.distinct_lines(col.table(spark, tables_dir, "log_lines"))
    rows = rc.data_lines(lines).select("file_id", "line_no")
    out = rc.carry_date_directive(rows, _outline(spark, tables_dir))
    return out.select("file_id", "line_no", F.col("directive_line_no").cast("int"), "date_directive")


def rolled_over_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-only records dated from their governing #Date, rolled past midnight when earlier."""
    rows, outline = _bound(spark, tables_dir)
    rows = rc.with_local_time(rows.where(~F.col("has_date_field")))
    rows = rows.where(F.col("time_of_day").isNotNull())
    rows = rc.carry_date_directive(rows, outline).where(F.col("date_directive").isNotNull())
    rows = rows.withColumn("local_time", tp.rolled_local_time("date_directive", "time_of_day"))
    return rows.select("file_id", "line_no", "date_directive", "local_time")


def header_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's header: version, field names and header date."""
    return hd.header_catalog(_outline(spark, tables_dir)).select("file_id", "version", "fields", "date_directive")


def field_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivery declares which field at which position."""
    return hd.field_catalog(hd.header_catalog(_outline(spark, tables_dir)))


def header_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's first header violation without and with the date-field requirement."""
    return hd.validate(hd.header_catalog(_outline(spark, tables_dir)))


def _scan(spark: SparkSession, tables_dir: str, sep_name: str | None, outline: DataFrame | None = None) -> DataFrame:
    """Entries of all deliveries, or of those with one separator, read with default options."""
    lines = col.table(spark, tables_dir, "log_lines")
    servers = col.table(spark, tables_dir, "log_servers")
    if sep_name is not None:
        servers = servers.where(F.col("sep") == sep_name)
        lines = lines.join(SizedSide(servers.select("server_id")).hinted(), "server_id", "left_semi")
    outline = hd.outline(col.shipped_lines(lines).withColumn("with_date_field", F.lit(False))) if outline is None else outline
    lines = col.with_options(col.distinct_lines(lines), servers, zone="UTC", with_date_field=False)
    return rc.entries(lines, outline, keep=()).select("file_id", "line_no", "datetime", "log")


def scan_space_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every space-delimited delivery, read with default options."""
    return _scan(spark, tables_dir, "space")


def scan_tab_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every tab-delimited delivery, values holding bare spaces."""
    return _scan(spark, tables_dir, "tab")


def scan_all_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every delivery of every layout in one table, with the file's field count."""
    outline = _outline(spark, tables_dir).withColumn("with_date_field", F.lit(False))
    counts = SizedSide(hd.header_catalog(outline).select(
        "file_id", F.coalesce(F.size("fields"), F.lit(0)).cast("int").alias("field_count")
    ))
    return _scan(spark, tables_dir, None, outline).join(counts.hinted(), "file_id").select("file_id", "line_no", "datetime", "log", "field_count")


def scan_log_files(spark: SparkSession, paths, log_servers: DataFrame, *, zone: str | None = "UTC",
                   with_date_field: bool | None = False, id_column: str = "file_id", piece_bytes: int | None = None) -> DataFrame:
    """Entries of log files stored as text, plain or compressed, one folder per server.

    Files sit under ``server_id=<id>/<id_column>=<id>/`` folders; each is read
    with its server's separator.  ``zone`` and ``with_date_field`` apply to all
    files (``None`` takes each server's own setting).  Large plain files are read
    in parallel pieces, of at most ``piece_bytes`` if given; no record depends on another piece except through its
    file's header.
    """
    lines = fl.text_lines(spark, paths, id_column=id_column, piece_bytes=piece_bytes).withColumn("file_id", F.col("file_id").cast("bigint"))
    lines = col.with_options(lines, log_servers, zone=zone, with_date_field=with_date_field)
    return rc.entries(lines, keep=()).select("file_id", "line_no", "datetime", "log")


class LogFormatError(ValueError):
    """A log file's header breaks the format."""


def _below(spark: SparkSession, path: Column, folders: list[str]) -> Column:
    """The part of a file's whole path below the one of ``folders`` that holds it."""
    at = {}
    for folder in folders:
        given = spark._jvm.org.apache.hadoop.fs.Path(folder)
        whole = given.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(given).toUri().getPath().rstrip("/")
        at.setdefault(whole.count("/") + 1, []).append(whole)
    path = F.regexp_replace(path, "^[^:/]+:(//[^/]*)?", "")
    top = {depth: F.substring_index(path, "/", depth) for depth in at}
    return F.coalesce(*[F.when(top[d].isin(at[d]), F.substr(path, F.length(top[d]) + 2)) for d in sorted(at, reverse=True)])


def read_log_folder(spark: SparkSession, folder: str | list[str], *, sep: str = " ", zone: str = "UTC",
                    with_date_field: bool = False, strict: bool = False) -> DataFrame:
    """Entries of all log files below a folder, plain or compressed: ``path, datetime, log``.

    ``path`` is the file's path below the folder.  One separator, time zone and
    date-field requirement hold for all files.  Several folders with the same options are
    read together, in as many jobs as one.  Files whose header breaks the format
    give no rows; with ``strict``, the first one raises :class:`LogFormatError`, which
    names the file and its violation, before any entry is read.
    """
    folders = [folder] if isinstance(folder, str) else list(folder)
    files = spark.read.option("recursiveFileLookup", "true").format("text").load(folders)
    lines = fl.with_read_options(fl.positioned_lines(files), sep=sep, zone=zone, with_date_field=with_date_field)
    outline = hd.outline(lines)
    if strict:
        headers = hd.header_catalog(outline)
        broken = headers.select("file_id", hd.violation(headers).alias("violation")).where("violation is not null")
        if first := broken.orderBy("file_id").first():
            raise LogFormatError(f"{first.file_id}: {first.violation}")
    whole = F.url_decode(F.replace(F.col("file_id"), F.lit("+"), F.lit("%2B")))
    return rc.entries(lines, outline, keep=()).select(_below(spark, whole, folders).alias("path"), "datetime", "log")


def selected_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client, request and response fields of every scanned entry, by exact name; absent ones null."""
    names = ("c-ip", "cs-method", "cs-uri-stem", "sc-status", "sc-bytes", "time-taken")
    return _scan(spark, tables_dir, None).select("file_id", "line_no", "datetime", *[rc.field(n).alias(n) for n in names])
