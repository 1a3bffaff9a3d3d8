"""Header catalog, field catalog, #Date directives and header validation.

The operators here start from a *lines* table: one row per line with at least
``file_id`` (any type identifying a file), ``line_no`` (position in the file,
ascending) and ``line`` (text, byte-order mark already removed from line 1).
Lines may also carry per-file read options as columns (``sep``, ``zone``,
``with_date_field``); they are constant within a file and are carried into the
header row.

A file's header runs to its first non-empty line that does not start with '#'.
Directive lines are a small share of a log, so one pass over the lines keeps them and
sums up all other lines in one row per file (:func:`outline`).  The other functions
take that small table and read no line again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..functions import timeparse as tp
from ..plans.workspace import materialized

# Header violation codes, in the order they are checked.
BAD_DATE_DIRECTIVE = "BAD_DATE_DIRECTIVE"
BAD_VERSION = "BAD_VERSION"
NO_FIELDS = "NO_FIELDS"
NO_TIME_FIELD = "NO_TIME_FIELD"
NO_DATE_FIELD = "NO_DATE_FIELD"
NO_DATE_SOURCE = "NO_DATE_SOURCE"

OPTION_COLUMNS = ("sep", "zone", "with_date_field")


def outline(lines: DataFrame) -> DataFrame:
    """The directive lines of each file, and one row (with a null ``line``) for its other lines.

    ``first_data`` is the first data line and ``last_line`` the last line that a row
    stands for.  A directive's ``name`` and ``value`` are null when the line does not split into
    exactly two parts; ``date_directive`` is the parsed value of a ``#Date`` line.  Copies of a
    line change nothing, so ``lines`` may hold them.  The table is computed once and kept in
    the shared folder.
    """
    directive = lf.is_directive("line")
    keys = ["file_id", *[c for c in OPTION_COLUMNS if c in lines.columns]]
    rows = lines.groupBy(
        *keys, F.when(directive, F.col("line_no")).alias("line_no"), F.when(directive, F.col("line")).alias("line")
    ).agg(
        F.min(F.when(lf.is_data("line"), F.col("line_no"))).alias("first_data"),
        F.max("line_no").alias("last_line"),
    )
    # Parsed here once, so that no later plan repeats the parse.
    rows = rows.withColumns({"name": lf.directive_name("line"), "value": lf.directive_value("line")})
    return materialized(rows.withColumn("date_directive", F.when(F.col("name") == lf.DATE, tp.parse_directive_datetime("value"))))


def header_extent(outline: DataFrame) -> DataFrame:
    """Per file: ``header_end``, the line_no of its first data line (null when it has none), and ``last_line``."""
    return outline.groupBy("file_id").agg(
        F.min("first_data").alias("header_end"),
        F.max("last_line").alias("last_line"),
        *[F.first(c, ignorenulls=True).alias(c) for c in OPTION_COLUMNS if c in outline.columns],
    )


def directives(outline: DataFrame) -> DataFrame:
    """Every '#' line with its name, value and parsed date (see :func:`outline`) and whether it lies in the header."""
    extent = header_extent(outline)
    d = outline.where(F.col("line").isNotNull()).select("file_id", "line_no", "line", "name", "value", "date_directive")
    return d.join(extent.select("file_id", "header_end"), "file_id", "left").withColumn(
        "in_header", F.col("header_end").isNull() | (F.col("line_no") < F.col("header_end"))
    )


def date_directives(outline: DataFrame) -> DataFrame:
    """Every well-formed ``#Date`` line: ``file_id, line_no, raw, date_directive, in_header``."""
    return directives(outline).where(F.col("name") == lf.DATE).select(
        "file_id",
        "line_no",
        F.col("value").alias("raw"),
        "date_directive",
        "in_header",
    )


def _last_in_header(name: str) -> Column:
    hit = (F.col("name") == name) & F.col("in_header")
    return F.max(F.when(hit, F.struct("line_no", "value", "date_directive")))


def header_catalog(outline: DataFrame) -> DataFrame:
    """One row per file with lines: its header as the reader sees it.

    Columns: ``file_id, version, fields, date_directive`` and, for the later
    stages, ``header_end``, ``has_header_date``, ``bad_header_date``,
    ``bad_later_date`` and any option columns the lines carried.
    """
    extent = header_extent(outline)
    d = directives(outline)
    is_date = F.col("name") == lf.DATE
    unparsable = F.col("date_directive").isNull()
    per_file = d.groupBy("file_id").agg(
        _last_in_header(lf.VERSION)["value"].alias("version"),
        _last_in_header(lf.FIELDS)["value"].alias("fields_value"),
        _last_in_header(lf.DATE).alias("header_date"),
        F.max(is_date & F.col("in_header") & unparsable).alias("bad_header_date"),
        F.max(is_date & ~F.col("in_header") & unparsable).alias("bad_later_date"),
    )
    h = extent.join(per_file, "file_id", "left")
    return h.select(
        "file_id",
        "version",
        lf.split_field_list("fields_value").alias("fields"),
        F.col("header_date.date_directive").alias("date_directive"),
        "header_end",
        F.col("header_date.value").isNotNull().alias("has_header_date"),
        F.coalesce("bad_header_date", F.lit(False)).alias("bad_header_date"),
        F.coalesce("bad_later_date", F.lit(False)).alias("bad_later_date"),
        *[c for c in OPTION_COLUMNS if c in extent.columns],
    )


def violation(headers: DataFrame | None = None, with_date_field=None) -> Column:
    """The first header format violation of a header row, or null.

    ``with_date_field`` is a bool, a column, or None to use the row's own
    ``with_date_field`` option column.
    """
    if with_date_field is None:
        wdf = F.coalesce(F.col("with_date_field"), F.lit(False))
    elif isinstance(with_date_field, bool):
        wdf = F.lit(with_date_field)
    else:
        wdf = with_date_field
    fields = F.col("fields")
    has_time = F.coalesce(F.array_contains(fields, "time"), F.lit(False))
    has_date = F.coalesce(F.array_contains(fields, "date"), F.lit(False))
    return (
        F.when(F.col("bad_header_date"), F.lit(BAD_DATE_DIRECTIVE))
        .when(F.coalesce(F.col("version") != "1.0", F.lit(True)), F.lit(BAD_VERSION))
        .when(F.coalesce(F.size(fields) <= 0, F.lit(True)), F.lit(NO_FIELDS))
        .when(~has_time, F.lit(NO_TIME_FIELD))
        .when(wdf & ~has_date, F.lit(NO_DATE_FIELD))
        .when(~has_date & ~F.col("has_header_date"), F.lit(NO_DATE_SOURCE))
        .when(F.col("bad_later_date"), F.lit(BAD_DATE_DIRECTIVE))
    )


def validate(headers: DataFrame) -> DataFrame:
    """``file_id, violation_default, violation_dated``: the first violation under both options."""
    return headers.select(
        "file_id",
        violation(headers, False).alias("violation_default"),
        violation(headers, True).alias("violation_dated"),
    )


def field_catalog(headers: DataFrame) -> DataFrame:
    """``file_id, position, field``: one row per declared field, positions from 1."""
    return headers.select("file_id", F.posexplode("fields").alias("p", "field")).select(
        "file_id", (F.col("p") + 1).cast("int").alias("position"), "field"
    )
