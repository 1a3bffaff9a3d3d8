"""From data lines to entries: split, bind to the header, date, localize.

The stages follow the reader's own order and each is usable alone:

* :func:`data_lines` keeps every line not starting with '#' (blank lines too);
* :func:`split_records` turns a line into its list of values;
* :func:`bind_fields` pairs values with the file's field names;
* :func:`with_local_time` builds the local timestamp from ``date`` and ``time``;
* :func:`carry_date_directive` finds each line's governing ``#Date``;
* :func:`infer_dates` dates time-only records from that directive;
* :func:`localize` reads local times in the file's zone;
* :func:`entries` runs them all and keeps bad lines as error records.

Records are never shuffled by file: per-file facts (field positions, options)
come from the one-row-per-file header table, joined by broadcast when its
measured size allows it and by an ordinary equi-join otherwise.  Only files
without a ``date`` field need the as-of lookup of their ``#Date`` lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..functions import timeparse as tp
from . import headers as hd
from .asof import latest_before
from .joins import SizedSide

ERROR_KEY = "_error"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not directives; blank lines and lines starting with a space are kept."""
    return lines.where(~lf.is_directive("line"))


def split_records(df: DataFrame, sep="sep") -> DataFrame:
    """Add ``values``: the line split by ``sep`` (a column name, or ' ' or '\\t') under quoting rules."""
    if isinstance(sep, str) and sep not in (" ", "\t"):
        sep = F.col(sep)
    return df.withColumn("values", lf.split_values("line", sep))


def layout(headers: DataFrame) -> DataFrame:
    """Per-file binding plan derived once from the header.

    ``keep_names``/``keep_idx``: the map's keys and the 0-based value index of each,
    the last occurrence of a repeated name winning, ``date`` and ``time`` left out.
    ``date_idx``/``time_idx``: index of the last ``date``/``time`` field, null if none.
    """
    fields = F.col("fields")
    n = F.size(fields)
    idx = F.sequence(F.lit(0), n - 1)
    # Index i survives when no later position declares the same name.
    last_of_name = F.filter(
        idx, lambda i: ~F.exists(F.slice(fields, i + 2, F.greatest(n - i - 1, F.lit(1))), lambda f: f == F.get(fields, i))
        | (i == n - 1)
    )
    keep = F.filter(last_of_name, lambda i: ~F.get(fields, i).isin("date", "time"))

    def last_index(name: str) -> Column:
        return F.try_element_at(F.filter(last_of_name, lambda i: F.get(fields, i) == name), F.lit(-1))

    return headers.withColumn("_idx", F.when(n > 0, idx)).select(
        "*",
        F.when(n > 0, F.transform(keep, lambda i: F.get(fields, i))).alias("keep_names"),
        F.when(n > 0, keep).alias("keep_idx"),
        F.when(n > 0, last_index("date")).alias("date_idx"),
        F.when(n > 0, last_index("time")).alias("time_idx"),
        F.coalesce(F.array_contains(fields, "date"), F.lit(False)).alias("has_date_field"),
        F.coalesce(n, F.lit(0)).alias("field_count"),
    ).drop("_idx")


def bind_fields(df: DataFrame) -> DataFrame:
    """Add ``log``, ``date`` and ``time`` from ``values`` and the file's layout columns.

    All three are null when ``values`` is null or its length differs from the
    field count.  Values are kept verbatim.
    """
    v = F.col("values")
    ok = v.isNotNull() & (F.size(v) == F.col("field_count")) & (F.col("field_count") > 0)
    log = F.map_from_arrays(F.col("keep_names"), F.transform(F.col("keep_idx"), lambda i: F.get(v, i)))
    return df.select(
        "*",
        F.when(ok, F.get(v, F.col("date_idx"))).alias("date"),
        F.when(ok, F.get(v, F.col("time_idx"))).alias("time"),
        F.when(ok, log).alias("log"),
    )


def with_local_time(df: DataFrame) -> DataFrame:
    """Add ``time_of_day`` and ``local_time`` (TIMESTAMP_NTZ) from ``date`` and ``time`` values."""
    return df.withColumn("time_of_day", tp.time_of_day("time")).withColumn(
        "local_time", tp.local_timestamp("date", "time")
    )


def carry_date_directive(rows: DataFrame, outline: DataFrame, needs: str | None = None) -> DataFrame:
    """Add ``directive_line_no`` and ``date_directive``: the latest ``#Date`` line above each row.

    ``outline`` is :func:`headers.outline` of the rows' files.  A directive counts
    wherever it stands, header or not, and may go back in time.
    """
    return latest_before(
        rows,
        outline.where(F.col("name") == lf.DATE).select("file_id", "line_no", "date_directive"),
        "file_id",
        "line_no",
        "date_directive",
        out_pos="directive_line_no",
        out_value="date_directive",
        needs=needs,
        ends=hd.header_extent(outline).select("file_id", F.col("last_line").alias("last")),
    )


def infer_dates(df: DataFrame) -> DataFrame:
    """Fill ``local_time`` of time-only records from ``date_directive``, rolling over midnight.

    The record takes the directive's date, plus one day when its time of day is
    strictly earlier than the directive's.  A ``date`` field, when declared,
    always wins, even when its value is invalid.
    """
    rolled = tp.rolled_local_time("date_directive", "time_of_day")
    return df.withColumn(
        "local_time", F.when(F.col("has_date_field"), F.col("local_time")).otherwise(rolled)
    )


def localize(df: DataFrame, zone="zone") -> DataFrame:
    """Add ``datetime``: ``local_time`` read in ``zone`` (a column name or a zone string)."""
    z = F.col(zone) if isinstance(zone, str) and zone in df.columns else F.lit(zone)
    return df.withColumn("datetime", F.when(F.col("local_time").isNotNull(), tp.to_instant("local_time", z)))


def accepted_headers(headers: DataFrame) -> DataFrame:
    """Header rows of files without a format violation, with their binding plan."""
    return layout(headers.where(hd.violation(headers).isNull()))


def entries(lines: DataFrame, outline: DataFrame | None = None, *, keep=("line",), headers: DataFrame | None = None) -> DataFrame:
    """Parse lines into entries: ``file_id, line_no, datetime, log`` plus ``keep`` columns.

    ``lines`` carries the option columns ``sep``, ``zone`` and ``with_date_field``.
    Files with a header violation give no rows.  Every other non-directive line
    gives one row: a valid record with its UTC instant and field map, or an error
    record with a null ``datetime`` and ``{"_error": line}``.  ``outline`` is
    :func:`headers.outline` of the files, if it is at hand; it may cover more lines of
    the files than ``lines`` does.  So is ``headers`` their :func:`headers.header_catalog`.
    """
    outline = hd.outline(lines) if outline is None else outline
    side = SizedSide(
        accepted_headers(hd.header_catalog(outline) if headers is None else headers).select(
            "file_id", "keep_names", "keep_idx", "date_idx", "time_idx", "has_date_field", "field_count"
        )
    )
    rows = data_lines(lines).join(side.hinted(), "file_id", "inner")
    rows = with_local_time(bind_fields(split_records(rows, "sep")))
    # Time-only files: look up the governing #Date (only those rows need it).
    undated = outline.join(side.df.where(~F.col("has_date_field")).select("file_id"), "file_id", "left_semi")
    rows = rows.withColumn("_undated", ~F.col("has_date_field") & F.col("time_of_day").isNotNull())
    rows = infer_dates(carry_date_directive(rows, undated, needs="_undated"))
    rows = localize(rows, "zone")
    valid = F.col("datetime").isNotNull()
    return rows.select(
        "file_id",
        "line_no",
        "datetime",
        F.when(valid, F.col("log")).otherwise(F.create_map(F.lit(ERROR_KEY), F.col("line"))).alias("log"),
        *[c for c in keep if c not in ("file_id", "line_no", "datetime", "log")],
    )


def select_fields(df: DataFrame, *names: str) -> DataFrame:
    """Project fields of ``log`` by exact name next to ``datetime``; an absent field is null."""
    return df.select("datetime", *[F.try_element_at("log", F.lit(n)).alias(n) for n in names])


def field(name: str) -> Column:
    """One field of ``log`` by exact, case-sensitive name; null when absent."""
    return F.try_element_at(F.col("log"), F.lit(name))
