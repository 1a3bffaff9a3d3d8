"""Entries of files whose field list changes in mid-file.

A server that restarts with another configuration writes a new ``#Fields`` line and
goes on in the same file.  The plain reader binds every record to the header's field
list, so such records are lost as errors, or mislabelled when the count happens to
match.  Here each data line is bound to the nearest ``#Fields`` line above it instead.

Field lists repeat across files, so each different one is planned once, under a number;
a file's restarts are then short events that the lines look up by position.  Files
without a restart take the same path as in the plain reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import logformat as lf
from ..plans.workspace import materialized
from . import headers as hd
from . import records as rc
from .asof import latest_before
from .joins import SizedSide

PLAN = ("fields", "keep_names", "keep_idx", "date_idx", "time_idx", "has_date_field", "field_count")


def later_field_lists(outline: DataFrame) -> DataFrame:
    """Every well-formed ``#Fields`` line below a header: ``file_id, line_no, fields``."""
    later = hd.directives(outline).where((F.col("name") == lf.FIELDS) & ~F.col("in_header"))
    return later.select("file_id", "line_no", lf.split_field_list("value").alias("fields"))


def numbered_plans(field_lists: DataFrame) -> DataFrame:
    """Each different field list once, with a number ``layout`` and its binding plan as a struct ``plan``."""
    lists = materialized(field_lists.select("fields").distinct().withColumn("layout", F.monotonically_increasing_id()))
    return rc.layout(lists).select("layout", F.struct(*PLAN).alias("plan"))


def _resolved(rows: DataFrame, plan: str, name: str) -> DataFrame:
    """``rows`` with a struct ``name``: each line's ``datetime`` and ``log`` under a binding plan, null without one."""
    known = F.col(plan).isNotNull()
    bound = rows.withColumns({c: F.col(f"{plan}.{c}") for c in PLAN}).withColumn("values", F.when(known, F.col("_all_values")))
    bound = rc.localize(rc.infer_dates(rc.with_local_time(rc.bind_fields(bound))), "zone")
    valid = F.col("datetime").isNotNull()
    error = F.create_map(F.lit(rc.ERROR_KEY), F.col("line"))
    result = F.struct("datetime", F.when(valid, F.col("log")).otherwise(error).alias("log"))
    return bound.withColumn(name, F.when(known, result)).select(*rows.columns, name)


def entries(lines: DataFrame, outline: DataFrame, *, keep=("line",), compare: bool = True) -> DataFrame:
    """As :func:`records.entries`, each data line bound to the field list in force at its position.

    Adds ``fields``, the list in force, and with ``compare`` also ``changed``: whether the
    line's time or fields differ from what the header's own field list gives, for which lines
    below a restart are read both ways.  A header is judged by its own list only.
    Under a list without ``time`` every line is an error record; under one without ``date``,
    the governing ``#Date`` gives the date.
    """
    accepted = materialized(hd.header_catalog(outline).where(hd.violation().isNull()).select("file_id", "fields"))
    later = materialized(later_field_lists(outline).join(accepted.select("file_id"), "file_id", "left_semi"))
    plans = SizedSide(numbered_plans(accepted.select("fields").unionByName(later.select("fields"))))
    number = plans.df.select("layout", F.col("plan.fields").alias("fields"), F.col("plan.has_date_field").alias("dated"))
    restarts = later.join(number, "fields").select("file_id", "line_no", "layout", "dated")
    changes = restarts.groupBy("file_id").agg(F.min("dated").alias("later_dated"))
    files = SizedSide(accepted.join(number, "fields").join(changes, "file_id", "left").select(
        "file_id", F.col("layout").alias("_header_layout"), F.col("later_dated").isNotNull().alias("_restarts"),
        (F.col("dated") & F.coalesce("later_dated", F.lit(True))).alias("_dated"),
    ))

    rows = rc.data_lines(lines).join(files.hinted(), "file_id", "inner")
    ends = hd.header_extent(outline).select("file_id", F.col("last_line").alias("last"))
    rows = latest_before(rows, restarts, "file_id", "line_no", "layout", out_pos="_restart_line", out_value="_later_layout",
                         needs="_restarts", ends=ends)
    undated = outline.join(files.df.where(~F.col("_dated")).select("file_id"), "file_id", "left_semi")
    rows = rc.carry_date_directive(rows.withColumn("_undated", ~F.col("_dated")), undated, needs="_undated")
    for layout, plan in (("_header_layout", "_header_plan"), ("_later_layout", "_later_plan")):
        side = plans.hinted().select(F.col("layout").alias(layout), F.col("plan").alias(plan))
        rows = rows.join(F.broadcast(side) if plans.small else side, layout, "left")
    rows = rows.withColumn("_all_values", lf.split_values("line", F.col("sep")))
    kept = [c for c in keep if c not in ("file_id", "line_no", "datetime", "log", "changed", "fields")]
    rows = rows.withColumn("_plan", F.coalesce("_later_plan", "_header_plan"))
    rows = _resolved(rows, "_plan", "_entry")
    found = ["file_id", "line_no", "_entry.datetime", "_entry.log", "_plan.fields", *kept]
    if not compare:
        return rows.select(*found)
    rows = _resolved(rows.withColumn("_header_plan", F.when(F.col("_later_plan").isNotNull(), F.col("_header_plan"))), "_header_plan", "_plain")
    in_order = lambda c: F.array_sort(F.map_entries(F.col(c)))
    same = F.col("_plain.datetime").eqNullSafe(F.col("_entry.datetime")) & (in_order("_plain.log") == in_order("_entry.log"))
    return rows.select(*found, (F.col("_plain").isNotNull() & ~same).alias("changed"))
