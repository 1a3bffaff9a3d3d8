"""Data-quality reports over a landed collection: manifest, directives, errors, lateness, drift.

These are the checks an operations team runs on a feed: which deliveries are
complete, which files are dirty and why, how late lines arrive, and where a
server changed its layout mid-file without the reader noticing.  Every report
aggregates per file or per server; no file's lines are ever gathered into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..functions import logformat as lf
from ..functions import timeparse as tp
from ..operators import headers as hd
from ..operators.asof import latest_before, previous_row
from ..operators.joins import SizedSide
from ..sources import collection as col
from .ingest import Collection


# The manifest reconciliation stated in SQL over the raw log_files and log_lines tables, as an
# independent statement of the same result for tests.  A delivery is superseded when a later one
# (by landed_at, then file_id) shares its path.
MANIFEST_RECONCILE_SQL = """
WITH per_line AS (
    SELECT file_id, line_no, count(*) AS n
    FROM log_lines
    GROUP BY file_id, line_no
), per_file AS (
    SELECT file_id, count(*) AS received, sum(n - 1) AS copies
    FROM per_line
    GROUP BY file_id
), ranked AS (
    SELECT f.*,
           row_number() OVER (PARTITION BY path ORDER BY landed_at DESC NULLS LAST, file_id DESC) AS pick
    FROM log_files f
)
SELECT r.file_id, r.path, r.server_id, r.line_count,
       CAST(coalesce(p.received, 0) AS BIGINT) AS received,
       CAST(coalesce(p.copies, 0) AS BIGINT) AS copies,
       CASE
           WHEN coalesce(p.received, 0) = 0 THEN 'empty'
           WHEN r.pick > 1 THEN 'superseded'
           WHEN p.received < r.line_count THEN 'truncated'
           WHEN p.received > r.line_count THEN 'overfull'
           ELSE 'complete'
       END AS status
FROM ranked r
LEFT JOIN per_file p ON p.file_id = r.file_id
"""


def log_manifest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: declared versus received line counts, resent copies and a status."""
    files = col.table(spark, tables_dir, "log_files")
    lines = col.table(spark, tables_dir, "log_lines")
    per_line = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received"), F.sum(F.col("n") - 1).cast("bigint").alias("copies")
    )
    m = col.superseded_flag(files).join(per_file, "file_id", "left")
    received = F.coalesce(F.col("received"), F.lit(0)).cast("bigint")
    status = (
        F.when(received == 0, F.lit("empty"))
        .when(~F.col("current"), F.lit("superseded"))
        .when(received < F.col("line_count"), F.lit("truncated"))
        .when(received > F.col("line_count"), F.lit("overfull"))
        .otherwise(F.lit("complete"))
    )
    return m.select(
        "file_id",
        "path",
        "server_id",
        "line_count",
        received.alias("received"),
        F.coalesce(F.col("copies"), F.lit(0)).cast("bigint").alias("copies"),
        status.alias("status"),
    )


def log_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current delivery: directive, blank, valid and error line counts and its header violation."""
    c = Collection(spark, tables_dir)
    counts = c.lines.groupBy("file_id").agg(
        F.count(F.when(lf.is_directive("line"), 1)).alias("directives"),
        F.count(F.when(F.col("line") == "", 1)).alias("blank"),
    )
    verdict = c.headers.select("file_id", hd.violation().alias("violation"))
    kinds = c.entries.groupBy("file_id").agg(
        F.count(F.when(F.col("datetime").isNotNull(), 1)).alias("records"),
        F.count(F.when(F.col("datetime").isNull(), 1)).alias("errors"),
    )
    files = c.table("log_files").select("file_id", "path", "server_id")
    out = counts.join(verdict, "file_id").join(kinds, "file_id", "left").join(files, "file_id")
    ok = F.col("violation").isNull()
    records = F.when(ok, F.coalesce(F.col("records"), F.lit(0))).cast("bigint")
    errors = F.when(ok, F.coalesce(F.col("errors"), F.lit(0))).cast("bigint")
    return out.select(
        "file_id",
        "path",
        "server_id",
        "directives",
        "blank",
        records.alias("records"),
        errors.alias("errors"),
        F.when(records + errors > 0, errors / (records + errors)).alias("error_share"),
        "violation",
    )


def directive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kind of directive line in current deliveries, in headers and later."""
    c = Collection(spark, tables_dir)
    extent = hd.header_extent(c.outline).select("file_id", "header_end")
    d = c.outline.where(F.col("line").isNotNull()).select(
        "file_id", "line_no", F.regexp_extract("line", "^#([^:]*)", 1).alias("name")
    )
    d = d.join(extent, "file_id", "left").withColumn(
        "in_header", F.col("header_end").isNull() | (F.col("line_no") < F.col("header_end"))
    )
    return d.groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_id").alias("files"),
        F.count(F.when(F.col("in_header"), 1)).alias("header_lines"),
        F.count(F.when(~F.col("in_header"), 1)).alias("later_lines"),
    )


def error_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, why lines of accepted files became error records: blank, count or datetime."""
    c = Collection(spark, tables_dir)
    e = c.entries_with("path", "server_id", "line", "values", "field_count").where(F.col("datetime").isNull())
    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.col("values").isNull() | (F.size("values") != F.col("field_count")), F.lit("count"))
        .otherwise(F.lit("datetime"))
    )
    return e.groupBy("server_id", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("path").alias("files")
    )


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and UTC day of record time: how late the collector received the records."""
    e = Collection(spark, tables_dir).valid()
    delay = (F.unix_micros("received_at") - F.unix_micros("datetime")) / 1_000_000
    return e.groupBy("server_id", tp.utc_day("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("received_at").isNull(), 1)).alias("unknown"),
        F.count(F.when(delay > 3600, 1)).alias("late"),
        F.count(F.when(delay > 86400, 1)).alias("very_late"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )


def layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-list changes after the header, which the reader ignores, and how later records fared.

    Each record is matched to the latest later ``#Fields`` line above it with the
    as-of lookup, so a file is never gathered into one task.
    """
    c = Collection(spark, tables_dir)
    accepted = c.headers.where(hd.violation().isNull()).select(
        "file_id", "header_end", F.col("fields").alias("header_fields")
    )
    head_value = hd.directives(c.outline).where(F.col("in_header") & (F.col("name") == lf.FIELDS))
    head_value = head_value.groupBy("file_id").agg(F.max(F.struct("line_no", "value"))["value"].alias("header_value"))
    later = (
        c.outline.where(F.col("line").startswith(lf.FIELDS))
        .join(accepted, "file_id")
        .join(c.table("log_files").select("file_id", "path"), "file_id")
        .where(F.col("header_end").isNotNull() & (F.col("line_no") > F.col("header_end")))
        .select("file_id", "line_no", "path", lf.directive_name("line").alias("name"), lf.directive_value("line").alias("value"))
    )
    later = later.select(
        "file_id",
        "line_no",
        "path",
        F.when(F.col("name") == lf.FIELDS, F.col("value")).alias("fields"),
    )
    later = later.join(head_value, "file_id", "left")
    marks = later.select("file_id", "line_no", F.lit(1).alias("mark"))
    e = c.entries.select("file_id", "line_no", F.col("datetime").isNotNull().alias("ok"))
    e = e.join(marks.select("file_id").distinct(), "file_id", "left_semi")
    owned = latest_before(e, marks, "file_id", "line_no", "mark", out_pos="owner", out_value="_m")
    counts = owned.where(F.col("owner").isNotNull()).groupBy("file_id", F.col("owner").alias("line_no")).agg(
        F.count(F.when(F.col("ok"), 1)).alias("valid_after"),
        F.count(F.when(~F.col("ok"), 1)).alias("errors_after"),
    )
    out = later.join(counts, ["file_id", "line_no"], "left")
    return out.select(
        "path",
        "line_no",
        "fields",
        F.when(F.col("fields").isNotNull(), F.coalesce(F.col("fields") == F.col("header_value"), F.lit(False))).alias(
            "same_as_header"
        ),
        F.coalesce("valid_after", F.lit(0)).cast("bigint").alias("valid_after"),
        F.coalesce("errors_after", F.lit(0)).cast("bigint").alias("errors_after"),
    )


def field_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and declared field: how often it is '-' or empty, distinct values, longest value."""
    e = Collection(spark, tables_dir).valid()
    kv = e.select("server_id", F.explode("log").alias("field", "value"))
    return kv.groupBy("server_id", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value") == "-", 1)).alias("dash"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty"),
        F.countDistinct("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose time goes back against the previous valid record of the same file."""
    v = Collection(spark, tables_dir).valid().select("path", "line_no", "datetime")
    p = previous_row(v, "path", "line_no", ["datetime"])
    return p.where(F.col("datetime") < F.col("previous_datetime")).select(
        "path", "line_no", "datetime", F.col("previous_line_no").cast("int"), "previous_datetime"
    )
