"""Outputs of the ingest other than the entries table: text dumps and the wide table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeparse as tp
from .ingest import Collection
from .workspace import materialized, run_dir

# Columns of the wide table that every record has, whatever its file declares.
RECORD_COLUMNS = ("path", "line_no", "server_id", "datetime")


def render_entry(datetime="datetime", log="log") -> Column:
    """``Time: <UTC instant or null>, Log: {k=v, ...}`` with keys in code point order."""
    dt = F.col(datetime) if isinstance(datetime, str) else datetime
    m = F.col(log) if isinstance(log, str) else log
    pairs = F.transform(F.array_sort(F.map_entries(m)), lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    time_text = F.coalesce(tp.utc_text(dt), F.lit("null"))
    return F.concat(F.lit("Time: "), time_text, F.lit(", Log: {"), F.array_join(pairs, ", "), F.lit("}"))


def render_entries(entries: DataFrame) -> DataFrame:
    """``path, line_no, server_id, value``: each entry rendered as one line of text."""
    return entries.select("path", "line_no", "server_id", render_entry().alias("value"))


def dump_entries(rendered: DataFrame, path: str) -> None:
    """Write rendered lines as text, one folder per server, in file order within each task."""
    rendered.hint("rebalance", "server_id").sortWithinPartitions("server_id", "path", "line_no").select(
        "server_id", "value"
    ).write.mode("overwrite").partitionBy("server_id").text(path)


def log_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every entry of the current deliveries and write the text under the job folder."""
    rendered = materialized(render_entries(Collection(spark, tables_dir).entries))
    dump_entries(rendered, run_dir(spark, "dump"))
    return rendered.select("path", "line_no", "value")


def declared_field_names(headers: DataFrame) -> list[str]:
    """Distinct field names declared by the given headers, except date and time.

    This collects column names, not data: their number is bounded by the
    layouts in use, not by the volume of records.
    """
    names = headers.select(F.explode("fields").alias("f")).where(~F.col("f").isin("date", "time")).distinct()
    return sorted(r["f"] for r in names.collect())


def storable_names(names: list[str]) -> list[str]:
    """A column name per field name that no other column has.

    Spark compares column names without case, so a field that differs from another
    column only in case gets underscores added.
    """
    taken, out = set(RECORD_COLUMNS), []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def wide_table(entries: DataFrame, names: list[str]) -> DataFrame:
    """One string column per field name, null where the record's file lacks it; see :func:`storable_names`."""
    cols = [F.try_element_at(F.col("log"), F.lit(n)).alias(c) for n, c in zip(names, storable_names(names))]
    return entries.select(*RECORD_COLUMNS, *cols)


def write_wide_table(entries: DataFrame, names: list[str], path: str) -> DataFrame:
    """Write the wide table partitioned by server, and read it back with the fields named as declared."""
    wide = wide_table(entries, names)
    wide.hint("rebalance", "server_id").write.mode("overwrite").partitionBy("server_id").parquet(path)
    back = entries.sparkSession.read.schema(wide.schema).parquet(path)
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in wide.columns]
    return back.select(*columns).toDF(*RECORD_COLUMNS, *names)


def log_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten valid entries into one wide table, written partitioned by server."""
    from ..operators import headers as hd

    c = Collection(spark, tables_dir)
    names = declared_field_names(c.headers.where(hd.violation().isNull()))
    return write_wide_table(c.valid(), names, run_dir(spark, "wide"))
