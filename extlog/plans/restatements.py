"""How each day's request count grew or was corrected as files landed.

A delivery counts from the day it landed until the day a later one of its path did.
Every delivery that ever counts is parsed once.  Its records per day are then added on
the first of these days and taken away on the second; adding up those changes gives the
count as it was known on any day, without an ingest for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import timeparse as tp
from .ingest import Collection
from .workspace import materialized


def counting_spans(files: DataFrame) -> DataFrame:
    """Manifest rows that count at the end of at least one day, from ``since`` until before ``until`` (null: still)."""
    landed = tp.utc_day("landed_at")
    by_path = Window.partitionBy("path").orderBy("landed_at", "file_id")
    spans = files.select("file_id", "path", landed.alias("since"), F.lead(landed).over(by_path).alias("until"))
    return spans.where("until IS NULL OR since < until")


def restated(counts: DataFrame, spans: DataFrame, last_day) -> DataFrame:
    """``day, as_of_day, requests, change, final_share``, up to ``last_day``.

    ``counts`` has the ``requests`` of each ``file_id`` and ``day``.
    """
    known = materialized(counts.join(spans.select("file_id", "since", "until"), "file_id"))
    gone = known.where("until IS NOT NULL").select("day", F.col("until").alias("as_of_day"), (-F.col("requests")).alias("requests"))
    changes = known.select("day", F.col("since").alias("as_of_day"), "requests").unionByName(gone)
    changes = changes.groupBy("day", "as_of_day").agg(F.sum("requests").alias("change"))
    # From here on there is at most one row for every two days.
    first = changes.groupBy("day").agg(F.min("as_of_day").alias("first"))
    every = first.select("day", F.explode(F.sequence("first", F.lit(last_day))).alias("as_of_day"))
    by_day = Window.partitionBy("day").orderBy("as_of_day")
    change = F.coalesce("change", F.lit(0)).cast("bigint")
    then = every.join(changes, ["day", "as_of_day"], "left").select("day", "as_of_day", F.sum(change).over(by_day).alias("requests"), change.alias("change"))
    final = F.last("requests").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return then.withColumn("final", final).where("requests > 0").select(
        "day", "as_of_day", "requests", "change", F.when(F.col("final") > 0, F.col("requests") / F.col("final")).alias("final_share")
    )


def daily_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's request count as known at the end of each landing day."""
    files = Collection(spark, tables_dir).table("log_files")
    spans = materialized(counting_spans(files))
    valid = Collection(spark, tables_dir, spans).valid()
    counts = valid.groupBy("file_id", tp.utc_day("datetime").alias("day")).agg(F.count(F.lit(1)).alias("requests"))
    return restated(counts, spans, files.agg(F.max(tp.utc_day("landed_at"))).first()[0])
