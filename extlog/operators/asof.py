"""As-of lookup on a position within a key: the latest event strictly before each row.

Spark has no as-of join, and a window over each key would put a whole key (one
log file, which may be huge) into one task.  Positions are therefore cut into
buckets of ``bucket_size``.  A small index holds, per bucket of a key from its first
event on, the latest event of all earlier buckets and the events inside the bucket
(at most ``bucket_size`` of them, sorted).  Rows join that index on
(key, bucket) and pick the last in-bucket event before them, else the carried
one.  Only the index is shuffled by key; rows are probed against it by a
broadcast when its measured size allows, else by an equi-join on
(key, bucket), which spreads a large key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import SizedSide


def last_below(events: Column, pos: Column) -> Column:
    """The last element of a sorted array of structs whose ``p`` lies below ``pos``, found by halving."""
    n = F.size(events)

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        below = F.get(events, middle)["p"] < pos
        done = span["low"] >= span["high"]
        return F.struct(
            F.when(~done & below, middle + 1).otherwise(span["low"]).alias("low"),
            F.when(~done & ~below, middle).otherwise(span["high"]).alias("high"),
        )

    # As many halvings as the size has binary digits leave one place.
    start = F.struct(F.lit(0).alias("low"), n.alias("high"))
    below = F.aggregate(F.sequence(F.lit(1), F.length(F.bin(n))), start, halve)["low"]
    return F.when(n > 0, F.get(events, below - 1))


def latest_before(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    pos: str,
    value: str,
    *,
    out_pos: str,
    out_value: str,
    bucket_size: int = 65536,
    needs: str | None = None,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_pos``/``out_value``: the event of the same key with the largest position below the row's.

    ``events`` has columns ``key``, ``pos`` and ``value`` (the value may be null and
    then still counts as the latest event).  ``needs`` optionally names a boolean
    column of ``rows``; rows where it is false get nulls without a lookup.  ``ends``
    gives each key's largest position as ``key, last``; without it, one more pass over
    the positions of ``rows`` finds it.
    """
    b = F.floor(F.col(pos) / bucket_size).cast("long")
    ev = events.select(
        F.col(key).alias("_k"), b.alias("_b"), F.struct(F.col(pos).alias("p"), F.col(value).alias("v")).alias("_e")
    )
    if ends is None:
        ends = rows.groupBy(key).agg(F.max(pos).alias("last"))
    ends = ends.select(F.col(key).alias("_k"), F.floor(F.col("last") / bucket_size).cast("long").alias("_end"))

    per_bucket = ev.groupBy("_k", "_b").agg(
        F.max("_e").alias("_last"), F.array_sort(F.collect_list("_e")).alias("_inside")
    )
    # Each bucket with events also stands for those after it that have none, up to the key's last row.
    w = Window.partitionBy("_k").orderBy("_b")
    spans = per_bucket.withColumns({"_before": F.lag("_last").over(w), "_next": F.lead("_b").over(w)}).join(ends, "_k").where("_b <= _end")
    own = F.col("_at") == F.col("_b")
    index = spans.withColumn("_at", F.explode(F.sequence("_b", F.least(F.col("_next") - 1, "_end")))).select(
        "_k",
        F.col("_at").alias("_b"),
        F.when(own, F.col("_before")).otherwise(F.col("_last")).alias("_carry"),
        F.when(own, F.col("_inside")).otherwise(F.array().cast(per_bucket.schema["_inside"].dataType)).alias("_inside"),
    )
    side = SizedSide(index)

    def probe(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_k", F.col(key)).withColumn("_b", b).join(side.hinted(), ["_k", "_b"], "left")
        pos_now = F.col(pos)
        found = F.coalesce(last_below(F.col("_inside"), pos_now), F.col("_carry"))
        return (
            joined.withColumn("_found", found)
            .withColumn(out_pos, F.col("_found")["p"])
            .withColumn(out_value, F.col("_found")["v"])
            .drop("_k", "_b", "_carry", "_inside", "_found")
        )

    if needs is None:
        return probe(rows)
    if side.small:
        out = probe(rows)
        return out.withColumn(out_pos, F.when(F.col(needs), F.col(out_pos))).withColumn(
            out_value, F.when(F.col(needs), F.col(out_value))
        )
    vtype = events.schema[value].dataType
    ptype = events.schema[pos].dataType
    rest = rows.where(~F.col(needs)).withColumn(out_pos, F.lit(None).cast(ptype)).withColumn(
        out_value, F.lit(None).cast(vtype)
    )
    return probe(rows.where(F.col(needs))).unionByName(rest)


def previous_row(
    df: DataFrame, key: str, pos: str, cols: list[str], *, prefix: str = "previous_", bucket_size: int = 65536
) -> DataFrame:
    """Add ``prefix + c`` for ``pos`` and each of ``cols``: the row of the same key just before this one.

    A plain ``lag`` over a window partitioned by key would send a whole key (a
    whole log file) to one task.  Rows are instead ordered inside
    (key, position bucket) partitions; the first row of a bucket takes the last
    row of the nearest earlier bucket, found from a per-bucket summary that is
    tiny next to the rows.
    """
    b = F.floor(F.col(pos) / bucket_size).cast("long")
    d = df.withColumn("_b", b)
    take = [pos, *cols]
    w = Window.partitionBy(key, "_b").orderBy(pos)
    for c in take:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    summary = d.groupBy(key, "_b").agg(F.max(F.struct(*[F.col(c) for c in take])).alias("_last"))
    carry = summary.withColumn(
        "_carry", F.last("_last").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, "_b", "_carry")
    side = SizedSide(carry)
    d = d.join(side.hinted(), [key, "_b"], "left")
    first = F.col(prefix + pos).isNull()
    for c in take:
        d = d.withColumn(prefix + c, F.when(first, F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return d.drop("_b", "_carry")
