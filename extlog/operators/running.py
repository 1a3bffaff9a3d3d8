"""Running totals over time within keys, without one task per key.

A key may hold a large share of all events.  Events at one moment are added up first;
each key's time is then cut into spans whose totals, few and small, are summed up in
order.  What remains is a running total inside each span, which starts from the totals
of the spans before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import SizedSide


def running_total(events: DataFrame, keys: list[str], time: str, change: str, out: str, *, span: int) -> DataFrame:
    """``events`` with ``out``: the sum of ``change`` of the key up to and including each row's ``time``.

    ``events`` has one row per key and time (a whole number); ``span`` is the length of the
    pieces that a key's time is cut into.
    """
    cut = events.withColumn("_span", F.floor(F.col(time) / span))
    totals = cut.groupBy(*keys, "_span").agg(F.sum(change).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = SizedSide(totals.select(*keys, "_span", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*keys, "_span").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = cut.withColumn("_inside", F.sum(change).over(inside))
    return summed.join(before.hinted(), [*keys, "_span"]).withColumn(out, F.col("_before") + F.col("_inside")).drop("_span", "_inside", "_before")
