"""How many earlier rows of a key have a smaller value, without one task per key.

Both the positions and the values of a key are cut into blocks.  For a row at some position
with some value, the earlier rows with smaller values are

* those in earlier blocks of both, counted from a small table of rows per pair of blocks;
* those in its own block of positions whose value lies in an earlier block;
* those whose value lies in its own block of values.

The last two are counted inside groups of at most one block's rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import SizedSide

#: Rows of a block. The table of block pairs grows with the square of a key's rows over this number.
BLOCK = 1 << 18


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each place of an array, how many places before it hold a smaller value.

    Places are listed by rising value and then split by their binary digits, the highest
    first.  Wherever two places part, the one in the left half comes before the one in the right.
    """
    n = len(values)
    found = np.zeros(n, np.int64)
    listed = np.lexsort((-np.arange(n), values))  # of equal values the last place comes first, so none counts another
    for digit in reversed(range(n.bit_length())):
        right = (listed >> digit) & 1
        start = listed >> (digit + 1) << (digit + 1)
        lefts = np.concatenate(([0], np.cumsum(1 - right)))
        seen = lefts[1:] - lefts[start]
        found[listed] += right * seen
        place = np.where(right == 1, np.arange(n) + (1 << digit) - seen, start + seen - 1)
        split = np.empty_like(listed)
        split[place] = listed
        listed = split
    return found


def _counted(rows: DataFrame, key: str, block: str, at: str, value: str, out: str) -> DataFrame:
    """``rows`` with ``out``: earlier rows of the same key and block with a smaller value."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(at)
        return group.assign(**{out: smaller_before(group[value].to_numpy())})

    return rows.groupBy(key, block).applyInPandas(count, T.StructType([*rows.schema.fields, T.StructField(out, T.LongType())]))


def _pairs_before(rows: DataFrame, key: str) -> DataFrame:
    """Per pair of blocks: the key's rows in earlier blocks of both."""
    pairs = rows.groupBy(key, "_block", "_value_block").agg(F.count(F.lit(1)).alias("_n"))
    last = pairs.groupBy(key).agg(F.max("_block").alias("_last"))
    every = last.select(key, F.explode(F.sequence(F.lit(0).cast("long"), "_last")).alias("_block"))
    every = every.select(key, "_block", F.explode(F.sequence(F.lit(-1).cast("long"), "_block")).alias("_value_block"))
    before = lambda by, order: Window.partitionBy(key, by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    filled = every.join(pairs, [key, "_block", "_value_block"], "left")
    above = filled.withColumn("_above", F.coalesce(F.sum("_n").over(before("_value_block", "_block")), F.lit(0)))
    total = above.withColumn("_pairs", F.coalesce(F.sum("_above").over(before("_block", "_value_block")), F.lit(0)))
    return total.where("_n IS NOT NULL").select(key, "_block", "_value_block", "_pairs")


def earlier_and_smaller(rows: DataFrame, key: str, at: str, value: str, out: str, *, block: int = BLOCK) -> DataFrame:
    """Rows with a value, with ``out``: how many earlier rows of the key have a smaller value or none.

    ``at`` numbers each key's rows from 0 without gaps; values are whole numbers from 0, below
    the row's own ``at``, and no two rows of a key share one.  Rows whose value is null are counted but not returned.
    """
    cut = rows.withColumn("_block", F.floor(F.col(at) / block)).withColumn("_value_block", F.coalesce(F.floor(F.col(value) / block), F.lit(-1)))
    pairs = SizedSide(_pairs_before(cut, key))
    inside = _counted(cut, key, "_block", at, "_value_block", "_inside").where(F.col(value).isNotNull())
    both = _counted(inside, key, "_value_block", at, value, "_same")
    # Rows without a value are all in value block -1, which lies before any other.
    joined = both.join(pairs.hinted(), [key, "_block", "_value_block"])
    return joined.withColumn(out, F.col("_pairs") + F.col("_inside") + F.col("_same")).drop("_block", "_value_block", "_pairs", "_inside", "_same")
