"""Join helpers that broadcast a side only after measuring it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import materialized

_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40, "p": 1 << 50}


def broadcast_limit(spark) -> int:
    """Largest side to broadcast: the session's autoBroadcastJoinThreshold; negative when switched off."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", raw).groups()
    return int(number) * _UNITS[unit]


def measured_bytes(df: DataFrame) -> int:
    """Bytes of the rows as JSON text: an over-estimate of their in-memory size."""
    row = df.select(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))).alias("b")).first()
    return int(row["b"] or 0)


class SizedSide:
    """One side of a join, computed once, with its measured size and the broadcast decision.

    The rows are checkpointed in the shared folder and not cached by plan: a later
    job over the same tables computes its own side and sees files landed since.
    """

    def __init__(self, df: DataFrame, limit: int | None = None):
        self.df = materialized(df)
        self.bytes = measured_bytes(self.df)
        limit = broadcast_limit(df.sparkSession) if limit is None else limit
        self.small = self.bytes <= limit

    def hinted(self) -> DataFrame:
        """The table with a broadcast hint when it fits, else as is (Spark picks a shuffle join)."""
        return F.broadcast(self.df) if self.small else self.df
