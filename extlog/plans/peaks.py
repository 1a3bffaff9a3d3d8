"""Peaks over time: clients probing for hidden pages, and requests a server handles at once.

Both count how many intervals are open at a moment.  Every interval adds one where it
starts and takes one away where it ends, so a running total over those changes gives
the count at each moment in time linear in the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..functions import timeparse as tp
from ..operators.asof import previous_row
from ..operators.running import running_total
from .ingest import Collection
from .workspace import materialized

HOUR = 3_600_000_000
DAY = 24 * HOUR


def probe_peaks(records: DataFrame, window: int = HOUR) -> DataFrame:
    """Per client: the most different missing paths in any window that starts with one of its records.

    ``records`` has ``client_ip, uri, datetime``, one row per request answered 404.  A path counts at
    a window's start exactly if its next request from there on is at most ``window``
    microseconds away.  So each request makes its path count from the previous request of that path
    (excluded), or from ``window`` before, up to itself, and never twice at once.
    """
    counted = records.groupBy("client_ip", "uri", F.unix_micros("datetime").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    counted = materialized(counted.withColumn("path", F.struct("client_ip", "uri")))
    open_ = previous_row(counted, "path", "at", [], bucket_size=window)
    start = F.greatest(F.col("at") - window, F.coalesce(F.col("previous_at") + 1, F.col("at") - window))
    change = lambda at, by, n: F.struct(at.alias("at"), F.lit(by).alias("change"), n.cast("long").alias("n"))
    changes = open_.select("client_ip", F.inline(F.array(
        change(start, 1, F.lit(0)), change(F.col("at"), 0, F.col("n")), change(F.col("at") + 1, -1, F.lit(0))
    )))
    moments = changes.groupBy("client_ip", "at").agg(F.sum("change").alias("change"), F.sum("n").alias("n"))
    counts = running_total(moments, ["client_ip"], "at", "change", "paths", span=window)
    best = F.max(F.when(F.col("n") > 0, F.struct(F.col("paths"), (-F.col("at")).alias("at"))))
    return counts.groupBy("client_ip").agg(best.alias("best"), F.sum("n").alias("not_found")).select(
        "client_ip", F.col("best.paths").alias("peak_paths"), F.timestamp_micros(-F.col("best.at")).alias("peak_start"), "not_found"
    )


def client_probe_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most different missing paths each client requested within any hour, over all servers."""
    records = Collection(spark, tables_dir).valid().select(
        fd.get(fd.CLIENT_IP).alias("client_ip"), fd.get(fd.URI_STEM).alias("uri"), fd.get(fd.STATUS).alias("status"), "datetime"
    )
    return probe_peaks(records.where((F.col("status") == "404") & F.col("client_ip").isNotNull() & F.col("uri").isNotNull()))


def busy_peaks(requests: DataFrame) -> DataFrame:
    """Per server and UTC day: the most requests in progress at once, the first such moment, and the mean load.

    ``requests`` has ``server_id``, ``start`` and ``end`` in microseconds; the end is excluded.
    A request that runs over midnight is cut there and counts on both days.
    """
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    cut = requests.select("server_id", "start", "end", F.explode(days).alias("day")).select(
        "server_id", "day", F.greatest("start", F.col("day") * DAY).alias("start"), F.least("end", (F.col("day") + 1) * DAY).alias("end")
    )
    change = lambda at, by, load: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"), load.alias("load"))
    changes = cut.select("server_id", "day", F.inline(F.array(
        change("start", 1, F.col("end") - F.col("start")), change("end", -1, F.lit(0).cast("long"))
    )))
    moments = materialized(changes.groupBy("server_id", "day", "at").agg(F.sum("change").alias("change"), F.sum("load").alias("load")))
    counts = running_total(moments, ["server_id", "day"], "at", "change", "busy", span=HOUR)
    return counts.groupBy("server_id", "day").agg(
        F.max(F.struct("busy", (-F.col("at")).alias("at"))).alias("best"), F.sum("load").alias("load")
    ).select(
        "server_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("best.busy").alias("peak"),
        F.timestamp_micros(-F.col("best.at")).alias("peak_at"), (F.col("load") / DAY).alias("mean_load"),
    )


def server_busy_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests each server handled at the same time on each day; ``time-taken`` is in milliseconds."""
    end = F.unix_micros("datetime")
    taken = Collection(spark, tables_dir).valid().select("server_id", end.alias("end"), fd.digits(fd.get(fd.TIME_TAKEN)).alias("ms"))
    taken = taken.where(F.col("ms").between(1, 86_400_000))
    return busy_peaks(taken.select("server_id", (F.col("end") - F.col("ms") * 1000).alias("start"), "end"))
