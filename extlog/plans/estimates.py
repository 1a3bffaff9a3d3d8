"""Dashboard estimates and traffic alerts over the valid entries.

Estimates use mergeable sketches, so every task reduces its records to one
small sketch per group and only sketches cross the network; a site that holds
a third of all records costs no more shuffle than any other.

* distinct clients: HyperLogLog sketches at 2^14 registers (about 0.8% relative
  standard error; small counts are kept as exact coupon lists);
* time-taken quantiles: Greenwald-Khanna summaries at 1/1000 rank error;
* heavy-hitter paths: frequent-item sketches of up to 10,000 paths, whose counts
  are off by less than 0.05% of the site's requests.

The alerts and the forecast work on hourly counts per server or site, which
are a few thousand rows per server and month whatever the traffic.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..functions import timeparse as tp
from ..operators.joins import SizedSide
from .ingest import Collection
from .reports import sited_entries
from .workspace import materialized

# log2 of the HyperLogLog register count for distinct-client estimates.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries (error about 1/accuracy of the count).
QUANTILE_ACCURACY = 1000
# Share of a site's requests from which a path counts as a heavy hitter.
HEAVY_SHARE = 0.01
# Paths that a frequent-item sketch keeps track of; a count's error is at most 3.5 / this of all requests.
TRACKED_PATHS = 10_000


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per site and UTC day."""
    e = sited_entries(spark, tables_dir).select("site_id", "datetime", fd.get(fd.CLIENT_IP).alias("ip"))
    e = e.where(F.col("ip").isNotNull())
    out = e.groupBy("site_id", tp.utc_day("datetime").alias("day")).agg(
        F.hll_sketch_agg("ip", HLL_LG_K).alias("sketch")
    )
    return out.select("site_id", "day", F.hll_sketch_estimate("sketch").cast("double").alias("clients_estimate"))


def approx_time_taken_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile of time-taken per site, with the exact value count."""
    e = sited_entries(spark, tables_dir).select("site_id", fd.digits(fd.get(fd.TIME_TAKEN)).alias("ms"))
    e = e.where(F.col("ms").isNotNull())
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = e.groupBy("site_id").agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
    return out.select(
        "site_id",
        F.col("values").cast("bigint").alias("values"),
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p95", "p99"])],
    )


def approx_top_uris(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Paths estimated to take at least ``share`` of their site's requests, with their estimated counts."""
    e = sited_entries(spark, tables_dir).select("site_id", fd.get(fd.URI_STEM).alias("uri"))
    # At most 1 / share paths can reach the share; twice as many leave room for the sketch's error.
    most = F.expr(f"approx_top_k(uri, {math.ceil(2 / share)}, {TRACKED_PATHS})")
    sites = e.where(F.col("uri").isNotNull()).groupBy("site_id").agg(F.count(F.lit(1)).alias("n"), most.alias("top"))
    out = sites.select("site_id", "n", F.inline("top").alias("uri", "requests_estimate"))
    return out.where(F.col("requests_estimate") >= F.col("n") * F.lit(share)).drop("n")


def hourly_counts(records: DataFrame, key: str) -> DataFrame:
    """Records per ``key`` and UTC hour over every hour from the key's first to last, gaps as 0.

    The dense hour grid is generated per key from its first and last hour, so
    its size follows the time span, not the traffic.
    """
    counts = records.groupBy(key, tp.utc_hour("datetime").alias("hour")).agg(F.count(F.lit(1)).alias("requests"))
    span = counts.groupBy(key).agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    grid = span.select(key, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(counts, [key, "hour"], "left").select(
        key, "hour", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def traffic_anomaly_hours(spark: SparkSession, tables_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Hours whose request count exceeds the previous 24 hours' mean by more than ``sigmas`` deviations."""
    c = Collection(spark, tables_dir)
    hours = hourly_counts(c.valid().select("server_id", "datetime"), "server_id")
    w = Window.partitionBy("server_id").orderBy("hour").rowsBetween(-24, -1)
    out = hours.select(
        "server_id",
        "hour",
        "requests",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("requests").over(w).alias("baseline_mean"),
        F.stddev_pop("requests").over(w).alias("baseline_sd"),
    )
    out = out.where(
        (F.col("_n") == 24)
        & (F.col("baseline_sd") > 0)
        & (F.col("requests") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"))
    )
    return out.select("server_id", "hour", "requests", "baseline_mean", "baseline_sd")


def traffic_forecast(spark: SparkSession, tables_dir: str, weeks: int = 2) -> DataFrame:
    """Next-day hourly request forecast per site from its daily profile.

    For each site, the forecast for hour-of-day h of the day after its last day
    of data is the mean count at h over the last ``weeks`` * 7 days, or as many as
    the site has (hours without records between its first and last count 0).  A backtest of the same rule on the last day,
    from the days before it, gives ``backtest_mape`` per site (mean absolute
    percentage error over hours with traffic).
    """
    hours = hourly_counts(sited_entries(spark, tables_dir).select("site_id", "datetime"), "site_id")
    hours = materialized(hours).withColumns(
        {"day": tp.utc_day("hour"), "hod": (F.pmod(F.unix_seconds("hour"), F.lit(86400)) / 3600).cast("int")}
    )
    last_day = SizedSide(materialized(hours.groupBy("site_id").agg(F.max("day").alias("last_day")))).hinted()
    days = weeks * 7

    def profile(anchor_offset: int) -> DataFrame:
        """Mean by hour-of-day over the ``days`` days ending ``anchor_offset`` days before the last day."""
        h = hours.join(last_day, "site_id")
        end = F.date_sub("last_day", anchor_offset)
        h = h.where((F.col("day") <= end) & (F.col("day") > F.date_sub(end, days)))
        return h.groupBy("site_id", "hod").agg(F.avg("requests").alias("forecast"))

    # Backtest: forecast the last day from the days before it, compare with what happened.
    back = profile(1).join(
        hours.join(last_day, "site_id").where(F.col("day") == F.col("last_day")).select(
            "site_id", "hod", F.col("requests").alias("actual")
        ),
        ["site_id", "hod"],
    )
    mape = back.groupBy("site_id").agg(
        F.avg(F.when(F.col("actual") > 0, F.abs(F.col("forecast") - F.col("actual")) / F.col("actual"))).alias(
            "backtest_mape"
        )
    )
    fc = profile(0).join(last_day, "site_id")
    hour = F.timestamp_seconds(F.unix_date(F.date_add("last_day", 1)) * 86400 + F.col("hod") * 3600)
    return fc.join(mape, "site_id", "left").select(
        "site_id", hour.alias("hour"), F.col("forecast").alias("forecast_requests"), "backtest_mape"
    )
