"""Traffic reports over the valid entries of the current deliveries.

Each report is one aggregation over the parsed entries (map-side partial
aggregation, then one shuffle on the report's keys).  Small dimensions such as
servers and sites are joined after their size is measured, so the records are
never shuffled to reach them.  Top-k reports rank within already-aggregated
groups, so no task ever holds a site's raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..functions import timeparse as tp
from ..operators.joins import SizedSide
from .ingest import Collection


def valid_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the current deliveries: ``server_id, datetime, log``."""
    return Collection(spark, tables_dir).valid().select("path", "line_no", "server_id", "datetime", "log")


def with_site(entries: DataFrame, log_servers: DataFrame) -> DataFrame:
    """Attach each record's ``site_id`` from its server."""
    side = SizedSide(log_servers.select("server_id", "site_id"))
    return entries.join(side.hinted(), "server_id", "inner")


def sited_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Collection(spark, tables_dir)
    return with_site(c.valid(), c.table("log_servers"))


def hourly_requests_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and summed byte counts per UTC hour and requested path."""
    e = valid_entries(spark, tables_dir)
    return e.groupBy(tp.utc_hour("datetime").alias("hour"), fd.get(fd.URI_STEM).alias("uri")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(fd.bytes_or_zero(fd.get(fd.BYTES))).cast("bigint").alias("bytes"),
    )


def site_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: requests, bytes, distinct clients, 4xx and 5xx counts."""
    e = sited_entries(spark, tables_dir)
    status = fd.get(fd.STATUS)
    return e.groupBy("site_id", tp.utc_day("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(fd.bytes_or_zero(fd.get(fd.BYTES))).cast("bigint").alias("bytes"),
        F.countDistinct(fd.get(fd.CLIENT_IP)).alias("clients"),
        F.count(F.when(fd.status_between(status, 400, 499), 1)).alias("client_errors"),
        F.count(F.when(fd.status_between(status, 500, 599), 1)).alias("server_errors"),
    )


def status_class_by_server_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per server, UTC hour and status class ('2xx', ..., 'other')."""
    e = valid_entries(spark, tables_dir)
    return e.groupBy(
        "server_id", tp.utc_hour("datetime").alias("hour"), fd.status_class(fd.get(fd.STATUS)).alias("status_class")
    ).agg(F.count(F.lit(1)).alias("requests"))


def top_k(counts: DataFrame, group: str, order, k: int) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, with a gap-free ``rank``.

    ``counts`` is already aggregated (one row per group and item), so the window
    sorts items, never raw records.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_uris_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested paths of each site, ties by path."""
    e = sited_entries(spark, tables_dir).withColumn("uri", fd.get(fd.URI_STEM)).where(F.col("uri").isNotNull())
    counts = e.groupBy("site_id", "uri").agg(F.count(F.lit(1)).alias("requests"))
    top = top_k(counts, "site_id", [F.desc("requests"), F.asc("uri")], 10)
    return top.select("site_id", "rank", "uri", "requests")


def method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each request method per server; methods compared verbatim."""
    e = valid_entries(spark, tables_dir)
    counts = e.groupBy("server_id", fd.get(fd.METHOD).alias("method")).agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("server_id"))
    return counts.select("server_id", "method", "requests", (F.col("requests") / total).alias("share"))


def client_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client address: first and last record time, requests, distinct sites and servers."""
    e = sited_entries(spark, tables_dir).withColumn("client_ip", fd.get(fd.CLIENT_IP))
    return e.where(F.col("client_ip").isNotNull()).groupBy("client_ip").agg(
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("site_id").alias("sites"),
        F.countDistinct("server_id").alias("servers"),
    )


def new_vs_returning_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: distinct clients, split into first-time and returning ones.

    Records are first reduced to one row per (site, client, day); the first day
    of each (site, client) is then found over those few rows.
    """
    e = sited_entries(spark, tables_dir).withColumn("client_ip", fd.get(fd.CLIENT_IP))
    days = e.where(F.col("client_ip").isNotNull()).select(
        "site_id", "client_ip", tp.utc_day("datetime").alias("day")
    ).distinct()
    first = F.min("day").over(Window.partitionBy("site_id", "client_ip"))
    days = days.withColumn("is_new", F.col("day") == first)
    return days.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_clients"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_clients"),
    )


def labeled_bot_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: requests from reviewed bots, reviewed humans and unreviewed clients."""
    c = Collection(spark, tables_dir)
    e = with_site(c.valid(), c.table("log_servers")).withColumn("client_ip", fd.get(fd.CLIENT_IP))
    labels = SizedSide(c.table("client_labels").select("client_ip", "is_bot"))
    e = e.join(labels.hinted(), "client_ip", "left")
    return e.groupBy("site_id", tp.utc_day("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("is_bot"), 1)).alias("bot_requests"),
        F.count(F.when(~F.col("is_bot"), 1)).alias("human_requests"),
        F.count(F.when(F.col("is_bot").isNull(), 1)).alias("unlabeled_requests"),
    )


def plan_bandwidth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and hosting plan: requests, bytes and active sites."""
    c = Collection(spark, tables_dir)
    e = with_site(c.valid(), c.table("log_servers"))
    plans = SizedSide(c.table("web_sites").select("site_id", "plan"))
    e = e.join(plans.hinted(), "site_id", "inner")
    return e.groupBy(tp.utc_day("datetime").alias("day"), "plan").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(fd.bytes_or_zero(fd.get(fd.BYTES))).cast("bigint").alias("bytes"),
        F.countDistinct("site_id").alias("sites"),
    )


def top_clients_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty clients with the most bytes each UTC day, ties by address."""
    e = valid_entries(spark, tables_dir).withColumn("client_ip", fd.get(fd.CLIENT_IP))
    per_day = e.where(F.col("client_ip").isNotNull()).groupBy(tp.utc_day("datetime").alias("day"), "client_ip").agg(
        F.sum(fd.bytes_or_zero(fd.get(fd.BYTES))).cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("requests"),
    )
    top = top_k(per_day, "day", [F.desc("bytes"), F.asc("client_ip")], 20)
    return top.select("day", "rank", "client_ip", "bytes", "requests")


def top_referring_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten external hosts referring most requests to each site."""
    c = Collection(spark, tables_dir)
    e = with_site(c.valid(), c.table("log_servers"))
    domains = SizedSide(c.table("web_sites").select("site_id", "domain"))
    ref = e.select("site_id", F.lower(fd.referer_host(fd.get(fd.REFERER))).alias("host")).where(
        F.col("host").isNotNull()
    )
    ref = ref.join(domains.hinted(), "site_id", "left").where(
        F.col("domain").isNull() | (F.col("host") != F.col("domain"))
    )
    counts = ref.groupBy("site_id", "host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, "site_id", [F.desc("requests"), F.asc("host")], 10).select(
        "site_id", "rank", "host", "requests"
    )


def not_found_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests answered 404 by site, path and referring page, with distinct clients."""
    e = sited_entries(spark, tables_dir).where(fd.get(fd.STATUS) == "404")
    return e.groupBy(
        "site_id", fd.get(fd.URI_STEM).alias("uri"), fd.get(fd.REFERER).alias("referer")
    ).agg(F.count(F.lit(1)).alias("requests"), F.countDistinct(fd.get(fd.CLIENT_IP)).alias("clients"))


def block_index(geo_blocks: DataFrame, prefix_bits: int = 16) -> DataFrame:
    """Address blocks keyed by every top-``prefix_bits`` prefix they touch.

    With non-overlapping blocks this holds at most 2**prefix_bits + blocks rows,
    whatever the traffic, so it can be broadcast; an address then equi-joins on
    its prefix and checks the block's range.
    """
    shift = 32 - prefix_bits
    return geo_blocks.select(
        F.explode(
            F.sequence(F.shiftright("ip_from", shift), F.shiftright("ip_to", shift))
        ).alias("_prefix"),
        "ip_from",
        "ip_to",
        "country",
        "network",
    )


def locate_clients(df: DataFrame, geo_blocks: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add ``country`` and ``network`` of the block holding each dotted IPv4 address (null when none)."""
    index = SizedSide(block_index(geo_blocks))
    d = df.withColumn("_ipnum", fd.ipv4_number(F.col(ip_col))).withColumn(
        "_prefix", F.shiftright("_ipnum", 16)
    )
    b = index.hinted()
    j = d.join(
        b,
        (d["_prefix"] == b["_prefix"]) & (d["_ipnum"] >= b["ip_from"]) & (d["_ipnum"] <= b["ip_to"]),
        "left",
    )
    return j.select(*[d[c] for c in df.columns], b["country"], b["network"])


def geo_requests_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes and distinct clients per site and client country.

    Records are first reduced to one row per (site, client); only those rows
    look up their address block.
    """
    c = Collection(spark, tables_dir)
    e = with_site(c.valid(), c.table("log_servers"))
    per_client = e.groupBy("site_id", fd.get(fd.CLIENT_IP).alias("client_ip")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(fd.bytes_or_zero(fd.get(fd.BYTES))).cast("bigint").alias("bytes"),
    )
    located = locate_clients(per_client, c.table("geo_blocks"))
    return located.groupBy("site_id", "country").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count("client_ip").alias("clients"),
    )


def bandwidth_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests and bytes per kind of client network ('unknown' when unlocated)."""
    c = Collection(spark, tables_dir)
    per_client = c.valid().groupBy(tp.utc_day("datetime").alias("day"), fd.get(fd.CLIENT_IP).alias("client_ip")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(fd.bytes_or_zero(fd.get(fd.BYTES))).cast("bigint").alias("bytes"),
    )
    located = locate_clients(per_client, c.table("geo_blocks"))
    return located.groupBy("day", F.coalesce("network", F.lit("unknown")).alias("network")).agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def requests_by_host_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per server and requested host, matched to hosted sites."""
    c = Collection(spark, tables_dir)
    raw = F.coalesce(fd.get(fd.HOST), fd.get(fd.HOST_HEADER))
    host = F.when(raw != "-", F.regexp_replace(fd.ascii_lower(raw), r":[0-9]+\z", ""))
    counts = c.valid().groupBy("server_id", host.alias("host")).agg(F.count(F.lit(1)).alias("requests"))
    sites = SizedSide(c.table("web_sites").select(F.col("domain").alias("host"), F.col("site_id").alias("host_site_id")))
    servers = SizedSide(c.table("log_servers").select("server_id", "site_id"))
    out = counts.join(sites.hinted(), "host", "left").join(servers.hinted(), "server_id", "left")
    return out.select(
        "server_id",
        "host",
        "requests",
        "host_site_id",
        F.coalesce(F.col("host_site_id") == F.col("site_id"), F.lit(False)).alias("same_site"),
    )


def query_param_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and query parameter name: records using it and total occurrences.

    Each record gives its distinct names once and every occurrence once, so only counts
    per site and name are shuffled.
    """
    e = sited_entries(spark, tables_dir)
    q = fd.get(fd.URI_QUERY)
    e = e.where(q.isNotNull() & (q != "-"))
    names = F.transform(F.split(q, "&", -1), lambda part: F.substring_index(part, "=", 1))
    counted = lambda name, record: F.struct(name.alias("name"), F.lit(record).alias("record"))
    seen = e.select("site_id", names.alias("names")).select("site_id", F.inline(F.concat(
        F.transform(F.array_distinct("names"), lambda name: counted(name, True)),
        F.transform("names", lambda name: counted(name, False)),
    )))
    return seen.where(F.col("name") != "").groupBy("site_id", "name").agg(
        F.count_if("record").alias("records"), F.count_if(~F.col("record")).alias("occurrences")
    )


def nearest_rank(counts: DataFrame, keys: list[str], value: str, weight: str, quantiles: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles from (keys, value, weight) counts.

    For each percent ``q`` the result is the smallest value whose running count
    reaches q% of the total.  Only distinct values per group are sorted, so a
    group's size never has to fit in one task.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(weight).over(Window.partitionBy(*keys))
    running = counts.withColumn("_cum", F.sum(weight).over(w)).withColumn("_n", total)
    aggs = [F.max("_n").cast("bigint").alias("n")] + [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * q, F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return running.groupBy(*keys).agg(*aggs)


def time_taken_percentiles(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Exact median, 95th and 99th percentile of time-taken per site and path with enough traffic."""
    e = sited_entries(spark, tables_dir)
    e = e.select("site_id", fd.get(fd.URI_STEM).alias("uri"), fd.digits(fd.get(fd.TIME_TAKEN)).alias("ms"))
    counts = e.where(F.col("uri").isNotNull() & F.col("ms").isNotNull()).groupBy("site_id", "uri", "ms").agg(
        F.count(F.lit(1)).alias("c")
    )
    out = nearest_rank(counts, ["site_id", "uri"], "ms", "c", {"p50": 50, "p95": 95, "p99": 99})
    return out.where(F.col("n") >= min_count).select("site_id", "uri", "n", "p50", "p95", "p99")


def _path_groups(spark: SparkSession, tables_dir: str, key) -> DataFrame:
    e = sited_entries(spark, tables_dir).withColumn("uri", fd.get(fd.URI_STEM)).where(F.col("uri").isNotNull())
    per_path = e.groupBy("site_id", "uri").agg(F.count(F.lit(1)).alias("requests"))
    return per_path.withColumn("_key", key(F.col("uri")))


def uri_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths of a site that differ only in the case of ASCII letters."""
    g = _path_groups(spark, tables_dir, fd.ascii_lower)
    out = g.groupBy("site_id", F.col("_key").alias("folded")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("requests").cast("bigint").alias("requests")
    )
    return out.where(F.col("variants") >= 2)


def uri_normalization_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths of a site written differently but equal after Unicode NFC normalisation.

    Normalisation runs in Python, but only over the distinct paths per site.
    """
    g = _path_groups(spark, tables_dir, fd.nfc)
    out = g.groupBy("site_id", F.col("_key").alias("normalized")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("requests").cast("bigint").alias("requests")
    )
    return out.where(F.col("variants") >= 2)
