"""One typed table of all requests, joined with everything known about server, site and client.

Analysts read it instead of the entries: fields are columns of their own type, and a
``-`` is null.  Every dimension has at most one row per key and is joined from the
outside, so no record is lost or repeated, whatever the dimensions hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..functions import timeparse as tp
from ..operators.joins import SizedSide
from .ingest import Collection
from .reports import locate_clients
from .workspace import run_dir

#: Text columns and the field each one holds.
TEXTS = {
    "client_ip": fd.CLIENT_IP, "method": fd.METHOD, "uri": fd.URI_STEM, "query": fd.URI_QUERY,
    "referer": fd.REFERER, "user_agent": fd.USER_AGENT,
}

COLUMNS = (
    "path", "line_no", "server_id", "datetime", "site_id", "domain", "plan", "client_ip", "country", "network", "is_bot",
    "method", "host", "uri", "query", "referer", "user_agent", "status", "bytes", "time_taken",
)


def known(name: str) -> Column:
    """A field's value verbatim; null when absent or '-'."""
    value = fd.get(name)
    return F.when(value != "-", value)


def typed(entries: DataFrame) -> DataFrame:
    """Valid entries with their fields as typed columns instead of the map."""
    status = fd.get(fd.STATUS)
    return entries.select(
        "path", "line_no", "server_id", "datetime",
        *[known(field).alias(name) for name, field in TEXTS.items()],
        F.coalesce(known(fd.HOST), known(fd.HOST_HEADER)).alias("host"),
        F.when(status.rlike(r"^[0-9]{3}\z"), status.try_cast("int")).alias("status"),
        fd.digits(fd.get(fd.BYTES)).alias("bytes"),
        fd.digits(fd.get(fd.TIME_TAKEN)).alias("time_taken"),
    )


def with_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """``facts`` with the dimension's columns; nulls where it has no row for the key."""
    return facts.join(SizedSide(dimension.dropDuplicates([key])).hinted(), key, "left")


def request_facts(entries: DataFrame, servers: DataFrame, sites: DataFrame, geo_blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Valid ``entries`` as typed facts with site, plan, client country and network, and review label."""
    places = with_dimension(servers.select("server_id", "site_id"), sites.select("site_id", "domain", "plan"), "site_id")
    facts = with_dimension(typed(entries), places, "server_id")
    facts = with_dimension(facts, labels.select("client_ip", "is_bot"), "client_ip")
    return locate_clients(facts, geo_blocks).select(*COLUMNS)


def write_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write facts partitioned by the UTC day of the request, and read them back."""
    by_day = facts.withColumn("day", tp.utc_day("datetime"))
    by_day.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return facts.sparkSession.read.schema(by_day.schema).parquet(path).select(*COLUMNS)


def all_request_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of all valid records of the current deliveries, written by day to a new folder."""
    c = Collection(spark, tables_dir)
    facts = request_facts(c.valid(), *map(c.table, ("log_servers", "web_sites", "geo_blocks", "client_labels")))
    return write_facts(facts, run_dir(spark, "request-facts"))
