"""What share of requests a page cache of each size would have answered.

A cache that drops the page unused for longest holds, at any time, the pages requested last.
So a request is answered by every cache with at least as many pages as were requested since
the same page's previous request, itself included.  That one number per request gives the
hits of all sizes at once, without replaying the requests for each.

Of the rows after the previous request, those count whose page had not been requested since
then, which are the rows whose own previous request is earlier still.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..operators import dominance
from ..operators.asof import previous_row
from ..operators.joins import SizedSide
from ..operators.running import running_total
from .ingest import Collection
from .workspace import materialized

DAY = 86_400_000_000


def numbered(requests: DataFrame) -> DataFrame:
    """``site_id, page, at``: each site's requests numbered from 0 by ``datetime, path, line_no``."""
    rows = requests.withColumn("moment", F.unix_micros("datetime"))
    moments = materialized(rows.groupBy("site_id", "moment").agg(F.count(F.lit(1)).alias("n")))
    upto = running_total(moments, ["site_id"], "moment", "n", "upto", span=DAY)
    first = upto.select("site_id", "moment", (F.col("upto") - F.col("n")).alias("first"))
    place = F.row_number().over(Window.partitionBy("site_id", "moment").orderBy("path", "line_no")) - 1
    return rows.withColumn("place", place).join(first, ["site_id", "moment"]).select("site_id", "page", (F.col("first") + F.col("place")).alias("at"))


def hits_by_size(requests: DataFrame, *, block: int = dominance.BLOCK) -> DataFrame:
    """Per site and cache size (1, 2, 4, ... pages, up to the first that holds all pages): requests and hits.

    ``requests`` has ``site_id, page, datetime, path, line_no``; the last two order requests of one moment.
    """
    rows = materialized(numbered(requests).withColumn("site_page", F.struct("site_id", "page")))
    rows = materialized(previous_row(rows, "site_page", "at", []).select("site_id", "at", "previous_at"))
    again = dominance.earlier_and_smaller(rows, "site_id", "at", "previous_at", "older", block=block)
    # All rows up to the previous request are among the older ones, too; the page itself is one more.
    needed = F.col("older") - F.col("previous_at")
    doublings = lambda pages: F.when(pages > 1, F.length(F.bin(pages - 1))).otherwise(0)
    reused = again.groupBy("site_id", doublings(needed).alias("doublings")).agg(F.count(F.lit(1)).alias("n"))
    sites = rows.groupBy("site_id").agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("previous_at").isNull(), 1)).alias("pages"))
    sizes = sites.select("site_id", "requests", F.explode(F.sequence(F.lit(0), doublings(F.col("pages")))).alias("doublings"))
    upto = Window.partitionBy("site_id").orderBy("doublings")
    hits = F.coalesce(F.sum("n").over(upto), F.lit(0))
    return sizes.join(reused, ["site_id", "doublings"], "left").withColumn("hits", hits).select(
        "site_id", F.expr("shiftleft(1L, doublings)").alias("cache_pages"), "requests", "hits", (F.col("hits") / F.col("requests")).alias("hit_share")
    )


def cache_size_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of page caches of all sizes, per site, over its GET requests."""
    c = Collection(spark, tables_dir)
    sites = SizedSide(c.table("log_servers").select("server_id", "site_id"))
    pages = c.valid().select("server_id", "datetime", "path", "line_no", fd.get(fd.METHOD).alias("method"), fd.get(fd.URI_STEM).alias("page"))
    return hits_by_size(pages.where("method = 'GET' AND page IS NOT NULL").join(sites.hinted(), "server_id"))
