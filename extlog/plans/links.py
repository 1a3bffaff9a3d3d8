"""Internal link graphs that referrers reveal: PageRank and connected components.

A request whose referrer is a page of the same site is an edge from the
referring path to the requested path.  Graphs are per site but computed for
all sites at once: every iteration is one join of the edges with the current
node values on (site, node) and one aggregation, so a large site spreads over
all tasks like any other key.  Iterations stop on convergence (a one-number
aggregate per iteration); the node table of each iteration is checkpointed to
the shared folder, so the plan of the next one starts from stored rows and a
lost executor recomputes one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields as fd
from ..operators.components import connected_components
from ..operators.joins import SizedSide
from ..sources import collection as col
from .reports import sited_entries
from .workspace import materialized

DAMPING = 0.85


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted internal edges ``site_id, src, dst, weight`` from referrers on the site's own domain."""
    e = sited_entries(spark, tables_dir)
    sites = SizedSide(col.table(spark, tables_dir, "web_sites").select("site_id", "domain"))
    referer = fd.get(fd.REFERER)
    rows = e.select(
        "site_id",
        fd.referer_host(referer).alias("host"),
        fd.referer_path(referer).alias("src"),
        fd.get(fd.URI_STEM).alias("dst"),
    ).where(F.col("dst").isNotNull() & F.col("host").isNotNull())
    rows = rows.join(sites.hinted(), "site_id").where(F.col("host") == F.col("domain"))
    return rows.groupBy("site_id", "src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every path at either end of an edge, per site."""
    return edges.select("site_id", F.col("src").alias("uri")).union(
        edges.select("site_id", F.col("dst").alias("uri"))
    ).distinct()


def pagerank(edges: DataFrame, tol: float = 1e-10) -> DataFrame:
    """PageRank per site with uniform teleport and dangling mass spread evenly; ranks sum to 1 per site."""
    edges = materialized(edges)
    out_w = edges.groupBy("site_id", "src").agg(F.sum("weight").alias("out"))
    norm = materialized(
        edges.join(out_w, ["site_id", "src"]).select(
            "site_id", "src", "dst", (F.col("weight") / F.col("out")).alias("p")
        )
    )
    nodes = graph_nodes(edges).join(out_w.select("site_id", F.col("src").alias("uri"), F.lit(False).alias("dangling")),
                                    ["site_id", "uri"], "left")
    nodes = nodes.select("site_id", "uri", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    size = nodes.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
    nodes = materialized(nodes.join(size, "site_id"))
    ranks = materialized(nodes.select("site_id", "uri", "dangling", "n", (1.0 / F.col("n")).alias("rank")))
    while True:  # each step shrinks the change by the damping factor at least
        dangling = ranks.where("dangling").groupBy("site_id").agg(F.sum("rank").alias("d"))
        flow = ranks.select("site_id", F.col("uri").alias("src"), "rank").join(norm, ["site_id", "src"]).groupBy(
            "site_id", F.col("dst").alias("uri")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        new = ranks.join(flow, ["site_id", "uri"], "left").join(dangling, "site_id", "left").select(
            "site_id", "uri", "dangling", "n",
            (F.lit(1 - DAMPING) / F.col("n")
             + F.lit(DAMPING) * (F.coalesce("inflow", F.lit(0.0)) + F.coalesce("d", F.lit(0.0)) / F.col("n"))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = materialized(new)
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
        if delta is None or delta < tol:
            break
    return ranks.select("site_id", "uri", "rank")


def components(edges: DataFrame) -> DataFrame:
    """Connected components per site (edges undirected): the least uri of each component and its size."""
    node = lambda uri: F.struct("site_id", F.col(uri).alias("uri"))
    found = connected_components(edges.select(node("src").alias("a"), node("dst").alias("b")))
    labels = materialized(found.select("node.site_id", "node.uri", F.col("component.uri").alias("component")))
    size = labels.groupBy("site_id", "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size, ["site_id", "component"]).select("site_id", "uri", "component", "size")


def referrer_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of each site's pages over internal referrer links."""
    return pagerank(link_edges(spark, tables_dir))


def page_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's pages grouped into connected components of the internal link graph."""
    return components(link_edges(spark, tables_dir))
