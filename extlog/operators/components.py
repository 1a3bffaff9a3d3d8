"""Connected components by star contraction.

Every round points each node's neighbours at the smallest node known near them,
which shortens all paths at once: long chains finish in a number of rounds that
grows with the logarithm of the graph, not with its diameter.  Edges stay in a
distributed table and are checkpointed each round, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import materialized


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest neighbour ``m`` of its u."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at its smallest neighbour (or at itself)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _nearest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    near = _nearest(edges)
    return near.select("u", F.col("m").alias("v")).unionByName(
        near.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an undirected edge table; a component is named by its least node.

    Nodes may be of any orderable type, structs included.  Loops and repeated
    edges are allowed; edges with a null end are ignored.  Runs until nothing
    changes, without a limit on rounds.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    stars = materialized(
        ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    loops = stars.where("u = v").select(F.col("u").alias("node"))
    stars, before = stars.where("u > v"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = materialized(_small_star(_large_star(stars).distinct()).distinct())
    roots = stars.select(F.col("v").alias("node")).distinct()
    joined = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = roots.unionByName(loops.join(joined.select("node"), "node", "left_anti")).distinct()
    return joined.unionByName(alone.select("node", F.col("node").alias("component")))
