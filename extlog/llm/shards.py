"""Sharding by a weighted hash tree of regions, racks and shards.

A document descends the tree: at each node every child draws ``-ln(u) / weight``
from a hash of the document's key and the child's name, and the least draw wins.
Children are chosen in proportion to their weights, and each draw depends on its
own child only.  When a child's weight grows, documents move only into it; when it
shrinks, they move only out of it.  Nothing moves between other subtrees.

New shards are added as a region of their own, so that every document that moves
goes to the new shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.workspace import materialized
from .tables import read

#: Slices of each shard in which places are counted apart.
SLICES = 256


@dataclass(frozen=True)
class Node:
    """A shard (``shard`` set), or a group of nodes."""

    name: str
    weight: float = 1.0
    shard: int | None = None
    children: tuple[Node, ...] = ()

    @staticmethod
    def of(name: str, children: list[Node]) -> Node:
        """A group whose weight is that of its children together."""
        return Node(name, sum(c.weight for c in children), None, tuple(children))


def tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4, added: int = 0) -> Node:
    """A tree of equal shards, numbered from 0; ``added`` shards follow, each in a region of its own."""
    racks = [
        Node.of(f"rack{at // shards_per_rack}", [Node(f"shard{s}", shard=s) for s in range(at, min(shards, at + shards_per_rack))])
        for at in range(0, shards, shards_per_rack)
    ]
    regions = [Node.of(f"region{at // racks_per_region}", racks[at : at + racks_per_region]) for at in range(0, len(racks), racks_per_region)]
    regions += [Node.of(f"region of shard{s}", [Node(f"shard{s}", shard=s)]) for s in range(shards, shards + added)]
    return Node.of("root", regions)


def draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate, from the upper 52 bits of a hash."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 12)
    return -F.log((bits.cast("double") + 0.5) / float(1 << 52)) / node.weight


def shard_of(key: Column, node: Node) -> Column:
    """The shard that a key descends to."""
    if node.shard is not None:
        return F.lit(node.shard)
    below = [shard_of(key, c) for c in node.children]
    if len(below) == 1:
        return below[0]
    least = F.least(*[F.struct(draw(key, c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(node.children)])["child"]
    chosen = F.when(least == 0, below[0])
    for i, b in enumerate(below[1:], 1):
        chosen = chosen.when(least == i, b)
    return chosen


def with_slots(rows: DataFrame, shard: str = "shard", order: str = "doc_id") -> DataFrame:
    """``rows`` with their ``slot``: numbers from 0 without gaps within each shard.

    Rows are numbered within slices of a shard, and each slice starts where the
    ones before it end, so no shard has to fit in one task.
    """
    slices = rows.withColumn("slice", F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES)).cast("int"))
    sizes = materialized(slices.groupBy(shard, "slice").count())
    before = sizes.select(shard, "slice", (F.sum("count").over(Window.partitionBy(shard).orderBy("slice")) - F.col("count")).alias("before"))
    numbered = slices.withColumn("at", F.row_number().over(Window.partitionBy(shard, "slice").orderBy(order)) - 1)
    return numbered.join(before, [shard, "slice"]).withColumn("slot", F.col("before") + F.col("at")).drop("slice", "at", "before")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's size, checksum and shard, its place there, and its shard if there were one more.

    The document's id and the number of shards alone decide; null ids share a shard.
    """
    docs = read(spark, tables_dir, "documents")
    utf8 = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(utf8).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), tree(shards, added=1)).alias("grown_shard"),
    )
    return with_slots(materialized(placed)).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
