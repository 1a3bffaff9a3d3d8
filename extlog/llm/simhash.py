"""Near-duplicate documents by SimHash fingerprints, compared in BK-trees.

A fingerprint has 64 bits; documents are linked when theirs differ in at most
``radius`` of them, and groups are the connected components of the links.

Fingerprints within the radius agree on several of ``BLOCKS`` bit ranges
whatever the differing bits are, so each distinct fingerprint goes to one shard
per choice of agreeing ranges.  A shard keeps its fingerprints in a BK-tree:
children are keyed by their Hamming distance to the parent, and a search follows
only the edges within the radius.  Only links that join two groups inside a
shard leave it, so a shard of n fingerprints gives fewer than n links.  A shard
with too many fingerprints for one task is split into cells, each holding two of
its slices, so that every pair still meets.

Texts without words, null texts among them, have fingerprint zero and are linked
like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..plans.workspace import materialized
from .tables import free_name, read, stored

BITS = 64
#: Fingerprints of one shard that a single tree may hold before the shard is split.
SLICE = 2048


def fingerprint(text: str | None, width: int = 4) -> int:
    """The SimHash of a text's word shingles, repeats included: a bit is set if over half the hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = max(1, len(words) - width + 1)
    spans = zip(starts[:last], ends[min(width, len(words)) - 1 :])
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[s:e], 42) for s, e in spans), np.uint64, last)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def with_fingerprint(docs: DataFrame, name: str, width: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed 64-bit column ``name``."""

    @F.pandas_udf(T.LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, prints.asNondeterministic()(F.col(text)))


def links_in(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``values`` within the radius of one another, found by growing a BK-tree."""
    group = list(range(len(values)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    children: list[dict[int, int]] = [{} for _ in values]
    for i in range(1, len(values)):
        v, todo = values[i], [0]
        while todo:
            at = todo.pop()
            far = (values[at] ^ v).bit_count()
            if far <= radius and (a := top(at)) != (b := top(i)):
                group[b] = a
                yield values[at], v
            todo += [c for d, c in children[at].items() if far - radius <= d <= far + radius]
        at = 0
        while (nxt := children[at].get((values[at] ^ v).bit_count())) is not None:
            at = nxt
        children[at][(values[at] ^ v).bit_count()] = i


def shard_masks(radius: int) -> list[int]:
    """Bit masks of which every two fingerprints within the radius agree on at least one: two of radius + 2 ranges."""
    cuts = [round(BITS * i / (radius + 2)) for i in range(radius + 3)]
    ranges = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(ranges, 2)]


def fingerprint_links(prints: DataFrame, radius: int, column: str = "fp") -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join all those within the radius into the same components."""
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(radius)]
    keyed = prints.select(F.col(column).alias("fp"), F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("mask", "bits"))
    keyed = materialized(keyed.select("mask", F.col("fp").bitwiseAND(F.col("bits")).alias("shard"), "fp"))
    sizes = keyed.groupBy("mask", "shard").count().where("count > 1")
    slices = F.ceil(F.col("count") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    cells = keyed.join(sizes, ["mask", "shard"]).withColumn("slices", slices).withColumn("own", own).select(
        "mask", "shard", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    ).select("mask", "shard", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    keys = ["mask", "shard", "i", "j"]

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(*(b[k].tolist() for k in keys), b["fp"].tolist()))
        found: list[tuple[int, int]] = []
        for _, cell in groupby(rows, key=lambda r: r[:4]):
            found += links_in([r[4] & ((1 << BITS) - 1) for r in cell], radius)
            if len(found) > 50_000:
                yield links(found)
                found = []
        yield links(found)

    def links(found: list[tuple[int, int]]) -> pd.DataFrame:
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(trees, "a long, b long")


def near_groups(prints: DataFrame, radius: int, column: str = "fp") -> DataFrame:
    """``(fp, component)`` for each fingerprint that has another one within reach; component is one of them."""
    distinct = materialized(prints.select(column).where(F.col(column).isNotNull()).distinct())
    return connected_components(fingerprint_links(distinct, radius, column)).select(
        F.col("node").alias(column), "component"
    )


def near_duplicate_groups(docs: DataFrame, radius: int = 4, width: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)``: each document's fingerprint and the least doc_id it is linked to."""
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), "fp", width).select("doc_id", "fp"), "fingerprints")
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    named = materialized(least.join(near_groups(prints, radius), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(ids, "component").select("fp", "component_id"), "fp")


def without_near_duplicates(docs: DataFrame, radius: int = 4, width: int = 4) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: the one with the least doc_id, nulls last.

    Rows are told apart by a number given when they are stored, so fully equal
    rows and repeated ids also leave one row.
    """
    fp, row = free_name(docs, "fp"), free_name(docs, "row")
    rows = stored(with_fingerprint(docs, fp, width).withColumn(row, F.monotonically_increasing_id()), "documents")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row))
    least = rows.groupBy(fp).agg(F.min(order).alias("least"))
    groups = near_groups(rows, radius, fp)
    kept = least.join(groups, fp, "left").groupBy(F.coalesce("component", fp).alias("component")).agg(
        F.min("least").alias("least"))
    return rows.join(kept.select(F.col(f"least.{row}").alias(row)), row, "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the least doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
