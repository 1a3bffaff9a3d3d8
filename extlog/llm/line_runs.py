"""Repeated runs of lines, found with a suffix array over line ids, and their later copies deleted.

Every line becomes an id, and every line of every document starts a suffix.  The
suffixes are sorted by prefix doubling: a suffix's rank by its first 2k lines is the
rank of the pair of its rank by k lines and that of the suffix k lines on.  Ranks are
hashes of these pairs, so all doublings of a document are made where the document is,
and equal ranks mean equal lines anywhere in the corpus.

A run counts as repeated if it holds ``min_words`` words.  For each line the shortest
run that starts with it and holds that many is the shortest prefix of the suffix that
matters, and the same is done backwards for the runs that end with it.  Two ranks of
overlapping doublings name such a run whatever its length.  Sorting the names brings
the suffixes with that common prefix together: an interval of the suffix array with a
longest common prefix of at least the run.  All but the first copy of an interval, in
the order of documents and lines, are deleted; the runs of a longer repeat overlap and
so are deleted whole.

Only names and places are shuffled, never texts in a group, and the first copy is found
by a partial aggregate, so a line found in a third of all documents is no hot key.
Lines are compared exactly.  Null texts stay null; deleting every line leaves an empty
text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import free_name, read, stored

#: Every line with a word in it counts, however short.
MIN_WORDS = 1

#: Odd multipliers for combining two ranks into that of the longer run.
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of ranks."""
    x = a * _A + (b ^ (b >> np.uint64(29))) * _B + np.uint64(0x165667B19E3779F9)
    x ^= x >> np.uint64(32)
    x *= _A
    return x ^ (x >> np.uint64(29))


def doublings(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... lines, as far as ``longest`` lines need."""
    ranks, k = [ids], 1
    while 2 * k <= longest:
        ranks.append(_pair(ranks[-1][:-k], ranks[-1][k:]))
        k *= 2
    return ranks


def runs(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and two 64-bit names of the shortest runs from and up to each line that hold ``min_words`` words."""
    lines = text.encode().split(b"\n")
    n = len(lines)
    words = np.concatenate([[0], np.cumsum([len(x.split()) for x in lines])])
    starts = np.arange(n)
    ends = np.searchsorted(words, words[:-1] + min_words)  # words[end] - words[start] >= min_words
    forward = ends <= n
    back_ends = np.arange(1, n + 1)
    back_starts = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    backward = back_starts >= 0
    spans = np.unique(np.concatenate([
        np.stack([starts[forward], ends[forward]], 1), np.stack([back_starts[backward], back_ends[backward]], 1)]), axis=0)
    start, end = spans[:, 0], spans[:, 1]
    length = end - start
    names = []
    for seed in (0, 1):
        ids = np.fromiter((xxhash.xxh64_intdigest(x, seed) for x in lines), np.uint64, n)
        ranks = doublings(ids, int(length.max(initial=0)))
        name = np.zeros(len(start), np.uint64)
        level = np.frexp(length)[1] - 1  # the largest power of two within the length
        for j in np.unique(level):
            at = level == j
            name[at] = _pair(ranks[j][start[at]], ranks[j][end[at] - (1 << j)]) ^ length[at].astype(np.uint64)
        names.append(name.view(np.int64))
    return start, end, names[0], names[1]


RUN = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("name", T.LongType()), T.StructField("check", T.LongType())]))


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, text: str = "text", deleted: str | None = None) -> DataFrame:
    """``docs`` without the later copies of repeated line runs of at least ``min_words`` words.

    The first copy is the one with the least doc_id (nulls last) and line.  ``deleted``
    names a column to add with the number of lines deleted.
    """
    row, made, cuts = (free_name(docs, n) for n in ("row", "run", "cuts"))

    @F.arrow_udf(RUN)
    def runs_of(texts: pa.Array) -> pa.Array:
        found = [runs(t, min_words) if t else None for t in texts.to_pylist()]
        sizes = np.cumsum([0, *(0 if r is None else len(r[0]) for r in found)])
        found = [r for r in found if r is not None]
        kinds = {"start": pa.int32(), "end": pa.int32(), "name": pa.int64(), "check": pa.int64()}
        columns = [pa.array(np.concatenate([r[k] for r in found]) if found else [], kind) for k, kind in enumerate(kinds.values())]
        rows = pa.StructArray.from_arrays(columns, fields=[pa.field(n, t) for n, t in kinds.items()])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows)

    # Numbers given to rows hold only as long as the rows are read from the same files.
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    suffixes = stored(rows.select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col(row).alias("row")).alias("doc"),
        F.explode(runs_of(F.col(text))).alias(made),
    ).select("doc", f"{made}.*"), "line-runs")
    place = F.struct("doc", "start")
    # Read back from files, so that a join on a very common line can be split over tasks.
    first = stored(suffixes.groupBy("name", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "first-copies")
    later = suffixes.join(first, ["name", "check"]).where(place > F.col("first"))
    cut = later.groupBy(F.col("doc.row").alias(row)).agg(F.collect_set(F.struct("start", "end")).alias(cuts))

    count = deleted or free_name(docs, "deleted")

    @F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("deleted", T.LongType())]))
    def remaining(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, cut_here in zip(texts.to_pylist(), spans.to_pylist()):
            lines = t.split("\n") if cut_here else []
            gone = np.zeros(len(lines) + 1, np.int64)
            for c in cut_here or ():
                gone[c["start"]] += 1
                gone[c["end"]] -= 1
            keep = (np.cumsum(gone)[:-1] == 0).tolist()
            out.append({"text": "\n".join(x for x, k in zip(lines, keep) if k) if cut_here else t, "deleted": keep.count(False)})
        return pa.array(out, pa.struct([("text", pa.string()), ("deleted", pa.int64())]))

    result = rows.join(cut, row, "left").withColumn(made, remaining(F.col(text), F.col(cuts)))
    columns = [F.col(f"{made}.text").alias(c) if c.lower() == text.lower() else F.col(c) for c in docs.columns if c != deleted]
    return result.select(*columns, *([F.col(f"{made}.deleted").alias(count)] if deleted else []))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs, and the number of lines deleted."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_runs(docs, deleted="n_deleted_lines")
