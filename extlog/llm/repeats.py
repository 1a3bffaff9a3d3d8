"""Removal of byte strings that also start elsewhere, across all texts.

A byte is removed if a string of ``width`` bytes that covers it also starts anywhere
else in the corpus, the same text included.  Suffixes are compared as in a hashed
suffix sort: prefix polynomial hashes give the hash of any substring, and a binary
search over them finds how far two suffixes agree.  Comparing all suffixes would
shuffle several numbers per byte of text, so only those are compared that can agree:

1. Each text picks *anchors*, the grams of ``GRAM`` bytes with the least hash within
   every string of ``width`` bytes.  Equal strings pick an equal anchor at the same
   offset, so every repeat is seen from its anchor; there is one per 120 bytes or so.
2. The strings that picked an anchor are searched by interval halving, here in parts
   instead of halves so that three rounds do.  An interval of offsets has a *core*, the
   bytes common to all its strings, and a *span*, the bytes of any of them.  If the core
   occurs nowhere else, none of the strings does; if the span does, all of them do;
   otherwise the interval is searched in parts.  Intervals end up as single strings.
3. Of equal spans one goes on as partner for the others' search.

Occurrences are counted by partial aggregates on pairs of hashes (128 bits), so a
passage found in a third of all texts is no hot key, and no group of texts ever has to
fit in one task.  Equal texts are one text here, counted as often as it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import free_name, read, stored

WIDTH = 400
GRAM = 128
#: Parts that an interval is searched in.
PARTS = 17
#: Keeps the hash of a span independent of that of a core, also where both are the same bytes.
SPAN_SEED = 1 << 40

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


class Powers:
    """Powers of the hash base and of its inverse, as many as the longest text so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            k = len(self.up)
            up, down = (np.uint64(pow(b, k, 2**64)) for b in (BASE, pow(BASE, -1, 2**64)))
            self.up = np.concatenate([self.up, self.up * up])
            self.down = np.concatenate([self.down, self.down * down])


POWERS = Powers()


def gram_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash (modulo 2**64) of every substring of ``length`` bytes, from the hashes of all prefixes.

    Equal substrings have equal hashes. The reverse needn't hold, as these hashes only pick anchors.
    """
    POWERS.reach(len(raw) + 1)
    prefix = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(raw * POWERS.up[: len(raw)], out=prefix[1:])
    return (prefix[length:] - prefix[:-length]) * POWERS.down[: len(raw) - length + 1]


def anchors(text: bytes, width: int, gram: int) -> list[tuple[int, int, int]]:
    """Anchors, each with the least and greatest offset from which strings of ``width`` bytes pick it.

    A string picks the gram with the least hash in it, and of equal ones the first.
    """
    if len(text) < width:
        return []
    hashes = gram_hashes(np.frombuffer(text, np.uint8), gram)
    key = hashes >> np.uint64(34) << np.uint64(34) | np.arange(len(hashes), dtype=np.uint64)
    span, least, size = width - gram + 1, key, 1
    while 2 * size <= span:  # the least of twice as many neighbours each time
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = span - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    n = len(least)
    start = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    at = (least[start] & np.uint64((1 << 34) - 1)).astype(np.int64)
    return list(zip(at.tolist(), (at - np.append(start[1:], n) + 1).tolist(), (at - start).tolist()))


def names(text: bytes, at: int, low: int, high: int, first: int, last: int, width: int) -> tuple[int, int]:
    """Hashes of core and span of strings that start before an anchor.

    The core is common to all strings that start ``low`` to ``high`` bytes before it;
    the span has those that start ``first`` to ``last`` bytes before it.
    """
    core = xxhash.xxh3_64_intdigest(text[at - low : at - high + width], low * width + high)
    return core, xxhash.xxh3_64_intdigest(text[at - last : at - first + width], SPAN_SEED + first * width + last)


NODE = T.StructType([T.StructField(c, T.LongType()) for c in ("core", "span", "at", "low", "high", "first", "last")])
LIST = T.ArrayType(NODE)


def _lists(rows: list[tuple[int, ...]], ends: list[int]) -> pa.Array:
    """Arrow lists of nodes; hashes become signed."""
    table = np.array(rows, np.uint64).reshape(-1, len(NODE)).view(np.int64)
    fields = [pa.field(n, pa.int64()) for n in NODE.fieldNames()]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=fields))


def text_key(text: Column) -> Column:
    """128 bits that tell texts apart."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _split(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes whose span occurs twice or more, and those to be searched in parts (one of equal spans)."""
    where = F.struct("text", "at", "low", "high", "first", "last")
    spans = stored(nodes.groupBy("core", "span").agg(F.count(F.lit(1)).alias("n"), F.min(where).alias("one")).withColumn(
        "many", F.col("n") > 1), "spans")
    cores = spans.groupBy("core").agg(F.count(F.lit(1)).alias("spans")).where("spans > 1")
    repeated = nodes.join(spans.where("many").select("core", "span"), ["core", "span"])
    open_ = spans.join(cores, "core").select("one.*").where("low < high")
    return repeated.select("text", (F.col("at") - F.col("last")).alias("start"), (F.col("at") - F.col("first")).alias("stop")), open_


def repeated_strings(docs: DataFrame, width: int = WIDTH, gram: int = GRAM, text: str = "text") -> DataFrame:
    """Runs of places at which repeated strings start: ``(text key, start, stop)``, stop included; runs may overlap."""
    reach = width - gram

    @F.arrow_udf(LIST)
    def first_nodes(texts: pa.Array) -> pa.Array:
        rows, ends = [], [0]
        for t in texts.to_pylist():
            raw = (t or "").encode()
            rows += [(*names(raw, at, 0, reach, *own, width), at, 0, reach, *own) for at, *own in anchors(raw, width, gram)]
            ends.append(len(rows))
        return _lists(rows, ends)

    def nodes_of(made: DataFrame) -> DataFrame:
        return made.select("text", F.explode("nodes").alias("n")).select("text", "n.*")

    texts = docs.select(text_key(F.col(text)).alias("text"), F.col(text).alias("whole")).where(F.octet_length("whole") >= width)
    nodes = stored(nodes_of(texts.withColumn("nodes", first_nodes("whole"))), "anchors")
    found, open_ = _split(nodes)

    # The bytes around the anchors still open, cut out of one copy of each text.
    wanted = open_.groupBy("text").agg(F.collect_set(F.struct("at", "first", "last")).alias("places"))

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("at", T.LongType()), T.StructField("shift", T.LongType()), T.StructField("bytes", T.BinaryType())])))
    def around(wholes: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for whole, ats in zip(wholes.to_pylist(), places.to_pylist()):
            raw = whole.encode()
            out.append([{"at": a["at"], "shift": a["at"] - a["last"], "bytes": raw[a["at"] - a["last"] : a["at"] - a["first"] + width]} for a in ats])
        return pa.array(out, pa.list_(pa.struct([("at", pa.int64()), ("shift", pa.int64()), ("bytes", pa.binary())])))

    pieces = stored(texts.join(wanted, "text").select("text", F.explode(around("whole", "places")).alias("p")).select("text", "p.*")
                    .dropDuplicates(["text", "at"]), "around-anchors")

    @F.arrow_udf(LIST)
    def parts(bytes_: pa.Array, at: pa.Array, shift: pa.Array, lows: pa.Array, highs: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        rows, ends = [], [0]
        for raw, a, s, low, high, first, last in zip(*(x.to_pylist() for x in (bytes_, at, shift, lows, highs, firsts, lasts))):
            step = -(-(high - low + 1) // PARTS)
            for lo in range(low, high + 1, step):
                hi = min(high, lo + step - 1)
                own = max(lo, first), min(hi, last)
                if own[0] <= own[1]:
                    rows.append((*names(raw, a - s, lo, hi, *own, width), a, lo, hi, *own))
            ends.append(len(rows))
        return _lists(rows, ends)

    size = reach + 1
    while size > 1:
        size = -(-size // PARTS)
        nodes = stored(nodes_of(pieces.join(open_, ["text", "at"]).select("text", parts("bytes", "at", "shift", "low", "high", "first", "last").alias("nodes"))), "intervals")
        more, open_ = _split(nodes)
        found = found.unionByName(more)
    return found


def without_repeated_strings(docs: DataFrame, width: int = WIDTH, text: str = "text") -> DataFrame:
    """``docs`` with the runs of bytes ``removed`` (start and end) and the bytes ``kept`` of each text.

    Null texts are empty.  Repeats are judged on the input, not on what is left, so
    no copy of them stays.  Columns of ``docs`` with these names are replaced.
    """
    key, runs = free_name(docs, "key"), free_name(docs, "runs")
    found = repeated_strings(docs, width, text=text)
    by_text = found.groupBy(F.col("text").alias(key)).agg(F.collect_set(F.struct("start", "stop")).alias(runs))

    @F.arrow_udf(REMOVAL)
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for t, places in zip(texts.to_pylist(), starts.to_pylist()):
            raw, spans, kept, end = (t or "").encode(), [], [], 0
            for start, stop in sorted((p["start"], p["stop"] + width) for p in places or ()):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], stop)
                else:
                    spans.append({"start": start, "end": stop})
            for span in spans:
                kept.append(raw[end : span["start"]])
                end = span["end"]
            out.append({"removed": spans, "kept": b"".join([*kept, raw[end:]])})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    made = free_name(docs, "made")
    result = docs.withColumn(key, text_key(F.col(text))).join(by_text, key, "left").withColumn(made, remove(F.col(text), F.col(runs)))
    return result.select(*[c for c in docs.columns if c.lower() not in ("removed", "kept")], f"{made}.*")


REMOVAL = T.StructType([
    T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("kept", T.BinaryType())])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes removed as repeated strings of 400 bytes, in how many runs, a digest of the rest, and its text.

    Where a removed string ended inside a character, the text has a replacement character.
    """
    left = without_repeated_strings(read(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
