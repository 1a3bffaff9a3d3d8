"""Token ids stored as directly addressable codes.

A segment holds the ids of consecutive documents.  Ids are split into bytes,
lowest first: level 0 has the lowest byte of every id, level 1 the next byte of
those ids that need one, and so on.  A bitmap beside each level says which of its
bytes continue on the next level, and a rank directory has the number of set bits
before each block of the bitmap.  Any id is read by one byte per level: the rank
of its continuation bit is its place on the next level, so nothing before it has
to be decoded.

A store is a Parquet table of segments, which any Spark session can read from any
file system; ``start`` is the number of ids before a segment in the whole store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read, stored
from .tokens import encoder, tokenizer_path, with_end

#: Bits per entry of a rank directory.
BLOCK = 512
#: Documents per segment.
SEGMENT_DOCS = 500
LEVELS = 4


def encode_ids(ids: np.ndarray) -> list[bytes]:
    """Levels of unsigned 32-bit ids: bytes, continuation bitmap and rank directory of each, one after another."""
    out, rest = [], ids.astype("<u4")
    for _ in range(LEVELS):
        low, rest = (rest & 255).astype(np.uint8), rest >> 8
        more = rest > 0
        bitmap = np.packbits(more, bitorder="little")
        per_block = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        ranks = (np.cumsum(per_block) - per_block).astype("<u4")
        out += [low.tobytes(), bitmap.tobytes(), ranks.tobytes()]
        rest = rest[more]
    return out


class Segment:
    """Random access to the ids of one encoded segment."""

    def __init__(self, levels: list[bytes]):
        self.levels = [(np.frombuffer(levels[i], np.uint8), np.frombuffer(levels[i + 1], np.uint8), np.frombuffer(levels[i + 2], "<u4"))
                       for i in range(0, len(levels), 3)]

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """Id number ``i``, reading one byte per level."""
        value = 0
        for level, (low, bitmap, ranks) in enumerate(self.levels):
            value |= int(low[i]) << 8 * level
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            before = int.from_bytes(bitmap[block * BLOCK // 8 : (i >> 3) + 1].tobytes(), "little")
            i = int(ranks[block]) + (before & ((1 << i - block * BLOCK) - 1)).bit_count()
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` up to ``end``; on each level they are one range, found by two ranks."""
        parts = []
        for low, bitmap, ranks in self.levels:
            bits = np.unpackbits(bitmap[start // BLOCK * BLOCK // 8 : -(-end // 8)], bitorder="little").astype(bool)
            skip = start % BLOCK
            more = bits[skip : skip + end - start]
            parts.append((low[start:end], more))
            if not more.any():
                break
            start = int(ranks[start // BLOCK]) + int(bits[:skip].sum())
            end = start + int(more.sum())
        ids = np.zeros(0, np.uint32)
        for low, more in reversed(parts):
            above, ids = ids, low.astype(np.uint32)
            if len(above):
                ids[more] |= above << np.uint32(8)
        return ids


SEGMENT = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("segment", T.IntegerType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("doc_tokens", T.ArrayType(T.LongType())),
    T.StructField("n_tokens", T.LongType()), T.StructField("levels", T.ArrayType(T.BinaryType())),
])


def write_store(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text, an end id after each, and write the store in ascending doc_id order; returns its segments.

    Null ids come first; null texts have only their end id.  Documents are put in
    order before they are encoded, so each is encoded once.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT_DOCS):
                rows = batch.slice(at, SEGMENT_DOCS)
                ids = [with_end(x) for x in encoder(tokenizer).encode(rows["text"].to_pylist())]
                sizes = [len(x) for x in ids]
                values = [part], [segment], [rows["doc_id"].to_pylist()], [sizes], [sum(sizes)], [encode_ids(np.concatenate(ids))]
                kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], SEGMENT.fieldNames())
                segment += 1

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "tie"]
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(parts, *order)
    segments = stored(ordered.sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(encode, SEGMENT), "token-store")
    # One row per written part, as many as shuffle partitions: small whatever the input.
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = Window.partitionBy("part").orderBy("segment")
    starts = segments.select("part", "segment", "n_tokens").withColumn("within", F.sum("n_tokens").over(within) - F.col("n_tokens"))
    starts = starts.join(before, "part").select("part", "segment", (F.col("before") + F.col("within")).alias("start"))
    return segments.join(starts, ["part", "segment"])


def stored_documents(segments: DataFrame) -> DataFrame:
    """Read a store back: each document's place, number of ids, and checksum of its ids as little-endian 32-bit numbers."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "start", "n_tokens", "ids_crc32")])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment, at, out = Segment(row["levels"]), 0, []
                for doc_id, n in zip(row["doc_ids"], row["doc_tokens"]):
                    out.append((doc_id, row["start"] + at, n, zlib.crc32(segment.slice(at, at + n).astype("<u4"))))
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], schema.fieldNames())

    return segments.mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids, written to a new store and read back from it."""
    docs = read(spark, tables_dir, "documents")
    return stored_documents(write_store(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir)))
