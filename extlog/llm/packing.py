"""Packing documents into training sequences of fixed length.

Documents are encoded with an end id; only documents longer than a sequence are
cut, into full pieces after a shorter first one.  Full pieces are sequences of
their own.  The rest is dealt out evenly into groups that fit in one task.  Each
group is packed best-fit first, then improved by a local search: documents are
moved, or exchanged one for one or two for one, between underfull sequences
whenever that raises the sum of squared fills, which drains some sequences until
they are empty.  What is left in underfull sequences of all groups is dealt out
again to fewer groups, until one group has packed the remainder.

Null and empty texts are documents of one id, the end id.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import free_name, read, stored
from .tokens import encoder, tokenizer_path, with_end

LENGTH = 1024
#: Pieces packed together in one task.
GROUP = 40_000
#: Sequences with at most this part of their length left are not opened again by later groups.
FULL_ENOUGH = 128

#: Where a piece is: its sequence, its offset there, and the room left in that sequence.
PLACE = ("sequence_id", "offset", "room")

PIECE = T.StructType([T.StructField("piece", T.IntegerType()), *(
    T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])


def cut(n: int, length: int) -> list[tuple[int, int]]:
    """Start and end of each piece of a document of ``n`` ids: full ones, after a shorter first one if need be."""
    first = n % length or length
    return [(max(0, end - length), end) for end in range(first, n + 1, length)]


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, text: str = "text") -> DataFrame:
    """One row per piece of every document: its place in the document, length and checksum, after the other columns.

    Columns of ``docs`` named like these are left out, and so is the text.
    """

    @F.arrow_udf(T.ArrayType(PIECE))
    def encode(texts: pa.Array) -> pa.Array:
        rows, ends = [], [0]
        for at in range(0, len(texts), 1000):
            for ids in encoder(tokenizer).encode(texts[at : at + 1000].to_pylist()):
                ids = with_end(ids)
                rows += [(k, s, e - s, zlib.crc32(ids[s:e])) for k, (s, e) in enumerate(cut(len(ids), length))]
                ends.append(len(rows))
        fields = [pa.field(f.name, pa.int32() if f.name == "piece" else pa.int64()) for f in PIECE]
        columns = [pa.array([r[k] for r in rows], f.type) for k, f in enumerate(fields)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=fields))

    made = free_name(docs, "made")
    kept = [c for c in docs.columns if c.lower() not in {text.lower(), *PIECE.fieldNames(), "sequence_id", "offset", "room"}]
    return docs.select(*kept, F.explode(encode(F.col(text))).alias(made)).select(*kept, f"{made}.*")


class Sequences:
    """Sequences under packing: which items each holds, and how much room it has."""

    def __init__(self, sizes: list[int], length: int):
        self.sizes, self.length = sizes, length
        self.items: list[list[int]] = []
        self.room: list[int] = []
        self._best_fit()

    def _best_fit(self) -> None:
        open_by_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0  # bit r: a sequence with room r exists
        for i in sorted(range(len(self.sizes)), key=lambda i: -self.sizes[i]):
            size = self.sizes[i]
            if fits := rooms >> size:
                room = size + (fits & -fits).bit_length() - 1
                at = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms ^= 1 << room
            else:
                room, at = self.length, len(self.items)
                self.items.append([])
                self.room.append(room)
            self.items[at].append(i)
            self.room[at] = room = room - size
            if room:
                open_by_room[room].append(at)
                rooms |= 1 << room

    def _move(self, items: list[int], a: int, b: int) -> None:
        for i in items:
            self.items[a].remove(i)
            self.items[b].append(i)
            self.room[a] += self.sizes[i]
            self.room[b] -= self.sizes[i]

    def _drain_step(self, a: int, others: list[int]) -> bool:
        """Shift load from ``a`` into a fuller sequence by one move or exchange; False if none is possible."""
        for b in others:
            room = self.room[b]
            if b == a or room == 0 or room > self.room[a]:
                continue
            give = sorted(self.items[a], key=lambda i: -self.sizes[i])
            for i in give:  # move one
                if self.sizes[i] <= room:
                    self._move([i], a, b)
                    return True
            held = {self.sizes[j]: j for j in self.items[b]}
            best = max(((self.sizes[i] - s, i, j) for i in give for s, j in held.items() if 0 < self.sizes[i] - s <= room),
                       default=None)
            if best:  # one for one
                self._move([best[1]], a, b)
                self._move([best[2]], b, a)
                return True
            for x, i in enumerate(give):  # two for one
                for k in give[x + 1 :]:
                    both = self.sizes[i] + self.sizes[k]
                    for s, j in held.items():
                        if 0 < both - s <= room:
                            self._move([i, k], a, b)
                            self._move([j], b, a)
                            return True
        return False

    def improve(self) -> None:
        """Drain the emptiest sequences while all the room left could hold at least one of them.

        Every step raises the sum of squared fills, so the search ends.
        """
        while sum(self.room) >= self.length:
            under = sorted((b for b in range(len(self.items)) if self.room[b]), key=lambda b: self.room[b])
            emptiest = under.pop()
            while self.items[emptiest] and self._drain_step(emptiest, under):
                pass
            if self.items[emptiest]:
                return
            self.items.pop(emptiest)
            self.room.pop(emptiest)


def _pack_groups(parts: DataFrame, groups: int, level: int, length: int) -> DataFrame:
    """``parts`` dealt out evenly to ``groups`` tasks and packed in each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [b for b in batches if b.num_rows]):
            return
        rows = pa.Table.from_batches(batches)
        first = (level << 56) + (TaskContext.get().partitionId() << 28)
        seqs = Sequences(rows["length"].to_pylist(), length)
        seqs.improve()
        place = [(i, first + b, offset, seqs.room[b]) for b, items in enumerate(seqs.items)
                 for i, offset in zip(items, np.cumsum([0, *(seqs.sizes[i] for i in items)]).tolist())]
        at, *more = zip(*place)
        rows = rows.take(pa.array(at, pa.int64()))
        for name, values in zip(PLACE, more):
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        yield from rows.combine_chunks().to_batches(10_000)

    parts = parts.drop(*PLACE)
    schema = T.StructType([*parts.schema, *(T.StructField(c, T.LongType()) for c in PLACE)])
    return parts.repartition(groups).mapInArrow(pack, schema)


def packed(parts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``; sequences hold at most ``length`` ids."""
    parts = stored(parts, "pieces")
    full = F.col("length") == length
    done = parts.where(full).withColumn("sequence_id", F.monotonically_increasing_id()).withColumns(
        {"offset": F.lit(0).cast("long"), "room": F.lit(0).cast("long")})
    rest, level = parts.where(~full), 1
    n = rest.count()
    while n:
        groups = -(-n // GROUP)
        level_packed = stored(_pack_groups(rest, groups, level, length), "packed")
        if groups == 1:
            return done.unionByName(level_packed)
        nearly_full = F.col("room") <= length // FULL_ENOUGH
        done = done.unionByName(level_packed.where(nearly_full))
        rest, before, level = level_packed.where(~nearly_full), n, level + 1
        n = rest.count()
        if n > 0.9 * before:  # hardly anything fits well: packing it all again would gain nothing
            return done.unionByName(rest)
    return done


def packed_texts(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """``docs`` packed: one row per piece with its place in the document and in its sequence."""
    return packed(pieces(docs, tokenizer, length), length).drop("room")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 1024 ids."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return packed_texts(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
