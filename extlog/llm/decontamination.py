"""Finding benchmark items in training documents with a BM25 index of the items.

The index is inverted: each word has the items it occurs in and what it adds to
their BM25 scores.  Documents are searched passage by passage.  Common words alone
can't lift an item over its threshold, so passages with too few of the items' rare
words are passed over.  Items come in blocks, and each word has the most it can add
to any item of a block; a block is scored only where the sum of these bounds over a
passage reaches the least threshold of its items (block-max WAND).  Every item over
its own threshold is retrieved.

A retrieved item is verified on its whole text: ``SIMILARITY`` of its shingles of
five words must occur in the document, and of both the question and the answer.
The answer is the item's last sentence, the question what comes before; an item of
one sentence is halved.  Texts and parts of under five words must occur as they are,
so an item of one word is found wherever that word is.  Thresholds are low enough that no item passing the
verification is missed by the search if it lies within a stretch up to a quarter
longer than the longest item.

Items are a stated set, searched for in every document: the index is broadcast in
parts of at most ``PART_BYTES`` of item text, however many items there are.  Words
are compared without case and without punctuation around them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import free_name, read

SHINGLE = 5
SIMILARITY = 0.8
K1, B = 1.2, 0.75
#: Items per block of the index.
BLOCK = 4
#: Item text in one part of the index.
PART_BYTES = 8_000_000

#: ASCII characters other than letters and digits part words.
_PARTING = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_ANSWER = re.compile(r"[.!?\n]\s+(?=\S[^.!?\n]*[.!?\n]*\s*\Z)")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without ASCII punctuation."""
    return (text or "").lower().encode().translate(_PARTING).split()


def shingles(words: list[bytes], size: int = SHINGLE) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words; of a shorter text, the whole."""
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's question and of its answer."""
    if cut := _ANSWER.search(text):
        question, answer = words_of(text[: cut.start()]), words_of(text[cut.end() :])
        if min(len(question), len(answer)) >= SHINGLE:
            return question, answer
    words = words_of(text)
    return words[: len(words) // 2], words[len(words) // 2 :]


class Index:
    """An inverted index of items with block bounds."""

    def __init__(self, items: list[tuple[int, str]]):
        # By length, so that the items of a block have similar thresholds.
        self.items = sorted(((i, t) for i, t in items if words_of(t)), key=lambda x: len(words_of(x[1])))
        texts = [words_of(t) for _, t in self.items]
        self.sets = [(shingles(w), *map(shingles, question_and_answer(t))) for w, (_, t) in zip(texts, self.items)]
        self.longest = max(map(len, texts), default=0)
        mean = sum(map(len, texts)) / max(1, len(texts))
        found_in = Counter(w for words in texts for w in set(words))
        self.number = {w: k for k, w in enumerate(found_in)}
        blocks = -(-len(texts) // BLOCK)
        bounds: dict[int, dict[int, float]] = defaultdict(dict)  # only of blocks that have the word
        self.postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        self.threshold = np.zeros(len(texts))
        self.rare: dict[bytes, float] = {}  # the most a word adds to an item in which it is rare
        self.least_rare = float("inf")  # what an item needs from its rare words at least
        for i, words in enumerate(texts):
            gains = {}
            for w, n in Counter(words).items():
                idf = np.log(1 + (len(texts) - found_in[w] + 0.5) / (found_in[w] + 0.5))
                gains[w] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
                k = self.number[w]
                self.postings[k].append((i, gains[w]))
                bounds[k][i // BLOCK] = max(bounds[k].get(i // BLOCK, 0.0), gains[w])
            # A word missing from a document costs at least one shingle: at most this many can be missing.
            missing = int((1 - SIMILARITY) * len(self.sets[i][0]) + 1e-9)
            self.threshold[i] = sum(sorted(gains.values())[: max(1, len(gains) - missing)]) * (1 - 1e-5)
            need = self.threshold[i]
            for w in sorted(gains, key=gains.get):
                if need - gains[w] >= self.threshold[i] / 2:
                    need -= gains[w]
                else:
                    self.rare[w] = max(gains[w], self.rare.get(w, 0.0))
            self.least_rare = min(self.least_rare, need)
        self.bounds = {k: (np.array(list(b), np.int32), np.array(list(b.values()))) for k, b in bounds.items()}
        self.least = np.array([self.threshold[b * BLOCK : (b + 1) * BLOCK].min() for b in range(blocks)], np.float32)

    def retrieved(self, words: list[bytes]) -> set[int]:
        """Items whose score by some passage reaches their threshold.

        Passages start at every ``step`` words and are twice as long, so every
        stretch of that length lies whole in one of them.
        """
        if not self.items or not words:
            return set()
        step = self.longest + self.longest // 4 + 1
        rare = np.fromiter(map(self.rare.get, words, repeat(0.0)), np.float64, len(words))
        halves = np.add.reduceat(rare, np.arange(0, len(words), step))
        halves[:-1] += halves[1:]
        found: set[int] = set()
        for p in np.flatnonzero(halves >= self.least_rare * (1 - 1e-6)).tolist():
            passage = sorted({self.number[w] for w in words[p * step : (p + 2) * step] if w in self.number})
            at, most = map(np.concatenate, zip(*map(self.bounds.get, passage)))
            blocks = np.flatnonzero(np.bincount(at, most, len(self.least)) >= self.least * (1 - 1e-6))
            if not len(blocks):
                continue
            open_blocks, scores = set(blocks.tolist()), defaultdict(float)
            for k in passage:
                for i, gain in self.postings.get(k, ()):
                    if i // BLOCK in open_blocks:
                        scores[i] += gain
            found.update(i for i, score in scores.items() if score >= self.threshold[i])
        return found

    def overlaps(self, text: str | None) -> list[tuple[int, float]]:
        """Items that the text holds, each with the part of its shingles found there."""
        words = words_of(text)
        if not (candidates := self.retrieved(words)):
            return []
        own, out = {}, []  # the document's runs of words by their length
        for i in sorted(candidates):
            shares = []
            for s in filter(None, self.sets[i]):
                size = len(next(iter(s)))
                if size not in own:
                    own[size] = shingles(words, size)
                shares.append(len(s & own[size]) / len(s))
            if min(shares) >= SIMILARITY - 1e-9:
                out.append((self.items[i][0], shares[0]))
        return out


def parts_of(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of at most ``PART_BYTES`` of text (or one longer item)."""
    part, size = [], 0
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        if part and size + len(row.text) > PART_BYTES:
            yield part
            part, size = [], 0
        part.append((row.item_id, row.text))
        size += len(row.text)
    if part:
        yield part


FOUND = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("overlap", T.DoubleType())]))


def _search(index: Broadcast):
    """A column function that looks for the items of one part of the index."""

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "overlap": o} for i, o in index.value.overlaps(t)] for t in texts], dtype=object)

    return find.asNondeterministic()


def with_items(docs: DataFrame, items: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the benchmark items found in each text, as an array of item_id and overlap; empty if none."""
    context = docs.sparkSession.sparkContext
    found = [_search(context.broadcast(Index(part)))(F.col(text)) for part in parts_of(items)]
    return docs.withColumn(name, F.concat(*found) if found else F.array().cast(FOUND))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    name = free_name(docs, "items")
    return with_items(docs, items, name).where(F.size(name) == 0).drop(name)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every benchmark item found in a document, with the part of its shingles found."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_items(docs, read(spark, tables_dir, "benchmark"), "items")
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.item_id", "item.overlap")
