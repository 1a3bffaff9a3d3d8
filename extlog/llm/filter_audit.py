"""What each filter of a chain removes, in every order of the chain.

Each document is reduced to a mask of the filters it fails.  Masks are counted per
part of the corpus and loaded into a decision diagram: one level per filter, a
branch each for passing and failing, and at every node the number of documents
below it.  Exchanging two neighbouring levels touches those levels only, so all
orders are visited with one exchange each.  The path on which every filter passes
then gives, level by level, what an order keeps and removes.

Documents are never moved between filters again: the texts are read once, and a
part's diagram has at most two to the number of filters paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read, stored

#: Filters judged on a text alone, in the order of their bits.
TEXT_FILTERS = "ABCD"
#: The filter that removes later copies of a text.
COPY_FILTER = "E"
FILTERS = TEXT_FILTERS + COPY_FILTER

SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str | None) -> int:
    """Bits of the text filters that a text fails; a null text is empty.

    A: under 200 words.  B: under half of the words are different.  C: over 3% of the
    characters are capitals A-Z.  D: holds one of the characters in SIGNS.
    """
    raw = (text or "").encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 3 * len(text or ""),
        len(raw.translate(None, SIGNS)) < len(raw),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


@F.pandas_udf(T.IntegerType())
def _text_failures(texts: pd.Series) -> pd.Series:
    return pd.Series([text_failures(t) for t in texts], dtype="int32")


def failure_masks(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``key, part, mask`` of every document: a bit for each filter of FILTERS that it fails.

    The copy filter fails for a text that a smaller key has as well, wherever in the
    table.  The smallest key of each text is found by hashing (SHA-256) with partial
    aggregation, then joined on the key, so copies of one text never meet in one task.
    Null parts are the empty string; a null key is larger than any other.
    """
    judged = stored(docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        _text_failures(F.col(text)).alias("mask"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
    ), "failure-masks")
    first = judged.groupBy(F.col("digest").alias("text")).agg(F.min("key").alias("first"))
    is_first = F.col("key").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("text"))
    copy = F.when(F.col("text").isNull(), F.lit(1 << FILTERS.index(COPY_FILTER))).otherwise(F.lit(0))
    return judged.join(first, is_first, "left").select("key", "part", F.col("mask").bitwiseOR(copy).alias("mask"))


class Diagram:
    """Counts per failure mask as a decision diagram whose levels can be exchanged.

    A node is ``(pass child, fail child)``, a leaf a vector of counts.  Equal nodes are
    one node.  ``total`` gives the counts below a node.
    """

    def __init__(self, counts: np.ndarray):
        """``counts[mask]`` is the vector of counts of a failure mask; bit 0 is the first level."""
        self.order = list(range(int(len(counts)).bit_length() - 1))
        self.nodes: list[tuple[int, int] | None] = []
        self.totals: list[np.ndarray] = []
        self.known: dict = {}
        self.root = self._load(counts)

    def _leaf(self, counts: np.ndarray) -> int:
        return self._add(("leaf", *counts.tolist()), None, counts)

    def _node(self, passed: int, failed: int) -> int:
        return self._add((passed, failed), (passed, failed), self.totals[passed] + self.totals[failed])

    def _add(self, name, children, total) -> int:
        if name not in self.known:
            self.known[name] = len(self.nodes)
            self.nodes.append(children)
            self.totals.append(total)
        return self.known[name]

    def _load(self, counts: np.ndarray) -> int:
        return self._leaf(counts[0]) if len(counts) == 1 else self._node(self._load(counts[::2]), self._load(counts[1::2]))

    def exchange(self, level: int) -> None:
        """Exchange a level with the next one; nodes of other levels keep their children's meaning."""

        def below(node: int, depth: int) -> int:
            passed, failed = self.nodes[node]
            if depth:
                return self._node(below(passed, depth - 1), below(failed, depth - 1))
            (pp, pf), (fp, ff) = self.nodes[passed], self.nodes[failed]
            return self._node(self._node(pp, fp), self._node(pf, ff))

        self.root = below(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def all_pass(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per level: its filter, the counts that pass it and all before it, and the counts removed there."""
        node = self.root
        for which in self.order:
            node, failed = self.nodes[node]
            yield which, self.totals[node], self.totals[failed]


def neighbour_exchanges(n: int) -> Iterator[int]:
    """Levels to exchange with their successors, one at a time, to visit every order of ``n`` levels once."""
    if n > 1:
        inner = neighbour_exchanges(n - 1)
        for block in range(factorial(n - 1)):
            yield from range(n - 2, -1, -1) if block % 2 == 0 else range(n - 1)
            step = next(inner, None)
            if step is not None:
                yield step + (block % 2 == 0)


def audit_part(masks: pd.DataFrame) -> pd.DataFrame:
    """The steps of every order of the filters over one part's rows ``part, mask, documents, good, toxic``."""
    counts = np.zeros((1 << len(FILTERS), 3), np.int64)
    np.add.at(counts, masks["mask"].to_numpy(), masks[["documents", "good", "toxic"]].to_numpy())
    failing = [int(counts[np.arange(len(counts)) >> bit & 1 == 1, 0].sum()) for bit in range(len(FILTERS))]
    diagram, rows, shares = Diagram(counts), [], [0] * len(FILTERS)
    exchanges = neighbour_exchanges(len(FILTERS))
    while True:
        order = "".join(FILTERS[which] for which in diagram.order)
        for step, (which, kept, removed) in enumerate(diagram.all_pass(), 1):
            shares[which] += int(removed[0])
            rows.append((order, step, int(kept[0]), int(removed[0]), failing[which] - int(removed[0]), int(counts[1 << which, 0]), int(removed[1]), int(removed[2]), which))
        level = next(exchanges, None)
        if level is None:
            break
        diagram.exchange(level)
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "which"]
    steps = pd.DataFrame(rows, columns=names)
    steps["shapley"] = steps.pop("which").map(dict(enumerate(shares)))
    steps.insert(0, "part", masks["part"].iloc[0])
    return steps


def audit(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Every order's steps per part; see STEPS for the columns.

    ``masks`` comes from :func:`failure_masks`, ``labels`` has ``doc_id, quality, toxic``
    for some documents; documents without a label count as neither good nor toxic.
    Only counts per part and mask, at most 32 a part, reach the task that builds a diagram.
    """
    known = labels.groupBy(F.col("doc_id").alias("key")).agg(
        F.max(_is_one("quality")).alias("good"), F.max(_is_one("toxic")).alias("toxic")
    )
    counted = masks.join(known, "key", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    return counted.groupBy("part").applyInPandas(audit_part, STEPS)


def _is_one(column: str) -> Column:
    return F.coalesce(F.col(column) == 1, F.lit(False))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from the documents of each language, in all 120 orders."""
    return audit(failure_masks(read(spark, tables_dir, "documents")), read(spark, tables_dir, "labels"))
