"""Text quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bits say which rules failed.  A policy is only a mask of
the rules that reject, so a new policy version is applied, and each rule's own
effect measured, by bitwise arithmetic on the ledger without reading a text
again.

Null texts count as empty: no words, so they fail the least-length rule.
"""

from __future__ import annotations

from functools import cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import free_name, read

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters")

#: Rule name and the condition on the measurements under which a document fails it; the position is the bit.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("capitals", "2 * n_upper > n_letters"),
)
BIT = {name: 1 << i for i, (name, _) in enumerate(RULES)}

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base": BIT["few_words"] | BIT["repeated_phrases"],
    "v1": sum(BIT.values()),
}

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


@cache
def letter_kinds() -> np.ndarray:
    """For every code point 2 if it is a capital, 1 if another letter of any script, else 0."""
    return np.fromiter((2 if c.isupper() else c.isalpha() for c in map(chr, range(0x110000))), np.uint8, 0x110000)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the text."""
    n = len(words)
    if n <= width:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    window = ids[: n - width + 1]
    for k in range(1, width):
        window = np.unique(window, return_inverse=True)[1] if n >= 1 << 20 or k > 2 else window
        window = window * n + ids[k : n - width + 1 + k]
    _, group, size = np.unique(window, return_inverse=True, return_counts=True)
    covered = np.zeros(n, bool)
    at = np.flatnonzero(size[group] > 1)
    for k in range(width):
        covered[at + k] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    raw = (text or "").encode()
    words = raw.split()
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = [x for x in raw.split(b"\n") if x.strip(SPACE)]
    kinds = letter_kinds()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    return (
        len(words), len(text or "") - without(SPACE), without(SYMBOLS), len(lines), len(lines) - len(set(lines)),
        repeated_words(words), int(np.count_nonzero(kinds == 2)), int(np.count_nonzero(kinds)),
    )


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")


def ledger(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more struct column of measurements and ``fail_bits``, and that column's name."""
    name = free_name(docs, "ledger")
    # Not deterministic as far as the optimizer knows: it must not copy the measuring into filters.
    measured = docs.withColumn(name, _measures.asNondeterministic()(F.col(text)))
    bits = F.lit(0)
    for i, (_, fails) in enumerate(RULES):
        cond = fails
        for m in MEASURES:
            cond = _on_field(cond, m, name)
        bits = bits + F.when(F.expr(cond), F.lit(1 << i)).otherwise(F.lit(0))
    return measured.withColumn(name, F.col(name).withField("fail_bits", bits)), name


def _on_field(condition: str, measure_name: str, struct: str) -> str:
    return " ".join(f"`{struct}`.{w}" if w == measure_name else w for w in condition.split(" "))


def passes(fail_bits: Column, policy: str) -> Column:
    """Whether no rule of the policy failed."""
    return fail_bits.bitwiseAND(F.lit(POLICIES[policy])) == 0


def accepted(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """``docs`` without those that a policy rejects."""
    measured, led = ledger(docs, text)
    return measured.where(passes(F.col(f"{led}.fail_bits"), policy)).drop(led)


def ablation(bits: DataFrame, policy: str, column: str = "fail_bits") -> DataFrame:
    """Per rule of a policy: documents it rejects, and those that only it rejects.

    Works on counts per distinct bit pattern, of which there are at most two to
    the number of rules, however many documents the ledger holds.
    """
    mask = POLICIES[policy]
    patterns = bits.groupBy(F.col(column).bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).alias("bit")) for n, b in BIT.items() if b & mask])
    return patterns.select("bits", "count", F.explode(rules).alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("rejected_alone"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failure bits, and the verdicts of the base rules and the current policy."""
    docs, led = ledger(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", f"{led}.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("fail_bits"), "base")).alias("base_failed"),
        passes(F.col("fail_bits"), "v1").alias("kept"),
        "fail_bits", "n_lines", "n_upper", "n_letters",
    )
