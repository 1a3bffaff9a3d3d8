"""Measurements against counting directly, and policies against their rules, over rows made up for the test."""

import random
import re

from pyspark.sql import functions as F

from extlog.llm import quality


def slow(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_measurements_and_verdicts(spark, tmp_path):
    rnd = random.Random(6)
    texts = [None, "", "a a a a a", "x y \x1c z\x85", "one", "#$ é|漢 <>&"]
    texts += ["".join(rnd.choices(["a ", "b\n", "cé\t", "# ", "\n", "\x0b", "UP "], k=rnd.randrange(150))) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ledger string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in quality.document_quality(spark, str(tmp_path)).collect():
        words, chars, symbols, dup, repeated = slow(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (words, chars, symbols, dup, repeated)
        assert r.base_failed == (words < 50 or 100 * repeated > 50 * words)
        assert not (r.kept and r.base_failed)


def test_ablation_counts_what_each_rule_rejects(spark):
    few, caps = quality.BIT["few_words"], quality.BIT["capitals"]
    bits = spark.createDataFrame([(b,) for b in [0, few, few, few | caps, caps]], "fail_bits int")
    got = {r.rule: (r.rejected, r.rejected_alone) for r in quality.ablation(bits, "v1").collect()}
    assert got["few_words"] == (3, 2) and got["capitals"] == (2, 1) and got["symbols"] == (0, 0)
    assert [quality.passes(F.lit(few | caps), p) is not None for p in quality.POLICIES]


def test_capitals_are_compared_with_letters_of_every_script(spark):
    clean = ["NATO: мы долго шли вдоль тихой реки", "USA: ο ήλιος έδυε πίσω από το βουνό", "UN: كان الطريق طويلا بين الجبال", "A storm came over the hills"]
    loud = ["МЫ ДОЛГО ШЛИ вдоль РЕКИ", "A STORM CAME over THE HILLS"]
    docs = spark.createDataFrame([(t,) for t in clean + loud], "text string")
    measured, led = quality.ledger(docs)
    failed = measured.where(F.col(f"{led}.fail_bits").bitwiseAND(F.lit(quality.BIT["capitals"])) != 0)
    assert {r.text for r in failed.collect()} == set(loud)
