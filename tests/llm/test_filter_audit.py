"""The diagram's steps equal applying the filters one after another to small made-up documents."""

import random
import re
from itertools import permutations

from extlog.llm import filter_audit as fa

DOCS = "doc_id long, text string, lang string, mask string, first long, part string"


def plain_failures(rows):
    """Per row the letters of the filters it fails, judged one by one."""
    found = []
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        letters = set()
        if len(words) < 200:
            letters.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            letters.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
            letters.add("C")
        if re.search(r"[#$%&*|]", text):
            letters.add("D")
        if any((t or "") == text and k < key for k, t, *_ in rows):
            letters.add("E")
        found.append(letters)
    return found


def made_up_documents():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcé", k=5))
    texts = [" ".join(word() for _ in range(rnd.choice((10, 199, 200, 260)))) for _ in range(40)]
    texts += ["so " * 300, "A" * 900, "", None, " \t\n\x0b", "\x1c".join(texts[:3]), texts[0] + " #", "word\xa0word " * 150]
    texts += rnd.choices(texts, k=60)
    return [(i, t, rnd.choice(("en", "fr", None)), "x", 0, "y") for i, t in enumerate(texts)]


def test_steps_match_filters_applied_one_by_one(spark):
    rows = made_up_documents()
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, len(rows), 2)] + [(4, None, None), (10_000, True, True)]
    labels = [(i, None if q is None else int(q), None if t is None else int(t)) for i, q, t in labels]
    masks = fa.failure_masks(spark.createDataFrame(rows, DOCS))
    got = fa.audit(masks, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    marks = {i: (q == 1, t == 1) for i, q, t in labels if q is not None}
    fails = plain_failures(rows)
    want, removed_by = {}, {}
    parts = {r[2] or "" for r in rows}
    for part in parts:
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations(fa.FILTERS):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                failing = sum(name in fails[i] for i in mine)
                left = [i for i in left if name not in fails[i]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(fails[i] == {name} for i in mine),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone), name,
                )
    assert len(got) == len(want) == 600 * len(parts)
    for r in got:
        *counts, name = want[r.part, r.filter_order, r.step]
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == counts
        assert r.shapley == removed_by[r.part, name]


def test_repeated_rows_are_no_copies_of_themselves(spark):
    rows = [(1, "same", "en"), (1, "same", "en"), (2, "same", "en"), (None, "same", "en")]
    masks = fa.failure_masks(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted((r.key is None, r.key, r["mask"] >= 16) for r in masks if r.key) == [(False, 1, False)] * 2 + [(False, 2, True)]
    assert [r["mask"] >= 16 for r in masks if r.key is None] == [True]


def test_no_documents_give_no_steps(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fa.audit(fa.failure_masks(docs), labels).collect() == []


def test_very_long_text():
    assert fa.text_failures("word " * 2_000_000) == 0b0010
    assert fa.text_failures("#" * 5_000_000) == 0b1001


def test_exchanges_visit_every_order_once():
    order, seen = list("ABCDE"), {"ABCDE"}
    for level in fa.neighbour_exchanges(5):
        order[level], order[level + 1] = order[level + 1], order[level]
        seen.add("".join(order))
    assert len(seen) == 120 == sum(1 for _ in fa.neighbour_exchanges(5)) + 1
