"""Found items against comparing every document with every item, over rows made up for the test."""

import pickle
import random

from extlog.llm import decontamination as dc


def test_search_finds_what_comparing_all_finds(spark, monkeypatch):
    rnd = random.Random(9)
    common, rare = ["the", "of", "and", "é", "to"], [f"word{i}" for i in range(900)]
    sentence = lambda n: " ".join(rnd.choice(common if rnd.random() < 0.4 else rare) for _ in range(n)).capitalize() + "."
    items = [(i, sentence(rnd.randrange(3, 30)) + " " + sentence(rnd.randrange(1, 20))) for i in range(60)]
    items += [(60, None), (61, ""), (62, "One"), (None, sentence(20)), (5, items[5][1])]
    docs = [None, "", "...", "one"]
    for k in range(150):
        words = sentence(rnd.randrange(300)).split()
        if k % 3:
            planted = items[rnd.randrange(60)][1].upper().split()
            for _ in range(k % 5 // 3):
                planted[rnd.randrange(len(planted))] = "other"
            at = rnd.randrange(len(words) + 1)
            words[at:at] = planted
        docs.append(" ".join(words))

    def slow(text):
        words = dc.words_of(text)
        own = {tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1)}
        for i, t in items:
            if dc.words_of(t):
                parts = [dc.shingles(w) for w in (dc.words_of(t), *dc.question_and_answer(t)) if w]
                if all(len(p & own) >= 0.8 * len(p) - 1e-9 for p in parts):
                    yield i

    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(docs)], "doc_id long, text string, item string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for size in (dc.PART_BYTES, 500):  # also with the index in many parts
        monkeypatch.setattr(dc, "PART_BYTES", size)
        got = {r.doc_id: sorted((x.item_id for x in r.found), key=str) for r in dc.with_items(table, tests, "found").collect()}
        assert got == {k: sorted(slow(t), key=str) for k, t in enumerate(docs)}
        assert sum(map(bool, got.values())) > 50
    clean = dc.without_items(table, tests)
    assert clean.columns == table.columns
    assert sorted(r.doc_id for r in clean.collect()) == [k for k, found in got.items() if not found]
    assert dc.without_items(table, tests.limit(0)).count() == len(docs)


def test_short_items_are_found():
    items = ["What is the capital of France? Paris.", "Who wrote Faust?", "Define entropy", "Name the largest moon of Saturn: Titan"]
    index = dc.Index(list(enumerate(items)))
    for i, item in enumerate(items):
        assert index.overlaps(f"Some words before it. {item} And many more words after it, as in any text.") == [(i, 1.0)]
    assert index.overlaps("Who wrote it? Faust is the capital of moon France, Titan Saturn Paris.") == []


def test_index_grows_with_its_text():
    size = lambda n: len(pickle.dumps(dc.Index([(i, " ".join(f"w{i}x{k}" for k in range(10))) for i in range(n)])))
    assert size(2000) < 5 * size(500)
