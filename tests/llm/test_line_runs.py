"""Deleted lines against a direct search for repeated runs, over rows made up for the test."""

import random

from extlog.llm import line_runs


def slow_remaining(texts, min_words):
    """Delete every line that lies in a run of enough words which also starts earlier."""
    docs = [None if t is None else t.split("\n") for t in texts]
    size = [[len(x.encode().split()) for x in d or ()] for d in docs]
    seen, gone = set(), set()
    for d, lines in enumerate(docs):
        for s in range(len(lines or ())):
            for e in range(s + 1, len(lines) + 1):
                if sum(size[d][s:e]) >= min_words:
                    run = tuple(lines[s:e])
                    if run in seen:
                        gone.update((d, i) for i in range(s, e))
                    seen.add(run)
    return [None if t is None else "\n".join(x for i, x in enumerate(docs[d]) if (d, i) not in gone) for d, t in enumerate(texts)]


def test_later_copies_of_runs_are_deleted(spark):
    rnd = random.Random(11)
    for min_words in (1, 5):
        lines = ["", " ", "a", "b c", "é d e", "f g h i", "six words are in this line"]
        texts = [None, "", "\n\n"] + ["\n".join(rnd.choices(lines, k=rnd.randrange(1, 14))) for _ in range(40)]
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
        got = line_runs.without_repeated_runs(docs, min_words)
        assert got.columns == docs.columns
        assert [r.text for r in sorted(got.collect())] == slow_remaining(texts, min_words)


def test_rows_without_ids_and_repeated_rows(spark):
    text = "a line of text with ten words or more in it\nshort"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, "alone " * 50_000)], "doc_id long, text string")
    got = line_runs.without_repeated_runs(docs, deleted="n").collect()
    assert sorted(r.n for r in got) == [0, 0, 1, 1] or sorted(r.n for r in got) == [0, 0, 2, 2]
    assert [r.text for r in got if r.doc_id == 4 and r.text.startswith("a line")] == [text]
    assert line_runs.without_repeated_runs(docs.limit(0)).count() == 0


def test_short_repeated_lines_are_deleted(spark):
    texts = ["Read more\nfirst text", "second text\n\nRead more", "Read more\nRead more\nthird text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(line_runs.without_repeated_runs(docs, deleted="n").collect())
    assert [(r.text, r.n) for r in got] == [("Read more\nfirst text", 0), ("second text\n", 1), ("third text", 2)]
