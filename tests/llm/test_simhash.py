"""Fingerprints bit by bit, and groups against comparing all pairs, over rows made up for the test."""

import random

import xxhash

from extlog.llm import simhash


def slow_fingerprint(text):
    words = [w.lower() for w in (text or "").encode().split()]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, radius=4):
    ids = sorted(prints)
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= radius and name[b] > name[a]:
                    name[b], changed = name[a], True
    return name


def texts():
    rnd = random.Random(3)
    vocabulary = [f"wört{i}" for i in range(300)]
    base = [rnd.choices(vocabulary, k=400) for _ in range(12)]
    out = [None, "", " \t\n", "one", "ONE", "two words", "É é x y z w"]
    for words in base:
        for _ in range(6):
            copy = list(words)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(400)] = rnd.choice(vocabulary)
            out.append(" ".join(copy))
    return out


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    expected = {i: slow_fingerprint(t) for i, t, _ in rows}
    for size in (simhash.SLICE, 3):  # also with shards split into cells
        monkeypatch.setattr(simhash, "SLICE", size)
        got = simhash.near_duplicate_groups(docs).collect()
        assert {r.doc_id: r.fp % 2**64 for r in got} == expected
        assert {r.doc_id: r.component_id for r in got} == slow_groups(expected)
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(slow_groups(expected).values()))


def test_repeated_rows_and_ids_leave_one_row(spark):
    same = (None, "the same text in a row without an id", 1)
    docs = spark.createDataFrame([same, same, (3, "other words are here", 1), (3, "and entirely others there", 2)],
                                 "doc_id long, text string, row int")
    assert simhash.without_near_duplicates(docs).count() == 3
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_every_pair_within_the_radius_shares_a_mask():
    rnd = random.Random(1)
    masks = simhash.shard_masks(4)
    for _ in range(2000):
        flips = sum(1 << b for b in rnd.sample(range(64), 4))
        assert any(flips & m == 0 for m in masks)
