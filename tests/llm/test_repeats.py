"""Removed bytes against looking up every string, over rows made up for the test."""

import hashlib
import random
from collections import Counter

import numpy as np

from extlog.llm import repeats


def slow(texts, width):
    raws = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + width] for r in raws for i in range(len(r) - width + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - width + 1):
            if count[r[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return out


def corpus(rnd):
    noise = lambda n: "".join(rnd.choices("abcdefghij \né漢", k=n))
    shared = [noise(n) for n in (150, 390, 405, 500, 900, 2500)]
    texts = [None, "", "short", "ab" * 700, "x" * 1500, "x" * 399, shared[3], shared[3], shared[3][:399]]
    for _ in range(50):
        parts = [noise(rnd.randrange(300))]
        for _ in range(rnd.randrange(4)):
            passage = rnd.choice(shared)
            if rnd.random() < 0.5:  # a part of it, or with one letter changed
                a = rnd.randrange(len(passage))
                passage = passage[a:] if rnd.random() < 0.5 else passage[:a] + "#" + passage[a + 1 :]
            parts += [passage, noise(rnd.randrange(300))]
        texts.append("".join(parts))
    return texts


def test_removed_bytes_match_looking_up_every_string(spark, tmp_path):
    for seed in (1, 2):
        texts = corpus(random.Random(seed))
        path = tmp_path / str(seed)
        spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").write.parquet(str(path / "documents.parquet"))
        expected = slow(texts, 400)
        got = repeats.document_repeats(spark, str(path)).collect()
        assert len(got) == len(texts)
        for r in got:
            removed, spans, kept = expected[r.doc_id]
            assert (r.n_bytes, r.n_removed, r.n_spans) == (len((texts[r.doc_id] or "").encode()), removed, spans)
            assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeated_strings(docs).count() == 0


def test_a_single_string_has_two_independent_hashes():
    core, span = repeats.names(b"x" * 1000, 300, 5, 5, 5, 5, 400)
    assert core != span


def test_every_string_picks_the_first_gram_with_the_least_hash():
    rnd = random.Random(3)
    for n, width, gram in ((400, 400, 128), (3000, 400, 128), (900, 135, 128), (900, 20, 20)):
        for letters in (b"x", b"ab", bytes(range(256))):
            text = bytes(rnd.choices(letters, k=n))
            hashes = [int(h) >> 34 for h in repeats.gram_hashes(np.frombuffer(text, np.uint8), gram)]
            picked = sorted((at - back, at) for at, low, high in repeats.anchors(text, width, gram) for back in range(low, high + 1))
            assert picked == [(i, min(range(i, i + width - gram + 1), key=hashes.__getitem__)) for i in range(n - width + 1)]
