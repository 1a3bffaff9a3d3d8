"""Round trips through the token store, over rows made up for the test."""

import random
import zlib

import numpy as np

from extlog.llm import token_store, tokens


def test_every_id_and_slice_is_read_back():
    rnd = np.random.default_rng(1)
    cases = [np.zeros(0, np.uint32), np.array([0], np.uint32), np.full(2000, 255, np.uint32), np.array([2**32 - 1] * 3, np.uint32),
             rnd.integers(0, 49408, 5000).astype(np.uint32), (2 ** rnd.uniform(0, 32, 3000)).astype(np.uint32)]
    for ids in cases:
        segment = token_store.Segment(token_store.encode_ids(ids))
        assert len(segment) == len(ids)
        assert [segment[i] for i in range(len(ids))] == ids.tolist()
        for _ in range(50):
            a, b = sorted(rnd.integers(0, len(ids) + 1, 2).tolist())
            assert segment.slice(a, b).tolist() == ids[a:b].tolist()


def test_documents_in_order_with_all_their_ids(spark):
    rnd = random.Random(7)
    rows = [(i, " ".join(rnd.choices(["é", "Word", "x1!", "\n", "longer"], k=rnd.randrange(60))), "s") for i in range(1200)]
    rows += [(None, "row without an id", "s"), (5000, None, "s"), (5001, "", "s"), (5001, "again", "s"), (5002, "long " * 30000, "s")]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    path = tokens.tokenizer_path("word_bpe_49k.json")
    got = sorted(token_store.stored_documents(token_store.write_store(docs, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)
    whole = {}
    for (doc_id, text, _), ids in zip(rows, tokens.encoder(path).encode([r[1] for r in rows])):
        ids = tokens.with_end(ids)
        whole.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids)))
    at = 0
    for r in got:
        assert r.start == at
        assert (r.n_tokens, r.ids_crc32) in whole[r.doc_id]
        at += r.n_tokens
    empty = token_store.write_store(docs.limit(0), path)
    assert token_store.stored_documents(empty).count() == 0
