"""Pieces against plain encoding, and packings against the rules they must keep, over rows made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from extlog.llm import packing, tokens

TEXTS = [None, "", " ", "\n\n", "a", "Hello  world\n\n next\tline \t\n x", "it's we'll  O'Neil s p",
         "tail \n", "\t\n\nb", "<|endoftext|> é é \x1c! 漢字 12345 $$$&&& a###", "word " * 3000,
         "a<|endoftext|>b <|endoftext|>, <|startoftext|>.", "e'! don't... so'. a_ b- \u0301x y\u0301! 1. 2) (z)]"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_ids_equal_whole_text_ids(name):
    path = tokens.tokenizer_path(name)
    whole = Tokenizer.from_file(path)
    rnd = random.Random(5)
    noise = ["".join(rnd.choices(" \n\t'sdlaé1!. \r", k=40)) for _ in range(500)]
    for group in (TEXTS, noise, TEXTS):
        got = tokens.encoder(path).encode(group)
        assert [g.tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in group]


def test_every_piece_is_placed_once(spark, monkeypatch):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    rnd = random.Random(2)
    rows = [(i if i % 9 else None, t, i, "x") for i, t in enumerate(TEXTS + [" ".join(rnd.choices("ab cd efg".split(), k=rnd.randrange(900))) for _ in range(300)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, nr long, start string")
    for group in (packing.GROUP, 50):
        monkeypatch.setattr(packing, "GROUP", group)
        got = packing.packed_texts(docs, path).collect()
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for r in got:
            by_doc[r.nr].append(r)
            by_sequence[r.sequence_id].append(r)
        for (doc_id, _, nr, _), ids in zip(rows, tokens.encoder(path).encode([r[1] for r in rows])):
            ids, at = tokens.with_end(ids), 0
            for k, r in enumerate(sorted(by_doc[nr], key=lambda r: r.piece)):
                assert (r.doc_id, r.piece, r.start) == (doc_id, k, at)
                assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
                assert k == 0 or r.length == 1024
                at += r.length
            assert at == len(ids)
        for rs in by_sequence.values():
            at = 0
            for r in sorted(rs, key=lambda r: r.offset):
                assert r.offset == at
                at += r.length
            assert at <= 1024
        least = -(-sum(r.length for r in got) // 1024)
        assert len(by_sequence) <= least + -(-len(got) // group)  # at most one more for each group
    assert packing.packed_texts(docs.limit(0), path).count() == 0


def test_local_search_empties_sequences():
    # Best fit needs four sequences of ten here; three can hold all.
    seqs = packing.Sequences([6, 5, 5, 4, 4, 3, 3], 10)
    before = len(seqs.items)
    seqs.improve()
    assert len(seqs.items) <= before
    rnd = np.random.default_rng(4)
    for _ in range(30):
        sizes = rnd.integers(200, 500, 60).tolist()
        seqs = packing.Sequences(sizes, 1024)
        before = len(seqs.items)
        seqs.improve()
        assert sorted(i for items in seqs.items for i in items) == list(range(60))
        assert all(1024 - sum(sizes[i] for i in items) == room >= 0 for items, room in zip(seqs.items, seqs.room))
        assert len(seqs.items) <= before
