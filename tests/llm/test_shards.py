"""Shares, moves and places of sharded rows made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from extlog.llm import shards


def test_shares_follow_weights_and_moves_stay_in_the_changed_subtree(spark):
    keys = spark.range(40_000)
    small, large = shards.Node("a", 1, 0), shards.Node("b", 3, 1)
    grown = shards.Node("b", 5, 1)
    rest = shards.Node.of("other", [shards.Node("c", 2, 2), shards.Node("d", 2, 3)])
    tree = shards.Node.of("root", [small, large, rest])
    after = shards.Node.of("root", [small, grown, rest])
    rows = keys.select(shards.shard_of(F.col("id"), tree).alias("x"), shards.shard_of(F.col("id"), after).alias("y")).collect()
    share = Counter(r.x for r in rows)
    for shard, weight in ((0, 1), (1, 3), (2, 2), (3, 2)):
        assert abs(share[shard] / 40_000 - weight / 8) < 0.01
    assert {r.y for r in rows if r.x != r.y} == {1}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    key = F.col("id")
    rows = spark.range(50_000).select(shards.shard_of(key, shards.tree(24)).alias("x"), shards.shard_of(key, shards.tree(24, added=1)).alias("y")).collect()
    assert set(Counter(r.x for r in rows)) == set(range(24))
    moved = Counter(r.y for r in rows if r.x != r.y)
    assert set(moved) == {24} and abs(moved[24] / 50_000 - 1 / 25) < 0.005


def test_slots_have_no_gaps(spark, tmp_path):
    rows = [(i if i % 50 else None, None if i % 7 == 0 else "é" * (i % 11), "x") for i in range(3000)] + [(7, "same", "x")] * 200
    spark.createDataFrame(rows, "doc_id long, text string, slot string").write.parquet(str(tmp_path / "documents.parquet"))
    got = shards.document_shards(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert {(r.size, r.text_crc32) for r in got if r.doc_id == 7} >= {(12, __import__("zlib").crc32(b"same"))}
