"""The stages over a small table made up for the test, with rows that each stage must act on."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path):
    rnd = random.Random(12)
    text = lambda n: " ".join("".join(rnd.choices("aeioulmnrst", k=rnd.randrange(2, 9))) for _ in range(n)) + "."
    clean = [text(5000), *(text(120) for _ in range(19))]
    item, passage = text(30), text(40)
    near = clean[0].split()
    near[60] = "changed"
    texts = clean + [clean[1], " ".join(near), text(60) + " " + item + " " + text(60), text(10), None, "# " * 100, clean[2] + "\n" + passage, text(90) + "\n" + passage]
    docs = spark.createDataFrame([(i, t, "en", "made up", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, found = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        found[name] = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(20)) <= set(found["quality rules"]) and not {23, 24, 25} & set(found["quality rules"])
    assert found["line dedup"][20] == "" and found["line dedup"][27] == texts[27].split("\n")[0]
    assert 21 not in found["near-duplicates"]
    assert 22 in found["near-duplicates"] and 22 not in found["decontamination"]
    assert set(range(20)) <= set(found["decontamination"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(found["decontamination"])
