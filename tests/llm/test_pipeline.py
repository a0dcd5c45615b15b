"""The corpus pipeline on small made-up documents: each stage's decisions reach the end."""

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(2)
    plain = lambda n=90: " ".join(rng.choice(["river", "stone", "of", "the", "light", "walks", "under", "old", "tree"]) + rng.choice(["", "s", "ing"]) + str(rng.randrange(99)) * (rng.random() < 0.1) for _ in range(n)) + "."
    junk = lambda: " ".join(rng.choice("ABCDEFG") * 4 + "!!" for _ in range(90))
    item, passage = plain(20), plain(70)
    texts = {i: plain() for i in range(60)} | {100 + i: junk() for i in range(40)}
    texts |= {200: texts[0], 201: f"{plain()} {item} {plain()}", 202: f"{passage}\n{plain()}", 203: f"{plain()}\n{passage}", 204: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for k, (name, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert name == "packing" or docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(range(60)) <= set(kept["quality_classifier"]) and not set(range(100, 140)) & set(kept["quality_classifier"])
    assert passage not in kept["line_dedup"][203].text and kept["line_dedup"][203].n_chars == len(kept["line_dedup"][203].text)
    # A full copy loses all its lines; of the documents left without text, one stays.
    assert kept["line_dedup"][200].text == "" and 0 in kept["near_dedup"]
    assert len({200, 204} & set(kept["near_dedup"])) == 1
    assert set(kept["near_dedup"]) - set(kept["decontamination"]) == {201}
    assert set(kept["packing"]) == set(kept["decontamination"]) >= set(range(60))
    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
