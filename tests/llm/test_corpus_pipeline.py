"""The stages of the corpus pipeline on documents made up for the test, with columns of their own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_words string, kept string, leaked_items string, copy_number string"


@pytest.fixture(scope="module")
def tables(spark, scratch):
    pick = random.Random(8)

    def words(n: int) -> str:
        return " ".join(f"w{pick.randrange(3000)}" for _ in range(n))

    item = words(30)
    texts = [words(100) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", "short", "same words " * 60, None, f"{words(60)} {item} {words(60)}"]
    docs = spark.createDataFrame([(n, t, "ab"[n % 2], *["mine"] * 4) for n, t in enumerate(texts)], SCHEMA)
    folder = f"{scratch}/corpus-tables"
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def test_each_stage_takes_out_what_it_should(spark, tables):
    folder, docs = tables
    stages = dict(corpus_pipeline.STAGES)

    def left_out(stage: str) -> set[int]:
        kept = stages[stage](spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.subtract(docs).isEmpty()
        return {r["doc_id"] for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()}

    assert left_out("quality rules") == {42, 43, 44}
    assert 40 in left_out("near-duplicates") and left_out("near-duplicates") <= {40, 41}
    assert left_out("benchmark decontamination") == {45}
    assert stages["source mixing"](spark, docs, folder).subtract(docs).isEmpty()
    placed = stages["sharding"](spark, docs, folder)
    assert placed.count() == docs.count() and placed.columns[:len(docs.columns)] == docs.columns


def test_the_whole_pipeline_keeps_own_columns(spark, tables, scratch):
    folder, docs = tables
    found = corpus_pipeline.run(spark, folder)
    assert found.select(docs.columns).subtract(docs).isEmpty() and not found.isEmpty()
    empty = f"{scratch}/empty-corpus"
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).isEmpty()
