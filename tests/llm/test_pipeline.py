"""The corpus pipeline, stage by stage and as a whole. All texts and labels are
made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int"


def write(spark, folder: str, rows: list[tuple], labels: list[tuple]) -> str:
    docs = [(i, t, "en", None if t is None else len(t)) for i, t in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def texts(n: int, words: int = 80) -> list[str]:
    random.seed(3)
    return [" ".join(f"k{random.randrange(5000)}" for _ in range(words)) for _ in range(n)]


ODD = [(900, None), (901, None), (902, ""), (903, ""), (904, "one two"), (904, "one two")]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 0), (1, 0), (2, 0)], [(i, 0) for i in range(20)]], ids=len)
def test_documents_stay_when_the_labels_teach_nothing(spark, scratch_dir, labels):
    rows = [*enumerate(texts(20)), *ODD]
    folder = write(spark, scratch_dir, rows, labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.reject_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _ in rows)


def test_each_stage_keeps_odd_rows_and_the_next_one_takes_them(spark, scratch_dir):
    clean = texts(300)
    toxic = [t.replace(" k", " grumbleworth k", 1) for t in texts(400)[300:]]  # a made-up insult
    passage = texts(500)[499]
    rows = [*enumerate(clean), *enumerate(toxic, start=300)]
    rows += [(500, clean[0]), (501, clean[1] + " more"), (502, f"{passage} a b c"), (503, f"{texts(600)[599]} {passage}"), *ODD]
    folder = write(spark, scratch_dir, rows, [(i, int(i >= 300)) for i in range(400)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    left = corpus_pipeline.reject_toxic(spark, docs, folder)
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, _ in rows if not 300 <= i < 400)
    left = corpus_pipeline.keep_one_of_each_group(spark, left, folder)
    assert sorted(r.doc_id for r in left.collect()) == [*range(300), 502, 503, 900, 901, 902, 903, 904]
    left = corpus_pipeline.cut_repeated_passages(spark, left, folder)
    assert left.schema == docs.schema
    after = {r.doc_id: r for r in left.collect()}
    assert (after[900].text, after[900].n_chars, after[902].text, after[904].text) == (None, None, "", "one two")
    assert after[503].text == texts(600)[599] and after[503].n_chars == len(after[503].text)
    packed = corpus_pipeline.pack(spark, left, folder).collect()
    assert {r.doc_id for r in packed} == set(after)

    whole = corpus_pipeline.run(spark, folder).collect()
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in whole) == sorted((r.doc_id, r.start, r.ids_crc32) for r in packed)
