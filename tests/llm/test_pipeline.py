"""The stages together on a small folder of documents."""

from __future__ import annotations

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, data_root, tmp_path):
    known = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    dice = random.Random(6)
    word = lambda: "".join(dice.choices(["the", "tion", "ing", "an", "er"], k=dice.randint(1, 3)))
    passage = " ".join(word() for _ in range(60))  # made up for the test, as are the texts below
    text = " ".join(word() for _ in range(120))
    made = [
        (900001, None), (900002, " 12 "), (900003, text), (900004, text + " again"),
        (900005, " ".join(word() for _ in range(90)) + " " + passage), (900006, passage + " " + " ".join(word() for _ in range(90))),
    ]
    rows = spark.createDataFrame([(i, t, "en", "made", 0) for i, t in made], known.schema)
    known.select(rows.columns).union(rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = {r.doc_id: r for r in docs.where("doc_id > 900000").collect()}
    assert set(seen["identify_language"]) == {900003, 900004, 900005, 900006}
    assert set(seen["drop_near_copies"]) == {900003, 900005, 900006}
    assert all(passage not in r.text and r.text for r in seen["cut_repeated_passages"].values())
    assert set(seen["pack_sequences"]) == {900003, 900005, 900006}
    assert all(len(r.ids) == r.length > 1 for r in seen["pack_sequences"].values())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_stored_twice(spark):
    dice = random.Random(4)
    text = lambda: " ".join(f"w{dice.randrange(10**6)}" for _ in range(60))
    twice, unnamed, shared, other = text(), text(), text(), text()  # made up for the test
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (3, shared), (4, shared), (4, other), (None, shared)]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs = corpus_pipeline.drop_near_copies(spark, docs, "")
    expected = sorted([(1, twice), (0, unnamed), (3, shared), (4, other)])
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == expected
    docs = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == expected


def test_no_documents(spark, data_root, tmp_path):
    known = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    known.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
