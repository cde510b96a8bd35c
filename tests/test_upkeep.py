"""Adding to a stored collection, and moving a store to another embedding model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_triage.functions.text import DEFAULT_EMBEDDER
from spark_triage.plans import alerts, knowledge, upkeep


def test_alerts_join_the_runbook_chunks(spark, sf001):
    runbook = knowledge.build_knowledge_base(spark, sf001)
    whole = upkeep.incidents_to_knowledge_base(spark, sf001).cache()
    added = F.col("doc_id").startswith("alerts/")
    assert whole.where(~added).exceptAll(runbook).count() == runbook.exceptAll(whole.where(~added)).count() == 0
    texts = {f"alerts/{r.alert_id}": "\n\n".join(t for t in (r.evidence, r.insight_text) if t is not None)
             for r in alerts.alerts_table_scan(spark, sf001).collect() if r.insight_text is not None}
    firsts = {r.doc_id: r.text for r in whole.where(added & (F.col("chunk_index") == 0)).collect()}
    assert set(firsts) == {name for name, text in texts.items() if text.strip()}
    assert all(texts[name].strip().startswith(text) for name, text in firsts.items())


def test_a_second_run_adds_nothing(spark, tmp_path):
    store = str(tmp_path)
    rows = spark.createDataFrame([("c", "a.md", 0, "disk full", DEFAULT_EMBEDDER, [1.0] * 64)], "collection string, doc_id string, chunk_index int, text string, embedder string, embedding array<float>")
    knowledge.replace_collection(spark, store, "c", rows)
    documents = spark.createDataFrame([("x", "disk full"), ("y", "disk full"), ("z", None)], "doc_id string, text string")
    for _ in range(2):
        upkeep.add_documents(spark, store, "c", documents)
        assert sorted(r.doc_id for r in knowledge.read_collection(spark, store, "c").collect()) == ["a.md", "x", "y"]
    with pytest.raises(ValueError, match="no collection"):
        upkeep.add_documents(spark, store, "other", documents)


def trigrams(text):
    vector = np.zeros(128)
    points = [ord(c) for c in (text or "").lower()]
    for a, b, c in zip(points, points[1:], points[2:]):
        vector[(a + 31 * b + 961 * c) % 128] += 1
    return vector


def test_search_uses_the_recorded_model(spark, odd):
    found = upkeep.embedding_model_change(spark, odd)
    got = {(r.query_id, r.rank): r for r in found.collect()}
    collections, chunks = knowledge._store_tables(spark, odd)
    names = {r.collection_id: r.name for r in collections.collect()}
    stored = [(names.get(r.collection_id), r.id, trigrams(r.document)) for r in chunks.collect()]
    expected = 0
    for query in knowledge._requests(spark, odd).orderBy("query_id").limit(60).collect():
        asked = trigrams(query.query_text)
        near = sorted(
            (1 - v @ asked / np.linalg.norm(v) / np.linalg.norm(asked), i)
            for name, i, v in stored if name == query.collection_name and v.any() and asked.any()
        )
        for rank, (distance, _) in enumerate(near[:2], 1):
            assert got[query.query_id, rank].distance == pytest.approx(distance, abs=1e-9)
            expected += 1
        assert (query.query_id, len(near[:2]) + 1) not in got
    assert expected > 20


def test_a_missing_model_is_an_error(spark, odd, tmp_path):
    upkeep.tables.write_store(*knowledge._store_tables(spark, odd), str(tmp_path))
    with pytest.raises(ValueError, match="other models"):
        upkeep.search_texts(spark, str(tmp_path), knowledge._requests(spark, odd), {"unheard-of": None})
