"""Chunking, embedding, nearest-chunk search and the vector store."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_triage.functions.text import hashed_terms
from spark_triage.operators import chunkindex, chunking, explain, retrieval
from spark_triage.plans import knowledge
from spark_triage.sources import documents, tables


# ---------------------------------------------------------------- chunking


@pytest.mark.parametrize("text", [None, "", "   \n\n  "])
def test_blank_text_has_no_chunks(text):
    assert chunking.split_text(text) == []


def test_small_cases():
    assert chunking.split_text("aa bb cc dd", 6, 3) == ["aa bb", "bb cc", "cc dd"]
    assert chunking.split_text("abcdefghij", 4, 1) == ["abcd", "defg", "ghij"]


def test_runbook_shaped_document():
    sizes = [46, 95, 3, 470, 3, 483, 3, 522]
    paragraphs = [("w" * (n - 1) + ".") if n > 3 else "---" for n in sizes]
    text = "\n\n".join(paragraphs)
    assert [len(c) for c in chunking.split_text(text, 1000, 100)] == [625, 493, 527]


def test_long_token_is_cut_by_characters():
    chunks = chunking.split_text("a" * 2500 + " end", 1000, 100)
    assert [len(c) for c in chunks] == [1000, 1000, 700, 3]


words = st.text(alphabet=st.sampled_from(list("ab é\n")), min_size=0, max_size=60)


@settings(max_examples=150, deadline=None)
@given(st.lists(words, max_size=40).map(lambda ws: "".join(ws)), st.integers(5, 40), st.integers(0, 4))
def test_chunks_respect_size_keep_order_and_lose_no_text(text, size, overlap):
    chunks = chunking.split_text(text, size, overlap)
    assert all(0 < len(c) <= size for c in chunks)
    assert all(c == c.strip() for c in chunks)
    # Every non-space character survives, in order, once overlaps are removed.
    squeezed = re.sub(r"\s", "", text)
    joined = "".join(re.sub(r"\s", "", c) for c in chunks)
    pos = 0
    for ch in squeezed:
        found = joined.find(ch, pos)
        assert found >= 0
        pos = found + 1


def test_chunk_documents_numbers_chunks_per_document(spark):
    docs = spark.createDataFrame([("d1", "aa bb cc dd"), ("d2", ""), ("d3", None)], "doc_id string, text string")
    rows = chunking.chunk_documents(docs, 6, 3).orderBy("chunk_index").collect()
    assert [(r.doc_id, r.chunk_index, r.text) for r in rows] == [("d1", 0, "aa bb"), ("d1", 1, "bb cc"), ("d1", 2, "cc dd")]


# ---------------------------------------------------------------- documents


def test_documents_normalise_line_ends_and_keep_bom(spark):
    # Made-up files for the test: CRLF and CR line ends after a byte-order
    # mark, no content, Latin-1 bytes, and blank text.
    files = spark.createDataFrame(
        [("a.md", bytearray("﻿x\r\ny\rz".encode())), ("b.md", None), ("c.md", bytearray(b"caf\xe9")), ("d.md", bytearray(b"  "))],
        "path string, content binary",
    )
    docs = {r.doc_id: (r.text, r.n_chars) for r in documents.documents(files).collect()}
    assert docs == {"a.md": ("﻿x\ny\nz", 6), "d.md": ("  ", 2)}
    bad = {r.path: r.reason for r in documents.unreadable_files(files).collect()}
    assert bad == {"b.md": "null_content", "c.md": "not_utf8"}


# ---------------------------------------------------------------- embedding


def python_embedding(text: str, dim: int = 64) -> list[float]:
    v = [0.0] * dim
    for tok in re.findall(r"[^\W_]+", text.lower()):
        v[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % dim] += 1.0
    return v


def test_embedding_matches_a_python_version_and_ignores_case_and_order(spark):
    texts = ["Gateway timeout: cardhub-2 gave NO answer within 30s", "answer no GAVE within 30s cardhub-2 gateway timeout", "", "!!"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = [r.e for r in df.select(hashed_terms(F.col("t")).alias("e")).collect()]
    assert got[0] == python_embedding(texts[0]) == got[1]
    assert got[2] == [0.0] * 64 and got[3] == [0.0] * 64 and got[4] is None


# ---------------------------------------------------------------- search


def brute_force(queries, chunks, k):
    out = {}
    for qid, coll, qv in queries:
        q = np.asarray(qv, dtype=np.float64)
        cands = []
        for cid, ccoll, cv in chunks:
            if ccoll != coll:
                continue
            c = np.asarray(cv, dtype=np.float64)
            d = 1.0 - float(np.dot(q, c)) / (np.linalg.norm(q) * np.linalg.norm(c))
            cands.append((d, cid))
        out[qid] = sorted(cands)[:k]
    return out


def test_nearest_equals_brute_force_with_ties_and_blocks(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8)).astype(np.float32)
    chunks = [(f"c{i:03d}", "a" if i < 40 else "b", base[i].tolist()) for i in range(60)]
    chunks += [("c900", "a", base[0].tolist()), ("c901", "a", base[0].tolist())]  # identical vectors
    queries = [(i, "a" if i % 3 else "b", rng.normal(size=8).astype(np.float32).tolist()) for i in range(25)]
    queries.append((99, "a", base[0].tolist()))
    qdf = spark.createDataFrame(queries, "query_id long, collection_id string, embedding array<float>")
    cdf = spark.createDataFrame(chunks, "chunk_id string, collection_id string, embedding array<float>")
    want = brute_force(queries, chunks, 3)
    for per_block in (1000, 7):
        got = {}
        for r in retrieval.nearest(qdf, cdf, k=3, chunks_per_block=per_block, queries_per_block=4).collect():
            got.setdefault(r.query_id, []).append((r.rank, r.distance, r.chunk_id))
        for qid, exp in want.items():
            ranked = sorted(got[qid])
            assert [c for _, _, c in ranked] == [c for _, c in exp]
            assert all(abs(d - e) < 1e-9 for (_, d, _), (e, _) in zip(ranked, exp))
    assert [c for _, _, c in sorted(got[99])] == ["c000", "c900", "c901"]


def test_index_search_equals_exact_search(spark, tmp_path):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 16))
    vecs = np.concatenate([c + 0.2 * rng.normal(size=(50, 16)) for c in centers]).astype(np.float32)
    chunks = [(f"c{i:03d}", "big" if i % 9 else "small", v.tolist()) for i, v in enumerate(vecs)] + [("s1", "short", [1.0, 2.0]), ("s0", "short", [2.0, 4.0])]
    queries = [(i, "big" if i % 4 else "small", (centers[i % 6] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(30)]
    queries += [(90, "short", [1.0, 1.0]), (91, "none", [1.0, 1.0])]
    qdf = spark.createDataFrame(queries, "query_id long, collection_id string, embedding array<float>")
    cdf = spark.createDataFrame(chunks, "chunk_id string, collection_id string, embedding array<float>")
    chunkindex.write_index(cdf, str(tmp_path))
    for k in (1, 2, 60):  # one index for several searches; the small collection has fewer than 60
        exact = sorted((r.query_id, r.rank, r.chunk_id) for r in retrieval.nearest(qdf, cdf, k=k).collect())
        assert sorted((r.query_id, r.rank, r.chunk_id) for r in chunkindex.search_index(spark, qdf, str(tmp_path), k=k).collect()) == exact


def test_index_search_sends_a_query_to_few_shelves():
    centres = np.random.default_rng(3).normal(size=(400, 16))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    choose = chunkindex._visits(centres, np.full(400, 3.0), chunkindex._shelves(centres), 2)
    asked = pd.DataFrame({"query_id": range(1000), "embedding": list(np.tile(centres[:10], (100, 1)))})
    assert all(len(part) <= 2 * 500 for part in choose([asked]))
    everywhere = list(choose([asked.assign(kth=1.0)]))  # no list can be ruled out
    assert max(map(len, everywhere)) <= 20 * 500
    assert set(pd.concat(everywhere).groupby("query_id")["shelf"].nunique()) == {len(set(chunkindex._shelves(centres)))}


def test_a_block_of_many_queries_needs_little_memory(spark):
    dice = np.random.default_rng(2)
    schema = T.StructType.fromDDL("query_id long, chunk_id string, distance double")
    topk = retrieval._block_topk(2, "query_id", ["chunk_id"], "_qv", "_cv", schema)
    asked = pd.DataFrame({"query_id": range(1000), "_qv": list(dice.normal(size=(1000, 8)))})
    chunks = pd.DataFrame({"chunk_id": [f"c{i}" for i in range(10_000)], "_cv": list(dice.normal(size=(10_000, 8)))})
    tracemalloc.start()
    try:
        assert len(topk(asked, chunks)) == 2000
        assert tracemalloc.get_traced_memory()[1] < 20_000_000  # all distances would take 80 MB
    finally:
        tracemalloc.stop()


def test_stored_collections_through_the_index(spark, sf001):
    exact = {(r.query_id, r.rank): r.distance for r in knowledge.similarity_top_k(spark, sf001).collect()}
    found = {(r.query_id, r.rank): r.distance for r in knowledge.similarity_top_k_approx(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[key] - exact[key]) < 1e-9 for key in exact)


def test_matching_runbook_ranks_first_and_unrelated_still_returns_two(spark):
    # Made-up runbook passages for the test.
    kb = spark.createDataFrame(
        [
            ("gateway", 0, "Gateway timeout calling the card processor. Route payments to the backup processor."),
            ("pool", 0, "Database connection pool exhausted. Raise the pool size and restart the workers."),
            ("token", 0, "Expired credential rejected at login. Rotate the credential and redeploy."),
        ],
        "doc_id string, chunk_index int, text string",
    )
    kb = retrieval.embed(kb, "text")
    questions = spark.createDataFrame(
        [(1, "gateway timeout"), (2, "connection pool exhausted"), (3, "expired credential"), (4, "shelf empty"), (5, "!!!")],
        "query_id long, query_text string",
    )
    hits = knowledge.search_chunks(questions, kb, k=2).collect()
    first = {r.query_id: r.doc_id for r in hits if r.rank == 1}
    assert first[1] == "gateway" and first[2] == "pool" and first[3] == "token"
    assert 5 not in first
    big = knowledge.search_chunks(questions, kb, k=10).where("query_id = 1").count()
    assert big == 3


def test_request_checks(spark):
    colls = spark.createDataFrame(
        [("c1", "kb", '{"embedder": "e64", "dim": 2}'), ("c2", "Kb", '{"embedder": "e64", "dim": 2}')],
        "collection_id string, name string, cmetadata string",
    )
    reqs = spark.createDataFrame(
        [(1, "nope", "e64", [1.0, 0.0]), (2, "kb", "other", [1.0, 0.0]), (3, "kb", "e64", None), (4, "kb", "e64", [1.0]),
         (5, "kb", "e64", [0.0, 0.0]), (6, "Kb", "e64", [0.0, 1.0])],
        "query_id long, collection_name string, embedder string, embedding array<float>",
    )
    got = {r.query_id: r.reason for r in retrieval.request_problems(reqs, colls).collect()}
    assert got == {1: "unknown_collection", 2: "embedder_mismatch", 3: "no_vector", 4: "wrong_length", 5: "zero_vector"}


# ---------------------------------------------------------------- store


def test_collection_replace_keeps_other_collections(spark, sf001):
    before = knowledge.collection_scan(spark, sf001)
    others_before = before.where(F.col("collection") != "incident-runbooks").select("collection", "embedder", F.col("text").alias("document"), "embedding")
    after = knowledge.collection_replace(spark, sf001)
    others_after = after.where(F.col("collection") != "incident-runbooks")
    from collections import Counter

    key = lambda rows: Counter((r.collection, r.embedder, r.document, None if r.embedding is None else tuple(r.embedding)) for r in rows)
    assert key(others_before.collect()) == key(others_after.collect())
    target = after.where(F.col("collection") == "incident-runbooks")
    assert target.count() == knowledge.chunk_documents(spark, sf001).count()
    assert {r.embedder for r in target.select("embedder").distinct().collect()} == {"hashed-terms-64"}


def test_rebuild_gives_same_rows(spark, sf001):
    a = knowledge.build_knowledge_base(spark, sf001)
    b = knowledge.build_knowledge_base(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


# ---------------------------------------------------------------- generation


def flaky_model():
    def run(prompts):
        if any("FAIL" in p for p in prompts):
            raise RuntimeError("model unavailable")
        return [f"note {len(p)}" for p in prompts]

    return run


def test_a_failed_call_keeps_the_row_with_an_error(spark):
    df = spark.createDataFrame([(i, "ok" if i != 3 else "please FAIL") for i in range(7)], "query_id long, prompt string")
    out = {r.query_id: (r.insight_text, r.error) for r in explain.generate(df, model=flaky_model, keep=["query_id"]).collect()}
    assert len(out) == 7
    assert out[3][0] is None and "model unavailable" in out[3][1]
    assert all(t is not None and e is None for q, (t, e) in out.items() if q != 3)


def test_alert_store_appends_once(spark, tmp_path):
    path = str(tmp_path / "alerts")
    new = spark.createDataFrame([("a", None), ("b", None), ("a", None)], "alert_id string, evidence string")
    tables.append_alerts(spark, new, path)
    tables.append_alerts(spark, new, path)
    assert sorted(r.alert_id for r in tables.read_alerts(spark, path).collect()) == ["a", "b"]


def test_rebuild_without_chunks_and_with_another_model(spark, tmp_path):
    from spark_triage.plans import knowledge

    rows = spark.sql("select 'kb' collection, 'd' doc_id, 0 chunk_index, 'text' text, 'own-model' embedder, array(1f, 2f) embedding")
    knowledge.replace_collection(spark, str(tmp_path), "kb", rows)
    found = knowledge.read_collection(spark, str(tmp_path), "kb").collect()
    assert [(r.text, r.embedder) for r in found] == [("text", "own-model")]
    knowledge.replace_collection(spark, str(tmp_path), "kb", rows.limit(0))
    assert knowledge.read_collection(spark, str(tmp_path), "kb").count() == 0
