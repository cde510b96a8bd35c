"""The prompt jobs against plain Python over the stored tables."""

from __future__ import annotations

from spark_triage import config
from spark_triage.operators import explain
from spark_triage.plans import explain as jobs
from spark_triage.plans import knowledge


def test_context_prompt_and_note_of_every_request(spark, sf001):
    _, chunks = knowledge._store_tables(spark, sf001)
    texts = {r.id: r.document for r in chunks.collect()}
    found: dict[int, list[str]] = {}
    for hit in sorted(knowledge.similarity_top_k(spark, sf001).collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(hit.query_id, []).append(texts[hit.chunk_id] or "")
    requests = {r.query_id: r.query_text for r in knowledge._requests(spark, sf001).collect()}
    contexts = {i: "\n\n".join(found.get(i, [])) for i in requests}
    assert {r.query_id: r.context for r in jobs.context_attach(spark, sf001).collect()} == contexts

    before, between, after = config.PROMPT_TEMPLATE.replace("{error_logs}", "{context}").split("{context}")
    prompts = {i: before + (text or "") + between + contexts[i] + after for i, text in requests.items()}
    assert {r.query_id: r.prompt for r in jobs.prompt_render(spark, sf001).collect()} == prompts

    answer = explain.extractive_model()
    notes = {r.query_id: (r.insight_text, r.error) for r in jobs.generate_insight(spark, sf001).collect()}
    assert notes == {i: (answer([prompt])[0], None) for i, prompt in prompts.items()}


def unavailable_model():
    raise ConnectionError("no model server")  # made up for the test


def test_a_model_that_cannot_be_built_is_an_error_of_each_row(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "n int, prompt string")
    rows = explain.generate(table, model=unavailable_model, keep=["n"]).collect()
    assert sorted((r.n, r.insight_text, r.error) for r in rows) == [(n, None, "ConnectionError: no model server") for n in (1, 2)]
