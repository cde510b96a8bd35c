"""Jobs that turn retrieval results and alerts into prompts and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_triage import config
from spark_triage.functions.text import alert_key
from spark_triage.operators import explain, retrieval
from spark_triage.plans import knowledge
from spark_triage.plans import logs as log_plans
from spark_triage.sources import tables


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    config.use_utc(spark)
    return spark.read.parquet(config.table_path(tables_dir, "rag_queries"))


def context_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the texts of its retrieved chunks as one context."""
    requests = _requests(spark, tables_dir)
    _, chunks = knowledge._store_tables(spark, tables_dir)
    hits = knowledge.similarity_top_k(spark, tables_dir).join(
        chunks.select(F.col("id").alias("chunk_id"), "document"), "chunk_id", "left"
    )
    ctx = retrieval.context_text(hits, "query_id")
    return requests.select("query_id").join(ctx, "query_id", "left").select(
        "query_id", F.coalesce("context", F.lit("")).alias("context")
    )


def prompt_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model prompt of every request: its log sample and its context."""
    requests = _requests(spark, tables_dir).select("query_id", "query_text")
    joined = requests.join(context_attach(spark, tables_dir), "query_id", "left")
    return explain.render_prompt(joined, logs="query_text").select("query_id", "prompt")


def generate_insight(spark: SparkSession, tables_dir: str, model: explain.ModelFactory = explain.extractive_model) -> DataFrame:
    """Every prompt sent to the model; the answers are checkpointed so that a
    later use does not call the model again."""
    answers = explain.generate(prompt_render(spark, tables_dir), model=model, keep=["query_id"])
    config.shared_root(spark)
    return config.checkpoint(answers)


def spike_prompts(spikes: DataFrame, kb: DataFrame, key: str = "window_start") -> DataFrame:
    """For spikes with evidence (one row per ``key``): the retrieved context
    and the prompt, added to the spike columns."""
    hits = knowledge.search_chunks(spikes, kb, key=key, text="evidence").join(
        kb.select("doc_id", "chunk_index", F.col("text").alias("document")), ["doc_id", "chunk_index"], "left"
    )
    ctx = retrieval.context_text(hits, key)
    with_ctx = spikes.join(ctx, key, "left").withColumn("context", F.coalesce("context", F.lit("")))
    return explain.render_prompt(with_ctx)


def alert_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence, runbook context and prompt for every error spike."""
    spikes = config.checkpoint(log_plans.error_spike_windows(spark, tables_dir))
    kb = config.checkpoint(knowledge.build_knowledge_base(spark, tables_dir))
    return spike_prompts(spikes, kb).select("window_start", "evidence", "context", "prompt")


def explain_new_alerts(
    spark: SparkSession,
    spikes: DataFrame,
    kb: DataFrame,
    alerts_path: str,
    model: explain.ModelFactory = explain.extractive_model,
) -> DataFrame:
    """Explain and store the spikes whose alert is not stored yet.

    Stored ids are removed before any prompt is built, so re-running calls no
    model.  Answers are checkpointed before the append, so the model is
    called once per alert even if the write is retried.  Returns the rows
    this run appended."""
    keyed = spikes.withColumn("alert_id", alert_key(config.ALERT_KEY_PREFIX, F.col("window_start")))
    fresh = keyed.join(tables.read_alerts(spark, alerts_path).select("alert_id"), "alert_id", "left_anti")
    prompts = spike_prompts(fresh, kb)
    keep = ["alert_id", "window_end", "total_count", "error_count", "error_rate", "evidence"]
    answers = config.checkpoint(explain.generate(prompts, model=model, keep=keep))
    rows = answers.select(
        "alert_id",
        F.col("window_end").alias("alert_time"),
        "total_count",
        "error_count",
        "error_rate",
        "evidence",
        "insight_text",
        "error",
    )
    stamp = tables.append_alerts(spark, rows, alerts_path)
    return tables.read_alerts(spark, alerts_path).where(F.col("created_at") == F.lit(stamp).cast("timestamp"))


def explain_alerts(spark: SparkSession, tables_dir: str, model: explain.ModelFactory = explain.extractive_model) -> DataFrame:
    """For each new error spike: evidence, runbook context, a model note, and
    one stored alert row.  A second run adds nothing and calls no model."""
    path = log_plans._alert_table_copy(spark, tables_dir)
    spikes = config.checkpoint(log_plans.error_spike_windows(spark, tables_dir))
    kb = config.checkpoint(knowledge.build_knowledge_base(spark, tables_dir))
    return explain_new_alerts(spark, spikes, kb, path, model)
