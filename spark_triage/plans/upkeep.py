"""Upkeep of a stored knowledge base: adding documents, and changing the embedding model.

Every collection records the name and the vector length of the model that made
its vectors.  Whoever adds to it or searches it has to use that model, so the
functions take the models by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_triage import config
from spark_triage.functions.text import DEFAULT_EMBEDDER
from spark_triage.operators import chunking, retrieval
from spark_triage.plans import alerts, knowledge
from spark_triage.sources import tables

#: Models by the name that collections record; None stands for the built-in one.
Models = dict[str, retrieval.EmbedFactory | None]
BUILT_IN: Models = {DEFAULT_EMBEDDER: None}


def add_documents(
    spark: SparkSession, store: str, collection: str, documents: DataFrame, models: Models = BUILT_IN
) -> None:
    """Chunk, embed and append documents (``doc_id, text``) to a stored collection.

    What the collection holds is not written again.  Chunks that it has already,
    by document and position, are left out, so a second run adds nothing."""
    collections, stored = tables.read_store(spark, store)
    found = retrieval.collection_meta(collections).where(F.col("name") == collection).first()
    if found is None:
        raise ValueError(f"{store} has no collection {collection!r}")
    rows = retrieval.embed(chunking.chunk_documents(documents), "text", model=models[found.embedder])
    _, chunks = knowledge.as_store_rows(rows.withColumn("embedder", F.lit(found.embedder)), found.collection_id, collection)
    known = stored.where(F.col("collection_id") == found.collection_id).select("id")
    tables.append_chunks(config.checkpoint(chunks.join(known, "id", "left_anti")), store)


def alert_documents(explained: DataFrame) -> DataFrame:
    """Explained alerts as documents: the evidence, a blank line and the note."""
    return explained.where("insight_text is not null").select(
        F.concat(F.lit("alerts/"), "alert_id").alias("doc_id"), F.concat_ws("\n\n", "evidence", "insight_text").alias("text")
    )


def incidents_to_knowledge_base(
    spark: SparkSession, tables_dir: str, collection: str = config.KNOWLEDGE_BASE_COLLECTION
) -> DataFrame:
    """The runbook collection after the stored alerts with a note were added to it,
    so that searches for new alerts also find similar earlier ones."""
    store = config.run_folder(spark, "store")
    rows = config.checkpoint(knowledge.knowledge_base_rows(knowledge._files(spark, tables_dir), collection))
    knowledge.replace_collection(spark, store, collection, rows)
    add_documents(spark, store, collection, alert_documents(alerts.alerts_table_scan(spark, tables_dir)))
    return knowledge.read_collection(spark, store, collection)


def trigram_counts(dim: int = 128) -> Callable[[list[str | None]], list[list[float] | None]]:
    """Model that counts the character trigrams of the lower-cased text in ``dim`` buckets;
    texts of fewer than three characters have no vector."""

    def vectors(texts: list[str | None]) -> list[list[float] | None]:
        found = []
        for text in texts:
            points = np.array([ord(c) for c in (text or "").lower()], np.int64)
            buckets = (points[:-2] + 31 * points[1:-1] + 961 * points[2:]) % dim
            found.append(np.bincount(buckets, minlength=dim).astype(float).tolist() if len(buckets) else None)
        return found

    return vectors


def change_model(spark: SparkSession, store: str, name: str, dim: int, model: retrieval.EmbedFactory | None) -> None:
    """Embed every stored chunk anew and record the model with each collection.

    Ids, texts and metadata of the chunks stay.  Each collection's new vectors are
    complete before they replace its old ones, and before its record changes."""
    collections, chunks = tables.read_store(spark, store)
    record = F.struct(F.lit(name).alias("embedder"), F.lit(dim).alias("dim"), F.get_json_object("cmetadata", "$.owner").alias("owner"))
    recorded = config.checkpoint(collections.withColumn("cmetadata", F.to_json(record)))
    vectors = retrieval.embed(chunks.drop("embedding"), "document", model=model)
    tables.write_store(recorded, config.checkpoint(vectors), store)


def search_texts(
    spark: SparkSession, store: str, questions: DataFrame, models: Models, k: int = config.RETRIEVED_CHUNKS
) -> DataFrame:
    """The ``k`` chunks nearest to each question (``query_id, collection_name, query_text``) in its collection.

    Each question is embedded with the model that its collection records; a model
    that is not given is an error."""
    collections, chunks = tables.read_store(spark, store)
    known = retrieval.collection_meta(collections)
    names = [row.embedder for row in known.select("embedder").distinct().collect()]  # one row per model
    missing = sorted(set(names) - set(models))
    if missing:
        raise ValueError(f"the collections were embedded with other models: {', '.join(missing)}")
    asked = questions.select("query_id", "query_text", "collection_name").join(
        known.withColumnRenamed("name", "collection_name"), "collection_name"
    )
    candidates, vector = retrieval.candidate_chunks(chunks, collections), F.col("embedding")
    found = None
    for name in names:
        own = retrieval.embed(asked.where(F.col("embedder") == name), "query_text", model=models[name])
        hits = retrieval.nearest(own.where(retrieval.usable_vector(vector, F.col("dim"))), candidates, k=k)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, chunk_id string, distance double")
    return found


def embedding_model_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2 nearest chunks of every request after the vector store was moved to another model."""
    store = config.run_folder(spark, "store")
    tables.write_store(*knowledge._store_tables(spark, tables_dir), store)
    change_model(spark, store, "trigrams-128", 128, trigram_counts)
    return search_texts(spark, store, knowledge._requests(spark, tables_dir), {"trigrams-128": trigram_counts})


def publish_collection(spark: SparkSession, root: str, name: str, rows: DataFrame) -> None:
    """Store a new version of a collection; readers switch to it in one step, once it is complete.

    Whoever still reads the version before it is not disturbed."""
    version = f"{root}/{uuid.uuid4().hex}"
    knowledge.replace_collection(spark, version, name, rows)
    published = spark.range(1).select(F.lit(name).alias("name"), F.lit(version).alias("path"), F.current_timestamp().alias("published"))
    published.write.mode("append").parquet(f"{root}/versions")


def published_collection(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of a collection."""
    versions = spark.read.parquet(f"{root}/versions").where(F.col("name") == name)
    newest = versions.agg(F.max_by("path", "published")).first()[0]
    return knowledge.read_collection(spark, newest, name)
