"""Jobs for the knowledge base: documents, chunks, vectors, the vector store
and retrieval."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_triage import config
from spark_triage.functions.text import DEFAULT_DIM, DEFAULT_EMBEDDER
from spark_triage.operators import chunkindex, chunking, retrieval
from spark_triage.sources import documents as D
from spark_triage.sources import tables

STORE_NAMESPACE = uuid.UUID("6f1f4c52-8a0e-4a53-9a57-6c4b1d2f1e10")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    config.use_utc(spark)
    return D.read_runbook_files(spark, config.table_path(tables_dir, "runbook_files"))


def document_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable runbook files as documents; unreadable ones are quarantined
    (path and reason) in a table of their own."""
    files = _files(spark, tables_dir)
    D.unreadable_files(files).write.mode("append").parquet(config.run_folder(spark, "unreadable-files"))
    return D.documents(files)


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chunks of every readable runbook file."""
    return chunking.chunk_documents(D.documents(_files(spark, tables_dir)))


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default embedding of every retrieval request's text."""
    config.use_utc(spark)
    queries = spark.read.parquet(config.table_path(tables_dir, "rag_queries")).select("query_id", "query_text")
    return retrieval.embed(queries, "query_text").select("query_id", "embedding")


def character_trigram_model(dim: int = 256) -> Callable[[], Callable[[list], list]]:
    """A stand-in for a caller's embedding model: hashed character trigrams
    of the lower-cased text, L2-normalised, computed with NumPy per batch.
    It shows the batching interface of ``retrieval.embed(model=...)``."""

    def factory():
        def run(texts):
            out = []
            for t in texts:
                if t is None:
                    out.append(None)
                    continue
                s = f"  {t.lower()} "
                v = np.zeros(dim)
                for i in range(len(s) - 2):
                    h = int.from_bytes(hashlib.blake2b(s[i : i + 3].encode("utf-8"), digest_size=4).digest(), "big")
                    v[h % dim] += 1.0
                n = np.linalg.norm(v)
                out.append((v / n if n else v).tolist())
            return out

        return run

    return factory


def embed_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of every request's text from a caller-supplied model
    (here the trigram stand-in), batched on the executors."""
    config.use_utc(spark)
    queries = spark.read.parquet(config.table_path(tables_dir, "rag_queries")).select("query_id", "query_text")
    return retrieval.embed(queries, "query_text", model=character_trigram_model()).select("query_id", "embedding")


def collection_id_for(name: str) -> str:
    """Stable id of a collection created by this library."""
    return str(uuid.uuid5(STORE_NAMESPACE, name))


def knowledge_base_rows(files: DataFrame, collection: str, model=None) -> DataFrame:
    """Chunks of the readable files with their default embedding:
    ``collection, doc_id, chunk_index, text, embedder, embedding``."""
    chunks = chunking.chunk_documents(D.documents(files))
    embedder = DEFAULT_EMBEDDER if model is None else getattr(model, "name", "caller-model")
    return retrieval.embed(chunks, "text", model=model).select(
        F.lit(collection).alias("collection"), "doc_id", "chunk_index", "text", F.lit(embedder).alias("embedder"), "embedding"
    )


def as_store_rows(rows: DataFrame, collection_id: str, name: str, owner: str = "spark-triage"):
    """(collections, chunks) rows of the store for one built collection, with
    the embedder and vector length that its rows have."""
    first = rows.agg(F.min("embedder").alias("embedder"), F.max(F.size("embedding")).alias("dim"))
    meta = F.to_json(F.struct(
        F.coalesce("embedder", F.lit(DEFAULT_EMBEDDER)).alias("embedder"),
        F.coalesce("dim", F.lit(DEFAULT_DIM)).alias("dim"),
        F.lit(owner).alias("owner"),
    ))
    coll = first.select(F.lit(collection_id).alias("collection_id"), F.lit(name).alias("name"), meta.alias("cmetadata"))
    chunks = rows.select(
        F.sha2(F.concat_ws("\u0000", F.lit(collection_id), "doc_id", F.col("chunk_index").cast("string")), 256).alias("id"),
        F.lit(collection_id).alias("collection_id"),
        "embedding",
        F.col("text").alias("document"),
        F.to_json(F.struct(F.col("doc_id").alias("source"), F.col("chunk_index").alias("chunk"))).alias("cmetadata"),
    )
    return coll, chunks


def replace_collection(spark: SparkSession, store: str, name: str, rows: DataFrame, collection_id: str | None = None) -> None:
    """Replace the chunks and metadata of collection ``name`` in ``store``;
    every other collection stays as it is.  The new vectors are written in
    full (Spark stages them) before the old partition is swapped out."""
    collections, _ = tables.read_store(spark, store)
    if collection_id is None:
        found = collections.where(F.col("name") == name).select("collection_id").limit(1).collect()
        collection_id = found[0][0] if found else collection_id_for(name)
    coll, chunks = as_store_rows(rows, collection_id, name)
    tables.write_store(coll, chunks, store)


def read_collection(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One built collection back from the store, in the build's columns."""
    rows = collection_scan_rows(*tables.read_store(spark, store))
    return rows.where(F.col("collection") == name).select(
        "collection", "doc_id", "chunk_index", "text", "embedder", "embedding"
    )


def build_knowledge_base(spark: SparkSession, tables_dir: str, collection: str = config.KNOWLEDGE_BASE_COLLECTION) -> DataFrame:
    """Load, chunk and embed the runbook files and store them as one named
    collection (only that collection is replaced); returns it read back."""
    files = _files(spark, tables_dir)
    D.unreadable_files(files).write.mode("append").parquet(config.run_folder(spark, "unreadable-files"))
    store = config.run_folder(spark, "store")
    rows = config.checkpoint(knowledge_base_rows(files, collection))
    replace_collection(spark, store, collection, rows)
    return read_collection(spark, store, collection)


def collection_scan_rows(collections: DataFrame, chunks: DataFrame) -> DataFrame:
    """One flat row per chunk of a known collection."""
    meta = retrieval.collection_meta(collections).select("collection_id", F.col("name").alias("collection"), "embedder", "dim")
    md = F.coalesce(F.from_json(F.col("cmetadata"), T.MapType(T.StringType(), T.StringType())), F.create_map().cast("map<string,string>"))
    return (
        chunks.join(meta, "collection_id")
        .withColumn("metadata", md)
        .select(
            F.col("id").alias("chunk_id"),
            "collection",
            "embedder",
            "dim",
            F.col("metadata")["source"].alias("doc_id"),
            F.when(F.col("metadata")["chunk"].rlike("^[0-9]+$"), F.col("metadata")["chunk"].try_cast("int")).alias("chunk_index"),
            F.col("document").alias("text"),
            "metadata",
            "embedding",
        )
    )


def _store_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    config.use_utc(spark)
    return (
        spark.read.schema(tables.COLLECTION_SCHEMA).parquet(config.table_path(tables_dir, "vector_collections")),
        spark.read.schema(tables.CHUNK_SCHEMA).parquet(config.table_path(tables_dir, "vector_chunks")),
    )


def collection_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored vector collections as flat rows."""
    return collection_scan_rows(*_store_tables(spark, tables_dir))


def collection_replace(spark: SparkSession, tables_dir: str, target: str = "incident-runbooks") -> DataFrame:
    """Copy the vector store, rebuild one collection from the runbook files
    and read the store back: ``collection, embedder, document, embedding``."""
    collections, chunks = _store_tables(spark, tables_dir)
    store = config.run_folder(spark, "store")
    tables.write_store(collections, chunks, store)
    rows = config.checkpoint(knowledge_base_rows(_files(spark, tables_dir), target))
    replace_collection(spark, store, target, rows)
    flat = collection_scan_rows(*tables.read_store(spark, store))
    return flat.select("collection", "embedder", F.col("text").alias("document"), "embedding")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(config.table_path(tables_dir, "rag_queries"))


def similarity_top_k(spark: SparkSession, tables_dir: str, k: int = config.RETRIEVED_CHUNKS) -> DataFrame:
    """The k stored chunks nearest to every servable request."""
    collections, chunks = _store_tables(spark, tables_dir)
    queries = retrieval.servable(_requests(spark, tables_dir), collections)
    return retrieval.nearest(queries, retrieval.candidate_chunks(chunks, collections), k=k)


def similarity_top_k_approx(
    spark: SparkSession, tables_dir: str, k: int = config.RETRIEVED_CHUNKS, index: str | None = None
) -> DataFrame:
    """The same through a stored index, which spares large collections most comparisons.

    ``index`` names one that ``chunkindex.write_index`` wrote before; otherwise it is written first."""
    collections, chunks = _store_tables(spark, tables_dir)
    if index is None:
        index = config.run_folder(spark, "chunk-index")
        chunkindex.write_index(retrieval.candidate_chunks(chunks, collections), index)
    return chunkindex.search_index(spark, retrieval.servable(_requests(spark, tables_dir), collections), index, k=k)


def retrieval_query_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be served, with the reason."""
    collections, _ = _store_tables(spark, tables_dir)
    return retrieval.request_problems(_requests(spark, tables_dir), collections)


def search_chunks(questions: DataFrame, kb: DataFrame, k: int = config.RETRIEVED_CHUNKS, key: str = "query_id", text: str = "query_text") -> DataFrame:
    """Embed free-text questions and return their k nearest knowledge-base
    chunks: ``key, rank, doc_id, chunk_index, distance``."""
    q = retrieval.embed(questions.select(key, text), text).where(retrieval.usable_vector(F.col("embedding"), DEFAULT_DIM))
    c = kb.where(retrieval.usable_vector(F.col("embedding"), DEFAULT_DIM))
    return retrieval.nearest(
        q.withColumn("_kb", F.lit(0)), c.withColumn("_kb", F.lit(0)), k=k, on=["_kb"], query_key=key, chunk_keys=["doc_id", "chunk_index"]
    )


def knowledge_base_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2 runbook chunks nearest to each request's text, by the default embedder."""
    kb = build_knowledge_base(spark, tables_dir)
    return search_chunks(_requests(spark, tables_dir), kb)
