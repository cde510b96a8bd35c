"""Embedding and nearest-chunk search.

Exact search compares every query with every candidate chunk of its
collection, but never as rows of pairs: chunks and queries are cut into
blocks of bounded size (per collection, from their counts), every
(query block, chunk block) pair meets once in a cogrouped pandas task, the
distances are computed there with NumPy, and only each query's best ``k``
of that block leave the task.  A final per-query top-k, which Spark limits
before its shuffle, combines the blocks.  No task holds more than one block
of each side, however large a collection is.

For collections too large for that, ``chunkindex`` stores an index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_triage import config
from spark_triage.functions.text import DEFAULT_DIM, DEFAULT_EMBEDDER, hashed_terms

COLLECTION_META = T.StructType([T.StructField("embedder", T.StringType()), T.StructField("dim", T.IntegerType())])

# A model factory is called once per task and returns a function from a
# batch of texts to a list of vectors (or None for no vector).
EmbedFactory = Callable[[], Callable[[list[str | None]], list[list[float] | None]]]


def embed(df: DataFrame, text: str = "text", out: str = "embedding", model: EmbedFactory | None = None) -> DataFrame:
    """Add the embedding of ``text``.  Without a model this is the built-in
    hashed-terms embedder, computed in JVM expressions; with a model factory
    the texts go to the model in Arrow batches on the executors."""
    if model is None:
        return df.withColumn(out, hashed_terms(F.col(text)))
    config.ship_package(df.sparkSession)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = model()
        for texts in batches:
            values = [None if t is None or (isinstance(t, float) and np.isnan(t)) else t for t in texts.tolist()]
            yield pd.Series([None if v is None else [float(x) for x in v] for v in fn(values)])

    return df.withColumn(out, vectors(F.col(text)))


def usable_vector(vec: Column, dim: Column | int) -> Column:
    """Non-null, exactly ``dim`` elements, not all zero."""
    dim_col = dim if isinstance(dim, Column) else F.lit(dim)
    return F.coalesce(
        vec.isNotNull() & (F.size(vec) == dim_col) & F.exists(vec, lambda x: x != 0), F.lit(False)
    )


def collection_meta(collections: DataFrame) -> DataFrame:
    """Collections with ``embedder`` and ``dim`` read from their JSON metadata."""
    meta = F.from_json(F.col("cmetadata"), COLLECTION_META)
    return collections.select("collection_id", "name", meta["embedder"].alias("embedder"), meta["dim"].alias("dim"))


_AT_ONCE = 50  # queries


def _block_topk(k: int, query_key: str, chunk_keys: list[str], qvec: str, cvec: str, out_schema: T.StructType):
    names = out_schema.fieldNames()

    def topk(queries: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or chunks.empty:
            return pd.DataFrame({n: pd.Series(dtype=object) for n in names})
        Q = np.stack([np.asarray(v, dtype=np.float64) for v in queries[qvec]])
        C = np.stack([np.asarray(v, dtype=np.float64) for v in chunks[cvec]])
        qn = np.sqrt((Q * Q).sum(axis=1))
        cn = np.sqrt((C * C).sum(axis=1))
        keep = cn > 0
        if not keep.any():
            return pd.DataFrame({n: pd.Series(dtype=object) for n in names})
        C, cn = C[keep], cn[keep]
        keys = chunks.loc[keep, chunk_keys].reset_index(drop=True)
        key_tuples = list(keys.itertuples(index=False, name=None))
        C_unit = C / cn[:, None]
        kk = min(k, C.shape[0])
        rows = []
        for i in range(Q.shape[0]):
            if i % _AT_ONCE == 0:  # not all distances of the block are held at the same time
                rough = Q[i : i + _AT_ONCE] @ C_unit.T
            if qn[i] == 0:
                continue
            d = 1.0 - rough[i % _AT_ONCE] / qn[i]
            cut = np.partition(d, kk - 1)[kk - 1]
            cand = np.nonzero(d <= cut + 1e-9)[0]
            # Exact distances for the candidates, summed row by row so that
            # equal vectors always give equal distances.
            exact = 1.0 - (C[cand] * Q[i]).sum(axis=1) / (qn[i] * cn[cand])
            order = sorted(range(len(cand)), key=lambda j: (exact[j], key_tuples[cand[j]]))[:kk]
            qid = queries[query_key].iloc[i]
            for j in order:
                rows.append((qid, *key_tuples[cand[j]], float(exact[j])))
        return pd.DataFrame(rows, columns=names)

    return topk


def nearest(
    queries: DataFrame,
    chunks: DataFrame,
    k: int = config.RETRIEVED_CHUNKS,
    on: list[str] | None = None,
    query_key: str = "query_id",
    chunk_keys: list[str] | None = None,
    query_vector: str = "embedding",
    chunk_vector: str = "embedding",
    chunks_per_block: int = 20000,
    queries_per_block: int = 2000,
) -> DataFrame:
    """The ``k`` chunks nearest to each query by cosine distance, ties broken
    by ``chunk_keys``: ``query_key, rank, *chunk_keys, distance``.

    Queries and chunks meet only within equal ``on`` values (the collection).
    Vectors must be usable (see ``usable_vector``); zero vectors are skipped.
    """
    on = on or ["collection_id"]
    chunk_keys = chunk_keys or ["chunk_id"]
    config.ship_package(queries.sparkSession)
    q = queries.select(*on, query_key, F.col(query_vector).alias("_qv"))
    c = chunks.select(*on, *chunk_keys, F.col(chunk_vector).alias("_cv"))
    sizes = (
        c.groupBy(*on)
        .agg(F.count(F.lit(1)).alias("_nc"))
        .join(q.groupBy(*on).agg(F.count(F.lit(1)).alias("_nq")), on)
        .select(
            *on,
            F.ceil(F.col("_nc") / chunks_per_block).cast("int").alias("_cblocks"),
            F.ceil(F.col("_nq") / queries_per_block).cast("int").alias("_qblocks"),
        )
    )
    qb = (
        q.join(sizes, on)
        .withColumn("_qb", F.pmod(F.xxhash64(query_key), F.col("_qblocks")).cast("int"))
        .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.col("_cblocks") - 1)))
        .drop("_qblocks", "_cblocks")
    )
    cb = (
        c.join(sizes, on)
        .withColumn("_cb", F.pmod(F.xxhash64(*chunk_keys), F.col("_cblocks")).cast("int"))
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_qblocks") - 1)))
        .drop("_qblocks", "_cblocks")
    )
    out_schema = T.StructType(
        [queries.schema[query_key]]
        + [chunks.schema[n] for n in chunk_keys]
        + [T.StructField("distance", T.DoubleType())]
    )
    block = on + ["_qb", "_cb"]
    partial = qb.groupBy(*block).cogroup(cb.groupBy(*block)).applyInPandas(
        _block_topk(k, query_key, chunk_keys, "_qv", "_cv", out_schema), out_schema
    )
    w = Window.partitionBy(query_key).orderBy(F.col("distance").asc(), *[F.col(n).asc() for n in chunk_keys])
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(query_key, F.col("rank").cast("int"), *chunk_keys, "distance")
    )


def request_problems(queries: DataFrame, collections: DataFrame) -> DataFrame:
    """Requests that cannot be served, with the first reason that applies:
    unknown_collection, embedder_mismatch, no_vector, wrong_length, zero_vector."""
    meta = collection_meta(collections).select(
        F.col("name").alias("collection_name"),
        F.col("embedder").alias("_embedder"),
        F.col("dim").alias("_dim"),
        F.lit(True).alias("_known"),
    )
    j = queries.join(meta, "collection_name", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_collection"))
        .when(~F.col("embedder").eqNullSafe(F.col("_embedder")), F.lit("embedder_mismatch"))
        .when(F.col("embedding").isNull(), F.lit("no_vector"))
        .when(~F.coalesce(F.size("embedding") == F.col("_dim"), F.lit(False)), F.lit("wrong_length"))
        .when(~F.exists("embedding", lambda x: x != 0), F.lit("zero_vector"))
    )
    return j.select("query_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def servable(queries: DataFrame, collections: DataFrame) -> DataFrame:
    """Requests that pass every check, with their ``collection_id`` and ``dim``."""
    meta = collection_meta(collections).select(
        "collection_id", F.col("name").alias("collection_name"), F.col("embedder").alias("_embedder"), "dim"
    )
    return (
        queries.join(meta, "collection_name")
        .where((F.col("embedder") == F.col("_embedder")) & usable_vector(F.col("embedding"), F.col("dim")))
        .drop("_embedder")
    )


def candidate_chunks(chunks: DataFrame, collections: DataFrame) -> DataFrame:
    """Stored chunks whose vector fits their collection, as ``chunk_id``."""
    meta = collection_meta(collections).select("collection_id", "dim")
    return (
        chunks.join(meta, "collection_id")
        .where(usable_vector(F.col("embedding"), F.col("dim")))
        .select(F.col("id").alias("chunk_id"), "collection_id", "embedding", "document")
    )


def context_text(hits: DataFrame, key: str, text: str = "document", rank: str = "rank") -> DataFrame:
    """Per request, the texts of its hits in rank order joined by a blank
    line (a null text counts as empty): ``key, context``."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(rank), F.coalesce(F.col(text), F.lit("")).alias("t"))))
    return hits.groupBy(key).agg(F.array_join(F.transform(ordered, lambda s: s["t"]), "\n\n").alias("context"))


__all__ = [
    "DEFAULT_DIM",
    "DEFAULT_EMBEDDER",
    "candidate_chunks",
    "collection_meta",
    "context_text",
    "embed",
    "nearest",
    "request_problems",
    "servable",
    "usable_vector",
]

