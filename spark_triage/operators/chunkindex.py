"""A stored index of chunk vectors, for collections too large to compare every query with every chunk.

The chunks are split into lists around centres, about as many as the square root
of their number.  A list also records its radius, the widest angle between its
centre and a member.  For a search, near lists stand together on shelves, so that
a query is sent to a few shelves and not to each list.  It first visits the shelves
with the nearest centres.  After that it visits every shelf with a list that could
hold a chunk as near as its current k-th best: no member can be nearer than the angle
to the centre less the radius.  So the answer equals that of the exact search; how
many shelves are skipped depends on how clustered the vectors are.

The index is two Parquet tables: ``members``, partitioned by list, and ``lists``.
It is written once and serves any number of searches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_triage import config
from spark_triage.operators.retrieval import nearest

SAMPLE = 20_000  # chunks that the centres of one vector length are learned from
MOST_LISTS = 4096  # for one vector length, so that the centres stay small enough for every task
_LISTS = "size int, list int, centre array<double>, radius double"


def _slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller parts, since each row is compared with all centres."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack([np.asarray(v, np.float64) for v in vectors])
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _angles(vectors: pd.Series, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_unit(vectors) @ centres.T, -1, 1))


def _centres(chunks: DataFrame, count: int, seed: int) -> np.ndarray:
    """Unit vectors in the middle of clusters of a bounded sample, which is chosen by hash."""
    sample = chunks.orderBy(F.xxhash64("chunk_id"), "chunk_id").limit(SAMPLE)
    lists = min(MOST_LISTS, int(np.ceil(np.sqrt(count))))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    features = array_to_vector(F.transform("embedding", lambda x: x / norm))
    model = KMeans(k=max(lists, 2), seed=seed, featuresCol="v").fit(sample.select(features.alias("v"))) if count > 1 else None
    centres = np.array(model.clusterCenters()) if model else np.array([row.embedding for row in sample.select("embedding").collect()])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def write_index(chunks: DataFrame, path: str, seed: int = 7) -> None:
    """Index chunks (``chunk_id, collection_id, embedding``) with usable vectors at ``path``.

    All collections with vectors of one length share their lists."""
    spark = chunks.sparkSession
    config.ship_package(spark)
    chunks = config.checkpoint(chunks.select("chunk_id", "collection_id", "embedding", F.size("embedding").alias("size")))
    schema = T.StructType([*chunks.schema.fields, T.StructField("list", T.IntegerType()), T.StructField("angle", T.DoubleType())])
    for row in chunks.groupBy("size").count().collect():  # one row for each vector length
        own = chunks.where(F.col("size") == row["size"])
        centres = _centres(own, row["count"], seed)

        def assign(batches: Iterator[pd.DataFrame], centres: np.ndarray = centres) -> Iterator[pd.DataFrame]:
            for batch in _slices(batches):
                angles = _angles(batch["embedding"], centres)
                yield batch.assign(list=angles.argmin(axis=1).astype("int32"), angle=angles.min(axis=1))

        members = own.mapInPandas(assign, schema)
        members.repartition("list").write.mode("append").partitionBy("size", "list").parquet(f"{path}/members")
        rows = [(row["size"], i, centre.tolist()) for i, centre in enumerate(centres)]
        lists = spark.createDataFrame(rows, "size int, list int, centre array<double>")
        stored = spark.read.parquet(f"{path}/members").where(F.col("size") == row["size"])
        lists = lists.join(stored.groupBy("size", "list").agg(F.max("angle").alias("radius")), ["size", "list"])
        lists.write.mode("append").parquet(f"{path}/lists")


def _shelves(centres: np.ndarray) -> np.ndarray:
    """The shelf of each list: about as many as the square root of the number of lists, near lists together."""
    count = int(np.ceil(np.sqrt(len(centres))))
    return (centres @ centres[:count].T).argmax(axis=1).astype("int32")


def _visits(centres: np.ndarray, radii: np.ndarray, shelves: np.ndarray, first: int):
    """For each query the shelves with its nearest ``first`` lists, or, if a distance ``kth`` is given, all
    shelves with a list that could hold a chunk as near."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            angles = _angles(batch["embedding"], centres)
            if "kth" in batch:
                best = np.arccos(np.clip(1 - batch["kth"].fillna(2).to_numpy(), -1, 1))
                lists = angles - radii <= best[:, None] + 1e-7
            else:
                lists = np.zeros(angles.shape, bool)
                np.put_along_axis(lists, np.argsort(angles, axis=1, kind="stable")[:, :first], True, axis=1)
            chosen = np.zeros((len(batch), shelves.max() + 1), bool)
            query, found = np.nonzero(lists)
            chosen[query, shelves[found]] = True
            query, shelf = np.nonzero(chosen)
            yield batch.drop(columns="kth", errors="ignore").iloc[query].assign(shelf=shelf.astype("int32"))

    return choose


def search_index(spark: SparkSession, queries: DataFrame, path: str, k: int = config.RETRIEVED_CHUNKS, first: float = 0.1) -> DataFrame:
    """The ``k`` nearest chunks of each query (``query_id, collection_id, embedding``) within its collection:
    ``query_id, rank, chunk_id, distance``.

    ``first`` is the share of the shelves that a query visits before the others are ruled out."""
    config.ship_package(spark)
    queries = config.checkpoint(queries.select("query_id", "collection_id", "embedding"))
    visit = T.StructType([*queries.schema.fields, T.StructField("shelf", T.IntegerType())])
    found = spark.createDataFrame([], T.StructType([
        queries.schema["query_id"], T.StructField("rank", T.IntegerType()), T.StructField("chunk_id", T.StringType()), T.StructField("distance", T.DoubleType())
    ]))
    lists = spark.read.schema(_LISTS).parquet(f"{path}/lists").orderBy("size", "list").toPandas()  # at most MOST_LISTS for a length
    for size, own in lists.groupby("size"):
        centres = np.stack(own["centre"])
        shelves = _shelves(centres)
        choose = _visits(centres, own["radius"].to_numpy(), shelves, max(1, int(np.ceil(first * (shelves.max() + 1)))))
        places = spark.createDataFrame(list(zip(own["list"].tolist(), shelves.tolist(), strict=True)), "list int, shelf int")
        members = spark.read.parquet(f"{path}/members").where(F.col("size") == int(size)).join(F.broadcast(places), "list")
        asked = queries.where(F.size("embedding") == int(size))
        near = nearest(asked.mapInPandas(choose, visit), members, k=k, on=["collection_id", "shelf"])
        kth = near.where(F.col("rank") == k).select("query_id", F.col("distance").alias("kth"))
        others = asked.join(config.checkpoint(kth), "query_id", "left").mapInPandas(choose, visit)
        found = found.unionByName(nearest(others, members, k=k, on=["collection_id", "shelf"]))
    return found
