"""Nearest neighbours and near copies among vectors, through binary codes.

Both operators learn their rotation from a bounded sample, index every vector,
and take all decisions on the original vectors in double precision.  The vectors
are dealt out in blocks of bounded size; what a task returns for a vector is its
best neighbours or its number of links, never pairs of all rows.

Only vectors of one length are compared with each other.  The codes are learned
for the commonest length; the others, if any, are compared exactly, also block by
block.  Vectors that are null, zero or hold null or non-finite components take no
part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_triage.config import checkpoint, ship_package
from spark_triage.llm.components import connected
from spark_triage.llm.hamming import MultiIndex, codes, learn_rotation

_BLOCK = 8192
SAMPLE = 10_000


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components are numbers, one of them not zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    parts = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks if len(chunk)]
    return np.concatenate([np.empty(0), *parts]).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _prepared(vectors: DataFrame, key: str, vector: str, *others: Column) -> tuple[DataFrame, int, int]:
    """The usable vectors as doubles, the commonest length and the number of rows of that length."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), *others)
    rows = rows.where(_usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (rows, sizes[0], sizes[1]) if sizes else (rows, 0, 0)


def _sample(rows: DataFrame, count: int, size: int) -> np.ndarray:
    """About ``size`` vectors, chosen by the hash of their id."""
    lot = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, size / count))
    return np.array([row.v for row in rows.where(lot).select("id", "v").orderBy("id").collect() or rows.limit(1).collect()])


def nearest(
    vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, sample: int = SAMPLE
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``queries`` selects.

    All rows but the query's own are candidates.  The result has ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  The
    search radius is the one that found 98 of 100 true neighbours within the
    sample.  Where the codes do not rule out that a row beyond it is nearer, an exact
    check follows, so no neighbour is missed.  Rows with a null key take no part, and
    of rows that repeat a key each counts as a candidate.
    """
    rows, width, count = _prepared(vectors.where(F.col(key).isNotNull()), key, vector, F.coalesce(queries, F.lit(False)).alias("asks"))
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    common = rows.where(F.size("v") == width)
    longest = common.agg(F.max(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))).first()[0]
    known = _sample(common, count, sample)
    # One more dimension gives all candidates the same norm; then the largest product is the smallest angle.
    extended = lambda v: np.column_stack([v, np.sqrt(np.maximum(longest - (v * v).sum(axis=1), 0))])
    asked = lambda v: np.column_stack([v, np.zeros(len(v))])
    rotation = learn_rotation(extended(known), 128)
    radius = _radius(known, codes(extended(known), rotation), codes(asked(known), rotation), k)
    shared = vectors.sparkSession.sparkContext.broadcast(rotation)

    blocks = -(-count // _BLOCK)
    rows = rows.withColumn("width", F.size("v"))
    stored = rows.select("id", "v", "width", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    asking = rows.where("asks").select("id", "v", "width", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(-(-blocks // 20))).alias("part"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(-(-blocks // 20) - 1)))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = _matrix(left["v"]), _matrix(right["v"])
        ask, ids = left["id"].to_numpy(), right["id"].to_numpy()
        found: list[tuple] = []
        best_of: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        if len(a) and len(b):
            coded = a.shape[1] == width
            index = MultiIndex(codes(extended(b), shared.value)) if coded else None
            asking_codes = codes(asked(a), shared.value) if coded else None
            limits = np.empty(len(a))  # the k-th best product found
            for i in range(len(a)):
                near = index.within(asking_codes[i], radius) if coded else np.arange(len(b))
                near = near[ids[near] != ask[i]]
                whole = not coded or len(near) < k  # too few within the radius: all rows of the block
                best_of[i] = _best(a[i], b, ids, np.flatnonzero(ids != ask[i]) if whole else near, k)
                limits[i] = np.inf if whole else best_of[i][1][-1]
            if coded:
                for i, others in _possible(a, b, limits, shared.value, radius, longest):
                    best_of[i] = _best(a[i], b, ids, others[ids[others] != ask[i]], k)
            for i, (near, scores) in best_of.items():
                found += zip([ask[i]] * len(near), ids[near], scores, strict=True)
        columns = list(zip(*found, strict=True)) or [[]] * 3
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"])

    groups = ["width", "block", "part"]
    best = asking.groupBy(*groups).cogroup(stored.withColumn("part", parts).groupBy(*groups))
    best = best.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(query: np.ndarray, stored: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` of ``rows`` with the largest product, best first, and their products."""
    scores = np.einsum("ij,j->i", stored[rows], query)
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


def _possible(
    asked: np.ndarray, stored: np.ndarray, limits: np.ndarray, rotation: np.ndarray, radius: int, longest: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Queries that may have a better row beyond the radius, each with all rows that reach its limit.

    Where the bits of two codes differ, the turned vectors have opposite signs and
    these components add nothing to the product.  So codes that differ in more than
    ``radius`` bits bound the product by what the query's other components leave.
    """
    turns = -(-rotation.shape[1] // len(rotation))  # each set of axes bounds the product on its own
    squares = (asked * asked).sum(axis=1)
    least = np.sort((asked @ rotation[:-1]) ** 2, axis=1)[:, : radius + 1].sum(axis=1) / turns
    bound = np.sqrt(np.maximum(squares - least, 0) * longest)
    slack = 1e-12 * np.sqrt(squares * longest)
    unsure = np.flatnonzero(bound + slack >= limits)
    for start in range(0, len(unsure), 256):
        part = unsure[start : start + 256]
        products = asked[part] @ stored.T
        for i, row in zip(part, products, strict=True):
            yield i, np.flatnonzero(row >= limits[i] - slack[i])


def _radius(known: np.ndarray, stored: np.ndarray, asked: np.ndarray, k: int) -> int:
    """The radius that holds 98 of 100 true neighbours of some sample vectors."""
    distances = []
    for i in range(0, len(known), max(1, len(known) // 200)):
        scores = known @ known[i]
        scores[i] = -np.inf
        best = np.argsort(-scores)[: min(k, len(known) - 1)]
        distances.append(np.bitwise_count(stored[best] ^ asked[i]).sum(axis=1))
    return int(np.quantile(np.concatenate(distances), 0.98, method="higher")) if len(known) > 1 else 0


def near_copies(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    cosine: float = 0.98, sample: int = SAMPLE,
) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least ``cosine``.

    One row per input row: ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest key that links lead to, itself included) and
    ``kept`` (whether that is the row's own).  Rows without a label or with an
    unusable vector link with nothing.  Equal vectors are compared once.
    """
    rows, width, count = _prepared(vectors.where(F.col(label).isNotNull()), key, vector, F.col(label).alias("label"))
    node = F.xxhash64(F.col(label), F.transform(F.col(vector).cast("array<double>"), lambda x: x + F.lit(0.0)))
    result = vectors.select(F.col(key).alias("id"), node.alias("node"), F.col(label).alias("label"), _usable(F.col(vector).cast("array<double>")).alias("usable"))
    result = result.withColumn("node", F.when(F.col("usable") & F.col("label").isNotNull(), F.col("node")))
    if not count:
        return result.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    known = _sample(rows.where(F.size("v") == width), count, sample)
    rotation = learn_rotation(known / np.linalg.norm(known, axis=1, keepdims=True), 64)
    # Expected number of differing bits at that angle, and six standard deviations.
    share = np.arccos(cosine) / np.pi
    radius = int(np.ceil(64 * share + 6 * np.sqrt(64 * share * (1 - share))))
    shared = vectors.sparkSession.sparkContext.broadcast(rotation)

    rows = rows.withColumn("node", F.xxhash64("label", F.transform("v", lambda x: x + F.lit(0.0))))
    nodes = checkpoint(rows.groupBy("label", "node").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")))
    nodes = nodes.withColumn("width", F.size("v"))
    blocks = nodes.groupBy("label").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    dealt = nodes.join(blocks, "label").withColumn("own", F.pmod("node", "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def link(group: pa.Table) -> pa.Table:
        v = _matrix(group["v"])
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        names, copies, own = (group[c].to_numpy() for c in ("node", "copies", "own"))
        across = group["low"][0].as_py() != group["high"][0].as_py()
        coded = codes(v, shared.value) if v.shape[1] == width else None
        index = None if coded is None else MultiIndex(coded)
        links, root = np.zeros(len(v), np.int64), np.arange(len(v))
        for i in range(len(v)):
            near = np.arange(len(v)) if index is None else index.within(coded[i], radius)
            near = near[(near != i) & ((own[near] != own[i]) | (not across))]
            near = near[np.einsum("ij,j->i", v[near], v[i]) >= cosine]
            links[i] = copies[near].sum()
            if len(near):  # join the groups of i and its neighbours
                groups = np.unique(root[np.append(near, i)])
                if len(groups) > 1:
                    root[np.isin(root, groups)] = groups[0]
        linked = np.flatnonzero(links)
        return pa.table({"node": names[linked], "links": links[linked], "root": names[root[linked]]})

    found = checkpoint(dealt.groupBy("label", "width", "low", "high").applyInArrow(link, "node long, links long, root long"))
    roots = connected(found.select("node", "root"), "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.drop("v", "width").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    nodes = nodes.join(least, "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = result.join(nodes, "node", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
