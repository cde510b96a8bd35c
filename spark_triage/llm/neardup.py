"""Near-duplicate documents by MinHash with exact confirmation.

Signatures are circulant: a first permutation places every shingle of a
document on a ring, and a single second permutation of the ring, shifted by one
place per coordinate, gives all coordinates.  A document's signature is then the
minimum over the rows that its shingles cut out of the second permutation.

Documents that agree on a band of the signature are candidates.  They are
confirmed on their full shingle sets in two steps, so that a large group of
copies isn't compared pair by pair:

1. every document of a shared band against the band's first document;
2. where a band still holds documents of different components, those pairs of
   them whose signatures leave the wanted similarity possible.  They are compared
   where the band is gathered, and only links that join components leave it.

Documents with the same shingle set are one node from the start.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_triage.config import checkpoint, ship_package
from spark_triage.llm.components import connected
from spark_triage.llm.shingles import fold, shingle_set

RING = 1 << 20
COORDINATES = 512
BANDS, BAND_ROWS = 32, 5
_BLOCK = 1500  # documents of one band compared at once
_BLOCK_SHINGLES = 2_000_000  # and their shingles, which bounds memory for long texts
_BROADCAST_IDS = 1_000_000


@cache
def _shifted() -> np.ndarray:
    """Row i holds the second permutation at ring places i, i+1, ..., one per coordinate."""
    permutation = np.random.default_rng(20).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([permutation, permutation[:COORDINATES]]), COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The ``COORDINATES`` circulant MinHash values of a non-empty shingle set."""
    places = (shingles & np.uint64(RING - 1)).astype(np.int64)
    rows = _shifted()
    lowest = rows[places[:4096]].min(axis=0)
    for start in range(4096, len(places), 4096):
        np.minimum(lowest, rows[places[start : start + 4096]].min(axis=0), out=lowest)
    return lowest


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands differ."""
    bands = values[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return fold([np.arange(BANDS, dtype=np.uint64), *bands.T]).view(np.int64)


def described(text: Column, size: int) -> Column:
    """Struct of ``n_shingles``, ``node`` (a name of the shingle set), ``bands`` and ``sketch``.

    ``sketch`` holds the low byte of every coordinate.  All but the number are
    null for a text without words.
    """
    kind = pa.struct([("n_shingles", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    @F.arrow_udf("n_shingles long, node long, bands array<long>, sketch binary")
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            shingles = shingle_set(text.as_py(), size)
            row = {"n_shingles": len(shingles)}
            if len(shingles):
                values = signature(shingles)
                row |= {"node": _name(shingles), "bands": band_keys(values), "sketch": values.astype(np.uint8).tobytes()}
            rows.append(row)
        return pa.array(rows, kind)

    return describe(text)


def _name(shingles: np.ndarray) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(shingles.tobytes()), "big", signed=True)


def _shingles(text: Column, size: int) -> Column:
    kind = pa.struct([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    @F.arrow_udf("node long, shingles array<long>")
    def cut(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(text.as_py(), size) for text in texts]
        return pa.array([{"node": _name(s) if len(s) else None, "shingles": s.view(np.int64)} for s in sets], kind)

    return cut(text)


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``percent`` hundredths of their union in common.  The result has one
    row per input row with ``key``, ``n_shingles``, ``component_id`` (the
    smallest key that links lead to, itself included) and ``kept`` (true for
    the row with that key).

    Null texts and texts without words have no shingles, link with nothing and
    are kept.  Rows with a null key link with others, but are never the one that
    stays if another is.  Of rows that repeat one key, all have the same answer
    as far as their texts agree.  Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = checkpoint(texts.select("key", described(F.col("text"), size).alias("d")).select("key", "d.*"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch"))
    )
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.min("node").alias("first"), F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")
    ).where("members > 1")
    shared = checkpoint(banded.drop("n_shingles").join(shared, "band"))

    candidates = shared.select("node").distinct()
    sets = _candidate_sets(texts, nodes.join(candidates, "node").select("node", "key"), size)
    pairs = shared.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = checkpoint(_confirmed(pairs, sets, percent))
    more = _links_between(shared, nodes, sets, connected(links), percent)
    roots = connected(links.union(more))

    groups = rows.where("node is not null").groupBy("node").agg(F.min("key").alias("least"))
    groups = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "root").select("node", "component_id")
    found = rows.join(groups, "node", "left").select(
        "key", "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )
    return found.withColumn("kept", F.col("key").eqNullSafe(F.col("component_id"))).withColumnRenamed("key", key)


def _candidate_sets(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles`` of the documents that share a band with another.

    Their keys are broadcast if a count shows that they are few; otherwise both
    sides are shuffled.
    """
    nodes = checkpoint(nodes)
    keys = nodes.select("key").distinct()
    keys = F.broadcast(keys) if keys.count() <= _BROADCAST_IDS else keys
    chosen = texts.join(keys, texts.key.eqNullSafe(keys.key), "left_semi")
    sets = chosen.select(_shingles(F.col("text"), size).alias("s")).select("s.*")
    return checkpoint(sets.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    both = both.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    common = F.size(F.array_intersect("left", "right"))
    both = both.select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("sizes"))
    return both.where(F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("sizes") - F.col("common"))).select("a", "b")


def _links_between(shared: DataFrame, nodes: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join different components of one band, as many as connecting them takes.

    A pair is left out only if it is connected already or if its signatures
    agree in fewer coordinates than six standard deviations below the wanted
    similarity.  Bands with many or long documents are compared block by block,
    in as many tasks.
    """
    wanted = percent / 100
    least = COORDINATES * wanted - 6 * math.sqrt(COORDINATES * wanted * (1 - wanted))
    members = shared.select("band", "node", "members", "shingles").join(roots, "node", "left")
    members = members.withColumn("root", F.coalesce("root", "node"))
    open_bands = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    members = members.join(open_bands.where("low < high").select("band"), "band")
    blocks = F.ceil(F.greatest(F.col("members") / _BLOCK, F.col("shingles") / _BLOCK_SHINGLES))
    members = members.select("band", "node", "root", blocks.alias("blocks"))
    members = members.join(nodes.select("node", "bands", "sketch"), "node").join(sets, "node")
    members = members.withColumn("own", F.pmod("node", "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    members = members.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(group: pa.Table) -> pa.Table:
        node, root, own = (group[name].to_numpy().copy() for name in ("node", "root", "own"))
        sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(node), -1)
        bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        band, across = group["band"][0].as_py(), group["low"][0].as_py() != group["high"][0].as_py()
        lists = group["shingles"].combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        number = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        shingles = np.split(number, np.cumsum(size)[:-1])
        marked = np.zeros(len(number), bool)
        found = []
        for i in range(len(node)):
            others = (root != root[i]) & (node > node[i]) & ((own != own[i]) | (not across))
            others &= 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
            others = np.flatnonzero(others)
            # A pair that shares several bands is compared in the first of them.
            others = others[bands[others, (bands[others] == bands[i]).argmax(axis=1)] == band]
            others = others[(sketch[others] == sketch[i]).sum(axis=1) >= least]
            marked[shingles[i]] = True
            for j in others:
                if root[j] != root[i]:
                    common = np.count_nonzero(marked[shingles[j]])
                    if 100 * common >= percent * (size[i] + size[j] - common):
                        found.append((node[i], node[j]))
                        root[root == root[j]] = root[i]
            marked[shingles[i]] = False
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return members.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")
