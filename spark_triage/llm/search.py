"""The best documents of a corpus for each of a set of search texts.

The search texts are a stated set: they are taken in blocks of bounded size, and
each block is held against all documents.

1. Each document becomes the number of its terms and the counts of those that
   the block searches for.  This small table is stored, and the corpus
   statistics are taken from it.
2. Tasks go through it in blocks of documents.  For each search text, the
   documents of a block are grouped by the mask of terms that they hold.  The
   distinct masks are taken in the order of the score they could reach at most,
   and only until that is lower than the last of the best scores found so far.
3. The best documents of each task are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from spark_triage.config import checkpoint, ship_package

_SEPARATORS = [c for c in range(128) if not chr(c).isalnum()]
_TERM_BYTES = bytes(32 if c in _SEPARATORS else c + 32 if 65 <= c <= 90 else c for c in range(256))
_QUERY_TERMS = 20_000  # distinct terms searched for at once
_CELLS = 8_000_000  # terms times documents looked at together


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters of a text, with A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _counts(text: Column, number: dict[bytes, int]) -> Column:
    """``n``, the terms of a text with repeats, and how often those in ``number`` occur."""
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    @F.arrow_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = terms(text.as_py())
            found = Counter(map(number.get, words))
            found.pop(None, None)
            rows.append({"n": len(words), "terms": list(found), "counts": list(found.values())})
        return pa.array(rows, kind)

    return count(text)


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """The search texts as ``(key, counted terms)``, in lists of bounded size."""
    block, distinct = [], set()
    for row in queries.select(F.col(key), F.col(text)).toLocalIterator():
        wanted = Counter(terms(row[1]))
        if block and len(distinct) + len(wanted) > _QUERY_TERMS:
            yield block
            block, distinct = [], set()
        block.append((row[0], wanted))
        distinct.update(wanted)
    if block:
        yield block


class _Best:
    """The best documents found so far for one search text."""

    def __init__(self, numbers: np.ndarray, weights: np.ndarray, k: int):
        self.numbers, self.weights, self.k = numbers, weights, k
        self.found: list[tuple] = []

    def add(self, gains: np.ndarray, keys: list) -> None:
        """Take in a block of documents; ``gains`` holds what each term adds to each of them."""
        gains = gains[self.numbers]
        masks = np.packbits(gains > 0, axis=0)
        masks = np.ascontiguousarray(masks.T).view(f"V{len(masks)}").ravel()
        _, example, group = np.unique(masks, return_index=True, return_inverse=True)
        most = (gains.max(axis=1) * self.weights) @ (gains[:, example] > 0)
        order = np.argsort(-most, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        documents = np.argsort(place[group], kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(order))[order])
        start = done = 0
        while done < len(order) and most[order[done]] >= max(self.least(), 1):
            # Whole masks, as many as hold k documents.
            done = int(np.searchsorted(ends, min(start + self.k, ends[-1]))) + 1
            chosen = documents[start : ends[done - 1]]
            scores = self.weights @ gains[:, chosen]
            good = scores >= max(self.least(), 1)
            new = [(-score, keys[i] is None, keys[i]) for score, i in zip(scores[good].tolist(), chosen[good].tolist(), strict=True)]
            self.found = sorted(self.found + new)[: self.k]
            start = ends[done - 1]

    def least(self) -> int:
        return -self.found[-1][0] if len(self.found) == self.k else 0


def _search(block: list[tuple], number: dict[bytes, int], holders: dict[int, int], texts: int, length: int, k: int, kind: pa.DataType):
    """Rank the counted documents of a partition for every search text of the block."""
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(number))])
    width = max(_CELLS // max(len(number), 1), 1)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = []
        for _, wanted in block:
            numbers = np.array([number[term] for term in wanted], np.int64)
            weights = weight[numbers] * np.array(list(wanted.values()), np.int64)
            best.append(_Best(numbers[weights > 0], weights[weights > 0], k))
        for whole in batches:
            for start in range(0, len(whole), width):
                batch = whole.slice(start, width)
                n = batch["n"].to_numpy()
                times = batch["counts"].flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(n)), batch["terms"].value_lengths().to_numpy())
                damped = 100 - 25 + (25 * n * texts) // length
                gains = np.zeros((len(number), len(n)), np.int64 if width == 1 else np.int32)
                gains[batch["terms"].flatten().to_numpy(), owner] = 1_000_000_000 * times // (1000 * times + 12 * damped[owner])
                keys = batch["key"].to_pylist()
                for one in best:
                    if len(one.numbers):
                        one.add(gains, keys)
        rows = [(i, key, -score) for i, one in enumerate(best) for score, _, key in one.found]
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        types = (pa.int32(), kind, pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query", "key", "score"])

    return rank


def best_documents(
    documents: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", query_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every row of ``queries``.

    Columns: ``query_key``, ``rank`` (from 1), ``key`` and ``score``.  Equal scores
    are ranked by key, a null key last.  A document's score adds up, for each term
    of the search text with repeats, the term's weight (the logarithm of its rarity
    in thousandths) times its saturated share in the document; longer documents
    need more occurrences for the same share.

    Null texts and texts without terms find nothing and are not found.  Every row
    counts on its own, also where keys or texts repeat.  Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    kind = documents.schema[key].dataType
    result = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("key", kind), T.StructField("score", T.LongType())])
    ranked = spark.createDataFrame([], T.StructType([
        queries.schema[query_key], T.StructField("rank", T.IntegerType()), T.StructField(key, kind), T.StructField("score", T.LongType())
    ]))
    for block in _blocks(queries, query_key, text):
        number = {term: i for i, term in enumerate(sorted(set().union(*(wanted for _, wanted in block))))}
        counted = documents.select(F.col(key).alias("key"), _counts(F.col(text), number).alias("c")).select("key", "c.*")
        counted = checkpoint(counted.where("n > 0"))
        texts, length = counted.agg(F.count("*"), F.sum("n")).first()
        if not texts:
            break
        holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        found = counted.mapInArrow(_search(block, number, holders, texts, length, k, to_arrow_type(kind)), result)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(
            [(i, name) for i, (name, _) in enumerate(block)],
            T.StructType([T.StructField("query", T.IntegerType()), queries.schema[query_key]]),
        )
        found = found.join(F.broadcast(names), "query")
        ranked = ranked.union(found.select(query_key, "rank", F.col("key").alias(key), "score"))
    return ranked

