"""Sharding by extendible hashing: only shards that are too large are split further.

A shard is named by the leading bits of its documents' hashes.  The directory of
shards comes from sums of bytes per prefix, so documents are read once and moved
only to look up their shard.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_triage.config import checkpoint

_BITS = 62  # usable bits of a hash
_STEP = 8  # bits added for what still doesn't fit


def assign_shards(documents: DataFrame, key: str = "doc_id", text: str = "text", limit: int = 64 << 20) -> DataFrame:
    """``key``, ``n_bytes`` and ``shard`` of every row; the texts of a shard take at most ``limit`` bytes.

    ``shard`` is the string of hash bits that its documents share (empty if all
    fit one shard).  A text that is larger than ``limit`` by itself gets a shard
    of its own, marked ``=``.  A null text has no bytes.  Rows are hashed with
    their place in the input, so repeated rows and keys spread like others.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id(), F.col(key)), 64 - _BITS)
    rows = checkpoint(documents.select(F.col(key).alias("key"), size.alias("n_bytes"), place.alias("hash")))
    total = rows.where(F.col("n_bytes") <= limit).agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(_BITS, max(0, math.ceil(math.log2(max(total / limit, 1)))) + 2)
    name = lambda depth: F.when(depth == 0, "").otherwise(F.substring(F.lpad(F.bin("hash"), _BITS, "0"), F.lit(1), depth))

    done = [rows.where(F.col("n_bytes") > limit).select("key", "n_bytes", F.concat(F.lit("="), name(F.lit(_BITS))).alias("shard"))]
    rows, low = rows.where(F.col("n_bytes") <= limit), 0
    while True:
        cell = F.shiftright("hash", _BITS - bits)
        cells = rows.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
        above = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(low), F.lit(bits))).alias("depth"))
        above = above.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
        fits = above.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("sum")).where(F.col("sum") <= limit)
        depths = above.join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
        placed = checkpoint(rows.withColumn("cell", cell).join(depths, "cell", "left").drop("cell"))
        done.append(placed.where("depth is not null").select("key", "n_bytes", name(F.col("depth")).alias("shard")))
        rows = placed.where("depth is null").drop("depth")
        if bits == _BITS or rows.isEmpty():
            break
        low, bits = bits + 1, min(_BITS, bits + _STEP)
    found = done[0]
    for part in done[1:]:
        found = found.union(part)
    return found.withColumnRenamed("key", key)
