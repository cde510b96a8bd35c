"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_triage.config import checkpoint


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    Each round hangs the larger neighbours of a node on its smallest one, then
    the smaller neighbours on theirs, until nothing changes.  The rounds are
    joins and minimum aggregates over the links, so no component is gathered
    in one place, and their number grows with the logarithm of the longest
    chain.  Links with a null end are ignored; an empty table gives no rows.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = checkpoint(edges.where(f"node > root and {a} is not null and {b} is not null").distinct())
    before = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.least("low", "node").alias("root")
        )
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").select(F.explode(
            F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))
        ).alias("e")).select("e.*")
        edges = checkpoint(smaller.where("node != root").distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state
