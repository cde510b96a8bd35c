"""Exact duplicates, with very common texts taken out before the shuffle.

Texts are compared by the SHA-256 of what is left without white space.  A
Misra-Gries sketch (Spark's ``approx_top_k``) finds the digests that could be
frequent.  Their rows are counted and their winners chosen exactly, combined in
every task before the shuffle, and the few winners are broadcast.  Only the
rows of all other digests are shuffled by digest, in groups whose size the
sketch bounds to a small share of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_triage.config import numbered

WHITE_SPACE = " \t\n\x0b\f\r"
FREQUENT = 1000  # digests whose winners are broadcast
_TRACKED = 8192  # digests that a sketch keeps count of
_SKETCHES = 1024  # sketches merged at once in the last step


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without white space; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def frequent_digests(rows: DataFrame, digest: str = "text_sha256", most: int = FREQUENT) -> DataFrame:
    """At most ``most`` distinct values of ``digest``, among them all that hold a large share of the rows.

    The sketches of the tasks are merged in two steps, so that no task has to read those of all others.
    """
    partial = rows.groupBy(F.spark_partition_id() % _SKETCHES).agg(
        F.expr(f"approx_top_k_accumulate({digest}, {_TRACKED})").alias("sketch")
    )
    # Grouped, so that an empty table has no sketch to combine.
    merged = partial.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {_TRACKED})").alias("sketch"))
    found = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("found"))
    return found.select(F.col("found.item").alias(digest))


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row that stays of each group of equal texts.

    One row per input row with ``key``, ``keep_id`` (the key of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.  The row with the most
    characters in its original text stays, then the one with the smallest key.

    Null texts count as empty, and all texts of white space alone are equal.  A
    null key comes after all others.  Where rows repeat key and text, exactly one
    of them is kept.  Other columns are ignored; an empty table gives no rows.
    """
    value = F.col(text)
    rows = documents.select(
        F.col(key).alias("key"), F.coalesce(F.length(value), F.lit(0)).alias("n_chars"), digest(value).alias("text_sha256")
    )
    rows = numbered(rows, "row")
    place = F.struct(-F.col("n_chars"), F.col("key").isNull(), F.col("key"), F.col("row"))
    best = F.min_by(F.struct("key", "row"), place)
    size = F.count(F.lit(1))

    common = F.broadcast(frequent_digests(rows))
    winners = rows.join(common, "text_sha256").groupBy("text_sha256").agg(best.alias("best"), size.alias("group_size"))
    known = rows.join(F.broadcast(winners), "text_sha256", "left").select("key", "row", "n_chars", "text_sha256", "best", "group_size")
    same = Window.partitionBy("text_sha256")
    others = known.where("best is null").withColumns({"best": best.over(same), "group_size": size.over(same)})
    return known.where("best is not null").unionByName(others).select(
        F.col("key").alias(key),
        F.col("best.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
