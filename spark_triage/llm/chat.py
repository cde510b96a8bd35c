"""Rendering of logged conversations, without the snapshots that later ones contain.

A chat service that logs the whole conversation at every reply leaves many
conversations that are the beginning of a longer one.  Every turn gets a rolling
hash of all turns up to it; a conversation whose last hash is a hash inside
another one is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_snapshots(conversations: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text, position) of the longest conversations only.

    A conversation that is a beginning of another, or equal to one with a
    smaller id, is left out.  Turns are ordered by ``turn``, ties by role and
    text; a row that repeats another in all four columns counts once.  Rows
    without conversation id are ignored, and null roles or texts differ from
    empty ones.  Further columns are dropped.
    """
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    rows = rows.withColumn("digest", F.sha2(F.to_json(F.struct("role", "text")), 256))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    turn = F.struct("turn", "digest")
    rows = rows.withColumn("_again", turn.eqNullSafe(F.lag(turn).over(order))).where("not _again").drop("_again")
    rows = rows.withColumn("position", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each turn is hashed with its position, so the exclusive or of all turns so far depends on their order.
    rolling = [F.bit_xor(F.xxhash64("position", "digest", F.lit(seed))).over(so_far).alias(f"hash{seed}") for seed in (1, 2)]
    hashes = rows.select("conv_id", "position", *rolling, F.lead("position").over(order).isNull().alias("last"))
    prefix = ["position", "hash1", "hash2"]
    whole = hashes.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    longest = whole.join(hashes.where("not last").select(*prefix).distinct(), prefix, "left_anti").select("conv_id")
    return rows.drop("digest").join(longest, "conv_id", "left_semi")


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("user")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def render(conversations: DataFrame) -> DataFrame:
    """One row per remaining conversation: ``conv_id``, ``n_turns`` and its ``text`` in chat markup.

    A turn without role is the user's, and a null text renders as empty.
    """
    turns = collapse_snapshots(conversations).select("conv_id", "position", _turn(F.col("role"), F.col("text")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", "t"))).alias("turns"))
    return grouped.select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.t", "").alias("text"))
