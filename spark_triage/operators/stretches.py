"""Joining spans of time that lie close together into stretches.

A plain "previous row" over the whole table would send all rows to one task.
Here the spans are first joined within chunks of time, each on its own, and only
what is left of each chunk is joined across the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def joined_spans(
    spans: DataFrame, gap: int, by: list[str] = [], sums: list[str] = [], greatest: list[str] = [], chunk: int = HOUR
) -> DataFrame:
    """Stretches of spans that start at most ``gap`` microseconds after the end of those before.

    ``spans`` has the timestamps ``start`` and ``end``.  The result has one row for
    each stretch with ``by``, ``start``, ``end``, the summed columns ``sums`` and the
    largest values of the columns ``greatest``.  Spans with different values of
    ``by`` are never joined.  Across chunks, one task reads at most one row for every
    ``gap`` and chunk of time of one ``by``, however many spans there are.
    """
    found = spans.withColumn("_chunk", F.floor(F.unix_micros("start") / chunk))
    for keys in ([*by, "_chunk"], by):
        in_order = Window.partitionBy(*keys).orderBy("start", "end")
        before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.unix_micros("start") > F.unix_micros(before) + gap, F.lit(True))
        found = found.withColumn("_begins", begins).withColumn("_stretch", F.count_if("_begins").over(in_order))
        found = found.groupBy(*keys, "_stretch").agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *[F.sum(name).alias(name) for name in sums],
            *[F.max(name).alias(name) for name in greatest],
        )
    return found.drop("_stretch")


def silences(times: DataFrame, time: str, least: int) -> DataFrame:
    """The stretches of ``least`` microseconds or more between one ``time`` and the next: ``silent_from, silent_to``.

    Nulls are left out, and the time before the first and after the last row is not reported.
    """
    # Two times in one slot are less than ``least`` apart, so the first and the last one of each slot tell all.
    slots = times.where(F.col(time).isNotNull()).groupBy(F.floor(F.unix_micros(time) / least).alias("slot"))
    busy = joined_spans(slots.agg(F.min(time).alias("start"), F.max(time).alias("end")), least - 1, chunk=max(HOUR, 1000 * least))
    silent_to = F.lead("start").over(Window.orderBy("start"))
    return busy.select(F.col("end").alias("silent_from"), silent_to.alias("silent_to")).where("silent_to is not null")
