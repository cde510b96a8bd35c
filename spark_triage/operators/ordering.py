"""A global row number without moving every row into one task.

``row_number()`` over an unpartitioned window sends the whole input to a
single task.  Here the rows are range-partitioned and sorted on the order
columns, each partition's row count is taken (one small row per partition),
and a partition's first rank is the running total of the partitions before
it.  The positions are fixed by a reliable checkpoint, so the count and the
numbering see the same partitions even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_triage import config


def with_global_rank(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Add ``rank`` = 1, 2, ... in the order given; no two rows share a rank."""
    ordered = config.checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition, so this window is small whatever the input size.
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(rank, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_pos", "_first", "_offset")
    )
