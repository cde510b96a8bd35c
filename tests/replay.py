"""Arrival replay: what the live processor emits, computed in one batch job.

Replaying days of history through a stream with 30-second triggers means
thousands of micro-batches, each with fixed scheduling cost.  This module
computes the same results directly.  It uses the schedule a 30-second
processing-time trigger gives: micro-batch ``b`` holds the records whose
arrival time (``kafka_time``) lies in the b-th non-empty 30-second interval.

The watermark follows Structured Streaming: the rows of batch ``b`` are
filtered against the watermark that batch ``b-1`` produced.  That watermark is
the greatest event time seen in batches up to ``b-2``, cut to milliseconds,
minus the delay.  A row is late when its event time is at or before it.
Counts kept by the metrics query are running totals of the kept rows.  A
window alert appears once the final watermark passes the window end.

Everything here is a plain DataFrame plan over the records.  The only
single-task steps work on one row per trigger, so their size is set by the
replayed span divided by the trigger interval, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_triage import config
from spark_triage.functions.text import batch_alert_key
from spark_triage.operators import detect
from spark_triage.streaming.jobs import batch_spikes, closed_window_spikes

def _interval_us(interval: str) -> int:
    """Microseconds in a duration such as ``30 seconds`` or ``1 minute``."""
    unit = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    n, u = interval.split()
    return int(n) * unit[u] * 1_000_000


def with_batches(logs: DataFrame, trigger: str = config.TRIGGER_INTERVAL) -> DataFrame:
    """Add ``batch_id``: the rank of the record's arrival interval among the
    non-empty intervals (0-based)."""
    step = _interval_us(trigger)
    slot = F.floor(F.unix_micros("kafka_time") / step).cast("long")
    slots = logs.select(slot.alias("_slot")).distinct()
    # One row per trigger interval: numbering them in one ordered task is
    # bounded by the replayed span, not by the number of records.
    ranked = slots.select("_slot", (F.row_number().over(Window.orderBy("_slot")) - 1).cast("long").alias("batch_id"))
    return logs.withColumn("_slot", slot).join(ranked, "_slot").drop("_slot")


def watermarks(batched: DataFrame, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Per batch, the watermark its late-row filter uses (null when none)."""
    per_batch = batched.groupBy("batch_id").agg(F.max("event_time").alias("_max"))
    # One row per trigger: the running maximum runs in one small task.
    w = Window.orderBy("batch_id")
    running = per_batch.withColumn("_seen", F.max("_max").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prior = running.withColumn("_m", F.lag("_seen", 2).over(w))
    wm_us = (F.floor(F.unix_micros("_m") / 1000) * 1000 - _interval_us(delay)).cast("long")
    return prior.select("batch_id", F.when(F.col("_m").isNotNull(), wm_us).alias("watermark_us"))


def late_flag() -> Column:
    """A row is late when its event time is at or before its batch's watermark."""
    return F.coalesce(F.unix_micros("event_time") <= F.col("watermark_us"), F.lit(False))


def with_late_flag(batched: DataFrame, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Add ``late``: whether the watermark drops the row."""
    return batched.join(watermarks(batched, delay), "batch_id", "left").withColumn("late", late_flag())


def replayed(logs: DataFrame, trigger: str = config.TRIGGER_INTERVAL, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Decoded, de-duplicated rows with ``batch_id`` and ``late``."""
    return with_late_flag(with_batches(logs, trigger), delay)


def late_rows(rows: DataFrame) -> DataFrame:
    """The rows the watermark drops, with the batch they arrived in."""
    return rows.where("late").select("topic", "kafka_partition", "kafka_offset", "kafka_time", "event_time", "batch_id")


def final_counts(rows: DataFrame, window: str | None = config.WINDOW) -> DataFrame:
    """Newest running count per key: kept rows per (window, status), or per
    (exact instant, status) when ``window`` is None."""
    kept = rows.where(~F.col("late"))
    if window is None:
        return kept.groupBy(F.col("event_time").alias("window_start"), "status_code").agg(F.count(F.lit(1)).alias("event_count"))
    return (
        detect.with_window(kept, window)
        .groupBy("window_start", "window_end", "status_code")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def emitted_counts(rows: DataFrame, window: str = config.WINDOW) -> DataFrame:
    """What the update-mode metrics query writes: per batch, every (window,
    status) that got a kept row in it, with its running count so far."""
    kept = detect.with_window(rows.where(~F.col("late")), window)
    per_batch = kept.groupBy("window_start", "window_end", "status_code", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    # Partitioned by key: one key sees a handful of triggers at most, since
    # rows more than the watermark delay behind are dropped.
    w = Window.partitionBy("window_start", "status_code").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "window_start",
        "window_end",
        "status_code",
        F.sum("_n").over(w).cast("long").alias("event_count"),
        F.to_date("window_start").alias("event_date"),
        F.col("batch_id").cast("long"),
    )


def window_alerts(rows: DataFrame, window: str = config.WINDOW, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Spike windows of the kept rows that the final watermark has closed."""
    kept = rows.where(~F.col("late") & F.col("event_time").isNotNull())
    err = detect.is_error()
    # One row per (window, message), with the group's latest event time, kept
    # once so the final watermark is read from it rather than from the records.
    counts = config.checkpoint(
        detect.with_window(kept, window)
        .groupBy("window_start", "window_end", F.when(err, F.col("error_message")).alias("error_message"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(err).alias("e"), F.max(F.unix_micros("event_time")).alias("_latest"))
    )
    latest = counts.agg(F.max("_latest")).first()[0]
    if latest is None:
        return closed_window_spikes(counts.where(F.lit(False)).drop("_latest"))
    final_wm = (latest // 1000) * 1000 - _interval_us(delay)
    return closed_window_spikes(counts.where(F.unix_micros("window_end") <= F.lit(final_wm)).drop("_latest"))


def micro_batch_alerts(rows: DataFrame) -> DataFrame:
    """The original detector, one test per micro-batch over all its rows."""
    return batch_spikes(rows).withColumn("alert_id", batch_alert_key(config.BATCH_ALERT_KEY_PREFIX, F.col("batch_id")))


__all__ = [
    "emitted_counts",
    "final_counts",
    "late_rows",
    "micro_batch_alerts",
    "replayed",
    "watermarks",
    "window_alerts",
    "with_batches",
]
