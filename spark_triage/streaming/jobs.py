"""The live processor: two named streaming queries over one record stream.

* **Metrics** (``start_metrics``): decode, keep rows with an event time,
  one-minute watermark, count per 30-second window (or exact instant) and
  status in update mode, and write each trigger's changed counts with its
  batch id into the metrics table (partitioned by date and batch; a replayed
  batch rewrites its own partitions).
* **Alerts** (``start_alerts``): per micro-batch spike test over all rows of
  the trigger (no watermark, as the original detector does), evidence,
  runbook retrieval, model note, and one alert row per firing batch, keyed by
  the batch id so that a replayed batch adds nothing.
* **Window alerts** (``start_window_alerts``): the event-time variant.
  Counts per (window, message) are kept under the watermark and emitted once
  each window closes (append mode), so replays give the same alerts.

Every query has a fixed checkpoint, a processing-time trigger (30 s by
default) and a name.  Sink failures raise, which fails the batch; a restart
redoes it from the checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spark_triage import config
from spark_triage.functions.text import alert_key, batch_alert_key
from spark_triage.operators import detect, explain
from spark_triage.sources import tables
from spark_triage.sources.logs import decode_logs

#: A knowledge base, or a function that reads its present state, or none.
KnowledgeBase = DataFrame | Callable[[], DataFrame] | None


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or config.TRIGGER_INTERVAL)


def metrics_stream(
    records: DataFrame, window: str | None = config.WINDOW, watermark: str = config.WATERMARK_DELAY
) -> DataFrame:
    """Running counts per (window, status) under the watermark.  With
    ``window=None`` the key is the exact event instant and rows without a
    time form groups of their own that are never closed."""
    logs = decode_logs(records)
    if window is None:
        return (
            logs.withWatermark("event_time", watermark)
            .groupBy(F.col("event_time").alias("window_start"), "status_code")
            .agg(F.count(F.lit(1)).alias("event_count"))
        )
    w = F.window("event_time", window)
    return (
        logs.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .groupBy(w.alias("w"), "status_code")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status_code", "event_count")
    )


def metrics_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: the trigger's changed counts, tagged with the batch
    id, replace that batch's partitions of the metrics table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("event_date", F.to_date("window_start")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counts = ["window_start", "status_code", "event_count"]
        stored = tables.read_metrics(batch.sparkSession, path).where(F.col("batch_id") == batch_id).select(counts)
        rows = rows.persist()  # otherwise every use below reads the source and the running state again
        try:
            if not stored.isEmpty() and not stored.exceptAll(rows.select(counts)).isEmpty():
                raise ValueError(f"{path} holds other counts of batch {batch_id}; a new checkpoint needs a new metrics table")
            tables.write_metrics(rows, path)
        finally:
            rows.unpersist()

    return write


def jdbc_metrics_writer(url: str, table: str, properties: dict | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink appending each trigger's counts with its batch id to
    a relational table (at least once; readers keep the newest batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_metrics_jdbc(batch, batch_id, url, table, properties)

    return write


def start_metrics(
    records: DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str = "metrics",
    window: str | None = config.WINDOW,
    trigger: str | None = config.TRIGGER_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the metrics query; ``sink`` is a metrics table path or a
    foreachBatch function."""
    config.use_utc(records.sparkSession)
    write = metrics_writer(sink) if isinstance(sink, str) else sink
    writer = (
        metrics_stream(records, window)
        .writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, trigger, available_now).start()


def batch_alerts(batch: DataFrame, batch_id: int) -> DataFrame:
    """The spike test over one micro-batch of records, run on the executors:
    ``batch_id, alert_time, total_count, error_count, error_rate, evidence``
    (at most one row)."""
    logs = decode_logs(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    return batch_spikes(logs)


def batch_spikes(logs: DataFrame) -> DataFrame:
    """Spike rows per ``batch_id`` of decoded rows (every row counts)."""
    stats = detect.with_rate(
        logs.groupBy("batch_id").agg(*detect.stats_columns(), F.max("event_time").alias("alert_time"))
    )
    firing = detect.alert_rule(stats)
    messages = detect.error_logs(logs).select("batch_id", "error_message").distinct()
    text = detect.evidence_text(detect.evidence_sample(firing, messages, group=["batch_id"]), group=["batch_id"])
    return firing.join(text, "batch_id", "left").select(
        "batch_id", "alert_time", "total_count", "error_count", "error_rate", F.coalesce("evidence", F.lit("")).alias("evidence")
    )


def explain_and_store(
    spikes: DataFrame,
    alerts_path: str,
    kb: DataFrame | None,
    model: explain.ModelFactory | None,
    ids_name_times: bool = False,
) -> None:
    """Explain the spikes not stored yet and append them to the alert table.
    Stored ids are removed before the model is called.

    A batch number stands for other records once a query has a new checkpoint, so
    another alert under a stored id is an error.  Where ids name event times
    (``ids_name_times``) a stored alert simply stays; the runbook passages are then
    stored, too."""
    from spark_triage.plans.explain import spike_prompts

    spark = spikes.sparkSession
    stored = tables.read_alerts(spark, alerts_path).select(
        "alert_id", F.col("alert_time").alias("stored_time"), F.col("evidence").alias("stored_evidence")
    )
    same = F.col("alert_time").eqNullSafe(F.col("stored_time")) & F.col("evidence").eqNullSafe(F.col("stored_evidence"))
    if not ids_name_times and not spikes.join(stored, "alert_id").where(~same).isEmpty():
        raise ValueError(f"{alerts_path} holds another alert under the same id; a new checkpoint needs a new alert table")
    fresh = spikes.join(tables.read_alerts(spark, alerts_path).select("alert_id"), "alert_id", "left_anti")
    keep = ["alert_id", "alert_time", "total_count", "error_count", "error_rate", "evidence"]
    if kb is None or model is None:
        rows = fresh.select(*keep, F.lit(None).cast("string").alias("insight_text"), F.lit(None).cast("string").alias("error"))
    else:
        prompts = spike_prompts(fresh, kb, key="alert_id")
        keep += ["context"] if ids_name_times else []
        rows = config.checkpoint(explain.generate(prompts, model=model, keep=keep))
    tables.append_alerts(spark, rows, alerts_path)


def alerts_writer(
    alerts_path: str, kb: KnowledgeBase = None, model: explain.ModelFactory | None = explain.extractive_model
) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink of the per-micro-batch detector.

    ``kb`` may be a function that returns the knowledge base; it is then read
    anew for every batch, so a rebuilt collection is used at once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            spikes = config.checkpoint(batch_alerts(batch, batch_id).withColumn(
                "alert_id", batch_alert_key(config.BATCH_ALERT_KEY_PREFIX, F.col("batch_id"))
            ))
        finally:
            batch.unpersist()
        if not spikes.isEmpty():
            explain_and_store(spikes, alerts_path, kb() if callable(kb) else kb, model)

    return write


def start_alerts(
    records: DataFrame,
    alerts_path: str,
    checkpoint: str,
    kb: KnowledgeBase = None,
    model: explain.ModelFactory | None = explain.extractive_model,
    name: str = "alerts",
    trigger: str | None = config.TRIGGER_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the per-micro-batch alert query."""
    config.use_utc(records.sparkSession)
    writer = (
        records.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(alerts_writer(alerts_path, kb, model))
    )
    return _trigger(writer, trigger, available_now).start()


def window_message_counts(records: DataFrame, window: str = config.WINDOW, watermark: str = config.WATERMARK_DELAY) -> DataFrame:
    """Rows and errors per (window, error message) under the watermark; the
    message key is null for rows that are not errors.  State is one row per
    distinct message and window, spread over tasks by key, and is dropped
    when the window closes."""
    logs = decode_logs(records).where(F.col("event_time").isNotNull())
    err = detect.is_error()
    w = F.window("event_time", window)
    return (
        logs.withWatermark("event_time", watermark)
        .groupBy(w.alias("w"), F.when(err, F.col("error_message")).alias("error_message"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(err).alias("e"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "error_message", "n", "e")
    )


def closed_window_spikes(counts: DataFrame) -> DataFrame:
    """Spike windows from closed (window, message) counts."""
    stats = detect.with_rate(
        counts.groupBy("window_start", "window_end").agg(
            F.sum("n").cast("long").alias("total_count"), F.sum("e").cast("long").alias("error_count")
        )
    )
    firing = detect.alert_rule(stats)
    messages = counts.where(F.col("e") > 0).select("window_start", "error_message")
    text = detect.evidence_text(detect.evidence_sample(firing, messages))
    return firing.join(text, "window_start", "left").select(
        alert_key(config.ALERT_KEY_PREFIX, F.col("window_start")).alias("alert_id"),
        "window_start",
        "window_end",
        "total_count",
        "error_count",
        "error_rate",
        F.coalesce("evidence", F.lit("")).alias("evidence"),
    )


def start_window_alerts(
    records: DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str = "window-alerts",
    trigger: str | None = config.TRIGGER_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the event-time detector; each window is emitted once, when the
    watermark closes it.  ``sink`` is an alert table path or a function of
    (spike rows, batch_id)."""
    config.use_utc(records.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        spikes = closed_window_spikes(batch)
        if isinstance(sink, str):
            explain_and_store(spikes.withColumnRenamed("window_end", "alert_time").drop("window_start"), sink, None, None)
        else:
            sink(spikes, batch_id)

    writer = (
        window_message_counts(records)
        .writeStream.queryName(name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, trigger, available_now).start()


def start_pipeline(
    spark: SparkSession,
    records: Callable[[], DataFrame],
    metrics_path: str,
    alerts_path: str,
    checkpoint_root: str,
    kb: KnowledgeBase = None,
    model: explain.ModelFactory | None = explain.extractive_model,
    trigger: str | None = config.TRIGGER_INTERVAL,
    available_now: bool = False,
    name: str = "storefront",
) -> list[StreamingQuery]:
    """Start both queries on the same record source, each with its own fixed
    checkpoint under ``checkpoint_root``.  ``records`` builds the source
    stream (each query reads it on its own)."""
    metrics = start_metrics(
        records(), metrics_path, f"{checkpoint_root}/metrics", name=f"{name}-metrics", trigger=trigger, available_now=available_now
    )
    alerts = start_alerts(
        records(), alerts_path, f"{checkpoint_root}/alerts", kb=kb, model=model, name=f"{name}-alerts", trigger=trigger, available_now=available_now
    )
    return [metrics, alerts]


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until one query stops or fails, then stop the others and raise
    the failure, if any.  Other queries of the session play no part, whether
    they run or ended earlier."""
    try:
        while all(q.isActive for q in queries):
            time.sleep(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        for q in queries:
            while q.isActive:
                time.sleep(poll_seconds)
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
