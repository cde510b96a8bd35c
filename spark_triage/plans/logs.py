"""Jobs over the landed log records: decoding, counts and spike detection.

Each job takes a SparkSession and the folder that holds the input tables
(``log_records.parquet`` ...), and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_triage import config
from spark_triage.functions.text import alert_key
from spark_triage.operators import detect, metrics
from spark_triage.sources import logs as L
from spark_triage.sources import tables


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    config.use_utc(spark)
    return L.decoded_logs(spark, config.table_path(tables_dir, "log_records"))


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    config.use_utc(spark)
    return L.landed_logs(spark, config.table_path(tables_dir, "log_records"))


def _detection_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record with message text on error rows only."""
    return L.unique_records(detect.errors_only(_landed(spark, tables_dir)))


def log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's message decoded into the five typed log fields."""
    return _logs(spark, tables_dir).select(*L.RECORD_KEY, "kafka_time", *L.LOG_COLUMNS)


def event_time_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's event-time text and the UTC instant it names (or null)."""
    return _logs(spark, tables_dir).select(*L.RECORD_KEY, "timestamp_text", "event_time")


def log_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose message is not a JSON object, with the reason; they are
    written to a quarantine table and the table is read back."""
    config.use_utc(spark)
    records = L.unique_records(L.read_log_records(spark, config.table_path(tables_dir, "log_records")))
    path = config.run_folder(spark, "quarantine")
    L.write_quarantine(L.decode_failures(records), path)
    return spark.read.parquet(path)


def error_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that count as errors."""
    errors = L.unique_records(detect.error_logs(_landed(spark, tables_dir)))
    return errors.select(*L.RECORD_KEY, "event_time", "error_message")


def log_publish_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows replayed as JSON messages; the messages are also written
    as UTF-8 text to a folder, the file form of the topic."""
    messages = L.encode_logs(_logs(spark, tables_dir))
    L.publish_to_folder(messages, config.run_folder(spark, "published"))
    return messages


def status_counts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact event instant and status."""
    return metrics.status_counts(L.unique_records(_landed(spark, tables_dir)), window=None)


def status_counts_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per 30-second event-time window and status."""
    return metrics.status_counts(L.unique_records(_landed(spark, tables_dir))).select(
        "window_start", "window_end", "status_code", "event_count"
    )


def error_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, errors and error rate per 30-second window."""
    flagged = _landed(spark, tables_dir).select(*L.RECORD_KEY, "event_time", detect.is_error().alias("failed"))
    return detect.error_stats(L.unique_records(flagged), error=F.col("failed"))


def distinct_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct error messages per 30-second window."""
    return detect.distinct_errors(L.unique_records(detect.error_logs(_landed(spark, tables_dir))))


def alert_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-second windows whose rate and count pass both thresholds."""
    return detect.alert_rule(error_stats(spark, tables_dir))


def evidence_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 10 distinct error messages per firing window, ranked."""
    logs = _detection_logs(spark, tables_dir)
    return detect.evidence_sample(detect.alert_rule(detect.error_stats(logs)), detect.distinct_errors(logs))


def evidence_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each firing window's evidence as one newline-joined text."""
    return detect.evidence_text(evidence_sample(spark, tables_dir))


def error_spike_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and evidence of every firing 30-second window."""
    return detect.spike_windows(_detection_logs(spark, tables_dir))


def new_window_alerts(spark: SparkSession, tables_dir: str, stored: DataFrame) -> DataFrame:
    """Spike windows as alert rows under repeatable keys, minus the stored ids."""
    spikes = error_spike_windows(spark, tables_dir)
    alerts = spikes.select(
        alert_key(config.ALERT_KEY_PREFIX, F.col("window_start")).alias("alert_id"),
        F.col("window_end").alias("alert_time"),
        "total_count",
        "error_count",
        "error_rate",
        "evidence",
        F.lit(None).cast("string").alias("insight_text"),
        F.lit(None).cast("string").alias("error"),
    )
    return alerts.join(stored.select("alert_id"), "alert_id", "left_anti")


def alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run detection over the stored history and append the alerts that
    are not stored yet, so that running it again adds nothing.  Returns the rows added."""
    path = _alert_table_copy(spark, tables_dir)
    stamp = tables.append_alerts(spark, new_window_alerts(spark, tables_dir, tables.read_alerts(spark, path)), path)
    added = tables.read_alerts(spark, path).where(F.col("created_at") == F.lit(stamp).cast("timestamp"))
    return added.drop("created_at")


def _alert_table_copy(spark: SparkSession, tables_dir: str) -> str:
    """A working copy of the stored alert table in the shared folder."""
    path = config.run_folder(spark, "alerts")
    tables.copy_table(spark.read.schema(tables.ALERT_SCHEMA).parquet(config.table_path(tables_dir, "saved_alerts")), path)
    return path


def metrics_backfill(
    spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 2, 3), batch_id: int = 9_000_000_000
) -> DataFrame:
    """Recompute one day of 30-second metrics from the records and write them
    into the metrics table as one batch; only that batch's partition of that
    day is replaced.  Returns what the table holds for that batch."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    own = _landed(spark, tables_dir).where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    counts = metrics.status_counts(L.unique_records(own))
    rows = counts.withColumn("event_date", F.lit(day)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    path = config.run_folder(spark, "metrics")
    tables.write_metrics(rows, path)
    table = tables.read_metrics(spark, path, with_window_end=True)
    return table.where((F.col("event_date") == F.lit(day)) & (F.col("batch_id") == batch_id)).select(
        "window_start", "window_end", "status_code", "event_count", "event_date", "batch_id"
    )
