"""Jobs over the stored alert table: reads, labels and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_triage import config
from spark_triage.functions.text import headline, rate_label
from spark_triage.plans import logs as log_plans
from spark_triage.sources import tables


def _alerts_path(tables_dir: str) -> str:
    return config.table_path(tables_dir, "saved_alerts")


def read_current_alerts(spark: SparkSession, path: str, schema: StructType = tables.ALERT_SCHEMA) -> DataFrame:
    """One row per alert_id, the first written copy winning; a missing table
    reads as empty."""
    config.use_utc(spark)
    return tables.first_copies(tables.read_alerts(spark, path, schema))


def latest(alerts: DataFrame, n: int = config.LATEST_ALERTS) -> DataFrame:
    """The ``n`` newest alerts (alert_time descending, then alert_id) with a
    rank; Spark runs this as a distributed top-n."""
    order = [F.col("alert_time").desc(), F.col("alert_id").asc()]
    top = alerts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def alerts_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored alerts, one row per alert."""
    return read_current_alerts(spark, _alerts_path(tables_dir))


def latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 newest alerts, newest first."""
    return latest(alerts_table_scan(spark, tables_dir)).select(
        "rank", "alert_id", "alert_time", "insight_text", "error", "created_at"
    )


def alert_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline and percentage label of every stored alert."""
    return alerts_table_scan(spark, tables_dir).select(
        "alert_id", headline(F.col("alert_time")).alias("headline"), rate_label(F.col("error_count"), F.col("total_count")).alias("rate_label")
    )


def dashboard_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's alert panel: the 5 latest alerts with headline and note."""
    return latest(alerts_table_scan(spark, tables_dir)).select(
        "rank", "alert_id", headline(F.col("alert_time")).alias("headline"), "insight_text"
    )


def alert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the newly detected alerts to (a working copy of) the stored
    table; ids that are stored already are left alone.  Returns the table."""
    path = log_plans._alert_table_copy(spark, tables_dir)
    tables.append_alerts(spark, log_plans.new_window_alerts(spark, tables_dir, tables.read_alerts(spark, path)), path)
    return read_current_alerts(spark, path)
