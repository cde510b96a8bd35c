"""Jobs over the stored metrics table (running counts written per trigger)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spark_triage import config
from spark_triage.operators import metrics
from spark_triage.sources import tables

UTC = dt.timezone.utc


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    config.use_utc(spark)
    return tables.read_metrics(spark, config.table_path(tables_dir, "status_metrics"))


def current_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current count per (time, status): the newest batch's row."""
    return metrics.current_counts(_stored(spark, tables_dir))


def metrics_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current counts per day and status, stored as a table of their own so that
    long histories can be charted; a rerun replaces the days it computes."""
    path = f"{config.run_folder(spark, 'daily-metrics')}/status_counts"
    tables.write_daily_counts(metrics.daily_counts(metrics.current_counts(_stored(spark, tables_dir))), path)
    return tables.read_daily_counts(spark, path)


def metrics_trailing_range(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 2, 1, tzinfo=UTC), lookback: str = "1 day"
) -> DataFrame:
    """Stored rows from ``as_of - lookback`` onward, as stored."""
    return metrics.trailing(_stored(spark, tables_dir), as_of, lookback)


def metrics_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current counts in time order with a rank."""
    return metrics.chronological(metrics.current_counts(_stored(spark, tables_dir)))


def status_series_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current counts per 30-second bucket, one column per status."""
    return metrics.status_series(metrics.current_counts(_stored(spark, tables_dir)))


def dashboard_metrics(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2026, 2, 1, 12, tzinfo=UTC),
    lookback: str = config.METRICS_LOOKBACK,
) -> DataFrame:
    """The dashboard's metrics panel: current counts from ``as_of - lookback``
    on, in time order.  The range filter runs before the newest-row
    aggregate (it keys on window_start, so the two commute) and prunes dates."""
    recent = metrics.trailing(_stored(spark, tables_dir), as_of, lookback)
    return metrics.chronological(metrics.current_counts(recent))


def metrics_partitioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored rows batch by batch into a table partitioned by date
    and batch, then write every batch again; the second write replaces the
    same partitions, so the table is unchanged.  Exact copies of a row carry
    no information and are written once."""
    rows = _stored(spark, tables_dir).dropDuplicates()
    path = config.run_folder(spark, "metrics")
    tables.write_metrics(rows, path)
    tables.write_metrics(rows, path)
    return tables.read_metrics(spark, path)
