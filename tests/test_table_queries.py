"""The stored-metrics and stored-alert jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from spark_triage.plans import alerts, metrics, tables_sql
from tests.oracle import assert_same

CASES = [
    (metrics.current_status_counts, tables_sql.CURRENT_STATUS_COUNTS_SQL),
    (metrics.metrics_trailing_range, tables_sql.METRICS_TRAILING_RANGE_SQL),
    (metrics.metrics_chronological, tables_sql.METRICS_CHRONOLOGICAL_SQL),
    (metrics.dashboard_metrics, tables_sql.DASHBOARD_METRICS_SQL),
    (metrics.status_series_pivot, tables_sql.STATUS_SERIES_PIVOT_SQL),
    (metrics.metrics_daily_rollup, tables_sql.METRICS_DAILY_ROLLUP_SQL),
    (metrics.metrics_partitioned_sink, tables_sql.METRICS_PARTITIONED_SINK_SQL),
    (alerts.alerts_table_scan, tables_sql.ALERTS_TABLE_SCAN_SQL),
    (alerts.latest_alerts, tables_sql.LATEST_ALERTS_SQL),
    (alerts.alert_labels, tables_sql.ALERT_LABELS_SQL),
    (alerts.dashboard_alerts, tables_sql.DASHBOARD_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) > 0


def test_missing_alert_table_reads_empty(spark, tmp_path):
    df = alerts.read_current_alerts(spark, str(tmp_path / "no-such-table"))
    assert df.count() == 0
    assert "alert_id" in df.columns


def test_alert_sink_keeps_stored_rows_and_adds_new_once(spark, sf001):
    stored = alerts.alerts_table_scan(spark, sf001)
    after = alerts.alert_sink(spark, sf001)
    new = after.join(stored.select("alert_id"), "alert_id", "left_anti")
    assert after.count() == stored.count() + new.count()
    assert after.select("alert_id").distinct().count() == after.count()
    assert stored.exceptAll(after.select(*stored.columns)).count() == 0


def test_second_detection_run_adds_no_alert(spark, sf001):
    from spark_triage.plans import logs

    stored = alerts.alert_sink(spark, sf001)
    assert logs.new_window_alerts(spark, sf001, stored).count() == 0


def test_daily_counts_replace_only_their_days(spark, tmp_path):
    from spark_triage.sources import tables

    path = str(tmp_path / "daily")
    for rows in (["200, 5L, date'2026-01-01'", "200, 7L, date'2026-01-02'"], ["500, 9L, date'2026-01-02'"], ["500, 9L, date'2026-01-02'"]):
        tables.write_daily_counts(spark.sql("select * from values " + ", ".join(f"({r})" for r in rows) + " t(status_code, event_count, event_date)"), path)
    found = sorted((r.event_date.day, r.status_code, r.event_count) for r in tables.read_daily_counts(spark, path).collect())
    assert found == [(1, 200, 5), (2, 500, 9)]
