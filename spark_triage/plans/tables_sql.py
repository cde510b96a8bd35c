"""Expected-result SQL (DuckDB) for the jobs over the stored metrics and alerts."""

_CURRENT = """
WITH m AS (SELECT timezone('UTC', window_start) AS window_start, status_code, event_count, event_date, batch_id
           FROM status_metrics),
cur AS (
  SELECT window_start, status_code, event_count, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start, status_code
                                 ORDER BY batch_id DESC NULLS LAST, event_count DESC) AS rn FROM m)
  WHERE rn = 1
)
"""

CURRENT_STATUS_COUNTS_SQL = _CURRENT + "SELECT * FROM cur"

METRICS_TRAILING_RANGE_SQL = _CURRENT + """
SELECT * FROM m WHERE window_start >= TIMESTAMP '2026-01-31 00:00:00'
"""

METRICS_CHRONOLOGICAL_SQL = _CURRENT + """
SELECT row_number() OVER (ORDER BY window_start ASC NULLS LAST, status_code ASC NULLS LAST) AS rank,
       window_start, status_code, event_count FROM cur
"""

DASHBOARD_METRICS_SQL = _CURRENT + """
SELECT row_number() OVER (ORDER BY window_start ASC NULLS LAST, status_code ASC NULLS LAST) AS rank,
       window_start, status_code, event_count FROM cur WHERE window_start >= TIMESTAMP '2026-02-01 11:50:00'
"""

STATUS_SERIES_PIVOT_SQL = _CURRENT + """
SELECT make_timestamp((epoch_us(window_start) // 30000000) * 30000000) AS bucket_start,
  coalesce(sum(event_count) FILTER (WHERE status_code = 200), 0) AS s200,
  coalesce(sum(event_count) FILTER (WHERE status_code = 201), 0) AS s201,
  coalesce(sum(event_count) FILTER (WHERE status_code = 302), 0) AS s302,
  coalesce(sum(event_count) FILTER (WHERE status_code = 404), 0) AS s404,
  coalesce(sum(event_count) FILTER (WHERE status_code = 500), 0) AS s500,
  coalesce(sum(event_count) FILTER (WHERE status_code = 502), 0) AS s502,
  coalesce(sum(event_count) FILTER (WHERE status_code = 503), 0) AS s503,
  coalesce(sum(event_count) FILTER (WHERE status_code IS NULL OR status_code NOT IN (200, 201, 302, 404, 500, 502, 503)), 0) AS s_other
FROM cur WHERE window_start IS NOT NULL GROUP BY 1
"""

METRICS_PARTITIONED_SINK_SQL = _CURRENT + "SELECT DISTINCT * FROM m"

_ALERTS = """
WITH a AS (
  SELECT alert_id, timezone('UTC', alert_time) AS alert_time, total_count, error_count, error_rate, evidence,
         insight_text, error, timezone('UTC', created_at) AS created_at FROM saved_alerts),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id
                                 ORDER BY created_at, insight_text COLLATE "C" NULLS LAST) AS rn FROM a)
  WHERE rn = 1
),
latest AS (
  SELECT CAST(row_number() OVER (ORDER BY alert_time DESC, alert_id) AS INTEGER) AS rank, *
  FROM cur ORDER BY alert_time DESC, alert_id LIMIT 5
)
"""

ALERTS_TABLE_SCAN_SQL = _ALERTS + "SELECT * FROM cur"

LATEST_ALERTS_SQL = _ALERTS + "SELECT rank, alert_id, alert_time, insight_text, error, created_at FROM latest"

ALERT_LABELS_SQL = _ALERTS + """
SELECT alert_id, 'Anomaly @ ' || strftime(alert_time, '%Y-%m-%d %H:%M:%S') AS headline,
  CASE WHEN error_count IS NOT NULL AND total_count IS NOT NULL AND total_count > 0 THEN
    CAST((error_count * 20000 + total_count) // (2 * total_count) // 100 AS VARCHAR) || '.' ||
    lpad(CAST((error_count * 20000 + total_count) // (2 * total_count) % 100 AS VARCHAR), 2, '0') || '%' END AS rate_label
FROM cur
"""

DASHBOARD_ALERTS_SQL = _ALERTS + """
SELECT rank, alert_id, 'Anomaly @ ' || strftime(alert_time, '%Y-%m-%d %H:%M:%S') AS headline, insight_text FROM latest
"""

METRICS_DAILY_ROLLUP_SQL = _CURRENT + """
SELECT CAST(window_start AS DATE) AS event_date, status_code, sum(event_count)::BIGINT AS event_count
FROM cur WHERE window_start IS NOT NULL GROUP BY ALL
"""
