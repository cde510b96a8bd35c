"""Expected-result SQL (DuckDB) for the reports, used by the tests."""

from spark_triage.plans.logs_sql import DECODED_LOGS_SQL

_WINDOWS = DECODED_LOGS_SQL + r"""
, timed AS (SELECT *, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start,
                   coalesce(status_code = 500 AND error_message IS NOT NULL, false) AS failed
            FROM logs WHERE event_time IS NOT NULL),
stats AS (SELECT window_start, count(*) AS total_count, count(*) FILTER (WHERE failed) AS error_count FROM timed GROUP BY 1)
"""

INCIDENT_REPORT_SQL = _WINDOWS + r"""
, firing AS (SELECT epoch_us(window_start) AS t FROM stats WHERE error_count * 5 > total_count AND error_count > 5),
marked AS (SELECT t, CASE WHEN t - lag(t) OVER (ORDER BY t) <= 330000000 THEN 0 ELSE 1 END AS begins FROM firing),
numbered AS (SELECT t, sum(begins) OVER (ORDER BY t) AS incident FROM marked),
incidents AS (SELECT incident, make_timestamp(min(t)) AS incident_start, make_timestamp(max(t) + 30000000) AS incident_end,
                     count(*) AS firing_windows FROM numbered GROUP BY incident),
own AS (SELECT i.*, l.user_id, l.error_message, l.failed FROM incidents i
        JOIN timed l ON l.event_time >= i.incident_start AND l.event_time < i.incident_end),
messages AS (SELECT incident, error_message, count(*) AS n FROM own WHERE failed GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident ORDER BY n DESC, error_message COLLATE "C") AS place
                       FROM messages) WHERE place = 1)
SELECT incident_start, incident_end, firing_windows, count(*) AS total_count, count(*) FILTER (WHERE failed) AS error_count,
       count(DISTINCT user_id) FILTER (WHERE failed) AS affected_users, any_value(top.error_message) AS top_message,
       any_value(top.n) AS top_message_count
FROM own JOIN top USING (incident) GROUP BY incident_start, incident_end, firing_windows
"""

SILENT_PERIODS_SQL = """
WITH times AS (SELECT DISTINCT timezone('UTC', kafka_time) AS t FROM log_records),
pairs AS (SELECT t AS silent_from, lead(t) OVER (ORDER BY t) AS silent_to FROM times)
SELECT * FROM pairs WHERE epoch_us(silent_to) - epoch_us(silent_from) >= 300000000
"""

CUSTOMER_VISITS_SQL = DECODED_LOGS_SQL + r"""
, own AS (SELECT user_id, event_time, coalesce(event_type IN ('checkout_page', 'payment_status'), false) AS checkout,
                 coalesce(status_code = 500 AND error_message IS NOT NULL, false) AS failed
          FROM logs WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
marked AS (SELECT *, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS begins
           FROM own WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM marked),
ended AS (SELECT *, max(event_time) OVER (PARTITION BY user_id, visit) AS visit_end FROM numbered)
SELECT user_id, min(event_time) AS visit_start, visit_end, count(*) AS request_count, count(*) FILTER (WHERE failed) AS error_count,
       bool_or(checkout) AS reached_checkout, bool_or(failed AND event_time = visit_end) AS ended_on_error
FROM ended GROUP BY user_id, visit, visit_end
"""

THRESHOLD_BACKTEST_SQL = _WINDOWS + """
SELECT CAST(rate AS INTEGER) AS rate_percent, CAST(least AS INTEGER) AS error_threshold, count(window_start) AS alert_windows,
       CAST(coalesce(sum(error_count), 0) AS BIGINT) AS alerted_errors
FROM (SELECT unnest([5, 10, 20, 30, 50]) AS rate) CROSS JOIN (SELECT unnest([2, 5, 10, 20, 50]) AS least)
LEFT JOIN stats ON error_count * 100 > rate * total_count AND error_count > least
GROUP BY rate, least
"""
