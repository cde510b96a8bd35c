"""Expected-result SQL (DuckDB) for the log jobs, used by the tests.

Each constant states, over views named after the input tables, what the job
of the same name returns.  The decoding is written independently of the
Spark code: DuckDB's own JSON and UTF-8 functions, one row per record id.
"""

# The decoded log rows, one per record (stored copies count once).
DECODED_LOGS_SQL = r"""
WITH rec AS (
  SELECT topic, kafka_partition, kafka_offset, any_value(kafka_time) AS kafka_time,
         any_value(msg_value) AS msg_value
  FROM log_records GROUP BY topic, kafka_partition, kafka_offset
),
txt AS (
  SELECT *, CASE WHEN msg_value IS NOT NULL THEN try(decode(msg_value)) END AS s FROM rec
),
obj AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN
              CASE WHEN json_type(s) = 'OBJECT' THEN s::JSON END END AS j
  FROM txt
),
fields AS (
  SELECT topic, kafka_partition, kafka_offset, timezone('UTC', kafka_time) AS kafka_time,
    CASE WHEN json_type(j->'$.timestamp') = 'VARCHAR' THEN j->>'$.timestamp'
         WHEN json_type(j->'$.timestamp') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') THEN (j->'$.timestamp')::VARCHAR END AS timestamp_text,
    CASE WHEN json_type(j->'$.user_id') = 'VARCHAR' THEN j->>'$.user_id'
         WHEN json_type(j->'$.user_id') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') THEN (j->'$.user_id')::VARCHAR END AS user_id,
    CASE WHEN json_type(j->'$.event_type') = 'VARCHAR' THEN j->>'$.event_type'
         WHEN json_type(j->'$.event_type') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') THEN (j->'$.event_type')::VARCHAR END AS event_type,
    CASE WHEN json_type(j->'$.status_code') IN ('UBIGINT','BIGINT')
          AND (j->'$.status_code')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN (j->'$.status_code')::INTEGER END AS status_code,
    CASE WHEN json_type(j->'$.error_message') = 'VARCHAR' THEN j->>'$.error_message'
         WHEN json_type(j->'$.error_message') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') THEN (j->'$.error_message')::VARCHAR END AS error_message
  FROM obj
),
parts AS (
  SELECT *, regexp_extract(timestamp_text,
    '^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$',
    ['y','mo','d','h','mi','s','f','z']) AS p
  FROM fields
),
logs AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_time, timestamp_text, user_id, event_type, status_code, error_message,
    CASE WHEN p.y <> '' AND TRY_CAST(p.s AS INT) < 60
              AND try(make_timestamp(TRY_CAST(p.y AS BIGINT), TRY_CAST(p.mo AS BIGINT), TRY_CAST(p.d AS BIGINT),
                                     TRY_CAST(p.h AS BIGINT), TRY_CAST(p.mi AS BIGINT), TRY_CAST(p.s AS DOUBLE))) IS NOT NULL
         THEN make_timestamp(
                epoch_us(make_timestamp(TRY_CAST(p.y AS BIGINT), TRY_CAST(p.mo AS BIGINT), TRY_CAST(p.d AS BIGINT),
                                        TRY_CAST(p.h AS BIGINT), TRY_CAST(p.mi AS BIGINT), TRY_CAST(p.s AS DOUBLE)))
                + CASE WHEN p.f = '' THEN 0 ELSE TRY_CAST(rpad(substr(p.f, 2), 6, '0') AS BIGINT) END
                - CASE WHEN p.z IN ('', 'Z') THEN 0
                       ELSE (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                            * (TRY_CAST(substr(p.z, 2, 2) AS BIGINT) * 60 + TRY_CAST(substr(p.z, 5, 2) AS BIGINT)) * 60000000 END)
    END AS event_time
  FROM parts
)
"""

_WINDOWED = r"""
, win AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start,
            make_timestamp((epoch_us(event_time) // 30000000) * 30000000 + 30000000) AS window_end,
            coalesce(status_code = 500 AND error_message IS NOT NULL, false) AS is_error
  FROM logs WHERE event_time IS NOT NULL
),
stats AS (
  SELECT window_start, window_end, count(*) AS total_count, count(*) FILTER (WHERE is_error) AS error_count,
         count(*) FILTER (WHERE is_error) / count(*) AS error_rate
  FROM win GROUP BY window_start, window_end
),
firing AS (
  SELECT * FROM stats WHERE error_count * 5 > total_count AND error_count > 5
),
distinct_errors AS (
  SELECT DISTINCT window_start, error_message FROM win WHERE is_error
),
sample AS (
  SELECT * FROM (
    SELECT d.window_start, d.error_message,
           row_number() OVER (PARTITION BY d.window_start ORDER BY d.error_message COLLATE "C") AS rank
    FROM distinct_errors d SEMI JOIN firing f ON d.window_start = f.window_start)
  WHERE rank <= 10
),
evidence AS (
  SELECT window_start, string_agg(error_message, chr(10) ORDER BY rank) AS evidence FROM sample GROUP BY window_start
)
"""

LOG_DECODE_SQL = DECODED_LOGS_SQL + """
SELECT topic, kafka_partition, kafka_offset, kafka_time, event_time, user_id, event_type, status_code, error_message FROM logs
"""

EVENT_TIME_CAST_SQL = DECODED_LOGS_SQL + """
SELECT topic, kafka_partition, kafka_offset, timestamp_text, event_time FROM logs
"""

LOG_DECODE_FAILURES_SQL = r"""
WITH rec AS (
  SELECT topic, kafka_partition, kafka_offset, any_value(kafka_time) AS kafka_time, any_value(msg_value) AS v
  FROM log_records GROUP BY topic, kafka_partition, kafka_offset
), t AS (
  SELECT *, CASE WHEN v IS NOT NULL THEN try(decode(v)) END AS s FROM rec
)
SELECT topic, kafka_partition, kafka_offset, timezone('UTC', kafka_time) AS kafka_time,
  CASE WHEN v IS NULL THEN 'null' WHEN octet_length(v) = 0 THEN 'empty' WHEN s IS NULL THEN 'not_utf8'
       WHEN NOT json_valid(s) THEN 'not_json' WHEN json_type(s) <> 'OBJECT' THEN 'not_object' END AS reason
FROM t
WHERE v IS NULL OR octet_length(v) = 0 OR s IS NULL OR NOT json_valid(s) OR json_type(s) <> 'OBJECT'
"""

ERROR_FILTER_SQL = DECODED_LOGS_SQL + """
SELECT topic, kafka_partition, kafka_offset, event_time, error_message FROM logs
WHERE status_code = 500 AND error_message IS NOT NULL
"""

STATUS_COUNTS_EXACT_SQL = DECODED_LOGS_SQL + """
SELECT event_time AS window_start, status_code, count(*) AS event_count FROM logs GROUP BY ALL
"""

STATUS_COUNTS_TUMBLING_SQL = DECODED_LOGS_SQL + _WINDOWED + """
SELECT window_start, window_end, status_code, count(*) AS event_count FROM win GROUP BY ALL
"""

ERROR_STATS_SQL = DECODED_LOGS_SQL + _WINDOWED + "SELECT * FROM stats"

DISTINCT_ERRORS_SQL = DECODED_LOGS_SQL + _WINDOWED + "SELECT * FROM distinct_errors"

ALERT_RULE_SQL = DECODED_LOGS_SQL + _WINDOWED + "SELECT * FROM firing"

EVIDENCE_SAMPLE_SQL = DECODED_LOGS_SQL + _WINDOWED + "SELECT window_start, CAST(rank AS INTEGER) AS rank, error_message FROM sample"

EVIDENCE_TEXT_SQL = DECODED_LOGS_SQL + _WINDOWED + "SELECT * FROM evidence"

ERROR_SPIKE_WINDOWS_SQL = DECODED_LOGS_SQL + _WINDOWED + """
SELECT f.window_start, f.window_end, f.total_count, f.error_count, f.error_rate, e.evidence
FROM firing f JOIN evidence e USING (window_start)
"""

METRICS_BACKFILL_SQL = DECODED_LOGS_SQL + _WINDOWED + """
SELECT window_start, window_end, status_code, count(*) AS event_count, DATE '2026-02-03' AS event_date,
       CAST(9000000000 AS BIGINT) AS batch_id
FROM win WHERE window_start >= TIMESTAMP '2026-02-03 00:00:00' AND window_start < TIMESTAMP '2026-02-04 00:00:00'
GROUP BY ALL
"""

ALERT_BACKFILL_SQL = DECODED_LOGS_SQL + _WINDOWED + """
SELECT sha256('storefront:' || strftime(f.window_start, '%Y-%m-%d %H:%M:%S')) AS alert_id, f.window_end AS alert_time,
       f.total_count, f.error_count, f.error_rate, e.evidence, CAST(NULL AS VARCHAR) AS insight_text, CAST(NULL AS VARCHAR) AS error
FROM firing f JOIN evidence e USING (window_start)
WHERE sha256('storefront:' || strftime(f.window_start, '%Y-%m-%d %H:%M:%S')) NOT IN (SELECT alert_id FROM saved_alerts)
"""
