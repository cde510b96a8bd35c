"""Expected-result SQL (DuckDB) for the processor jobs, used by the tests.

The micro-batch of a record is the rank of its 30-second arrival interval
among the non-empty ones; the watermark a batch is filtered with is the
greatest event time of the batches up to two before it, cut to
milliseconds, minus one minute.
"""

from spark_triage.plans.logs_sql import DECODED_LOGS_SQL

LOG_STREAM_SOURCE_SQL = """
SELECT topic, kafka_partition, kafka_offset, timezone('UTC', any_value(kafka_time)) AS kafka_time,
       any_value(msg_key) AS msg_key, any_value(msg_value) AS msg_value
FROM log_records GROUP BY topic, kafka_partition, kafka_offset
"""

_REPLAYED = DECODED_LOGS_SQL + r"""
, slots AS (SELECT DISTINCT epoch_us(kafka_time) // 30000000 AS slot FROM logs),
ranked AS (SELECT slot, row_number() OVER (ORDER BY slot) - 1 AS batch_id FROM slots),
b AS (SELECT l.*, r.batch_id FROM logs l JOIN ranked r ON epoch_us(l.kafka_time) // 30000000 = r.slot),
per_batch AS (SELECT batch_id, max(event_time) AS mx FROM b GROUP BY batch_id),
running AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
            FROM per_batch),
wm AS (SELECT batch_id, (epoch_us(lag(seen, 2) OVER (ORDER BY batch_id)) // 1000) * 1000 - 60000000 AS wm_us FROM running),
rows AS (SELECT b.*, coalesce(epoch_us(b.event_time) <= wm.wm_us, false) AS late FROM b LEFT JOIN wm USING (batch_id)),
kept AS (SELECT *, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start,
                   make_timestamp((epoch_us(event_time) // 30000000) * 30000000 + 30000000) AS window_end,
                   coalesce(status_code = 500 AND error_message IS NOT NULL, false) AS is_error
         FROM rows WHERE NOT late AND event_time IS NOT NULL)
"""

STREAM_LATE_DATA_SQL = _REPLAYED + """
SELECT topic, kafka_partition, kafka_offset, kafka_time, event_time, batch_id FROM rows WHERE late
"""

STREAM_STATUS_COUNTS_SQL = _REPLAYED + """
SELECT window_start, window_end, status_code, count(*) AS event_count FROM kept GROUP BY ALL
"""

STREAM_RESUME_SQL = STREAM_STATUS_COUNTS_SQL

STREAM_STATUS_COUNTS_EXACT_SQL = _REPLAYED + """
SELECT event_time AS window_start, status_code, count(*) AS event_count FROM rows WHERE NOT late GROUP BY ALL
"""

METRICS_DATABASE_SINK_SQL = _REPLAYED + """
SELECT window_start, window_end, status_code, count(*) AS event_count, max(batch_id) AS batch_id FROM kept GROUP BY ALL
"""

STREAM_METRICS_TO_TABLE_SQL = _REPLAYED + """
, inc AS (SELECT window_start, window_end, status_code, batch_id, count(*) AS n FROM kept GROUP BY ALL)
SELECT window_start, window_end, status_code,
       CAST(sum(n) OVER (PARTITION BY window_start, status_code ORDER BY batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS event_count,
       CAST(window_start AS DATE) AS event_date, batch_id
FROM inc
"""

STREAM_BATCH_ALERTS_SQL = _REPLAYED + r"""
, bstats AS (
  SELECT batch_id, max(event_time) AS alert_time, count(*) AS total_count,
         count(*) FILTER (WHERE status_code = 500 AND error_message IS NOT NULL) AS error_count
  FROM rows GROUP BY batch_id),
bfire AS (SELECT *, error_count / total_count AS error_rate FROM bstats
          WHERE error_count * 5 > total_count AND error_count > 5),
bmsg AS (SELECT DISTINCT batch_id, error_message FROM rows WHERE status_code = 500 AND error_message IS NOT NULL),
bsample AS (SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY m.batch_id ORDER BY m.error_message COLLATE "C") AS rank
                           FROM bmsg m SEMI JOIN bfire f ON m.batch_id = f.batch_id) WHERE rank <= 10),
bev AS (SELECT batch_id, string_agg(error_message, chr(10) ORDER BY rank) AS evidence FROM bsample GROUP BY batch_id)
SELECT f.batch_id, f.alert_time, f.total_count, f.error_count, f.error_rate, e.evidence
FROM bfire f JOIN bev e USING (batch_id)
"""

STREAM_WINDOW_ALERTS_SQL = _REPLAYED + r"""
, final_wm AS (SELECT (max(epoch_us(event_time)) // 1000) * 1000 - 60000000 AS wm FROM kept),
wstats AS (
  SELECT window_start, window_end, count(*) AS total_count, count(*) FILTER (WHERE is_error) AS error_count
  FROM kept GROUP BY ALL),
wfire AS (SELECT w.*, w.error_count / w.total_count AS error_rate FROM wstats w, final_wm
          WHERE w.error_count * 5 > w.total_count AND w.error_count > 5 AND epoch_us(w.window_end) <= final_wm.wm),
wmsg AS (SELECT DISTINCT window_start, error_message FROM kept WHERE is_error),
wsample AS (SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY m.window_start ORDER BY m.error_message COLLATE "C") AS rank
                           FROM wmsg m SEMI JOIN wfire f ON m.window_start = f.window_start) WHERE rank <= 10),
wev AS (SELECT window_start, string_agg(error_message, chr(10) ORDER BY rank) AS evidence FROM wsample GROUP BY window_start)
SELECT sha256('storefront:' || strftime(f.window_start, '%Y-%m-%d %H:%M:%S')) AS alert_id,
       f.window_start, f.window_end, f.total_count, f.error_count, f.error_rate, e.evidence
FROM wfire f JOIN wev e USING (window_start)
"""
