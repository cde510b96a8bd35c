"""The log jobs against their expected-result SQL, on the generated and the odd tables."""

from __future__ import annotations

import pytest

from spark_triage.plans import logs, logs_sql
from tests.oracle import assert_same

CASES = [
    ("log_decode", logs_sql.LOG_DECODE_SQL),
    ("event_time_cast", logs_sql.EVENT_TIME_CAST_SQL),
    ("log_decode_failures", logs_sql.LOG_DECODE_FAILURES_SQL),
    ("error_filter", logs_sql.ERROR_FILTER_SQL),
    ("status_counts_exact", logs_sql.STATUS_COUNTS_EXACT_SQL),
    ("status_counts_tumbling", logs_sql.STATUS_COUNTS_TUMBLING_SQL),
    ("error_stats", logs_sql.ERROR_STATS_SQL),
    ("distinct_errors", logs_sql.DISTINCT_ERRORS_SQL),
    ("alert_rule", logs_sql.ALERT_RULE_SQL),
    ("evidence_sample", logs_sql.EVIDENCE_SAMPLE_SQL),
    ("evidence_text", logs_sql.EVIDENCE_TEXT_SQL),
    ("error_spike_windows", logs_sql.ERROR_SPIKE_WINDOWS_SQL),
    ("metrics_backfill", logs_sql.METRICS_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    n = assert_same(getattr(logs, name)(spark, tables_dir), sql, tables_dir)
    assert n > 0
