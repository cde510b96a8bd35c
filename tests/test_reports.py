"""Reports over the log history against their expected-result SQL and built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_triage.operators import baseline, stretches
from spark_triage.plans import logs, reports, reports_sql
from tests.oracle import assert_same

CASES = [
    (reports.incident_report, reports_sql.INCIDENT_REPORT_SQL),
    (reports.silent_periods, reports_sql.SILENT_PERIODS_SQL),
    (reports.customer_visits, reports_sql.CUSTOMER_VISITS_SQL),
    (reports.threshold_backtest, reports_sql.THRESHOLD_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) > 0


def test_spans_join_across_chunks(spark):
    at = lambda minute: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)
    spans = [("a", at(s), at(e), 1) for s, e in [(0, 1), (50, 65), (58, 59), (70, 71), (76, 77), (300, 300)]] + [("b", at(66), at(67), 1)]
    table = spark.createDataFrame(spans, "who string, start timestamp, end timestamp, n int")
    found = stretches.joined_spans(table, 5 * reports.MINUTE, by=["who"], sums=["n"], greatest=["n"][:0])
    assert sorted(map(tuple, found.collect())) == [
        ("a", at(0), at(1), 1), ("a", at(50), at(77), 4), ("a", at(300), at(300), 1), ("b", at(66), at(67), 1),
    ]


def test_silences_are_exact(spark):
    micros = [0, 299_999_999, 600_000_000, 899_999_999, 1_200_000_000, 1_200_000_000, 90_000_000_000]
    times = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("t"))
    found = stretches.silences(times.union(spark.sql("select null")), "t", 300_000_000)
    found = found.select(F.unix_micros("silent_from"), F.unix_micros("silent_to")).collect()
    assert sorted(map(tuple, found)) == [(299_999_999, 600_000_000), (899_999_999, 1_200_000_000), (1_200_000_000, 90_000_000_000)]


def test_learned_scores_rank_spikes_above_other_windows(spark, sf001):
    scored = reports.learned_detector(spark, sf001).cache()
    spikes = {r.window_start for r in logs.alert_rule(spark, sf001).collect()}
    kept = [r.anomaly_score for r in scored.collect() if r.window_start in spikes]
    others = [r.anomaly_score for r in scored.collect() if r.window_start not in spikes]
    pairs = [(a > b) + (a == b) / 2 for a in kept for b in others]
    assert pairs and sum(pairs) / len(pairs) >= 0.95


def test_model_without_history(spark):
    windows = spark.sql("select timestamp'2026-01-01 10:00:00' window_start, 4L total_count, 4L error_count")
    model = baseline.train(windows.limit(0))
    assert model.count() == 0 and baseline.score(windows, model).first().anomaly_score > 0


def test_visits_parse_each_time_once(spark, sf001):
    parsers = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace")
    assert 0 < parsers(reports.customer_visits(spark, sf001)) <= parsers(logs._landed(spark, sf001).select("event_time"))
