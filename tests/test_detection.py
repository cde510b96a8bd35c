"""The spike rule, evidence and labels on built micro-batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_triage.functions.text import headline, rate_label, render
from spark_triage.operators import detect

SCHEMA = "batch_id long, event_time timestamp, status_code int, error_message string"


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(n_errors, n_other, status=500, message="boom", extra=()):
    t = dt.datetime(2024, 1, 1)
    out = [(0, t, status, message) for _ in range(n_errors)] + [(0, t, 200, None) for _ in range(n_other)]
    return out + list(extra)


CASES = [
    (rows_of(5, 0), False),
    (rows_of(6, 24), False),
    (rows_of(6, 23), True),
    (rows_of(10, 0, status=503), False),
    (rows_of(10, 0, message=None), False),
    (rows_of(6, 4, message=""), True),
    (rows_of(6, 23, extra=[(0, None, None, None)]), False),
]


@pytest.mark.parametrize("rows,fires", CASES)
def test_rule_is_strict_on_both_thresholds(spark, rows, fires):
    logs = batch(spark, rows)
    stats = detect.with_rate(logs.groupBy("batch_id").agg(*detect.stats_columns()))
    assert (detect.alert_rule(stats).count() == 1) is fires


def test_empty_batch_has_no_statistics(spark):
    logs = spark.createDataFrame([], SCHEMA)
    assert logs.groupBy("batch_id").agg(*detect.stats_columns()).count() == 0


def test_evidence_is_first_ten_distinct_in_code_point_order(spark):
    t = dt.datetime(2024, 1, 1)
    messages = [f"m{i:02d}" for i in range(12)] + ["m00", " x", "X", "x"]
    logs = batch(spark, [(0, t, 500, m) for m in messages])
    firing = logs.select("batch_id").distinct()
    distinct = detect.error_logs(logs).select("batch_id", "error_message").distinct()
    text = detect.evidence_text(detect.evidence_sample(firing, distinct, group=["batch_id"]), group=["batch_id"]).first().evidence
    assert text.split("\n") == sorted(set(messages))[:10]
    assert text.split("\n")[:3] == [" x", "X", "m00"]


def test_rate_label_rounds_half_up_from_counts(spark):
    df = spark.createDataFrame([(9, 32), (1, 3), (2, 3), (0, 5), (5, 0), (None, 4)], "e long, t long")
    got = [r.l for r in df.select(rate_label(F.col("e"), F.col("t")).alias("l")).collect()]
    assert got == ["28.13%", "33.33%", "66.67%", "0.00%", None, None]


def test_headline_drops_the_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 999999),)], "t timestamp")
    assert df.select(headline(F.col("t")).alias("h")).first().h == "Anomaly @ 2024-01-02 03:04:05"


def test_prompt_slots_filled_in_one_pass(spark):
    # Made-up log text holding slot names and format markers.
    df = spark.createDataFrame([("a {context} %s {error_logs}", None)], "logs string, ctx string")
    out = df.select(render("L:{error_logs}|C:{context}", {"error_logs": F.col("logs"), "context": F.col("ctx")}).alias("p")).first().p
    assert out == "L:a {context} %s {error_logs}|C:"
