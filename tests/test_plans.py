"""Physical-plan properties: pruning, pushdown and no Python in detection."""

from __future__ import annotations

import datetime as dt

from spark_triage.operators import detect
from spark_triage.plans import logs as log_plans
from spark_triage.sources import logs, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_runs_without_python_and_reads_only_needed_columns(spark, sf001):
    spikes = detect.spike_windows(logs.decoded_logs(spark, f"{sf001}/log_records.parquet"))
    plan = plan_text(spikes)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "Python" not in plan
    assert "msg_key" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_rows_are_narrow_before_copies_are_dropped(spark, sf001):
    stats = plan_text(log_plans.error_stats(spark, sf001))
    assert "first(failed" in stats and "SortAggregate" not in stats and "first(error_message" not in stats
    below_shuffle = plan_text(log_plans.distinct_errors(spark, sf001)).split("hashpartitioning(topic")[1]
    assert "Filter" in below_shuffle and "= 500" in below_shuffle
