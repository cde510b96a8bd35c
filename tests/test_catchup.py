"""Live queries over many arrival intervals at once, against the same rules in one batch job."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from spark_triage.sources import tables
from spark_triage.sources.logs import RECORD_SCHEMA, decode_logs, unique_records
from tests import replay
from tests.streamfiles import write_batches
from tests.test_streaming import START, burst_batches


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """A made-up hour of traffic with late rows, one burst and stored copies, and its rows with batch and lateness."""
    folder = str(tmp_path_factory.mktemp("history"))
    records = spark.createDataFrame(write_batches(f"{folder}/files", burst_batches(), START), RECORD_SCHEMA)
    records.union(records.limit(40)).write.parquet(f"{folder}/log_records.parquet")
    return folder, replay.replayed(unique_records(decode_logs(records))).cache()


def rows_of(df, columns=None):
    return Counter(map(tuple, df.select(columns or df.columns).collect()))


def test_a_few_tasks_list_a_table_of_many_partitions(spark, tmp_path):
    path, context = str(tmp_path / "table"), spark.sparkContext
    spark.range(80).withColumn("part", F.col("id")).coalesce(1).write.partitionBy("part").parquet(path)
    context.setJobGroup("listing", "list the table")
    try:
        stored = tables.read_or_empty(spark, path, "id long, part long")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * context.defaultParallelism < 80
    assert stored.count() == 80


@pytest.fixture(scope="module")
def with_runbook(spark, history, tmp_path_factory):
    """The same traffic, a made-up runbook, and one stored alert for the first window with a spike."""
    folder, rows = history
    own = str(tmp_path_factory.mktemp("runbook"))
    spark.read.parquet(f"{folder}/log_records.parquet").write.parquet(f"{own}/log_records.parquet")
    runbook = [("kb/a.md", dt.datetime(2026, 1, 1), 30, bytearray(b"Upstream timeout: call the upstream team."))]
    spark.createDataFrame(runbook, "path string, modified_at timestamp, length long, content binary").write.parquet(f"{own}/runbook_files.parquet")
    first = replay.window_alerts(rows).orderBy("window_start").first()
    stored = [(first.alert_id, first.window_end, None, None, None, None, "known", None, dt.datetime(2026, 1, 1))]
    spark.createDataFrame(stored, tables.ALERT_SCHEMA).write.parquet(f"{own}/saved_alerts.parquet")
    return own, rows, first.alert_id


COLUMNS = ["alert_id", "alert_time", "total_count", "error_count", "error_rate", "evidence"]
