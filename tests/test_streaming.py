"""Live streaming queries against the arrival replay, on small built inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from spark_triage.sources.logs import RECORD_SCHEMA, decode_logs, unique_records
from spark_triage.streaming import jobs
from tests import replay
from tests.streamfiles import UTC, message

START = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)


def t(s: str) -> str:
    return f"2024-01-01T{s}"


# A made-up late-data case: one status, one-minute watermark, exact instants.
LATE_CASE = [
    [message(t("00:00:01")), message(t("00:00:01")), message(None)],
    [message(t("00:00:01")), message(t("00:05:00"))],
    [message(t("00:05:10"))],
    [message(t("00:00:01")), message(t("00:04:30"))],
]


@pytest.fixture()
def no_empty_batches(spark):
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    yield
    spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")


def replay_rows(spark, records):
    df = spark.createDataFrame(records, RECORD_SCHEMA)
    return replay.replayed(unique_records(decode_logs(df)))


def same_rows(a, b) -> bool:
    from collections import Counter

    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def naive(x):
    return x.replace(tzinfo=None) if x is not None else None


def burst_batches():
    """Thirty micro-batches of made-up traffic with late rows and one burst."""
    batches = []
    for b in range(30):
        base = START + dt.timedelta(seconds=30 * b)
        rows = []
        for i in range(3 + b % 4):
            ts = (base + dt.timedelta(seconds=i * 7)).strftime("%Y-%m-%dT%H:%M:%S.%f")
            rows.append(message(ts, 200 if i % 3 else 302))
        if b % 9 == 4:
            late = (base - dt.timedelta(minutes=3)).strftime("%Y-%m-%dT%H:%M:%S")
            rows.append(message(late, 200))
        if 20 <= b <= 22:
            for i in range(8):
                ts = (base + dt.timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%S.%f")
                rows.append(message(ts, 500, f"upstream timeout {i % 3}"))
        rows.append(b"not json")
        batches.append(rows)
    return batches


def test_rewriting_a_batch_replaces_its_partition(spark, tmp_path):
    from spark_triage.sources import tables

    d = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [(d, 200, 1, d.date(), 0), (d, 200, 2, d.date(), 1), (d, 500, 1, d.date(), None)],
        "window_start timestamp, status_code int, event_count long, event_date date, batch_id long",
    )
    path = str(tmp_path / "m")
    tables.write_metrics(rows, path)
    tables.write_metrics(rows.where("batch_id = 1"), path)
    back = sorted(((r.event_count, r.batch_id) for r in tables.read_metrics(spark, path).collect()), key=lambda x: (x[0], x[1] is None, x[1] or 0))
    assert back == [(1, 0), (1, None), (2, 1)]


def test_another_outage_under_a_used_alert_id_is_an_error(spark, tmp_path):
    path, write = str(tmp_path / "alerts"), jobs.explain_and_store
    alert = "select 'id' alert_id, timestamp'2026-02-02 {}:00:00' alert_time, 9L total_count, 8L error_count, 0.9D error_rate, 'down' evidence"
    for _ in range(2):
        write(spark.sql(alert.format("10")), path, None, None)
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(ValueError, match="another alert"):
        write(spark.sql(alert.format("11")), path, None, None)
