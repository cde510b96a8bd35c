"""Spike detection against a plain-Python version on random, skewed input."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spark_triage.operators import detect

BASE = dt.datetime(2024, 1, 1)
MESSAGES = ["", " x", "X", "x", "timeout", "Timeout", "é", "é"]

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 600)),
    st.sampled_from([500, 500, 500, 200, 503, None]),
    st.one_of(st.none(), st.sampled_from(MESSAGES)),
)


def python_spikes(rows):
    windows = defaultdict(list)
    for sec, status, msg in rows:
        if sec is None:
            continue
        windows[sec // 30].append((status, msg))
    out = {}
    for w, items in windows.items():
        errors = [m for s, m in items if s == 500 and m is not None]
        if len(errors) * 5 > len(items) and len(errors) > 5:
            out[BASE + dt.timedelta(seconds=30 * w)] = (len(items), len(errors), "\n".join(sorted(set(errors))[:10]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, max_size=80), st.integers(0, 60))
def test_spike_windows_equal_python(spark, rows, hot):
    # A third of the rows land in one window with one message.
    rows = rows + [(45, 500, "timeout")] * (len(rows) // 2 + hot)
    df = spark.createDataFrame(
        [(None if s is None else BASE + dt.timedelta(seconds=s), st_, m) for s, st_, m in rows],
        "event_time timestamp, status_code int, error_message string",
    )
    got = {r.window_start: (r.total_count, r.error_count, r.evidence) for r in detect.spike_windows(df).collect()}
    assert got == python_spikes(rows)
