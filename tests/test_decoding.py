"""Decoding of single messages: malformed input, mistyped fields, time forms."""

from __future__ import annotations

import datetime as dt

import pytest

from spark_triage.functions.logjson import failure_reason
from spark_triage.sources.logs import decode_logs, encode_logs

D = dt.datetime


def decode_one(spark, value):
    df = spark.createDataFrame([("t", 0, 1, D(2024, 1, 1), None, value)], "topic string, kafka_partition int, kafka_offset long, kafka_time timestamp, msg_key binary, msg_value binary")
    return decode_logs(df).collect()[0]


# Made-up malformed messages for the test: truncated, empty, arrays, bare
# values, trailing text, two objects and bytes that are not UTF-8.
@pytest.mark.parametrize(
    "value",
    [b"{not json", b"", None, b'[{"status_code": 500}]', b'"text"', b"12", b"null", b'{"status_code": 500} trailing', b'{"a": 1}{"b": 2}', b'{"error_message": "\xff\xfe"}'],
)
def test_unusable_messages_decode_to_all_null(spark, value):
    row = decode_one(spark, value)
    assert [row.event_time, row.user_id, row.event_type, row.status_code, row.error_message] == [None] * 5


def test_mistyped_fields_are_null_and_others_kept(spark):
    row = decode_one(spark, b'{"status_code": "500", "user_id": 7, "event_type": "x", "error_message": "e", "extra": 1}')
    assert (row.status_code, row.user_id, row.event_type, row.error_message) == (None, "7", "x", "e")
    assert decode_one(spark, b'{"status_code": 500.0}').status_code is None
    assert decode_one(spark, b'{"status_code": 3000000000}').status_code is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T00:00:01", D(2024, 1, 1, 0, 0, 1)),
        ("2024-01-01 00:00:01.5", D(2024, 1, 1, 0, 0, 1, 500000)),
        ("2024-01-01T02:00:01.000123+02:00", D(2024, 1, 1, 0, 0, 1, 123)),
        ("2024-01-01T00:00:01.000001Z", D(2024, 1, 1, 0, 0, 1, 1)),
        ("2023-12-31T19:00:00-05:00", D(2024, 1, 1, 0, 0, 0)),
        ("nope", None),
        ("2024-02-30T00:00:00", None),
        ("2024-01-01T24:00:00", None),
        ("2024-01-01T23:59:60", None),
        ("2024-01-01T00:00:01.1234567", None),
        ("2024-01-01  00:00:01", None),
        ("", None),
    ],
)
def test_event_time_forms(spark, text, expected):
    row = decode_one(spark, ('{"timestamp": "%s"}' % text).encode())
    assert row.event_time == expected


def test_numeric_timestamp_is_text_but_no_time(spark):
    row = decode_one(spark, b'{"timestamp": 1770008100}')
    assert row.timestamp_text == "1770008100" and row.event_time is None


# Made-up messages for the test, one per rejection reason.
@pytest.mark.parametrize(
    "value,reason",
    [(None, "null"), (b"", "empty"), (b"\xff\xfe", "not_utf8"), (b'{"a": ', "not_json"), (b"plain", "not_json"),
     (b"[1]", "not_object"), (b'"s"', "not_object"), (b"null", "not_object"), (b'{"status_code": "x"}', None), (b"{}", None)],
)
def test_failure_reasons(spark, value, reason):
    df = spark.createDataFrame([(value,)], "v binary")
    assert df.select(failure_reason(df.v).alias("r")).first().r == reason


def test_publish_round_trip_keeps_nulls_microseconds_and_text(spark):
    # Made-up log messages with braces, %s, a newline and decomposed Unicode.
    values = [
        b'{"timestamp": "2024-01-01T00:00:01.000123", "user_id": "u", "event_type": "e", "status_code": 500, "error_message": "x {context} %s\\n e\\u0301"}',
        b'{"timestamp": null, "user_id": null, "event_type": null, "status_code": null, "error_message": null}',
    ]
    df = spark.createDataFrame([("t", 0, i, D(2024, 1, 1), None, v) for i, v in enumerate(values)], "topic string, kafka_partition int, kafka_offset long, kafka_time timestamp, msg_key binary, msg_value binary")
    logs = decode_logs(df)
    published = encode_logs(logs)
    assert '"error_message":null' in published.orderBy("kafka_offset").collect()[1].value
    again = decode_logs(published.selectExpr("topic", "kafka_partition", "kafka_offset", "timestamp'2024-01-01' as kafka_time", "cast(value as binary) as msg_value"))
    cols = ["kafka_offset", "event_time", "user_id", "event_type", "status_code", "error_message"]
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, logs.select(*cols).collect()))


def test_publish_round_trip_on_whole_table(spark, sf001):
    from pyspark.sql import functions as F

    from spark_triage.sources.logs import decoded_logs

    logs = decoded_logs(spark, f"{sf001}/log_records.parquet")
    published = encode_logs(logs, keep=["topic", "kafka_partition", "kafka_offset", "kafka_time"])
    again = decode_logs(published.withColumn("msg_value", F.col("value").cast("binary")))
    cols = ["topic", "kafka_partition", "kafka_offset", "event_time", "user_id", "event_type", "status_code", "error_message"]
    from collections import Counter

    before = Counter(map(tuple, logs.select(*cols).collect()))
    after = Counter(map(tuple, again.select(*cols).collect()))
    assert before == after and sum(before.values()) > 0


# Made-up messages: numbers keep their text, other JSON types aren't text.
@pytest.mark.parametrize(
    "sent,expected",
    [("1e3", "1e3"), ("1.10", "1.10"), ("-0.5E+2", "-0.5E+2"), ("12", "12"), ('"1e3"', "1e3"), ('"true"', "true"), ('"say \\"hi\\""', 'say "hi"'),
     ("true", None), ("[1]", None), ('{"a": 1}', None), ("null", None)],
)
def test_text_fields_as_sent(spark, sent, expected):
    row = decode_one(spark, f'{{"user_id": "u", "error_message": {sent}, "status_code": 500}}'.encode())
    assert (row.error_message, row.user_id, row.status_code) == (expected, "u", 500)


@pytest.mark.parametrize("text", ["2026-02-03T10:00:00+02:00\\n", "2026-02-03T10:00:00\\n", "2026-02-03T10:00:00+99:99", "2026-02-03T10:00:00+10:60"])
def test_times_that_are_almost_right(spark, text):
    row = decode_one(spark, f'{{"timestamp": "{text}", "user_id": "u"}}'.encode())
    assert (row.event_time, row.user_id) == (None, "u")


# Made-up messages whose known keys also stand inside other values, or twice.
@pytest.mark.parametrize(
    "sent,expected",
    [
        ('{"extra": {"user_id": 1.5}, "user_id": 2.50}', ("2.50", None, None)),
        ('{"user_id": 1, "user_id": 7, "event_type": 1.0}', ("7", "1.0", None)),
        ('{"user_id": "=x", "a": ["s", 1.5, "user_id"], "event_type": [1.5, "x"], "status_code": 5}', ("=x", None, 5)),
        ('{"user_id": {"user_id": "q"}, "event_type": "a \\" : 1.5 \\\\", "status_code": 5.0}', (None, 'a " : 1.5 \\', None)),
        ('{"event_type": {"b": [": \\"x"]}, "user_id": ": \\"1.5", "status_code": -3}', (': "1.5', None, -3)),
        ('{"event_type": 1.5, "user_id": "' + "\\n" * 50_000 + '", "status_code": 0}', ("\n" * 50_000, "1.5", 0)),
        ('{"user_id": 1.5} x', (None, None, None)),
    ],
)
def test_only_top_level_values_count(spark, sent, expected):
    row = decode_one(spark, sent.encode())
    assert (row.user_id, row.event_type, row.status_code) == expected
