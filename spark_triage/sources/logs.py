"""Log records: reading, de-duplication, decoding, quarantine and replay.

A log record is one message of the log topic as a consumer delivers it:
``topic, kafka_partition, kafka_offset, kafka_time, msg_key, msg_value``.
(topic, kafka_partition, kafka_offset) identifies a record; rows equal on it
are stored copies of one record and count once.  Producer retries are new
records at other offsets and count separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_triage.functions.eventtime import parse_event_time
from spark_triage.functions.logjson import encode_message, failure_reason, message_fields, parse_message

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

LOG_COLUMNS = ["event_time", "user_id", "event_type", "status_code", "error_message"]


def read_log_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records from Parquet, with their fixed schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def unique_records(df: DataFrame) -> DataFrame:
    """One row per record: stored copies of a record are dropped.

    The shuffle is on the record id, which is spread evenly even when one
    user or one message dominates the traffic.
    """
    return df.dropDuplicates(RECORD_KEY)


def decode_logs(records: DataFrame, value: str = "msg_value", keep: list[str] | None = None) -> DataFrame:
    """Decode each record's JSON message into the five typed log fields.

    Malformed messages stay as rows with null fields.  ``keep`` lists the
    record columns to carry along (default: the record id and kafka_time).
    """
    keep = RECORD_KEY + ["kafka_time"] if keep is None else keep
    # As the output of a generator, the parsed message is not worked out again for each use.
    parsed = records.select(*keep, F.explode(F.array(parse_message(F.col(value)))).alias("_message"))
    m = message_fields(F.col("_message"))
    return parsed.select(
        *keep,
        m["timestamp"].alias("timestamp_text"),
        parse_event_time(m["timestamp"]).alias("event_time"),
        m["user_id"].alias("user_id"),
        m["event_type"].alias("event_type"),
        m["status_code"].alias("status_code"),
        m["error_message"].alias("error_message"),
    )


def landed_logs(spark: SparkSession, path: str) -> DataFrame:
    """Decoded log rows of a landed records table, stored copies included.

    Copies are equal, so rows can be filtered and columns reduced before
    ``unique_records`` shuffles what is left.
    """
    return decode_logs(read_log_records(spark, path))


def decoded_logs(spark: SparkSession, path: str) -> DataFrame:
    """Decoded log rows, one per record, from a landed records table.

    For jobs that need all fields, so that dropping the copies first saves
    decoding them; others narrow ``landed_logs`` before its copies are dropped.
    """
    return decode_logs(unique_records(read_log_records(spark, path)))


def decode_failures(records: DataFrame, value: str = "msg_value") -> DataFrame:
    """Records whose message does not decode to a JSON object, with the reason."""
    return records.select(*RECORD_KEY, "kafka_time", failure_reason(F.col(value)).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def write_quarantine(failures: DataFrame, path: str) -> None:
    """Append rejected records to the quarantine table."""
    failures.write.mode("append").parquet(path)


def encode_logs(logs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One JSON message per decoded log row (``value`` column), nulls kept."""
    keep = RECORD_KEY if keep is None else keep
    return logs.select(
        *keep,
        encode_message(
            F.col("event_time"), F.col("user_id"), F.col("event_type"), F.col("status_code"), F.col("error_message")
        ).alias("value"),
    )


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write messages as UTF-8 text files, one message per line.

    JSON escapes newlines inside strings, so a message never spans lines.
    """
    messages.select("value").write.mode("append").text(path)


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str, key: Column | None = None) -> None:
    """Send messages to a topic (needs the Kafka connector on the classpath)."""
    out = messages.select(
        (key if key is not None else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
