"""Result tables: metrics, alerts and vector collections.

* Metrics are stored as Parquet partitioned by ``event_date`` and
  ``batch_id``.  A batch is written with dynamic partition overwrite, so
  writing the same batch again replaces its partitions and adds no rows, and
  no table definition is needed before the first write.
* Alerts are an append-only Parquet table keyed by ``alert_id``.  An append
  skips ids already stored; readers take the first written copy of an id.
* A vector store is two Parquet tables, ``collections`` and ``chunks``, both
  partitioned by ``collection_id``.  Replacing a collection rewrites only its
  partitions: Spark writes the new files to a staging folder first and swaps
  them in on commit, so the old vectors go only once the new ones are complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("alert_time", T.TimestampType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("evidence", T.StringType()),
        T.StructField("insight_text", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
#: The same with the runbook passages that the note was written from; alerts stored without them have none.
EXPLAINED_ALERT_SCHEMA = T.StructType([*ALERT_SCHEMA.fields[:6], T.StructField("context", T.StringType()), *ALERT_SCHEMA.fields[6:]])

COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("collection_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cmetadata", T.StringType()),
    ]
)

CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("collection_id", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("document", T.StringType()),
        T.StructField("cmetadata", T.StringType()),
    ]
)


def _is_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err)


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List the folders of a table with a few tasks a core; Spark would start one for each folder."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table; a table that does not exist reads as empty.

    Only a missing path is treated as empty; every other failure is raised.
    """
    try:
        with _few_listing_tasks(spark):
            df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing table is caught here
        return df
    except AnalysisException as err:
        if _is_missing(err):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- metrics


def write_metrics(df: DataFrame, path: str) -> None:
    """Write metric rows; each (event_date, batch_id) partition present in
    ``df`` is replaced, all others are kept.

    Rows are grouped by table partition so that each is written by one task
    (one file, not one per task and partition).  The task count is the
    number of table partitions, capped at the cluster's parallelism, so a
    backfill of many batches writes in parallel and a single micro-batch
    stays one small task."""
    parts = df.select("event_date", "batch_id").distinct().count()
    tasks = max(1, min(parts, df.sparkSession.sparkContext.defaultParallelism))
    (
        df.select([f.name for f in METRICS_SCHEMA.fields] + [c for c in df.columns if c == "window_end"])
        .repartition(tasks, "event_date", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id")
        .parquet(path)
    )


def read_metrics(spark: SparkSession, path: str, with_window_end: bool = False) -> DataFrame:
    """The metrics table; a missing table reads as empty."""
    schema = METRICS_SCHEMA
    if with_window_end:
        schema = T.StructType(METRICS_SCHEMA.fields[:2] + [T.StructField("window_end", T.TimestampType())] + METRICS_SCHEMA.fields[2:])
    return read_or_empty(spark, path, schema)


DAILY_SCHEMA = "status_code int, event_count long, event_date date"


def write_daily_counts(df: DataFrame, path: str) -> None:
    """Write daily counts; the days present in ``df`` are replaced, others kept."""
    days = df.select("status_code", "event_count", "event_date").repartition("event_date")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select("event_date", "status_code", "event_count")


def write_metrics_jdbc(df: DataFrame, batch_id: int, url: str, table: str, properties: dict | None = None) -> None:
    """Append one micro-batch of counts, tagged with its batch id, to a
    relational table.  A failure raises, so the streaming batch fails and is
    retried on restart; readers keep the newest batch per key, which makes the
    at-least-once append safe."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("append")
        .jdbc(url, table, properties=properties or {})
    )


def read_metrics_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


# ---------------------------------------------------------------- alerts


def read_alerts(spark: SparkSession, path: str, schema: T.StructType = ALERT_SCHEMA) -> DataFrame:
    """Every stored alert row as written (copies included)."""
    return read_or_empty(spark, path, schema)


def first_copies(alerts: DataFrame) -> DataFrame:
    """One row per alert_id: the earliest created_at wins, then the smallest
    insight_text (null last).  Done as an aggregate, so a hot id is combined
    map-side instead of landing whole in one task."""
    rest = [c for c in alerts.columns if c not in ("alert_id", "created_at", "insight_text")]
    best = F.min(
        F.struct(
            F.col("created_at"),
            F.col("insight_text").isNull().alias("_no_text"),
            F.col("insight_text"),
            *[F.col(c) for c in rest],
        )
    ).alias("_best")
    return alerts.groupBy("alert_id").agg(best).select("alert_id", *[F.col(f"_best.{c}").alias(c) for c in alerts.columns[1:]])


def append_alerts(spark: SparkSession, new_alerts: DataFrame, path: str) -> dt.datetime:
    """Append alerts whose alert_id is not stored yet; returns the
    ``created_at`` stamp given to this append.  Re-running adds nothing."""
    stamp = dt.datetime.now(dt.timezone.utc)
    stored_ids = read_alerts(spark, path).select("alert_id")
    fresh = new_alerts.dropDuplicates(["alert_id"]).join(stored_ids, "alert_id", "left_anti")
    out = fresh.withColumn("created_at", F.lit(stamp).cast("timestamp"))
    schema = EXPLAINED_ALERT_SCHEMA if "context" in out.columns else ALERT_SCHEMA
    for f in schema.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("append").parquet(path)
    return stamp


def copy_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- vector store


def write_store(collections: DataFrame, chunks: DataFrame, store: str) -> None:
    """Write chunks and then collections into a store folder, replacing the
    partitions of every collection present in the inputs.

    Each collection also gets a row without id, so that one that has no chunks
    any more replaces its old ones, too; readers leave that row out."""
    marker = collections.select("collection_id")
    chunks = chunks.unionByName(marker, allowMissingColumns=True)
    (
        chunks.select([f.name for f in CHUNK_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("collection_id")
        .parquet(f"{store}/chunks")
    )
    (
        collections.select([f.name for f in COLLECTION_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("collection_id")
        .parquet(f"{store}/collections")
    )


def append_chunks(chunks: DataFrame, store: str) -> None:
    """Add chunks to stored collections, whose other chunks stay as they are."""
    chunks.select([f.name for f in CHUNK_SCHEMA.fields]).write.mode("append").partitionBy("collection_id").parquet(f"{store}/chunks")


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """(collections, chunks) of a store folder."""
    return (
        read_or_empty(spark, f"{store}/collections", COLLECTION_SCHEMA),
        read_or_empty(spark, f"{store}/chunks", CHUNK_SCHEMA).where("id is not null"),
    )
