"""Knowledge-base files as documents.

Runbook files arrive as a table ``path, modified_at, length, content`` (the
file bytes) or as files on storage.  A readable file becomes one document keyed
by its path; files with no content or with bytes that are not UTF-8 are set
aside with a reason instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_runbook_files(spark: SparkSession, path: str) -> DataFrame:
    """The runbook files table (Parquet)."""
    return spark.read.parquet(path).select("path", "modified_at", "length", "content")


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files on storage as the same table: one row per file matched by a glob."""
    return spark.read.format("binaryFile").load(pattern).select(
        F.col("path"), F.col("modificationTime").alias("modified_at"), "length", "content"
    )


def _readable(content) -> F.Column:
    return content.isNotNull() & F.is_valid_utf8(content)


def documents(files: DataFrame) -> DataFrame:
    """One document per readable file: ``doc_id`` (the path), ``text`` with
    CRLF and lone CR turned into LF, and ``n_chars`` in code points.  Nothing
    else changes: no trimming, no normalisation; a byte-order mark stays."""
    text = F.regexp_replace(F.col("content").cast("string"), "\r\n|\r", "\n")
    return (
        files.where(_readable(F.col("content")))
        .select(F.col("path").alias("doc_id"), text.alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files that cannot be documents: ``path`` and ``reason``
    (``null_content`` or ``not_utf8``)."""
    reason = F.when(F.col("content").isNull(), F.lit("null_content")).when(
        ~F.is_valid_utf8("content"), F.lit("not_utf8")
    )
    return files.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())
