"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_triage.config import numbered, run_folder, table_path
from spark_triage.llm import bpe, langid, neardup, packing, substrings
from spark_triage.llm.jobs import tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    model = langid.train(docs)
    judged = docs.withColumn("_language", langid.identify(F.col("text"), model, spark))
    return judged.where("not _language.rejected").drop("_language")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles.

    Rows are told apart by a number of their own, since ids may repeat or be
    null.  The smallest id of a group stays, a null one only if there is no other.
    """
    rows = numbered(docs, "_row")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    copies = neardup.near_duplicates(rows.withColumn("_place", place), key="_place").where("not kept")
    return rows.join(copies.select("_place._row"), "_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every 200-byte string that occurs more than once; documents with no text left go."""
    kept = substrings.without_repeated_runs(docs.withColumn("_before", F.length("text"))).where("trim(text) != ''")
    size = F.length("text")
    sizes = F.when(size == F.col("_before"), F.col("n_chars")).otherwise(size).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", sizes).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens and their place in sequences of 2048."""
    return packing.pack(docs, bpe.load_tokenizer(spark, tokenizer_path()))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is kept in the shared folder."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
