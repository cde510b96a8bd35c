"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)`` and works on every row of its table:
``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding, label) or ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_triage.config import table_path
from spark_triage.llm import bpe, chat, exactdup, langid, lines, neardup, packing, periodic, search, shards, substrings, vectors


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_path() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to tokens and back, as digests that a reader can compare."""
    tokenizer = bpe.load_tokenizer(spark, tokenizer_path())
    documents = _documents(spark, tables_dir)
    return documents.select("doc_id", bpe.token_digests(F.col("text"), tokenizer).alias("d")).select("doc_id", "d.*")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has never seen a quarter of them.

    ``held_out`` marks that quarter, on which accuracy can be measured.
    """
    documents = _documents(spark, tables_dir).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    )
    model = langid.train(documents.where("not held_out"))
    found = documents.select("doc_id", "held_out", langid.identify(F.col("text"), model, spark).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.rejected")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return neardup.near_duplicates(_documents(spark, tables_dir), size=4, percent=80)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    marked = substrings.repeated_runs(_documents(spark, tables_dir).select("doc_id", "text"), length=200)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return marked.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(substrings.without(F.col("text"), F.col("repeats")), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of 2048: the place of every piece and a digest of its tokens."""
    packed = packing.pack(_documents(spark, tables_dir), bpe.load_tokenizer(spark, tokenizer_path()), capacity=2048)
    digest = packing.ids_crc32(F.col("ids")).alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", digest, "sequence_id", "offset")


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines and sentences that earlier places have, where 20 words or more repeat in a row."""
    return lines.drop_repeated_lines(_documents(spark, tables_dir).select("doc_id", "text"), least_words=20)


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged conversations that no later one continues, in chat markup."""
    return chat.render(spark.read.parquet(table_path(tables_dir, "conversations")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of at most 64 MB of text for every document."""
    return shards.assign_shards(_documents(spark, tables_dir), limit=64 << 20)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for one vector in twenty."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return vectors.nearest(table, F.col("vec_id") % 20 == 0, k=20)


def near_copies_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of at least 0.98."""
    return vectors.near_copies(spark.read.parquet(table_path(tables_dir, "embeddings")), cosine=0.98)


def periodic_passages(documents: DataFrame) -> DataFrame:
    """What each document says over and over: its longest periodic stretch of words, and digests
    of all such stretches and of the text with one period left of each."""
    found = documents.select("doc_id", periodic.periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*")
    places = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_min(places)
    length, period = -longest["col1"], longest["period"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that answer each text of the benchmark best, by shared terms."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return search.best_documents(_documents(spark, tables_dir), items, k=20)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that differ in nothing but white space, and the one of each that stays."""
    return exactdup.exact_duplicates(_documents(spark, tables_dir))
