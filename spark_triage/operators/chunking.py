"""Cutting documents into overlapping chunks at natural boundaries.

Lengths are in code points.  Separators are tried in order: blank line,
newline, space, then single characters.

1. Take the first separator that occurs in the text (single characters
   always do) and cut before each occurrence, so a piece starts with its
   separator; drop empty pieces.
2. Walk the pieces.  A piece shorter than ``size`` joins the current run; a
   piece of ``size`` or more first closes the run, then is split alone with
   the later separators (or kept whole when none are left).
3. Pack each run greedily: when the next piece would make the buffer exceed
   ``size``, emit the buffer, then drop pieces from its front until it is at
   most ``overlap`` long and the next piece fits (or it is empty).
4. Strip surrounding white space from every chunk and drop empty chunks.

The packing is sequential within a document, so it runs as a vectorised
pandas UDF over whole documents; Spark spreads the documents over tasks.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_triage import config

SEPARATORS = ("\n\n", "\n", " ", "")


def _pieces(text: str, sep: str) -> list[str]:
    if sep == "":
        return list(text)
    parts = text.split(sep)
    pieces = [parts[0]] + [sep + p for p in parts[1:]]
    return [p for p in pieces if p]


def _emit(text: str, out: list[str]) -> None:
    text = text.strip()
    if text:
        out.append(text)


def _pack(run: list[str], size: int, overlap: int, out: list[str]) -> None:
    buf: deque[str] = deque()
    total = 0
    for piece in run:
        n = len(piece)
        if buf and total + n > size:
            _emit("".join(buf), out)
            while buf and (total > overlap or total + n > size):
                total -= len(buf.popleft())
        buf.append(piece)
        total += n
    if buf:
        _emit("".join(buf), out)


def _split(text: str, separators: tuple[str, ...], size: int, overlap: int, out: list[str]) -> None:
    i = next(i for i, s in enumerate(separators) if s == "" or s in text)
    sep, rest = separators[i], separators[i + 1 :]
    run: list[str] = []
    for piece in _pieces(text, sep):
        if len(piece) < size:
            run.append(piece)
            continue
        if run:
            _pack(run, size, overlap, out)
            run = []
        if rest:
            _split(piece, rest, size, overlap, out)
        else:
            _emit(piece, out)
    if run:
        _pack(run, size, overlap, out)


def split_text(
    text: str | None, size: int = config.CHUNK_SIZE, overlap: int = config.CHUNK_OVERLAP, separators=SEPARATORS
) -> list[str]:
    """The chunks of one text, in order (empty for null or blank text)."""
    out: list[str] = []
    if text:
        _split(text, tuple(separators), size, overlap, out)
    return out


def chunk_documents(
    docs: DataFrame,
    size: int = config.CHUNK_SIZE,
    overlap: int = config.CHUNK_OVERLAP,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per chunk: ``doc_id, chunk_index, text``.  Documents without
    chunks (empty or blank) contribute no rows.

    Documents that arrive in fewer partitions than the cluster has cores are
    spread by ``doc_id`` first, so the chunking uses every core."""
    config.ship_package(docs.sparkSession)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        docs = docs.repartition(cores, doc_id)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def pieces(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_text(t, size, overlap))

    return docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(pieces(F.col(text))).alias("chunk_index", "text")).select(
        "doc_id", F.col("chunk_index").cast("int"), "text"
    )
