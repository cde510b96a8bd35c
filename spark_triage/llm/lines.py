"""Removal of lines and sentences that another place of the corpus has already.

Texts are cut at line breaks and behind sentences, since a copied passage often
starts and ends inside a line.  The pieces are compared by digests of their
normalised form: lower case, single spaces.  The earliest place of each digest is
found by a partial aggregate, so a piece that most documents share costs no more
than others, and only pieces seen more than once are looked at again.

Short sentences also repeat by chance.  So a piece goes only as part of a stretch
of repeated pieces that together have a least number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_triage.config import checkpoint, ship_package

_BORDER = re.compile(r"([.!?]+)\s+|([\u3002\uff01\uff1f]+)\s*|\n+")  # the last marks are those of Chinese and Japanese
_SPANS = "array<struct<start:int,end:int>>"


def _pieces(text: str) -> Iterator[tuple[int, int]]:
    """Where the lines of ``text``, and the sentences in them, start and end."""
    start = 0
    for border in _BORDER.finditer(text):
        end = border.end(border.lastindex) if border.lastindex else border.start()
        if end > start:
            yield start, end
        start = border.end()
    if start < len(text):
        yield start, len(text)


def _digests(text: Column) -> Column:
    """Array of a text's pieces: ``start`` and ``end`` in characters, and two digests of the normalised piece."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("digest", pa.int64()), ("check", pa.int64())]))

    @F.arrow_udf("array<struct<start:int,end:int,digest:long,check:long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                found, text = [], text.as_py() or ""
                for start, end in _pieces(text):
                    words = text[start:end].lower().split()
                    if words:
                        digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))
                        halves = (int.from_bytes(half, "big", signed=True) for half in (digest[:8], digest[8:]))
                        found.append(dict(zip(("start", "end", "digest", "check"), (start, end, *halves), strict=True)))
                rows.append(found)
            yield pa.array(rows, kind)

    return cut(text)


def _stretches(text: str, spans: list[dict[str, int]], least_words: int) -> list[tuple[int, int]]:
    """Spans with nothing but white space between them joined, where they have ``least_words`` or more."""
    joined: list[tuple[int, int]] = []
    for span in spans:
        start = span["start"]
        if joined and not text[joined[-1][1] : start].strip():
            start = joined.pop()[0]
        joined.append((start, span["end"]))
    return [(start, end) for start, end in joined if len(text[start:end].split()) >= least_words]


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans``, each with the space behind it, or with its line break if it began the line."""
    parts, position = [], 0
    for start, end in spans:
        parts.append(text[position:start])
        behind = text[end : end + 1]
        begins_line = start == 0 or text[start - 1] == "\n"
        position = end + (behind.isspace() and (behind != "\n" or begins_line))
    return "".join(parts) + text[position:]


def _shortened(text: Column, spans: Column, least_words: int) -> Column:
    """``text`` without the long stretches of ``spans``, and those stretches as ``removed``."""
    kind = pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf(f"text string, removed {_SPANS}")
    def shorten(texts: pa.Array, batch: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, batch, strict=True):
            text = text.as_py() or ""
            removed = _stretches(text, spans.as_py() or [], least_words)
            rows.append({"text": _without(text, removed), "removed": [{"start": start, "end": end} for start, end in removed]})
        return pa.array(rows, kind)

    return shorten(text, spans)


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 20) -> DataFrame:
    """``documents`` without the stretches of lines and sentences that earlier places have.

    A stretch is a row of neighbouring lines or sentences, each of which an
    earlier place has, with ``least_words`` or more words together.  On invented
    prose with planted passages, 20 words removed 89 % of the repeated passages'
    text and left 94 % of the documents without such passages alone; with 1 word
    these were 90 % and 19 %.  Words are parted by white space, so that a
    sentence in a script without spaces is one word.

    Places are ranked by ``key`` (null first), then by offset.  ``text`` loses
    the stretches; the added column ``removed``, which replaces one of that name,
    holds their ``(start, end)`` in characters of the original text.  A null or
    empty text stays as it is.  Of rows that repeat key and text, all are treated
    alike: what they share with each other is kept.
    """
    ship_package(documents.sparkSession)
    row = F.xxhash64(F.col(key), F.col(text), F.lit(2))
    pieces = documents.select(F.col(key).alias("key"), row.alias("row"), F.inline(_digests(F.col(text))))
    place = F.struct("key", "row", "start")
    first = pieces.groupBy("digest", "check").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = first.where("first != last").drop("last")
    repeated = pieces.join(first, ["digest", "check"]).where(~place.eqNullSafe(F.col("first")))
    spans = repeated.groupBy("key", "row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    spans = checkpoint(spans.select(F.col("key").alias("of_key"), F.col("row").alias("of_row"), "spans"))

    names = [name for name in documents.columns if name != "removed"]
    marked = documents.select(F.struct(*names).alias("document"), F.col(key).alias("key"), row.alias("row"))
    marked = marked.join(spans, (F.col("row") == F.col("of_row")) & F.col("key").eqNullSafe(F.col("of_key")), "left")
    found, whole = F.col("spans").isNotNull(), F.col("document")[text]
    marked = marked.withColumn("short", _shortened(F.when(found, whole), F.col("spans"), least_words))
    kept = F.when(found, F.col("short.text")).otherwise(whole).alias(text)
    removed = F.when(found, F.col("short.removed")).otherwise(F.array().cast(_SPANS)).alias("removed")
    return marked.select(*(kept if name == text else F.col("document")[name].alias(name) for name in names), removed)
