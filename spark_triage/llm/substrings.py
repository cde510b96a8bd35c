"""Passages that occur more than once in a corpus, found with suffix arrays.

A string of ``length`` bytes is repeated if it also starts anywhere else, in
the same text or another.  The work is dealt out by content:

1. Each such string has an *anchor*, the lowest-hashed short run of bytes in
   it, so that equal strings have equal anchors.  Neighbouring strings mostly
   share theirs; together they form a *piece* of text.
2. Pieces whose anchor occurs once hold nothing repeated.  Of the others, each
   distinct piece is kept once with its number of copies.
3. Tasks gather the pieces of a range of anchors into shards of bounded size,
   sort each shard's suffixes and read off, from the prefixes that neighbours
   share, which strings occur again.
4. The repeated strings of a text are joined to runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_triage.config import checkpoint, ship_package
from spark_triage.llm.shingles import mix
from spark_triage.llm.suffixes import common_prefixes, suffix_array

_ANCHOR = 32  # bytes
_SEGMENT = 1 << 20  # strings looked at together, which bounds memory for long texts
_TEXTS = 500  # texts whose pieces a worker holds at once
_SHARD = 1 << 19  # bytes whose suffixes are sorted together
_BROADCAST_ROWS = 1_000_000
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BETWEEN = b"\xff"  # in no UTF-8 text


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first string and last string of each piece of ``data``."""
    hashes, width = _BYTE[data], 1
    while width < _ANCHOR:
        hashes = (hashes[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[width:] >> np.uint64(7)) ^ hashes[width:]
        width *= 2
    hashes = mix(hashes)
    # The place in the low bits makes the first of equal hashes the lowest.
    lowest = (hashes & ~np.uint64(_SEGMENT * 2 - 1)) | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - _ANCHOR + 1, 1
    while width * 2 <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if window > width:
        lowest = np.minimum(lowest[: width - window], lowest[window - width :])
    places = (lowest & np.uint64(_SEGMENT * 2 - 1)).astype(np.int64)
    last = np.flatnonzero(np.append(places[1:] != places[:-1], True))
    first = np.append(0, last[:-1] + 1)
    return hashes[places[first]], first, last


def _pieces(text: Column, length: int) -> Column:
    """Array of pieces: ``anchor``, ``digest`` of the bytes, ``first`` string and ``end`` of the bytes."""
    kind = pa.struct([("anchor", pa.int64()), ("digest", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("array<struct<anchor:long,digest:long,first:int,end:int>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.slice(first, _TEXTS) for batch in batches for first in range(0, len(batch), _TEXTS)):
            counts, found = [0], [[np.empty(0, np.int64)] * 4]
            for text in texts:
                data, count = (text.as_py() or "").encode("utf-8", "surrogatepass"), 0
                for start in range(0, len(data) - length + 1, _SEGMENT):
                    part = np.frombuffer(data, np.uint8)[start : start + _SEGMENT + length - 1]
                    anchor, first, last = _anchors(part, length)
                    first, end = first + start, last + start + length
                    digest = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), end.tolist(), strict=True)]
                    found.append([anchor.view(np.int64), np.array(digest, np.uint64).view(np.int64), first, end])
                    count += len(anchor)
                counts.append(count)
            columns = [np.concatenate(column) for column in zip(*found, strict=True)]
            rows = pa.StructArray.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, kind, strict=True)], fields=list(kind)
            )
            yield pa.ListArray.from_arrays(np.cumsum(counts).astype("i4"), rows)

    return cut(text)


def _repeated_in_shard(pieces: list[bytes], copies: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """``(piece, start, end)`` of the runs of repeated strings, offsets within the piece."""
    text = np.frombuffer(_BETWEEN.join(pieces) + _BETWEEN, np.uint8)
    sizes = np.array([len(piece) + 1 for piece in pieces])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), sizes)
    order = suffix_array(text)
    shared = common_prefixes(text, order, begins, int(sizes.max()))[order] >= length
    string = np.cumsum(~shared) - 1  # number of the distinct string that each suffix starts with
    whole = np.arange(len(text)) - begins[owner] + length < sizes[owner]
    occurrences = np.bincount(string, weights=np.where(whole, copies[owner], 0)[order])
    again = np.zeros(len(text), bool)
    again[order] = occurrences[string] > 1
    again &= whole
    edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    piece = owner[starts]
    return list(zip(piece.tolist(), (starts - begins[piece]).tolist(), (ends - 1 + length - begins[piece]).tolist(), strict=True))


def _shards(length: int):
    """Sort the suffixes of a partition's pieces, which come ordered by anchor."""
    names = ["anchor", "digest", "from", "to"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("anchor", "digest", "copies", "bytes")), strict=True):
                if size >= _SHARD and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield found(rows)

    def found(rows: list[tuple]) -> pa.RecordBatch:
        runs = _repeated_in_shard([row[3] for row in rows], np.array([row[2] for row in rows]), length)
        columns = list(zip(*((*rows[piece][:2], start, end) for piece, start, end in runs), strict=True)) or [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return search


def repeated_runs(documents: DataFrame, text: str = "text", length: int = 200, into: str = "repeats") -> DataFrame:
    """``documents`` with the byte runs of each text that are covered by repeated strings.

    ``into`` is an array of ``(start, end)`` offsets into the UTF-8 bytes, in
    order and apart from each other; it is empty for null and short texts and
    for texts without repeats, and replaces a column of that name.  ``length`` is
    at least 32.  Every row
    counts as a text of its own, also where rows repeat, and all occurrences of
    a string are reported, the first included.
    """
    marked = _marked(documents.drop(into), text, length)
    return marked.select("document.*", joined(F.col("spans")).alias(into))


def without_repeated_runs(documents: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``documents`` with ``text`` cut down to what is outside the runs of ``repeated_runs``.

    A character that a run covers only in part goes as a whole.  Texts without
    repeats, null ones included, stay as they are.
    """
    marked = _marked(documents, text, length)
    whole, found = F.col("document")[text], F.col("spans").isNotNull()

    @F.arrow_udf("string")
    def keep(texts: pa.Array, batch: pa.Array) -> pa.Array:
        rows = (b"".join(_outside(text.as_py(), _runs(spans.as_py()), True)) for text, spans in zip(texts, batch, strict=True))
        return pa.array([row.decode() for row in rows], pa.string())

    marked = marked.withColumn("kept", keep(F.when(found, whole), F.col("spans")))
    kept = F.when(found, F.col("kept")).otherwise(whole).alias(text)
    return marked.select(*(kept if name == text else F.col("document")[name].alias(name) for name in documents.columns))


def _marked(documents: DataFrame, text: str, length: int) -> DataFrame:
    """``document`` (a struct of all columns) and the ``spans`` of repeated strings in it, unordered, null if none."""
    if length < _ANCHOR:
        raise ValueError(f"length must be at least {_ANCHOR} bytes")
    ship_package(documents.sparkSession)
    row = F.xxhash64(F.col(text), F.lit(1))
    texts = documents.select(F.col(text).alias("text"), row.alias("row"))
    pieces = texts.where(F.octet_length("text") >= length).select("row", F.explode(_pieces(F.col("text"), length)).alias("p"))
    pieces = pieces.select("row", "p.*")
    again = pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    members = checkpoint(pieces.join(again, "anchor"))

    distinct = members.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "end")).alias("at")
    )
    sources = checkpoint(distinct.groupBy("at.row").agg(
        F.collect_list(F.struct("anchor", "digest", "copies", "at.first", "at.end")).alias("pieces")
    ))
    small = sources.count() <= _BROADCAST_ROWS
    rows = sources.select("row")
    chosen = texts.join(F.broadcast(rows) if small else rows, "row", "left_semi").dropDuplicates(["row"])
    located = chosen.join(sources, "row").select(F.col("text").cast("binary").alias("bytes"), F.explode("pieces").alias("p"))
    contents = located.select(
        "p.anchor", "p.digest", "p.copies", F.expr("substring(bytes, p.first + 1, p.end - p.first)").alias("bytes")
    )
    runs = contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _shards(length), "anchor long, digest long, `from` int, `to` int"
    )
    spans = members.join(runs, ["anchor", "digest"]).select(
        "row", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to")).alias("end")
    )
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    # As one struct, so that no column of the documents clashes with those added here.
    return documents.select(F.struct("*").alias("document"), row.alias("row")).join(spans, "row", "left")


def _runs(spans: list[dict[str, int]] | None) -> list[dict[str, int]]:
    runs: list[dict[str, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(end, runs[-1]["end"])
        else:
            runs.append({"start": start, "end": end})
    return runs


def _outside(text: str | None, runs: list[dict[str, int]], characters: bool) -> list[bytes]:
    """The parts of the text's UTF-8 bytes between ``runs``, with ``characters`` only whole characters."""
    data, parts, position = (text or "").encode("utf-8", "surrogatepass"), [], 0
    for run in runs:
        parts.append(data[position : run["start"]])
        position = run["end"]
    parts.append(data[position:])
    return [part.decode("utf-8", "ignore").encode() for part in parts] if characters else parts


def joined(spans: Column) -> Column:
    """Overlapping or touching ``(start, end)`` spans as maximal runs in order; null as none."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def join(batch: pa.Array) -> pa.Array:
        return pa.array([_runs(spans.as_py()) for spans in batch], kind)

    return join(spans)


def without(text: Column, runs: Column, characters: bool = False) -> Column:
    """The UTF-8 bytes of ``text`` outside ``runs``; none for a null text.

    With ``characters``, a character that a run covers only in part is dropped
    as a whole, so that the bytes stay valid UTF-8.
    """

    @F.arrow_udf("binary")
    def keep(texts: pa.Array, batch: pa.Array) -> pa.Array:
        rows = (_outside(text.as_py(), runs.as_py() or [], characters) for text, runs in zip(texts, batch, strict=True))
        return pa.array([b"".join(row) for row in rows], pa.binary())

    return keep(text, runs)
