"""Packing tokenised documents into sequences of fixed capacity.

Only the number of pieces of each length decides how pieces share sequences, so
the plan is made from that histogram, whose size depends on the capacity alone:

1. *Linear grouping.*  Long pieces in order of length form groups of equal
   size, and each counts as long as the longest of its group.
2. Few sizes remain.  Configurations of them that fill a sequence best are
   used as often as the pieces last, the longest piece first.
3. The actual pieces take the places of their groups, which leaves some room.
4. Short pieces go where they fit most tightly.

The plan is a table of runs: pieces of one length and consecutive ranks lie at
one offset in consecutive sequences.

Pieces are counted by length while they are written.  A piece's rank is then its
number in its own partition, plus the pieces of that length in earlier
partitions, so the token ids are never shuffled.
"""

from __future__ import annotations

import json
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_triage.config import checkpoint, numbered
from spark_triage.llm.bpe import Cache, Splitter

_BROADCAST_ROWS = 1_000_000  # counts by partition and length
_TEXTS = 500  # texts whose token ids a worker holds at once


class _Sequences:
    """Sequences with room left, as runs of consecutive ids with equal room."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first rank, pieces, first sequence, offset
        self.placed: dict[int, int] = {}
        self._free: dict[int, list[tuple[int, int]]] = {}
        self._rooms: list[int] = []

    def open(self, count: int) -> tuple[int, int]:
        first, self.opened = self.opened, self.opened + count
        return first, count

    def put(self, length: int, first: int, count: int, room: int) -> None:
        rank = self.placed.get(length, 0)
        self.runs.append((length, rank, count, first, self.capacity - room))
        self.placed[length] = rank + count

    def release(self, first: int, count: int, room: int) -> None:
        if not room or not count:
            return
        if room not in self._free:
            self._free[room] = []
            insort(self._rooms, room)
        self._free[room].append((first, count))

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take the sequences with the least room for ``length``: first, count, room."""
        at = bisect_left(self._rooms, length)
        if at == len(self._rooms):
            return None
        room = self._rooms[at]
        first, count = self._free[room].pop()
        if not self._free[room]:
            del self._free[room], self._rooms[at]
        return first, count, room


def _configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many pieces of each size fill one sequence best, one of the largest included."""
    largest = max(i for i, n in enumerate(left) if n)
    target = capacity - sizes[largest]
    sums, steps = 1, []
    for i, size in enumerate(sizes):  # ascending, so that the way back prefers large pieces
        count = min(left[i] - (i == largest), target // size)
        part = 1
        while count > 0:
            taken = min(part, count)
            steps.append((i, taken, sums))
            sums |= (sums << (size * taken)) & ((2 << target) - 1)
            count -= taken
            part *= 2
    fill = sums.bit_length() - 1
    used = [0] * len(sizes)
    used[largest] = 1
    for i, taken, before in reversed(steps):
        size = sizes[i] * taken
        if fill >= size and before >> (fill - size) & 1:
            used[i] += taken
            fill -= size
    return used


def plan(counts: dict[int, int], capacity: int, groups: int = 128, short: int = 8) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first rank, pieces, first sequence, offset)`` that place all pieces.

    ``counts`` gives the number of pieces of each length from 1 to
    ``capacity``.  Pieces of at most ``capacity / short`` are short.
    """
    sequences = _Sequences(capacity)
    long = sorted((length, n) for length, n in counts.items() if n and length > capacity // short)
    share = max(1, -(-sum(n for _, n in long) // groups))
    sizes: list[int] = []
    left: list[int] = []
    members: list[list[list[int]]] = []
    for length, n in long:
        while n:
            if not left or left[-1] == share:
                sizes.append(length)
                left.append(0)
                members.append([])
            taken = min(n, share - left[-1])
            sizes[-1] = length
            left[-1] += taken
            members[-1].append([length, taken])
            n -= taken
    while any(left):
        used = _configuration(sizes, left, capacity)
        times = min(left[i] // n for i, n in enumerate(used) if n)
        open_ = [(*sequences.open(times), capacity)]
        for i, n in enumerate(used):
            left[i] -= n * times
            for _ in range(n):
                open_ = _substitute(sequences, open_, members[i])
        for run in open_:
            sequences.release(*run)

    for length, n in sorted(((length, n) for length, n in counts.items() if length <= capacity // short), reverse=True):
        while n:
            found = sequences.tightest(length) or (*sequences.open(-(-n // (capacity // length))), capacity)
            first, count, room = found
            taken = min(n, count)
            sequences.put(length, first, taken, room)
            sequences.release(first, taken, room - length)
            sequences.release(first + taken, count - taken, room)
            n -= taken
    return sequences.runs


def best_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """The plan with the fewest sequences among several bounds between short and long pieces."""
    plans = [plan(counts, capacity, short=short) for short in (2, 4, 8)]
    return min(plans, key=lambda runs: max((first + n for _, _, n, first, _ in runs), default=0))


def _substitute(sequences: _Sequences, open_: list[tuple[int, int, int]], pieces: list[list[int]]) -> list[tuple[int, int, int]]:
    """Put the longest pieces left of a group, one into each open sequence."""
    after = []
    for first, count, room in open_:
        while count:
            length, n = pieces[-1]
            taken = min(n, count)
            sequences.put(length, first, taken, room)
            after.append((first, taken, room - length))
            first, count = first + taken, count - taken
            pieces[-1][1] -= taken
            if not pieces[-1][1]:
                pieces.pop()
    return after


_encoders: dict[str, tuple[Cache, Splitter]] = {}  # kept by a Python worker between tasks


def _encoder(file: str) -> Cache:
    """Token ids of words and of texts without white space, as 32-bit little-endian integers."""
    return _worker(file)[0]


def _worker(file: str) -> tuple[Cache, Splitter]:
    """Token ids of what the splitter cuts texts into.

    Packing needs no more than the ids, and the library finds those of a new
    word several times faster than the automaton.  A Latin word is encoded
    once, whatever punctuation it meets.
    """
    if file not in _encoders:
        library = Tokenizer.from_str(file)
        library.no_truncation()
        library.no_padding()
        splitter, tokens = Splitter(json.loads(file), library), library.model.tokenize

        def encode(chunk: str) -> bytes:
            words = splitter.words(chunk)
            if not words:
                return array("I", library.encode(chunk, add_special_tokens=False).ids).tobytes()
            if len(words) > 1:
                return b"".join([encoded[word] for word in words])
            return array("I", [token.id for token in tokens(splitter.spelled(words[0]))]).tobytes()

        encoded = Cache(encode)
        _encoders[file] = encoded, splitter
    return _encoders[file]


def _cut(text: Column, tokenizer: Broadcast, capacity: int, end: int) -> Column:
    """Array of a text's pieces: ``piece``, ``start``, ``length``, ``nth`` (earlier ones of that length in the partition), ``ids``."""
    last = np.array([end], "<u4").tobytes()

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,nth:long,ids:array<int>>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen, (encoded, splitter) = np.zeros(capacity + 1, np.int64), _worker(tokenizer.value)
        for texts in (batch.slice(first, _TEXTS) for batch in batches for first in range(0, len(batch), _TEXTS)):
            rows = [b"".join(map(encoded.__getitem__, splitter.units(text.as_py()))) + last for text in texts]
            sizes = np.array([len(row) // 4 for row in rows], np.int64)
            pieces = -(-sizes // capacity)
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(np.repeat(sizes, pieces) - piece * capacity, capacity)
            order = np.argsort(length, kind="stable")
            nth = np.empty_like(length)
            nth[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            ids = pa.ListArray.from_arrays(_offsets(length), pa.array(np.frombuffer(b"".join(rows), "<i4")))
            columns = [pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), pa.array(nth), ids]
            parts = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "nth", "ids"])
            yield pa.ListArray.from_arrays(_offsets(pieces), parts)

    return cut(text)


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of each ``array<int>`` as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def digest(batch: pa.Array) -> pa.Array:
        values = memoryview(batch.flatten().to_numpy().astype("<i4", copy=False))
        ends = np.cumsum(batch.value_lengths().to_numpy())
        return pa.array([zlib.crc32(values[start:end]) for start, end in zip([0, *ends[:-1]], ends, strict=True)], pa.int64())

    return digest(ids)


def pack(
    documents: DataFrame, tokenizer: Broadcast, key: str = "doc_id", text: str = "text", capacity: int = 2048, end: int = 0
) -> DataFrame:
    """The token ids of each piece of each document and where they lie: one row per piece.

    A document is its tokens and then ``end``; a null text has only the
    latter.  Documents over ``capacity`` are cut into full pieces and a rest.
    The columns are ``key``, ``piece``, ``start`` (tokens of the document before
    it), ``length``, ``ids``, ``sequence_id`` and ``offset``; a sequence is the
    ``ids`` of its pieces in order of ``offset``.  Rows with null or repeated keys are packed
    like any others; further columns are ignored.
    """
    spark = documents.sparkSession
    pieces = documents.select(F.col(key).alias("key"), F.inline(_cut(F.col(text), tokenizer, capacity, end)))
    pieces = numbered(pieces, "row").withColumn("part", F.shiftright("row", 33))
    sizes = checkpoint(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = dict(sizes.groupBy("length").agg(F.sum("n")).collect())  # at most one row for each length
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = F.broadcast(before) if sizes.count() <= _BROADCAST_ROWS else before
    runs = np.array(sorted(best_plan(counts, capacity)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(runs)
    kind = pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())])

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        runs, length, rank = shared.value, length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted(runs[:, 0] << 44 | runs[:, 1], length << 44 | rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])], fields=list(kind))

    placed = pieces.join(before, ["length", "part"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids", "at.sequence_id", "at.offset")
