"""Periodic stretches of words ("runs") in documents, such as a phrase repeated over and over.

A run is a stretch of words with a smallest period q, at least two periods long,
that no neighbouring word extends.  Every run holds the longest Lyndon word that
starts at one of its places, in the order of the words or in the reverse order,
and that word is one period long.  So the runs of a text are found as follows:

1. The first phase of Baier's suffix sorter groups the places of the text by
   their longest Lyndon word, once for each of the two orders.
2. From each such word and the place after it, the common extension to the right
   and to the left gives the run.

Only stretches in which some words come again in the same order can hold a run
of the wanted length; the others are left out before.  The stretches of many
documents are worked on together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_triage.config import ship_package

_TOGETHER = 200_000  # words looked at together; a longer document is taken alone


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Groups of places with the same word are gone through from the largest word
    to the smallest.  Each place hands its group's word to the nearest place
    before it that is in a smaller group.  Those that got the word equally often
    form a new group, right after their old one, whose word is longer by what
    they got.
    """
    order = np.argsort(symbols, kind="stable").tolist()  # all places, by group
    place = [0] * len(order)
    for at, i in enumerate(order):
        place[i] = at
    starts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    group = np.empty(len(order), np.int64)  # a group is named by where it starts in ``order``
    group[order] = np.repeat(starts, np.diff(np.append(starts, len(order))))
    group = group.tolist()
    size = dict(zip(starts.tolist(), np.diff(np.append(starts, len(order))).tolist(), strict=True))
    word = dict.fromkeys(size, 1)
    smaller = [-1] * len(order)  # nearest earlier place in a smaller group
    end = len(order)
    while end:
        this = group[order[end - 1]]
        given: dict[int, int] = {}
        for i in sorted(order[this:end]) if end - this > 1 else order[this:end]:
            j = i - 1
            while j >= 0 and group[j] >= this:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                given[j] = given.get(j, 0) + 1
        for times in sorted(set(given.values()), reverse=True):
            moved: dict[int, int] = {}
            for j, n in given.items():
                if n == times:
                    old = group[j]
                    last = old + size[old] - 1 - moved.get(old, 0)
                    other, at = order[last], place[j]
                    order[at], order[last], place[other], place[j] = other, j, at, last
                    moved[old] = moved.get(old, 0) + 1
            for old, n in moved.items():
                size[old] -= n
                new = old + size[old]
                size[new], word[new] = n, word[old] + times * word[this]
                for j in order[new : new + n]:
                    group[j] = new
        end = this
    return np.array([word[g] for g in group], np.int64)


class CommonExtensions:
    """How far the text after (or before) two places is the same.

    ``names[k]`` numbers the stretches of 2^k symbols; equal ones share a number.
    """

    def __init__(self, symbols: np.ndarray):
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        width = 1
        while 2 * width <= len(symbols) and self.names[-1].max() + 1 < len(self.names[-1]):
            left, right = self.names[-1][:-width].astype(np.int64), self.names[-1][width:]
            self.names.append(np.unique(left * len(symbols) + right, return_inverse=True)[1].astype(np.int32))
            width *= 2

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common text from places ``a`` and from later places ``b`` on."""
        return self._common(a, b, 1)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common text that ends before places ``a`` and before later places ``b``."""
        return self._common(a, b, -1)

    def _common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, width = self.names[k], 1 << k
            for _ in range(2 if k == len(self.names) - 1 else 1):
                x, y = a + step * length, b + step * length
                if step < 0:
                    x, y = x - width, y - width
                inside = np.flatnonzero((x >= 0) & (y < len(names)))
                same = inside[names[x[inside]] == names[y[inside]]]
                length[same] += width
        return length


def runs(symbols: np.ndarray, least: int = 2) -> np.ndarray:
    """All runs of at least ``least`` symbols as rows ``(start, length, period)`` in order.

    Negative symbols are ends: each differs from every other, and no run holds one.
    """
    ends = int((symbols < 0).sum())
    values = np.unique(symbols, return_inverse=True)[1] + ends
    values[symbols < 0] = np.arange(ends)  # smallest in both orders
    turned = np.where(symbols < 0, values, values.max() + ends - values)
    common = CommonExtensions(values)
    found = []
    for order in (values, turned):
        period = lyndon_lengths(order)
        start = np.arange(len(values))
        inside = np.flatnonzero((start + period < len(values)) & (symbols >= 0))
        start, period = start[inside], period[inside]
        left = common.before(start, start + period)
        length = left + period + common.after(start, start + period)
        whole = length >= np.maximum(2 * period, least)
        found.append(np.stack([start - left, length, period], axis=1)[whole])
    both = np.concatenate(found)
    return np.unique(both[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _recurring(symbols: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Which places are in a stretch of ``width`` symbols that its document has more than once."""
    covered = np.zeros(len(symbols) + 1, np.int64)
    if len(symbols) >= width:
        rows = len(symbols) - width + 1
        name = owner[:rows].astype(np.int64)
        for k in range(width):
            name = np.unique(name * (int(symbols.max()) + 1) + symbols[k : k + rows], return_inverse=True)[1]
        again = np.flatnonzero((np.bincount(name)[name] > 1) & (owner[:rows] == owner[width - 1 :]))
        np.add.at(covered, again, 1)
        np.add.at(covered, again + width, -1)
    return np.cumsum(covered[:-1]) > 0


def _runs_of(documents: list[list[bytes]], least: int) -> list[np.ndarray]:
    """The runs of each document, given as its words."""
    sizes = np.array([len(words) for words in documents])
    number: dict[bytes, int] = {}
    symbols = np.array([number.setdefault(word, len(number)) for words in documents for word in words], np.int64)
    owner, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    # A run of period q has q words, and all but q of its own, that come again q words on.
    places = np.flatnonzero(_recurring(symbols, owner, max(least // 2, 1)))
    if not len(places):
        return [np.empty((0, 3), np.int64)] * len(documents)
    cut = np.flatnonzero((np.diff(places) > 1) | (np.diff(owner[places]) > 0)) + 1
    kept = np.append(np.insert(symbols[places], cut, -1), -1)
    origin = np.append(np.insert(places, cut, -1), -1)
    found = runs(kept, least)
    found[:, 0] = origin[found[:, 0]]
    document = owner[found[:, 0]]
    found[:, 0] -= first[document]
    return np.split(found, np.searchsorted(document, np.arange(1, len(documents))))


def _without(words: list[bytes], found: np.ndarray) -> bytes:
    """The words joined by spaces, without those that a run holds after its first period."""
    if not len(found):
        return b" ".join(words)
    start, length, period = found.T
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def periodic_runs(text: Column, least: int = 12) -> Column:
    """Struct of ``n_words``, ``runs`` and ``collapsed`` for a text.

    Words are what stands between ASCII white space, compared as they are, and
    counted from 0.  ``runs`` holds every run of at least ``least`` words, by start
    and then period.  ``collapsed`` is the text's words joined by single spaces,
    without those that a run holds after its first period.  A null text, like one
    without words, has no words, no runs and an empty ``collapsed``.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        counts, collapsed, ends, tables = [], [], [0], []

        def finish(documents: list[list[bytes]]) -> None:
            for words, found in zip(documents, _runs_of(documents, least), strict=True):
                counts.append(len(words))
                collapsed.append(_without(words, found).decode("utf-8", "surrogatepass"))
                ends.append(ends[-1] + len(found))
                tables.append(found)

        open_, size = [], 0
        for text in texts:
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            if open_ and size + len(words) > _TOGETHER:
                finish(open_)
                open_, size = [], 0
            open_.append(words)
            size += len(words)
        if open_:
            finish(open_)
        found = np.concatenate([np.empty((0, 3), np.int64), *tables])
        rows = pa.StructArray.from_arrays([pa.array(column) for column in found.T], fields=list(run))
        lists = pa.ListArray.from_arrays(np.array(ends, np.int32), rows)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists, pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"])

    return find(text)
