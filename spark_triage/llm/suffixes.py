"""Suffix arrays by induced sorting, and permuted common prefixes, with NumPy.

A suffix is smaller (S) or larger (L) than the one after it.  The leftmost S
suffixes of each run are sorted first, through a shorter string of their names,
recursively; all others follow from them in one pass over the buckets from left
to right and one from right to left.  A bucket holds the suffixes of one first
symbol and is handled with a few array operations.
"""

from __future__ import annotations

import numpy as np

_SMALL = 1 << 16  # strings up to this length are sorted directly
_SYMBOLS = 1024  # larger alphabets are written with two digits a symbol


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (non-negative integers) in order."""
    if len(text) <= _SMALL:
        return _by_doubling(text)
    highest = int(text.max())
    if highest >= _SYMBOLS:
        base = int(np.sqrt(highest)) + 1
        digits = np.stack([text // base, text % base], axis=1).ravel()
        order = suffix_array(digits)
        return order[order % 2 == 0] // 2
    text = text.astype(np.uint8 if highest < 256 else np.uint16, copy=False)
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    small = np.repeat(rising, np.diff(ends, prepend=-1))
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    if len(leftmost) == 0:
        return _induced(text, small, leftmost)
    guess = _induced(text, small, leftmost[np.argsort(text[leftmost], kind="stable")])
    names = _names(text, leftmost, guess)
    if names.max() + 1 < len(names):
        order = leftmost[suffix_array(names)]
    else:
        order = np.empty_like(leftmost)
        order[names] = leftmost
    return _induced(text, small, order)


def _by_doubling(text: np.ndarray) -> np.ndarray:
    rank, width = np.unique(text, return_inverse=True)[1], 1
    order = np.argsort(rank, kind="stable")
    while len(text) and rank[order[-1]] < len(text) - 1:
        after = np.full(len(text), -1)
        after[:-width] = rank[width:]
        order = np.lexsort((after, rank))
        new = (rank[order][1:] != rank[order][:-1]) | (after[order][1:] != after[order][:-1])
        rank = rank.copy()
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        width *= 2
    return order


def _spread(found: np.ndarray, symbols: np.ndarray, edge: np.ndarray, out: np.ndarray, step: int) -> None:
    """Append ``found`` in order to the buckets of their symbols, from ``edge`` in direction ``step``."""
    order = symbols.argsort(kind="stable")
    symbols = symbols[order]
    starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    sizes = np.diff(np.append(starts, len(symbols)))
    buckets = symbols[starts]
    out[np.repeat(edge[buckets] - step * starts, sizes) + step * np.arange(len(symbols))] = found[order]
    edge[buckets] += step * sizes


def _induced(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes (or of all leftmost-S substrings) from that of ``leftmost``."""
    alphabet = int(text.max()) + 1
    sizes = np.bincount(text, minlength=alphabet)
    begin = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    middle = begin[:-1] + np.bincount(text[~small], minlength=alphabet)  # L suffixes come first in a bucket
    out = np.empty(len(text), np.int32)
    given = np.concatenate([[0], np.cumsum(np.bincount(text[leftmost], minlength=alphabet))])

    head = begin[:-1].copy()
    out[head[text[-1]]] = len(text) - 1
    head[text[-1]] += 1
    present = np.flatnonzero(sizes)
    for symbol in present:
        done = begin[symbol]
        while done < head[symbol]:  # suffixes that start with a run of the symbol
            before = out[done : head[symbol]] - 1
            done = head[symbol]
            before = before[before >= 0]
            before = before[text[before] == symbol]
            out[done : done + len(before)] = before
            head[symbol] += len(before)
        before = np.concatenate([out[begin[symbol] : done], leftmost[given[symbol] : given[symbol + 1]]]) - 1
        before = before[before >= 0]
        symbols = text[before]
        larger = symbols > symbol
        if larger.any():
            _spread(before[larger], symbols[larger], head, out, 1)

    tail = begin[1:] - 1
    for symbol in present[::-1]:
        done = begin[symbol + 1] - 1
        while done > tail[symbol]:
            before = out[tail[symbol] + 1 : done + 1][::-1] - 1
            done = tail[symbol]
            before = before[before >= 0]
            before = before[text[before] == symbol]
            out[done - len(before) + 1 : done + 1] = before[::-1]
            tail[symbol] -= len(before)
        before = np.concatenate([out[done + 1 : begin[symbol + 1]][::-1], out[begin[symbol] : middle[symbol]][::-1]]) - 1
        before = before[before >= 0]
        symbols = text[before]
        lower = symbols < symbol
        if lower.any():
            _spread(before[lower], symbols[lower], tail, out, -1)
    return out


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each leftmost-S substring in text order, its rank; equal substrings share one."""
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    ranked = number[order]
    ranked = ranked[ranked >= 0]
    lengths = np.diff(np.append(leftmost, len(text))) + 1  # up to the next one's first symbol
    a, b = ranked[:-1], ranked[1:]
    differ = lengths[a] != lengths[b]
    differ |= (a == len(leftmost) - 1) | (b == len(leftmost) - 1)  # the last one meets the end of the text
    left = np.flatnonzero(~differ)
    offset = 0
    while len(left):
        unequal = text[leftmost[a[left]] + offset] != text[leftmost[b[left]] + offset]
        differ[left[unequal]] = True
        offset += 1
        left = left[~unequal & (lengths[a[left]] > offset)]
    names = np.empty(len(leftmost), np.int64)
    names[ranked] = np.concatenate([[0], np.cumsum(differ)])
    return names


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """For each position, the length its suffix shares with the next smaller one.

    The value at a position is one less than at the position before it, unless
    the symbols before both suffixes differ; only those positions are compared.
    ``text`` holds bytes.  At each of ``starts`` a comparison begins anew, and
    lengths count up to ``limit``, so values are exact where they matter for a
    text of pieces no longer than ``limit``.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    anew = np.zeros(n, bool)
    anew[starts] = True
    anew[0] = True
    anew[1:] |= (previous[1:] < 1) | (text[:-1] != text[previous[1:] - 1])
    compared = np.flatnonzero(anew)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    length = np.zeros(len(compared), np.int64)
    open_ = np.flatnonzero(previous[compared] >= 0)
    while len(open_):
        a, b = compared[open_] + length[open_], previous[compared[open_]] + length[open_]
        inside = np.maximum(a, b) < n
        open_, a, b = open_[inside], a[inside], b[inside]
        unequal = words[a] ^ words[b]
        lowest = unequal & (~unequal + np.uint64(1))
        same = np.where(unequal == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        length[open_] += np.minimum(same, n - np.maximum(a, b))
        open_ = open_[(same == 8) & (length[open_] < limit)]
    since = np.maximum.accumulate(np.where(anew, np.arange(n), 0))
    full = np.zeros(n, np.int64)
    full[compared] = length
    return np.maximum(full[since] - (np.arange(n) - since), 0)
