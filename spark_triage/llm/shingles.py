"""Word shingles of a text as sets of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return; A-Z count as a-z.  A text of at least
``size`` words has its distinct runs of ``size`` words as shingles, a shorter
one its whole word sequence as the only shingle, and a text without words has
none.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import xxhash

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 50_000


class _WordHashes(dict):
    """Hash of each word seen, worked out once per worker process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            for old in list(islice(self, _CACHED_WORDS // 2)):
                del self[old]
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def fold(columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """One hash per row of a sequence of equally long columns; order matters."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = mix(total * _STEP + column + np.uint64(1))
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of ``text``."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    runs = len(words) - width + 1
    return np.unique(fold([hashes[k : k + runs] for k in range(width)]))
