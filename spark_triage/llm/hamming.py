"""Binary codes of vectors and an index that finds all codes within a Hamming radius.

Codes are the signs of a vector after a learned rotation.  Iterative
quantisation turns the principal axes until the vectors lie close to the corners
of the cube, which keeps the bits balanced and near vectors on near codes.

The index cuts each code into bytes and keeps a table for each byte.  Codes
that differ in at most ``radius`` bits differ in at most ``radius // bytes`` bits
of some byte, so looking up the values that near to the asked byte finds them all.
"""

from __future__ import annotations

import numpy as np

_VALUES = np.arange(256, dtype=np.uint8)
_DISTANCE = np.bitwise_count(_VALUES[:, None] ^ _VALUES)


def learn_rotation(sample: np.ndarray, bits: int = 64, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """A ``dimension x bits`` matrix whose products' signs are balanced codes of the sample.

    More bits than dimensions take several rotations side by side.
    """
    dimension = sample.shape[1]
    dice, parts = np.random.default_rng(seed), []
    _, axes = np.linalg.eigh(sample.T @ sample)
    while sum(part.shape[1] for part in parts) < bits:
        width = min(dimension, bits - sum(part.shape[1] for part in parts))
        base = axes[:, ::-1][:, :width]
        rotation = np.linalg.qr(dice.standard_normal((width, width)))[0]
        flat = sample @ base
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(flat @ rotation >= 0, 1.0, -1.0).T @ flat)
            rotation = (left @ right).T
        parts.append(base @ rotation)
    return np.concatenate(parts, axis=1)


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The binary code of each row, as bytes."""
    return np.packbits(vectors @ rotation >= 0, axis=1)


class MultiIndex:
    """One table per byte of the codes, each with the rows in order of that byte."""

    def __init__(self, stored: np.ndarray):
        self.stored = stored
        self._words = self._as_words(stored)
        self._orders = [np.argsort(column, kind="stable") for column in stored.T]
        self._edges = [np.concatenate([[0], np.cumsum(np.bincount(column, minlength=256))]) for column in stored.T]

    @staticmethod
    def _as_words(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
        padded[:, : rows.shape[1]] = rows
        return padded.view(np.uint64)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        seen = np.zeros(len(self.stored), bool)
        for byte, order, edges in zip(code, self._orders, self._edges, strict=True):
            near = np.flatnonzero(_DISTANCE[byte] <= radius // len(code))
            starts, sizes = edges[near], edges[near + 1] - edges[near]
            places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            seen[order[places]] = True
        found = np.flatnonzero(seen)
        differ = np.bitwise_count(self._words[found] ^ self._as_words(code[None])).sum(axis=1)
        return found[differ <= radius]
