"""Suffix arrays and common prefixes against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spark_triage.llm import suffixes


def texts():
    dice = random.Random(2)
    yield from (b"a", b"ab", b"ba", b"banana", b"mississippi", b"aaaa", b"abababab", bytes(range(200, 100, -1)))
    for size in (10, 300, 3000):
        yield bytes(dice.choices(b"ab", k=size))
        yield bytes(dice.choices(range(256), k=size))
        words = [bytes(dice.choices(b"abcdef", k=dice.randint(1, 6))) for _ in range(20)]
        yield b" ".join(dice.choices(words, k=size // 5 + 1)) + b"aaaaaaaaaa"


@pytest.mark.parametrize(("small", "symbols"), [(4, 4096), (40, 300)])
def test_against_sorting(monkeypatch, small, symbols):
    monkeypatch.setattr(suffixes, "_SMALL", small)  # so that short strings recurse
    monkeypatch.setattr(suffixes, "_SYMBOLS", symbols)
    for text in texts():
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8).astype(np.int64))
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == expected
        shared = suffixes.common_prefixes(np.frombuffer(text, np.uint8), order, np.array([0]), len(text))
        for before, i in zip(expected, expected[1:]):
            length = 0
            while max(before, i) + length < len(text) and text[before + length] == text[i + length]:
                length += 1
            assert shared[i] == length
