"""Runs, Lyndon words and collapsed texts against their definitions."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_triage.llm import jobs, periodic

SYMBOLS = st.lists(st.integers(0, 3), max_size=40) | st.builds(lambda part, n: (part * n)[:70], st.lists(st.integers(0, 2), max_size=20), st.integers(1, 9))


def brute_force(words, least):
    """Every stretch that keeps a period, by trying all periods, smallest first."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i + period - start
                inner = words[start : start + length]
                smaller = any(inner[p:] == inner[:-p] for p in range(1, period))
                if i > start and length >= max(2 * period, least) and not smaller:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(SYMBOLS)
def test_lyndon_words_and_runs(symbols):
    longest = [next((j for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols)) - i for i in range(len(symbols))]
    if symbols:
        assert periodic.lyndon_lengths(np.array(symbols)).tolist() == longest
        assert list(map(tuple, periodic.runs(np.array(symbols)).tolist())) == brute_force(symbols, 2)


def collapsed(words, found):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in found))


def test_texts(spark, monkeypatch):
    dice = np.random.default_rng(7)
    texts = [None, "", " \n", "one", "so " * 12, "so " * 11, "a b c " * 6, "ha ho " * 5 + "ha ho hu", "x y z " * 30_000]
    for _ in range(150):
        words = [f"w{i}" for i in dice.integers(0, dice.choice([2, 3, 50]), dice.integers(1, 40))]
        texts.append(" ".join(["start", *words * dice.integers(1, 5), "end", *words[:5] * 4]))
    table = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], "doc_id long, text string, runs int, start string")
    whole = table.coalesce(2).select("doc_id", periodic.periodic_runs(table.text).alias("r")).select("doc_id", "r.*").orderBy("doc_id").collect()
    for row, text in zip(whole, texts, strict=True):
        words = (text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        found = brute_force(words, 12) if len(words) < 1000 else [(0, 90_000, 3)]
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), found)
        assert row.collapsed == (collapsed(words, found) if len(words) < 1000 else "x y z")
    report = {r.doc_id: r for r in jobs.periodic_passages(table).collect()}
    assert (report[0].n_runs, report[0].length, report[0].runs_sha256) == (0, None, report[1].runs_sha256)
    assert report[4][1:6] == (1, 0, 12, 1, 12_000) and report[7][1:6] == (1, 0, 12, 2, 6_000)
    assert jobs.periodic_passages(table.limit(0)).count() == 0
