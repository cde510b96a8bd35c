"""Near copies against a comparison of all pairs, and connected components."""

from __future__ import annotations

import random

from spark_triage.llm.components import connected
from spark_triage.llm.neardup import near_duplicates


def brute_force(rows, size, percent):
    """Component of each row by comparing every pair of word-shingle sets."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        width = min(size, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                root[max(find(i), find(j), key=lambda k: rows[k][0])] = min(find(i), find(j), key=lambda k: rows[k][0])
    return {rows[i][0]: (len(sets[i]), rows[find(i)][0]) for i in range(len(rows))}


def test_all_pairs(spark):
    dice = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two\n", "é È", "é è"]
    for _ in range(12):  # groups of copies with growing numbers of changed words
        base = dice.choices(words, k=dice.choice([30, 120]))
        for changes in range(9):
            copy = list(base)
            for _ in range(changes):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append(" ".join(copy))
    ids = dice.sample(range(1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, node string, band int")
    for size in (4, 5):
        found = near_duplicates(table, size=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, 80)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "q r s t u v")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True),
    ]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(1, None), (7, 7)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(200, 260)}
