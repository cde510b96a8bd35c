"""Ranked search against scores of all pairs in plain Python."""

from __future__ import annotations

import math
import random
import re

import pytest

from spark_triage.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def split(text):
    return ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text or "")]


def brute_force(documents, queries, k):
    held = {i: split(text) for i, text in documents if split(text)}
    length = sum(map(len, held.values()))
    found = []
    for name, text in queries:
        scores = []
        for i, words in held.items():
            damped = 75 + 25 * len(words) * len(held) // length
            score = 0
            for term in split(text):
                tf, df = words.count(term), sum(term in other for other in held.values())
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 12 * damped))
            scores.append((-score, i))
        found += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(found)


@pytest.mark.parametrize(("cells", "at_once"), [(8_000_000, 20_000), (500, 40), (1, 1)])
def test_all_pairs(spark, monkeypatch, cells, at_once):
    monkeypatch.setattr(search, "_CELLS", cells)
    monkeypatch.setattr(search, "_QUERY_TERMS", at_once)
    dice = random.Random(6)
    words = [f"w{i}" for i in range(80)] + ["Ünder", "x²", "ONE", "one", " "]
    text = lambda n: dice.choice([" ", ", ", "\x00"]).join(dice.choices(words, range(len(words), 0, -1), k=n))
    documents = [(i, text(dice.choice([1, 5, 30, 200]))) for i in range(180)]
    documents += [(500 + i, documents[3][1]) for i in range(30)] + [(900, None), (901, ""), (902, "-- !"), (903, "w79 " * 20_000)]
    queries = [(i, text(dice.choice([1, 3, 12, 90]))) for i in range(-3, 6)] + [(6, None), (7, "?"), (8, "unheard of"), (9, "one One")]
    table = spark.createDataFrame([(i, t, 1, "") for i, t in documents], "doc_id long, text string, n int, key string").repartition(3)
    wanted = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, query int")
    found = search.best_documents(table, wanted, k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(documents, queries, 20)


def test_empty_tables_and_repeated_rows(spark):
    table = spark.createDataFrame([("b", "red fox"), ("b", "red fox"), (None, "red fox"), ("a", "dog")], "doc_id string, text string")
    queries = spark.createDataFrame([(None, "fox"), (1, "fox")], "item_id long, text string")
    found = search.best_documents(table, queries)
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in found.collect()) == [(i, *rest) for i in (0, 1) for rest in ((1, "b"), (2, "b"), (3, None))]
    assert search.best_documents(table.limit(0), queries).count() == 0
    assert search.best_documents(table, queries.limit(0)).count() == 0
