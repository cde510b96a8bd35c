"""Exact duplicates against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from spark_triage.llm import exactdup

SCHEMA = "doc_id long, text string, row string, best int"


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        plain = "".join(c for c in text or "" if c not in " \t\n\x0b\f\r")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append((-len(text or ""), doc_id))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], name) for name, g in groups.items() for _, i in g)


@pytest.mark.parametrize("frequent", [1, 1000])
def test_random_copies(spark, monkeypatch, frequent):
    monkeypatch.setattr(exactdup, "FREQUENT", frequent)
    dice = random.Random(5)
    texts = ["", None, " \n", "a b", "ab", "a b", "a\tb\x0b", "é", "É", "x" * 50_000, "x " * 50_000]
    texts += [dice.choice(["", " "]).join(dice.choices("ab\n", k=dice.randint(0, 4))) for _ in range(400)]
    texts += ["common text", "common  text"] * 150
    dice.shuffle(texts)
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    found = exactdup.exact_duplicates(table)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_frequent_digests_hold_every_large_group(spark):
    rows = spark.range(60_000).selectExpr("if(id % 3 = 0, concat('hot', id % 7), cast(id as string)) text_sha256").repartition(20)
    found = {r.text_sha256 for r in exactdup.frequent_digests(rows, most=50).collect()}
    assert {f"hot{i}" for i in range(7)} <= found and len(found) <= 50


def test_repeated_rows_and_null_keys(spark):
    rows = [(1, "a", "", 0), (1, "a", "", 0), (None, "a", "", 0), (None, "b", "", 0), (None, None, "", 0), (None, " ", "", 0)]
    found = exactdup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 0, 2, False), (0, 0, 2, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True),
    ]
    assert exactdup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
