"""Repeated byte runs against a count of every string, and cutting them out."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spark_triage.llm import substrings


def brute_force(texts, length):
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        kept.append(bytes(b for b, c in zip(d, covered, strict=True) if not c))
    return kept


@pytest.mark.parametrize("segment", [1 << 20, 256])
def test_every_string(spark, monkeypatch, segment):
    monkeypatch.setattr(substrings, "_SEGMENT", segment)
    dice = random.Random(4)
    word = lambda: "".join(dice.choices("abcdeéß", k=dice.randint(1, 8)))
    passages = [" ".join(word() for _ in range(dice.choice([40, 60, 300]))) for _ in range(6)]
    texts = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "c" * 700, "xyz" * 150, passages[0], passages[0]]
    for _ in range(40):
        parts = [" ".join(word() for _ in range(dice.randint(0, 80))) for _ in range(3)]
        texts.append("".join(p + dice.choice(["", *passages]) for p in parts))
    texts += [texts[-1], texts[-1][5:]]
    table = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)], "n int, text string, row int, _row int, spans int")
    marked = substrings.repeated_runs(table)
    assert marked.columns == ["n", "text", "row", "_row", "spans", "repeats"]
    rows = marked.withColumn("kept", substrings.without(F.col("text"), F.col("repeats"))).withColumn(
        "readable", substrings.without(F.col("text"), F.col("repeats"), characters=True).cast("string")
    ).orderBy("n").collect()
    assert [bytes(r.kept) for r in rows] == brute_force(texts, 200)
    assert all(r.readable is not None and "�" not in r.readable for r in rows)
    assert all(a.end < b.start for r in rows for a, b in zip(r.repeats, r.repeats[1:]))
    assert substrings.repeated_runs(table.limit(0)).count() == 0


def test_texts_without_repeated_runs(spark):
    passage = "é" + "".join(chr(97 + i * i % 26) for i in range(70))
    texts = [(1, f"one {passage} end", "a"), (2, f"{passage} two", "b"), (3, "è" + passage[1:], "c"), (4, "short", "d"), (5, None, "e"), (6, "", "f")]
    table = spark.createDataFrame(texts, "doc_id long, text string, spans string")
    marked = substrings.repeated_runs(table, length=40)
    expected = {
        r.doc_id: None if r.text is None else r.kept.decode()
        for r in marked.withColumn("kept", substrings.without(marked.text, marked.repeats, characters=True)).collect()
    }
    found = substrings.without_repeated_runs(table, length=40).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert {r.doc_id: r.spans for r in found} == {i: extra for i, _, extra in texts}
    assert expected[2] == "two" and expected[4] == "short"
    assert substrings.without_repeated_runs(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="at least 32"):
        substrings.repeated_runs(table, length=20)


def test_pieces_are_held_for_few_texts_at_a_time(monkeypatch):
    found = []
    monkeypatch.setattr(substrings.F, "arrow_udf", lambda kind: lambda cut: found.append(cut) or (lambda text: None))
    substrings._pieces(None, 200)
    parts = list(found[0](iter([pa.array(["ab" * 150] * 1200)])))
    assert [len(part) for part in parts] == [500, 500, 200]
    assert len({str(pieces) for part in parts for pieces in part}) == 1
