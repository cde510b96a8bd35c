"""Repeated lines, conversation snapshots and shards against plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from spark_triage.llm import chat, jobs, lines, shards

# All texts and conversations here are made up for the test.


def without_repeats(texts: dict[int, str | None], least_words: int) -> dict[int, tuple[str, list[str]]]:
    """Lines of one or more sentences ("x y."), compared one by one: what stays, and the stretches that go."""
    seen: set[str] = set()
    result = {}
    for i, text in sorted(texts.items()):
        pieces = [(piece, n == 0) for line in (text or "").split("\n") for n, piece in enumerate(re.split(r"(?<=\.) ", line))]
        kept, removed, stretch = [], [], []
        for piece, _ in [*pieces, ("end of text", True)]:
            plain = " ".join(piece.lower().split())
            if plain in seen or (stretch and not plain):
                stretch.append(piece)
                continue
            long = sum(len(p.split()) for p in stretch) >= least_words
            (removed if long and stretch else kept).extend([" ".join(" ".join(stretch).split())] if long and stretch else stretch)
            stretch = []
            kept.append(piece)
            if plain and plain != "end of text":
                seen.add(plain)
        result[i] = (" ".join(" ".join(kept[:-1]).split()), removed)
    return result


@pytest.mark.parametrize("least_words", [1, 3, 7])
def test_repeated_lines(spark, least_words):
    dice = random.Random(3)
    pool = [" ".join(dice.choices(["ab", "Cd", "e", "fé", "3.5", "\U0001f600"], k=dice.randint(1, 6))) + "." for _ in range(90)]
    line = lambda: " ".join(dice.choices(pool, k=dice.randint(0, 3)))
    texts = {i: "\n".join(line() for _ in range(dice.randint(0, 6))) for i in range(50)} | {90: None, 91: "\n\n"}
    table = spark.createDataFrame([(i, t, "x", i) for i, t in texts.items()], "doc_id int, text string, removed string, row int")
    found = {r.doc_id: r for r in lines.drop_repeated_lines(table, least_words=least_words).collect()}
    expected = without_repeats(texts, least_words)
    assert any(removed for _, removed in expected.values())
    for i, (kept, removed) in expected.items():
        assert [" ".join(texts[i][s.start : s.end].split()) for s in found[i].removed] == removed
        assert " ".join((found[i].text or "").split()) == kept
        assert found[i].row == i
    assert found[90].text is None
    assert found[91].text == "\n\n"
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0


def test_short_lines_repeat_too(spark):
    texts = [(1, "Read more\n\nfirst"), (2, "second\n\nread  more\n版权所有不得转载"), (3, "版权所有不得转载\n\nthird")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(table, least_words=1).collect()}
    assert found == {1: "Read more\n\nfirst", 2: "second\n\n版权所有不得转载", 3: "\nthird"}


def test_passages_inside_lines(spark, tmp_path):
    passage = "This is one sentence of a passage. " + " ".join(f"word{i}" for i in range(20)) + ". It ends here."
    texts = [
        (1, f"It starts here. {passage} More."), (2, f"Other text. {passage}\nA new line."), (3, "It ends here. Nothing else repeats."),
        (None, None), (4, ""), (5, f"开头。{passage}"),
    ]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.without_repeated_lines(spark, str(tmp_path)).collect()}
    short = {2: "Other text. \nA new line.", 5: "开头。"}
    assert {i: r.text for i, r in found.items()} == dict(texts) | short
    assert [texts[1][1][s.start : s.end] for s in found[2].removed] == [passage]


def test_snapshots(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "ok")]
    logged = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [talk[1], talk[0]], 6: [("user", "hi"), ("assistant", "other")], 7: [("user", "")]}
    rows = [(c, n, role, text, 0) for c, turns in logged.items() for n, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", 0), (8, 0, None, None, 0), (8, None, "user", "early", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")
    found = {r.conv_id: (r.n_turns, r.text) for r in chat.render(table).collect()}
    assert {c: n for c, (n, _) in found.items()} == {3: 4, 5: 2, 6: 2, 7: 1, 8: 2}
    assert found[3][1].startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert chat.render(table.limit(0)).count() == 0


def test_shards(spark):
    dice = random.Random(9)
    texts = [None, "", "é" * 700, *("x" * dice.randint(0, 300) for _ in range(500)), *(["same"] * 900)]
    table = spark.createDataFrame([(i if i < 500 else 500, t, "") for i, t in enumerate(texts)], "doc_id int, text string, hash string")
    rows = shards.assign_shards(table, limit=1000).collect()
    sizes = defaultdict(int)
    for row in rows:
        sizes[row.shard] += row.n_bytes
    assert sorted(r.n_bytes for r in rows) == sorted(len((t or "").encode()) for t in texts)
    assert all(size <= 1000 or shard.startswith("=") for shard, size in sizes.items())
    names = sorted(shard for shard in sizes if not shard.startswith("="))
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    for shard in names:  # a shard was split only if it had been too large
        assert sum(size for other, size in sizes.items() if other.startswith(shard[:-1])) > 1000
    assert {r.shard for r in shards.assign_shards(table).collect()} == {""}
    assert shards.assign_shards(table.limit(0)).count() == 0
