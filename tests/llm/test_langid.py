"""Held-out accuracy, calibration and texts without a language."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from spark_triage.llm import jobs, langid

# Word lists and texts are made up for the test.
WORDS = {"a": "shan tor welin dras ketho".split(), "b": "ouille brêt çanne liéu mauran".split()}


def text(lang: str, dice: random.Random, length: int = 30) -> str:
    return " ".join(dice.choices(WORDS[lang], k=length))


def test_odd_texts(spark):
    dice = random.Random(1)
    rows = [(text(lang, dice), lang, n) for n in range(60) for lang in WORDS] + [(None, "a", 0), ("x", None, 0), ("", "b", 1)]
    labelled = spark.createDataFrame(rows, "text string, lang string, score int")
    model = langid.train(labelled)
    odd = [None, "", "  12 !?", text("a", dice), text("b", dice), text("a", dice, 400_000), "\U0001f600"]
    asked = spark.createDataFrame(list(enumerate(odd)), "n int, text string")
    found = {r.n: r.l for r in asked.select("n", langid.identify(F.col("text"), model, spark).alias("l")).collect()}
    assert [found[n].lang for n in range(7)] == ["und", "und", "und", "a", "b", "a", "und"]
    assert all(0 <= row.score <= 1 for row in found.values())
    assert [found[n].rejected for n in range(5)] == [True, True, True, False, False]
    untaught = langid.train(labelled.limit(0))
    assert asked.select(langid.identify(F.col("text"), untaught, spark).alias("l")).distinct().first().l == ("und", 0.0, True)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = jobs.languages(spark, folder).where("held_out").join(known, "doc_id")
    assert held.where("lang_pred = lang").count() >= 0.95 * held.count()


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(langid, "fit", lambda texts, labels: list(zip(labels, texts, strict=True)))
    rows = [("a text stored often", "en")] * 400 + [(f"text {i}", "en") for i in range(5)] + [(f"texte {i}", "fr") for i in range(3)] * 300
    sample = langid.train(spark.createDataFrame(rows, "text string, lang string"), per_language=10)
    assert sorted(sample) == sorted({(lang, text) for text, lang in rows})
