"""The distributed global rank against a sort done in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from spark_triage.operators.ordering import with_global_rank


def test_global_rank_is_dense_unique_and_ordered(spark):
    rng = random.Random(11)
    rows = [(rng.choice([None, 1, 2, 3, 4, 5]), rng.choice([None, 200, 500]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, i int").repartition(7)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    ranked = sorted((r["rank"], r["a"], r["b"]) for r in with_global_rank(df, order).collect())
    assert [r for r, _, _ in ranked] == list(range(1, 501))
    key = [(9 if a is None else a, 9999 if b is None else b) for _, a, b in ranked]
    assert key == sorted(key)
