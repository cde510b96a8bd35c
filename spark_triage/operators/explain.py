"""Prompts and generation: from an alert's evidence to a root-cause note.

The model is the caller's.  ``generate`` takes a picklable factory that is
called once per task and returns a function from a list of prompts to a list
of answers; it runs in ``mapInPandas`` on ``concurrency`` tasks at most, so
the number of simultaneous model calls is bounded.  A failed call gives a row
with null text and the failure message; the other rows are unaffected.

Model calls are costly and not repeatable, so the caller filters out alerts
already stored before calling ``generate`` and keeps its output (a written
table or a checkpoint) before using it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_triage import config
from spark_triage.functions.text import render

ModelFactory = Callable[[], Callable[[list[str]], list[str]]]


def render_prompt(df: DataFrame, template: str = config.PROMPT_TEMPLATE, logs: str = "evidence", context: str = "context") -> DataFrame:
    """Add ``prompt``: the template with ``{error_logs}`` and ``{context}``
    filled in one pass (values are never re-scanned for slots)."""
    return df.withColumn("prompt", render(template, {"error_logs": F.col(logs), "context": F.col(context)}))


def extractive_model() -> Callable[[list[str]], list[str]]:
    """The default stand-in for a language model: a deterministic note that
    quotes the first log line and the first line of runbook context.  It
    exercises the dataflow; it says nothing about a real model's quality."""

    def first_line(section: str) -> str:
        for line in section.splitlines():
            if line.strip():
                return line.strip()
        return ""

    def answer(prompt: str) -> str:
        logs, _, rest = prompt.partition("\n\nRunbook context:\n")
        logs = logs.removeprefix("Error logs:\n")
        context = rest.rsplit("\n\n", 1)[0] if rest else ""
        seen = first_line(logs) or "no error text"
        hint = first_line(context) or "no matching runbook passage"
        return (
            f"**What is happening:** errors such as \"{seen}\".\n"
            f"**Probable cause:** see the runbook passage \"{hint}\".\n"
            "**Next step:** follow that runbook section and watch the error rate."
        )

    return lambda prompts: [answer(p) for p in prompts]


def _failing(err: Exception) -> Callable[[list[str]], list[str]]:
    def call(prompts: list[str]) -> list[str]:
        raise err

    return call


def generate(
    df: DataFrame,
    model: ModelFactory = extractive_model,
    prompt: str = "prompt",
    keep: list[str] | None = None,
    concurrency: int = 4,
    batch_size: int = 8,
) -> DataFrame:
    """One row per input row: ``keep..., insight_text, error``.  Exactly one
    of the two is non-null.  At most ``concurrency`` tasks call the model.  If it
    cannot be built in a task, all rows of the task get that error."""
    keep = keep or [c for c in df.columns if c != prompt]
    fields = [df.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField("insight_text", T.StringType()), T.StructField("error", T.StringType())])
    config.ship_package(df.sparkSession)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            fn = model()
        except Exception as err:
            fn = _failing(err)
        for pdf in batches:
            texts, errors = [], []
            prompts = pdf[prompt].tolist()
            for start in range(0, len(prompts), batch_size):
                part = prompts[start : start + batch_size]
                try:
                    answers = list(fn(part))
                    if len(answers) != len(part):
                        raise ValueError(f"model returned {len(answers)} answers for {len(part)} prompts")
                    texts.extend(None if a is None else str(a) for a in answers)
                    errors.extend(None if a is not None else "model returned no text" for a in answers)
                except Exception:
                    # Retry one by one so a single bad prompt fails alone.
                    for p in part:
                        try:
                            a = fn([p])[0]
                            texts.append(None if a is None else str(a))
                            errors.append(None if a is not None else "model returned no text")
                        except Exception as err:  # the failure is the result
                            texts.append(None)
                            errors.append(f"{type(err).__name__}: {err}")
            out = pdf[keep].copy()
            out["insight_text"] = texts
            out["error"] = errors
            yield out

    return df.select(*keep, prompt).repartition(concurrency).mapInPandas(call, schema)
