"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords: the runs of two to
four bytes of its lower-cased words, borders included, hashed into a table.  A
linear softmax over that average gives the languages.  Table and softmax are
trained together by stochastic gradient descent.  A temperature fitted on
labelled texts that were left out of training turns the scores into
probabilities, and the confidence below which a text is rejected comes from the
same texts.

The trained model multiplies each embedding with the softmax weights once, so
predicting adds up one row of language scores per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_triage.config import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 18
_SIZES = (2, 3, 4)
_BLOCK = 1 << 20  # bytes scored at once, which bounds memory for long texts
_LETTER = regex.compile(r"\p{L}")
#: ASCII bytes that are no letters count as white space between words.
_WORDS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _subwords(text: bytes) -> np.ndarray:
    """Hashes of the subwords of ``text``; none spans two words."""
    data = np.frombuffer(text, np.uint8)
    inner = data != 32
    codes = data.astype(np.uint32) + np.uint32(1)
    found = []
    for size in _SIZES:
        count = len(data) - size + 1
        if count < 1:
            break
        value = np.full(count, size, np.uint32)
        for k in range(size):
            value = (value ^ codes[k : k + count]) * np.uint32(0x01000193)
        value ^= value >> np.uint32(15)
        keep = inner[:count] | inner[size - 1 :]
        for k in range(1, size - 1):
            keep &= inner[k : k + count]
        found.append(value[keep] & np.uint32(BUCKETS - 1))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def _normalised(text: str) -> bytes:
    words = text.lower().encode("utf-8", "surrogatepass").translate(_WORDS).split()
    return b" " + b" ".join(words) + b" "


def _blocks(text: bytes) -> Iterator[bytes]:
    """Cut between words where possible; texts are scored whole, block by block."""
    start = 0
    while len(text) - start > _BLOCK:
        end = text.rfind(b" ", start + 1, start + _BLOCK)
        end = start + _BLOCK if end < 0 else end
        yield text[start : end + 1]
        start = end
    yield text[start:]


@dataclass
class LanguageModel:
    """Score rows of each subword, the languages, and the calibration."""

    languages: list[str]
    scores: np.ndarray  # bucket x language
    bias: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for block in _blocks(_normalised(text)):
            subwords = _subwords(block)
            total += self.scores[subwords].sum(axis=0, dtype=np.float64)
            count += len(subwords)
        return total / max(count, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability."""
        if text is None or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        odds = _softmax(self.logits(text) * self.sharpness)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(
    texts: list[str], labels: list[str], dimension: int = 16, epochs: int = 6, rate: float = 0.5,
    wrongly_rejected: float = 0.001, seed: int = 7,
) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the others.

    ``wrongly_rejected`` is the share of correctly recognised calibration
    texts that the confidence limit may turn away; a text in which one language
    has most of the probability is never rejected.
    """
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    dice = np.random.default_rng(seed)
    table = dice.uniform(-1 / dimension, 1 / dimension, (BUCKETS, dimension)).astype(np.float32)
    weights, bias = np.zeros((dimension, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = dice.permutation(len(texts))
    held = order[: len(texts) // 5]
    learned = order[len(held) :]
    features = {}
    for i in learned:
        subwords, counts = np.unique(np.concatenate([_subwords(b) for b in _blocks(_normalised(texts[i]))]), return_counts=True)
        if len(subwords):
            features[i] = subwords, (counts / counts.sum()).astype(np.float32)
    steps, total = 0, epochs * max(len(features), 1)
    for _ in range(epochs):
        for i in dice.permutation(list(features)):
            subwords, shares = features[i]
            step = rate * (1 - steps / total)
            steps += 1
            mean = shares @ table[subwords]
            error = _softmax(mean @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
            # The gradient of the average reaches each embedding by its share; scaled by their number.
            table[subwords] -= step * len(subwords) * np.outer(shares, back) / max(1.0, float(shares.max()) * len(subwords))
    model = LanguageModel(languages, table @ weights, bias)
    return _calibrated(model, [texts[i] for i in held], target[held], wrongly_rejected)


def _calibrated(model: LanguageModel, texts: list[str], target: np.ndarray, wrongly_rejected: float) -> LanguageModel:
    if not texts:
        return model
    logits = np.array([model.logits(text) for text in texts])
    rows = np.arange(len(texts))
    model.sharpness = float(min(
        np.geomspace(0.05, 50, 61), key=lambda s: -np.log(_softmax(logits * s)[rows, target] + 1e-12).mean()
    ))
    odds = _softmax(logits * model.sharpness)
    right = odds.argmax(axis=1) == target
    if right.any():
        model.reject_below = min(0.5, float(np.quantile(odds.max(axis=1)[right], wrongly_rejected)))
    return model


def train(documents: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Fit a model on a bounded sample of the labelled ``documents`` (text, lang).

    About ``per_language`` different texts of each language are taken, chosen by
    the hash of their content, so that the sample doesn't grow with the corpus.
    Copies of a text count once.  Rows with a null text or language are not used.
    Without any other rows the model knows no language and rejects every text.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    different = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = different.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    lot = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for row in sizes:
        chosen |= (F.col("lang") == row.lang) & (lot < per_language / row["count"])
    sample = sorted(labelled.where(chosen).distinct().collect())
    return fit([row.text for row in sample], [row.lang for row in sample])


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """Struct of ``lang`` (``und`` without a letter), ``score`` (0 to 1) and ``rejected``.

    A text is rejected if its language is undetermined or its score is below
    the model's calibrated limit.  The model has a fixed size and is broadcast.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        trained, rows = shared.value, []
        for text in texts:
            lang, score = trained.predict(text.as_py())
            rows.append({"lang": lang, "score": score, "rejected": lang == UNDETERMINED or score < trained.reject_below})
        return pa.array(rows, kind)

    return predict(text)
