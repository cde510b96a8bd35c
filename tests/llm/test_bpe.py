"""Encoding and decoding against the tokenizers library, and null or odd texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from spark_triage.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR has no vocabulary")

# Made up for the test: special tokens in running text, control characters, accents, other scripts.
ODD = [
    "", "   \n", "Hello WORLD's 3.14, it's<|endoftext|>x <|startoftext|>", "aaaaaaa aaaaaaaaaaaaaaaa" * 3, "a" * 5000,
    "étude ÉTUDE naïve ΑΣ. İstanbul", "a\x1cb\x1fc\x85d e　f​g", "你好世界 \U0001f600\U0001f468‍\U0001f469", "...!!! ---- ''s 't're ## </w> w</w>", "½²Ⅷ x٢",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def own():
    with open(PATH, encoding="utf-8") as file:
        return bpe.WordTokenizer(file.read())


def ids_of(own, text):
    return [i for chunk in bpe.chunks(text) for i in own.encode_chunk(chunk)]


def test_same_tokens_as_the_library(own, library):
    dice = random.Random(5)
    pieces = ["th", "in", "er", "an", "a", "aa", "s", "ing", "ed", "é", "z", "ou", "tt", "1", "'s", "!", "ooo"]
    words = ["".join(dice.choices(pieces, k=dice.randint(1, 9))) for _ in range(20_000)]
    for text in [*ODD, *words]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids_of(own, text) == expected, text
        assert own.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_every_character_alone(own, library):
    for start in range(0, 0x30000, 64):
        text = " ".join(f"x{chr(c)}" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        assert ids_of(own, text) == library.encode(text, add_special_tokens=False).ids, hex(start)


def test_a_latin_word_is_walked_once_whatever_surrounds_it(own, library):
    dice, letters = random.Random(6), [chr(c) for c in range(9, 0x180)]
    texts = ["(Étréreou) étréreou.\nÉTRÉREOU's 漢字\n\tétréreou!", *ODD, *("".join(dice.choices(letters, k=40)) for _ in range(3000))]
    for text in texts:
        found = [i for unit in own.splitter.units(text) for i in own.encode_chunk(unit)]
        assert found == library.encode(text, add_special_tokens=False).ids, text
    assert own.splitter.units("(Étréreou) étréreou.") == ["(", "étréreou", ")", "étréreou", "."]


def test_the_cache_keeps_what_is_asked_for_again(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_STRINGS", 10)
    made = []
    cache = bpe.Cache(lambda word: made.append(word) or word)
    for i in range(100):
        assert (cache["often"], cache[str(i)]) == ("often", str(i))
    assert made.count("often") == 1 and len(cache) + len(cache._older) <= 10


def test_columns(spark, library):
    tokenizer = bpe.load_tokenizer(spark, PATH)
    texts = [None, *ODD, ODD[2]]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = rows.select(
        "n",
        bpe.encode(F.col("text"), tokenizer).alias("ids"),
        bpe.decode(bpe.encode(F.col("text"), tokenizer), tokenizer).alias("decoded"),
        bpe.token_digests(F.col("text"), tokenizer).alias("digests"),
    ).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.n] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.decoded, row.digests.n_tokens) == (ids, decoded, len(ids))
        assert row.digests.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.digests.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
