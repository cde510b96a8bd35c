"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a vocabulary are compiled into a deterministic automaton over
token labels that accepts exactly the correct token sequences.  Compilation
starts from the automaton that accepts every sequence of single symbols and
applies one *merge gadget* per merge ``(u, v)``:

* the arc ``v`` is cut from the state reached by ``u``, so that the two can
  no longer follow each other;
* the merged label gets an arc wherever ``u`` had one, and leads to a copy of
  the state that ``v`` leads to.

Copies share what they did not change: a state keeps its own cut arcs and a
link to the state it was copied from, so the automaton grows by one entry per
merge.  A word is encoded by walking the automaton along its symbols; there is
one accepted path, and its labels are the tokens.  Decoding emits the labels.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_triage.config import ship_package

_END = "\0"  # marks the end of a word inside labels; no symbol uses it
_START = -1
_SHORT = (3, 2, 1)
_CACHED_STRINGS = 200_000
_CACHED_ARCS = 300_000


class MergeAutomaton:
    """Deterministic automaton over the tokens of one vocabulary.

    A state is named by the label that leads to it.
    """

    def __init__(self, symbols: dict[str, int]):
        self.labels = dict(symbols)
        self._lengths: dict[str, tuple[int, ...]] = {}  # first four symbols -> lengths to try, longest first
        self._cut: dict[tuple[int, int], int] = {}  # (state, label) -> merge that cut the arc
        self._parts: dict[int, tuple[int, int, int]] = {}  # label -> (u, v, merge that made it)
        self._known: dict[tuple[int, int], bool] = {}

    def merge(self, u: str, v: str, label: int) -> None:
        """Apply the gadget of the next merge in rank order."""
        time = len(self._parts)
        left, right = self.labels[u], self.labels[v]
        self._cut[left, right] = time
        self._parts[label] = (left, right, time)
        self.labels[u + v] = label
        if len(u) + len(v) > 3:
            start = (u + v)[:4]
            lengths = {*self._lengths.get(start, _SHORT), len(u) + len(v)}
            self._lengths[start] = tuple(sorted(lengths, reverse=True))

    def has_arc(self, state: int, label: int) -> bool:
        """Whether ``label`` may follow the token that leads to ``state``."""
        if state == _START:
            return True
        known = self._known.get((state, label))
        if known is None:
            if len(self._known) >= _CACHED_ARCS:
                self._known.clear()
            known = self._known[state, label] = not self._is_cut(state, label)
        return known

    def _is_cut(self, state: int, label: int) -> bool:
        never = len(self._parts)
        label_until = never
        while True:
            origin, state_until = state, never
            while True:
                time = self._cut.get((origin, label))
                # Equal times arise only for runs of one symbol, where the left pair merges first.
                if time is not None and time < state_until and time <= label_until:
                    return True
                if origin not in self._parts:
                    break
                _, origin, state_until = self._parts[origin]
            if label not in self._parts:
                return False
            label, _, label_until = self._parts[label]

    def encode(self, word: str) -> list[int]:
        """Labels of the accepted path along ``word``.

        The path to a position is unique, so a position that leads nowhere is
        given up for good and the walk takes time linear in the word.
        """
        labels, known = self.labels, self._known
        path: list[int] = []
        back: list[tuple[int, int, int]] = []  # position and state before each label, and the position after it
        dead: set[int] = set()
        position, state, end = 0, _START, len(word)
        last = end  # the next label may reach no further
        while position < end:
            for length in self._lengths.get(word[position : position + 4], _SHORT):
                after = position + length
                if after > last or after in dead:
                    continue
                label = labels.get(word[position:after])
                if label is not None and (known.get((state, label)) or self.has_arc(state, label)):
                    path.append(label)
                    back.append((position, state, after))
                    position, state, last = after, label, end
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                dead.add(position)
                path.pop()
                position, state, last = back.pop()
                last -= 1
        return path


class Cache(dict):
    """Results of ``make`` per word or chunk.

    Memory stays bounded: when half of the places are taken, these results step
    back, and of those before them only the ones asked for since are kept.
    """

    def __init__(self, make):
        self._make = make
        self._older: dict = {}

    def __missing__(self, chunk: str):
        value = self._older.get(chunk)
        if value is None:
            value = self._make(chunk)
        if len(chunk) <= 64:
            if len(self) >= _CACHED_STRINGS // 2:
                self._older = dict(self)
                self.clear()
            self[chunk] = value
        return value


#: White space, printable ASCII and the Latin letters whose lower case and normal form don't depend on their neighbours.
_LATIN = re.compile("[\t-\r -~À-ÖØ-öø-įı-ſ]*")
_LATIN_LETTERS = "a-zß-öø-ſ"
_LATIN_WORD = re.compile("[a-zß-öø-įı-ſ]+")


class Splitter:
    """Cuts texts where no token crosses, by the rules of a ``tokenizers`` file.

    Latin lines are cut into lower-cased words, so that a word is met again
    whatever punctuation surrounds it.  Others, and those with special tokens,
    are cut at white space only.
    """

    def __init__(self, parts: dict, library: Tokenizer):
        symbols = library.pre_tokenizer.pre_tokenize_str
        self._symbols = {c: symbols(chr(c))[0][0] for c in range(128, 0x180) if _LATIN.fullmatch(chr(c))}
        self._specials = [token["content"] for token in parts["added_tokens"]]
        self._plain = not any(map(_LATIN_WORD.fullmatch, self._specials))  # no word holds a special token
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"].replace(r"\p{L}", _LATIN_LETTERS).replace(r"\p{N}", "0-9")
        self._find = re.compile(pattern).findall

    def words(self, text: str) -> list[str] | None:
        """The lower-cased words of a Latin text without special tokens; None for any other."""
        if self._plain and _LATIN_WORD.fullmatch(text):
            return [text.lower()]
        if not _LATIN.fullmatch(text) or any(special in text for special in self._specials):
            return None
        return self._find(text.lower())

    def spelled(self, word: str) -> str:
        """A Latin word in the symbols of the vocabulary, one for each byte."""
        return word if word.isascii() else word.translate(self._symbols)

    def units(self, text: str | None) -> list[str]:
        """The words and chunks of a whole text, whose tokens follow each other."""
        words = self.words(text or "")
        if words is None:
            words = [unit for line in text.split("\n") for unit in self.words(line) or chunks(line)]
        return words


class WordTokenizer:
    """Encoder and decoder for a ``tokenizers`` file of lower-cased, byte-level words.

    White space separates words, and special tokens are recognised in the raw text.
    The library normalises and splits texts that aren't Latin.  Decoding joins the token
    strings with one space, as the library does for a file without decoder.
    """

    def __init__(self, file: str):
        parts = json.loads(file)
        model, self._suffix = parts["model"], parts["model"]["end_of_word_suffix"]
        vocabulary = {self._marked(token): label for token, label in model["vocab"].items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        pairs = [(self._marked(u), self._marked(v)) for u, v in pairs]
        merged = {u + v for u, v in pairs}
        self.automaton = MergeAutomaton({t: i for t, i in vocabulary.items() if t not in merged})
        for u, v in pairs:
            self.automaton.merge(u, v, vocabulary[u + v])
        self.specials = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self._emitted = {label: token for token, label in model["vocab"].items()}
        self._emitted |= {label: token for token, label in self.specials.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        library = Tokenizer.from_str(file)
        self._normalizer, self._pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.splitter = Splitter(parts, library)

    def _marked(self, token: str) -> str:
        return token.removesuffix(self._suffix) + _END if token.endswith(self._suffix) else token

    def encode_chunk(self, chunk: str) -> list[int]:
        """Token ids of a text without white space."""
        words = self.splitter.words(chunk)
        if words is not None:
            return self._encoded(map(self.splitter.spelled, words))
        ids: list[int] = []
        for part in self._special.split(chunk) if self._special else [chunk]:
            if part in self.specials:
                ids.append(self.specials[part])
            else:  # other scripts are split by the library's own character tables
                normal = self._normalizer.normalize_str(part)
                ids += self._encoded([word for word, _ in self._pre_tokenizer.pre_tokenize_str(normal)])
        return ids

    def _encoded(self, words: Iterable[str]) -> list[int]:
        return [label for word in words for label in self.automaton.encode(word + _END)]

    def decode(self, ids: Sequence[int]) -> str:
        """The labels of ``ids``, special tokens included, joined by spaces."""
        return " ".join([self._emitted[i] for i in ids])


_CONTROL_SPACE = re.compile("[\x1c-\x1f]")
_WHITE = regex.compile(r"\s+")


def chunks(text: str) -> list[str]:
    """The maximal runs without white space; no token crosses their borders."""
    if _CONTROL_SPACE.search(text):  # str.split() takes these four for white space, the vocabulary doesn't
        return [chunk for chunk in _WHITE.split(text) if chunk]
    return text.split()


class _Worker:
    """A compiled tokenizer and its caches, kept by a Python worker between tasks."""

    def __init__(self, file: str):
        self.tokenizer = WordTokenizer(file)
        self.spelled = Cache(self._spell)
        self.packed = Cache(lambda chunk: array("I", self.tokenizer.encode_chunk(chunk)).tobytes())

    def _spell(self, chunk: str) -> tuple[str, str]:
        words = self.tokenizer.splitter.words(chunk)
        if words and len(words) > 1:
            ids, labels = zip(*map(self.spelled.__getitem__, words), strict=True)
            return " ".join(ids), " ".join(labels)
        ids = self.tokenizer.encode_chunk(chunk)
        return " ".join(map(str, ids)), self.tokenizer.decode(ids)


_workers: dict[str, _Worker] = {}


def _worker(file: Broadcast) -> _Worker:
    if file.value not in _workers:
        _workers[file.value] = _Worker(file.value)
    return _workers[file.value]


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the vocabulary file at ``path`` (a few MB, whatever the corpus)."""
    ship_package(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def packed_ids(text: str | None, tokenizer: Broadcast) -> bytes:
    """Token ids of one text as 32-bit little-endian integers, for use on a worker."""
    worker = _worker(tokenizer)
    return b"".join(map(worker.packed.__getitem__, worker.tokenizer.splitter.units(text)))


def encode(text: Column, tokenizer: Broadcast) -> Column:
    """Token ids of each text as ``array<int>``; a null text has no tokens."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [packed_ids(text.as_py(), tokenizer) for text in texts]
            offsets = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype("i4")
            yield pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(rows), "<i4")))

    return ids(text)


def decode(ids: Column, tokenizer: Broadcast) -> Column:
    """The text of each ``array<int>`` of token ids; null stays null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spell = _worker(tokenizer).tokenizer.decode
        for rows in batches:
            yield pa.array([None if row.as_py() is None else spell(row.as_py()) for row in rows], pa.string())

    return texts(ids)


def token_digests(text: Column, tokenizer: Broadcast) -> Column:
    """Length and SHA-256 digests of each text's tokens and of their decoding.

    The struct holds ``n_tokens``, ``ids_sha256`` (over the decimal ids joined
    by one space) and ``decoded_sha256`` (over the decoded text).  Encoding and
    decoding work through the text once, so neither is held for a whole batch.
    A null text counts as empty: no tokens, and digests of the empty string.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = _worker(tokenizer)
        spelled, units = worker.spelled, worker.tokenizer.splitter.units
        for texts in batches:
            rows = []
            for text in texts:
                pairs = [pair for pair in map(spelled.__getitem__, units(text.as_py())) if pair[0]]
                ids = " ".join([pair[0] for pair in pairs])
                decoded = " ".join([pair[1] for pair in pairs])
                rows.append(
                    {
                        "n_tokens": ids.count(" ") + bool(ids),
                        "ids_sha256": hashlib.sha256(ids.encode()).hexdigest(),
                        "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
                    }
                )
            yield pa.array(rows, kind)

    return digests(text)
