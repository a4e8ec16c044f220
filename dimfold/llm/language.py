"""Language of each word, and of the whole text, by a linear-chain conditional random field.

A word's features are itself, its affixes and its letter n-grams, hashed into a
fixed table. Transitions between the languages of neighbouring words are
learned from chains spliced from texts of different languages, so a text that
switches languages is labelled in parts. Forward-backward gives every word a
distribution over languages; their mean is the text's.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.frames import texts

FEATURES = 1 << 16
UNKNOWN = "und"
# \w also takes numbers such as "½" and "²", which are no letters
_NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
# runs of plain letters are found much faster than by the whole class
_WORD = re.compile(rf"(?:[a-z]+|[^\W\d_{_NUMBERS}])+")
_PLAIN_WORD = re.compile("[a-z]+")
_CHAIN, _GROUP_WORDS, _MEMO = 64, 400_000, 400_000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # features x languages
    transitions: np.ndarray  # from x to


def letter_words(text: str) -> list[str]:
    """Runs of letters in ``text``, in lower case."""
    text = text.lower()
    return (_PLAIN_WORD if text.isascii() else _WORD).findall(text)


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word."""
    edged = f"<{word}>"
    parts = {"=" + word}
    for n in (1, 2, 3, 4):
        parts.add("^" + word[:n])
        parts.add("$" + word[-n:])
    for n in (2, 3):
        parts.update(edged[i : i + n] for i in range(len(edged) - n + 1))
    return [zlib.crc32(p.encode()) % FEATURES for p in parts]


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def _marginals(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of chains of one length (chains x words x languages): each word's distribution, and each step's, summed."""
    local, step = np.exp(scores - scores.max(-1, keepdims=True)), np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = _normal(local[:, 0])
    for t in range(1, local.shape[1]):
        forward[:, t] = _normal(forward[:, t - 1] @ step * local[:, t])
    for t in range(local.shape[1] - 2, -1, -1):
        backward[:, t] = _normal((backward[:, t + 1] * local[:, t + 1]) @ step.T)
    moves = np.einsum("bti,ij,btj->btij", forward[:, :-1], step, local[:, 1:] * backward[:, 1:])
    return _normal(forward * backward), (moves / moves.sum((2, 3), keepdims=True)).sum((0, 1))


def train(samples: list[tuple[str, str]], chains: int = 3000, passes: int = 4, seed: int = 3) -> LanguageModel:
    """Learn from (language, text) pairs with adaptive gradient steps."""
    by_language: dict[str, list[list[str]]] = {}
    for language, text in samples:
        if words := letter_words(text):
            by_language.setdefault(language, []).append(words)
    languages = tuple(sorted(by_language))
    n, random = len(languages), np.random.default_rng(seed)
    weights, transitions = np.zeros((FEATURES, n)), np.zeros((n, n))
    if n < 2:
        return LanguageModel(languages, weights.astype(np.float32), transitions)
    numbers: dict[str, int] = {}
    words = np.empty((chains, _CHAIN), np.int64)
    gold = np.empty((chains, _CHAIN), np.int64)
    for c in range(chains):
        at = 0
        while at < _CHAIN:
            k = int(random.integers(n))
            texts_of = by_language[languages[k]]
            text = texts_of[int(random.integers(len(texts_of)))]
            first = int(random.integers(len(text)))
            part = text[first : first + min(int(random.geometric(0.04)) + 3, _CHAIN - at)]
            words[c, at : at + len(part)] = [numbers.setdefault(w, len(numbers)) for w in part]
            gold[c, at : at + len(part)] = k
            at += len(part)
    lists = [features(w) for w in numbers]
    sizes = np.array([len(x) for x in lists])
    flat, starts = np.concatenate([np.array(x) for x in lists]), np.cumsum(sizes) - sizes
    speed_w, speed_t = np.full((FEATURES, n), 1e-2), np.full((n, n), 1e-2)
    for _ in range(passes):
        for batch in np.array_split(random.permutation(chains), max(1, chains // 100)):
            own, place = np.unique(words[batch], return_inverse=True)
            where = np.concatenate([flat[starts[w] : starts[w] + sizes[w]] for w in own])
            of = np.repeat(np.arange(len(own)), sizes[own])
            ends = np.cumsum(sizes[own]) - sizes[own]
            emit = np.add.reduceat(weights[where], ends)
            found, moves = _marginals(emit[place.reshape(len(batch), -1)], transitions)
            right = np.eye(n)[gold[batch]]
            error = np.zeros((len(own), n))
            np.add.at(error, place.reshape(-1), ((right - found) / len(batch)).reshape(-1, n))
            slope = np.stack([np.bincount(where, error[of, k], FEATURES) for k in range(n)], 1)
            speed_w += slope**2
            weights += 0.3 * slope / np.sqrt(speed_w)
            slope = (np.einsum("bti,btj->ij", right[:, :-1], right[:, 1:]) - moves) / len(batch)
            speed_t += slope**2
            transitions += 0.1 * slope / np.sqrt(speed_t)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


class Labeller:
    """Labels texts with a model, remembering the scores of words seen."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.step = np.exp(model.transitions).astype(np.float32)
        self.numbers: dict[str, int] = {}
        self.local = np.empty((_MEMO, len(model.languages)), np.float32)

    def _scores(self, words: list[str]) -> np.ndarray:
        numbers = self.numbers
        new = set(words).difference(numbers)
        if len(numbers) + len(new) > len(self.local):
            numbers.clear()
            new = set(words)
            if len(new) > len(self.local):
                self.local = np.empty((len(new), self.local.shape[1]), np.float32)
        for word in new:
            score = self.model.weights[features(word)].sum(0)
            numbers[word] = at = len(numbers)
            self.local[at] = np.exp(np.maximum(score - score.max(), -30))
        return self.local[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))]

    def words(self, texts_words: list[list[str]]) -> list[np.ndarray]:
        """Distribution over languages of each word of each non-empty text."""
        order = sorted(range(len(texts_words)), key=lambda i: -len(texts_words[i]))
        sizes = np.array([len(texts_words[i]) for i in order])
        starts = np.cumsum(sizes) - sizes
        local = self._scores([w for i in order for w in texts_words[i]])
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[starts] = _normal(local[starts])
        live = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), side="left").tolist()  # texts longer than t
        for t in range(1, sizes[0]):
            at = starts[: live[t]] + t
            forward[at] = _normal(forward[at - 1] @ self.step * local[at])
        for t in range(sizes[0] - 2, -1, -1):
            at = starts[: live[t + 1]] + t
            backward[at] = _normal((backward[at + 1] * local[at + 1]) @ self.step.T)
        found, out = _normal(forward * backward), [None] * len(order)
        for place, a, n in zip(order, starts, sizes):
            out[place] = found[a : a + n]
        return out

    def texts(self, values: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(values)
        held, size = [], 0

        def settle():
            for (place, _), found in zip(held, self.words([w for _, w in held])):
                mean = found.mean(0)
                out[place] = self.model.languages[int(mean.argmax())], min(1.0, float(mean.max()))

        if not self.model.languages:
            return out
        for place in sorted(range(len(values)), key=lambda i: len(values[i] or "")):
            if words := letter_words(values[place] or ""):
                held.append((place, words))
                size += len(words)
                if size > _GROUP_WORDS:
                    settle()
                    held, size = [], 0
        if held:
            settle()
        return out


def learn_languages(labelled: DataFrame, per_language: int = 250) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with a NULL are left out.

    About ``per_language`` documents of each language, chosen by a hash of
    their ids, are sent to the driver.
    """
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return train([])
    rates = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, int(min(1, per_language / n) * (1 << 20)) + 1)))
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rates[F.col("lang")])
    return train(sorted((r["lang"], r["text"]) for r in chosen.select("lang", "text").collect()))


def label_documents(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row; texts without a letter are ``und`` with 0."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in batches:
            found = labeller.texts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return texts(docs, id_col, text_col).mapInArrow(labelled, "doc_id long, lang_pred string, score double")
