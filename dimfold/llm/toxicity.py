"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand
for letters become plain ones. The lexicon, words and word beginnings with the
log odds of appearing in toxic texts, is learned from labelled documents and
matched with an Aho-Corasick automaton. Matches inside an exception phrase do
not count. A logistic curve turns the summed weight and its share of the text's
length into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.llm.frames import texts

#: Look-alike characters and the letters they stand for: digits and signs,
#: Cyrillic, Greek, accented Latin.
_LOOKALIKE = "013457@$" "авекмнорстухіѕј" "αεικνορτυχ" "àáâãäåèéêëìíîïòóôõöùúûüçñýÿ"
_LETTERS = "oieastas" "abekmhopctyxisj" "aeiknoptux" "aaaaaaeeeeiiiiooooouuuucnyy"

#: Harmless phrases that contain words used as insults.
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bin", "trash bag", "white trash bag", "pond scum", "sore loser rule")

_LEAST_LETTERS, _MOST_LETTERS = 4, 12


def folded(text: Column) -> Column:
    return F.translate(F.lower(text), _LOOKALIKE, _LETTERS)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, exception phrases, and the curve's parameters."""

    entries: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)


@lru_cache(maxsize=4)
def _automaton(entries: tuple, exceptions: tuple) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, weight in entries:
        found.add_word(word, (len(word), weight))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), None))
    if len(found):
        found.make_automaton()
    return found


def weigh(text: str, lexicon: Lexicon) -> float:
    """Summed weight of the lexicon's words in a folded text, exception phrases left out."""
    automaton = _automaton(lexicon.entries, lexicon.exceptions)
    if not text or not len(automaton):
        return 0.0
    hits, harmless = [], []
    for end, (length, weight) in automaton.iter(text):
        start = end + 1 - length
        if start and text[start - 1].isalpha():
            continue
        if weight is None:
            harmless.append((start, end))
        else:
            hits.append((start, end, weight))
    return sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y in harmless))


def _features(weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / np.maximum(length, 200))], 1)


def _score(weight: np.ndarray, length: np.ndarray, curve: tuple) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(weight, length) @ np.array(curve), -30, 30)))


def learn_lexicon(labelled: DataFrame, most_rows: int = 12_000, most_entries: int = 1000) -> Lexicon:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1; NULL rows are left out).

    About ``most_rows`` documents, chosen by a hash of their ids, are used.
    Word beginnings of 4 to 12 letters count once per document. One is kept if
    it is much more frequent in toxic documents, the longest where several are
    about as frequent. Without toxic or without clean documents the lexicon is empty.
    """
    rows = labelled.filter("toxic IS NOT NULL AND text IS NOT NULL")
    total = max(1, rows.count())
    share = min(1.0, most_rows / total)
    rows = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    rows = rows.select("toxic", folded(F.col("text")).alias("text")).persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if len(sizes) < 2:
            return Lexicon(())
        found = F.array_distinct(F.regexp_extract_all("text", F.lit(rf"\p{{L}}{{{_LEAST_LETTERS},}}"), F.lit(0)))
        starts = F.explode(F.array_distinct(F.flatten(F.transform(
            found, lambda w: F.transform(F.sequence(F.lit(_LEAST_LETTERS), F.least(F.length(w), F.lit(_MOST_LETTERS))), lambda n: F.substring(w, F.lit(1), n))
        ))))
        bad, good = (F.sum((F.col("toxic") == k).cast("long")) for k in (1, 0))
        odds = F.log((F.col("bad") + 0.5) / (sizes[1] + 1.0)) - F.log((F.col("good") + 0.5) / (sizes[0] + 1.0))
        terms = (
            rows.select("toxic", starts.alias("term")).groupBy("term").agg(bad.alias("bad"), good.alias("good"))
            .filter(F.col("bad") >= max(5, sizes[1] // 50)).withColumn("weight", odds).filter("weight > 3")
            .orderBy(F.desc("bad"), F.desc(F.length("term")), "term").limit(20 * most_entries).collect()
        )
        chosen: dict[str, tuple[float, int]] = {}
        for r in terms:
            term, stem = r["term"], next((c for c in chosen if r["term"].startswith(c)), None)
            if stem and r["bad"] >= 0.9 * chosen[stem][1] and r["weight"] > chosen[stem][0] - 0.2:
                chosen[term] = (r["weight"], chosen.pop(stem)[1])  # nearly as frequent, and more exact
            elif not stem and len(chosen) < most_entries:
                chosen[term] = (r["weight"], r["bad"])
        lexicon = Lexicon(tuple((t, w) for t, (w, _) in sorted(chosen.items())))
        seen = rows.mapInArrow(lambda b: _weights(b, lexicon, "toxic"), "toxic int, weight double, length double").toPandas()
    finally:
        rows.unpersist()
    return Lexicon(lexicon.entries, lexicon.exceptions, _fit(_features(seen.weight.to_numpy(), seen.length.to_numpy()), seen.toxic.to_numpy()))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(w.tolist())


def _weights(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, key: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(weigh(t, lexicon), float(len(t))) for t in (x.as_py() for x in batch.column("text"))]
        weight, length = (np.array(c, float) for c in zip(*found)) if found else (np.zeros(0), np.zeros(0))
        yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(weight), pa.array(length)], [key, "weight", "length"])


def score(text: Column, lexicon: Lexicon) -> Column:
    """Score of a text column, from 0 to 1; NULL texts score as empty ones."""

    @F.pandas_udf("double")
    def scores(batch: pd.Series) -> pd.Series:
        weight = np.array([weigh(t, lexicon) for t in batch], float)
        return pd.Series(_score(weight, batch.str.len().to_numpy(float), lexicon.curve))

    return scores(folded(F.coalesce(text, F.lit(""))))


def score_documents(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` for every row, repeated rows and NULL ids too."""
    return texts(docs, id_col, text_col).select("doc_id", score(F.col("text"), lexicon).alias("score"))
