"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, accents and compatibility forms removed, letters of other
scripts that look Latin mapped to the Latin letter, digits that stand for letters mapped to them,
everything else turned into blanks.  The summed weights of the terms found are set against the
text's length.  Terms inside an exception phrase do not count.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchback.llm.sampling import sample_per_class

# Cyrillic and Greek letters that look like Latin ones, and digits written for letters.
LOOKALIKES = dict(zip("авеіјкмнорѕстухԁԛԝ" "αβεηικνορτυχ", "abeijkmhopsctyxdqw" "abenikvoptux", strict=True))
DIGITS = dict(zip("013457", "oieast", strict=True))

# Phrases whose sense is harmless although they hold a term of many lexicons.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "idiot proof", "stupid simple")

STEM_LETTERS = (4, 5, 6)


class _Fold(dict):
    """Translation table that works out each character when it first meets it."""

    def __missing__(self, point: int) -> str:
        char = LOOKALIKES.get(chr(point).lower(), chr(point))
        plain = unicodedata.normalize("NFKD", char).lower()
        plain = "".join(LOOKALIKES.get(c, c) for c in plain if not unicodedata.combining(c))
        plain = DIGITS.get(plain, plain)
        self[point] = plain = plain if plain.isalpha() else "" if unicodedata.combining(char) else " "
        return plain


_FOLD = _Fold()


def fold(text: str | None) -> str:
    """The text in folded letters, words set apart by blanks, with a blank at both ends."""
    return f" {(text or '').translate(_FOLD)} "


@dataclass
class Lexicon:
    """Weighted terms and the curve that turns their density into a probability.

    A term starts with a blank, so it matches where a word starts; one that also ends with a
    blank matches the whole word only.
    """

    weights: dict[str, float]
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)
    exceptions: tuple[str, ...] = EXCEPTIONS
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase := fold(phrase), (len(phrase), None))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def features(self, text: str | None) -> tuple[float, float]:
        """Weight found per 100 words, and altogether, both on a log scale.

        Of several terms that start at the same word only the heaviest counts.
        """
        folded, automaton = fold(text), self.automaton()
        if not len(automaton):
            return 0.0, 0.0
        found: dict[int, float] = {}
        harmless = []
        for end, (size, weight) in automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                harmless.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        if harmless:
            found = {at: w for at, w in found.items() if not any(a <= at < b for a, b in harmless)}
        if not found:
            return 0.0, 0.0
        total = sum(found.values())
        return math.log1p(100 * total / len(folded.split())), math.log1p(total)

    def score(self, text: str | None) -> float:
        density, total = self.features(text)
        base, by_density, by_total = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, base + by_density * density + by_total * total))))


def _terms(text: str) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LETTERS if len(w) >= n}


def _choose(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int, least_docs: int,
            least_ratio: float) -> dict[str, float]:
    """Terms much more common in toxic documents; a longer term only where its stem is not one."""
    chosen: dict[str, float] = {}
    for term in sorted((t for t, n in toxic.items() if n >= least_docs), key=lambda t: (len(t), t)):
        ratio = (toxic[term] + 0.5) / (n_toxic + 1) / ((clean[term] + 0.5) / (n_clean + 1))
        if ratio >= least_ratio and not any(term[:n + 1] in chosen for n in STEM_LETTERS):
            chosen[term] = math.log(ratio)
    return chosen


def _fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[float, float, float]:
    """Logistic regression on the two features by Newton's method."""
    x = np.c_[np.ones(len(x)), x]
    beta, ridge = np.zeros(3), np.diag([1e-6, penalty, penalty])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
    return tuple(beta.tolist())


def learn_lexicon(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                  key: str = "doc_id", usable: Column | None = None, rows_per_class: int = 4000,
                  least_docs: int = 8, least_share: float = 0.01, least_ratio: float = 12.0) -> Lexicon:
    """Learn term weights and the probability curve from labelled documents.

    At most about ``rows_per_class`` rows of each label are read, chosen by key hash; that bounds
    the broadcast list of keys, the counts and the features that reach the driver.  ``usable``
    restricts the label rows.  Copies of a text count once.  A term must be in ``least_docs`` toxic
    texts and in ``least_share`` of them.  Without both labels the lexicon is empty.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    if usable is not None:
        rows = rows.filter(usable)
    picked = sample_per_class(rows.filter("label in (0, 1)"), "label", "key", rows_per_class)
    sample = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(picked), "key").select("text", "label").dropDuplicates())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = (Counter(), Counter()), [0, 0]
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                counts[label].update(_terms(text or ""))
                n[label] += 1
        counts[0][""], counts[1][""] = n
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch({"term": pa.array(terms, pa.string()),
                               "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
                               "toxic": pa.array([counts[1][t] for t in terms], pa.int64())})

    totals = (sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .filter((F.col("toxic") >= least_docs) | (F.col("term") == "")).toPandas())
    toxic, clean = (Counter(dict(zip(totals["term"], totals[c].tolist(), strict=True)))
                    for c in ("toxic", "clean"))
    n_toxic, n_clean = toxic.pop("", 0), clean.pop("", 0)
    least = max(least_docs, math.ceil(least_share * n_toxic))
    lexicon = Lexicon(_choose(toxic, clean, n_toxic, n_clean, least, least_ratio))
    if not n_toxic or not n_clean:
        return lexicon

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([lexicon.features(t) for t in batch["text"].to_pylist()]).reshape(-1, 2)
            yield pa.record_batch({"density": pa.array(found[:, 0]), "total": pa.array(found[:, 1]),
                                   "label": batch["label"]})

    seen = sample.mapInArrow(measure, "density double, total double, label int").toPandas()
    lexicon.curve = _fit_curve(seen[["density", "total"]].to_numpy(), seen["label"].to_numpy())
    return lexicon


def score_toxicity(documents: DataFrame, lexicon: Lexicon, threshold: float = 0.3,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A null or empty text holds no term and gets the score of a text without any.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(x.as_py()) for x in batch["text"]]
            yield pa.record_batch({"key": batch["key"], "score": pa.array(scores, pa.float64())})

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(score, f"key {kind}, score double").select(
        F.col("key").alias(key), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def remove_toxic(documents: DataFrame, lexicon: Lexicon, threshold: float = 0.3,
                 text: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([lexicon.score(x.as_py()) < threshold for x in batch[text]], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
