"""Language identification with rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, words set apart by a
blank) of a language in order of frequency.  A document gets the language whose profile is
nearest to its own list by out-of-place distance: the sum, over the document's n-grams, of how far
each stands from its place in the profile, or the profile's length where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.llm.sampling import sample_per_class

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Texts are counted in pieces of this many letters, which bounds memory for very long ones.
PIECE = 1 << 20
_BITS = 21  # of a Unicode code point


@cache
def _letters() -> np.ndarray:
    """Code point -> 1 + itself for letters, 1 (a blank) for everything else."""
    table = np.ones(0x110000, np.int64)
    letters = [i for i in range(0x110000) if chr(i).isalpha()]
    table[letters] = np.array(letters) + 1
    return table


def letter_codes(text: str | None) -> np.ndarray:
    """Lower-case letters of a text with one blank between, before and after words."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[1], _letters()[points], [1]])
    return codes[np.r_[True, (codes[1:] != 1) | (codes[:-1] != 1)]]


def gram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three symbols, packed into integers, and their counts."""
    if len(codes) > PIECE:
        parts = [gram_counts(codes[i:i + PIECE]) for i in range(0, len(codes), PIECE)]
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)
    two = (codes[:-1] << _BITS) | codes[1:]
    three = (two[:-1] << _BITS) | codes[2:]
    grams = np.sort(np.concatenate([codes[codes != 1], two, three]))
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][:len(grams)])
    return grams[starts], np.diff(np.r_[starts, len(grams)])


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties in the order of their codes."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        some = counts >= least
        grams, counts = grams[some], counts[some]
    return grams[np.argsort(-counts, kind="stable")][:size]


@dataclass
class Profiles:
    """``places[i, j]``: place of n-gram ``grams[i]`` in the profile of ``languages[j]``."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    @classmethod
    def of(cls, ranked: dict[str, np.ndarray], size: int) -> Profiles:
        languages = sorted(ranked)
        grams = np.unique(np.concatenate([np.zeros(0, np.int64), *ranked.values()]))
        places = np.full((len(grams), len(languages)), size, np.int32)
        for j, language in enumerate(languages):
            places[np.searchsorted(grams, ranked[language]), j] = np.arange(len(ranked[language]))
        return cls(languages, grams, places, size)

    def identify(self, text: str | None) -> tuple[str, float]:
        codes = letter_codes(text)
        if len(codes) < 3 or not self.languages:  # blanks only
            return UNDETERMINED, 0.0
        own = most_frequent(*gram_counts(codes), self.size)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.places[at], self.size)
        missing = places == self.size
        away = np.where(missing, self.size, np.abs(places - np.arange(len(own))[:, None]))
        distance = away.sum(0) / (len(own) * self.size)
        best = int(distance.argmin())  # ties: the first language by name
        return self.languages[best], float(1 - distance[best])


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang",
                   key: str = "doc_id", rows_per_language: int = 4000,
                   size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of each non-null language, from a bounded sample of its labelled rows.

    About ``rows_per_language`` rows are read for each language, chosen by a hash of the key.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"),
                           F.col(key).alias("key")).filter(F.col("text").isNotNull())
    sample = sample_per_class(rows, "lang", "key", rows_per_language).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                texts.setdefault(lang, []).append(letter_codes(text))
            for lang, codes in texts.items():
                grams, counts = gram_counts(np.concatenate(codes))
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                       "gram": pa.array(grams), "n": pa.array(counts)})

    totals = (sample.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).filter(F.col("place") <= size).toPandas()
    return Profiles.of({lang: part.sort_values("place")["gram"].to_numpy()
                        for lang, part in top.groupby("lang")}, size)


def identify_languages(documents: DataFrame, profiles: Profiles, text: str = "text",
                       key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``lang_pred`` and ``score``.

    ``score`` is one minus the mean out-of-place distance (1: the profile itself).  A text that
    is null or has no letter gets ``und`` with score 0, as does every text when no language was
    learned.  Other columns are not read, so their names cannot clash.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.identify(x.as_py()) for x in batch["text"]]
            yield pa.record_batch({
                "key": batch["key"], "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64())})

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double")
            .withColumnRenamed("key", key))
