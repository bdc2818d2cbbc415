"""Document fingerprints after I-Match: hashes of the terms that a band of document frequency keeps.

Terms too common to tell documents apart and too rare to survive small edits are left out.  The
first part of a fingerprint hashes all sorted distinct terms left.  The others use randomised
subsets of the lexicon: each halves it again and again in an order of its own and hashes the terms
in the smallest subset that still holds one of the document's.  The share of equal parts tells how
many terms two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm.words import mix, slices, split_words

SUBSETS = 32
_SEEDS = np.random.default_rng(31).integers(1, 2**63, SUBSETS, dtype=np.uint64) | np.uint64(1)


def _distinct(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])][:len(owner)]
    return owner[new], values[new]


def frequency_band(documents: DataFrame, text: str = "text", least: float = 0.001,
                   most: float = 0.1) -> np.ndarray:
    """Sorted hashes of the words found in a share of ``least`` to ``most`` of all documents.

    At most (mean distinct words per document) / ``least`` words can be in the band, whatever the
    size of the corpus; that bounds what the driver collects and tasks receive.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.zeros(1, np.uint64)] * len(batch)  # the term 0 counts documents
            for _, _, data, bounds in slices(batch["text"]):
                words = split_words(data, bounds, lower=True)
                terms.append(_distinct(words.text_of(), words.hash)[1])
            found, n = np.unique(np.concatenate(terms), return_counts=True)
            yield pa.record_batch({"term": pa.array(found.view(np.int64)), "n": pa.array(n)})

    counts = (documents.select(F.col(text).alias("text")).mapInArrow(count, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")))
    total = documents.count()
    band = counts.filter((F.col("n") >= max(2, least * total)) & (F.col("n") <= max(2, most * total))
                         & (F.col("term") != 0)).select("term").toPandas()["term"]
    return np.sort(band.to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: pa.Array, band: np.ndarray) -> np.ndarray:
    """One row of ``1 + SUBSETS`` hashes per text.

    A text without a term of the band is known by all its words; one without words by zeros.
    """
    parts = []
    for row, stop, data, bounds in slices(texts):
        words = split_words(data, bounds, lower=True)
        owner, terms = _distinct(words.text_of(), words.hash)
        if len(band):
            known = band[np.minimum(np.searchsorted(band, terms), len(band) - 1)] == terms
            known |= (np.bincount(owner[known], minlength=stop - row) == 0)[owner]
            owner, terms = owner[known], terms[known]
        out = np.zeros((stop - row, 1 + SUBSETS), np.uint64)
        if len(owner):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            out[owner[starts], 0] = np.add.reduceat(mix(terms), starts)
            for i, seed in enumerate(_SEEDS):
                order = terms * seed
                halvings = np.frexp(order.astype(np.float64))[1]
                last = halvings == np.repeat(np.minimum.reduceat(halvings, starts), sizes)
                out[owner[starts], 1 + i] = np.add.reduceat(np.where(last, mix(order), np.uint64(0)), starts)
        parts.append(out)
    return np.concatenate(parts) if parts else np.zeros((0, 1 + SUBSETS), np.uint64)


def to_text(prints: np.ndarray) -> list[str]:
    """64 bits of the first hash and 16 of each other, as hexadecimal digits."""
    return [f"{int(p[0]):016x}" + "".join(f"{int(x) >> 48:04x}" for x in p[1:]) for p in prints]


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal subset hashes, row by row; 1 where the first hashes are equal."""
    return np.where(one[:, 0] == other[:, 0], 1.0, (one[:, 1:] == other[:, 1:]).mean(1))


def fingerprint_documents(documents: DataFrame, band: np.ndarray, text: str = "text",
                          key: str = "doc_id") -> DataFrame:
    """One row per document: key and ``fingerprint``.  Equal texts have equal fingerprints."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": batch["key"], "fingerprint": pa.array(
                to_text(fingerprints(batch["text"], band)), pa.string())})

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(work, f"key {kind}, fingerprint string").withColumnRenamed("key", key)


def with_next(documents: DataFrame, text: str = "text", key: str = "doc_id",
              parts: int | None = None) -> DataFrame:
    """Deal documents to ranges of a numeric key, each followed by the first document of the next range.

    Rows come sorted by range, then ``extra`` (true for that one added row), then key; so within a
    range every document stands before its successor.  After the last range comes the first.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts)
                     if parts > 1 else [])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].fill_null(-2**63).to_numpy()
            yield pa.record_batch({"range": pa.array(np.searchsorted(cuts, keys, "right").astype(np.int32)),
                                   "key": batch["key"], "text": batch["text"]})

    heads = (rows.select("key", F.lit("").alias("text"))
             .mapInArrow(ranges, "range int, key long, text string")
             .groupBy("range").agg(F.min("key").alias("key")).orderBy("range").collect())
    before = {h["key"]: heads[i - 1]["range"] for i, h in enumerate(heads)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ranges(batches):
            yield batch.append_column("extra", pa.array([False] * len(batch)))
            at = [i for i, k in enumerate(batch["key"].to_pylist()) if k in before]
            some = batch.take(pa.array(at, pa.int64()))
            yield pa.record_batch({
                "range": pa.array([before[k] for k in some["key"].to_pylist()], pa.int32()),
                "key": some["key"], "text": some["text"], "extra": pa.array([True] * len(at), pa.bool_())})

    return (rows.mapInArrow(deal, "range int, key long, text string, extra boolean")
            .repartition(parts, "range").sortWithinPartitions("range", "extra", "key"))
