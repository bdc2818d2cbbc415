"""Corpus jobs over the landed tables: each reads its tables, applies an operator and shapes the result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchback.llm import (
    bpe, decontamination, imatch, kmeans, language_id, line_dedup, merkle, minhash, mixture, substring_dedup,
    token_counts, toxicity,
)
from touchback.llm.sampling import held_out


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by profiles learned from the rows that are not held out."""
    documents = _read(spark, root, "documents")
    profiles = language_id.learn_profiles(documents.filter(~held_out(F.col("doc_id"))))
    found = language_id.identify_languages(documents, profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, by a lexicon learned from the rows that are not held out."""
    documents = _read(spark, root, "documents")
    lexicon = toxicity.learn_lexicon(documents, _read(spark, root, "labels"),
                                     usable=~held_out(F.col("key")))
    found = toxicity.score_toxicity(documents, lexicon)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document for the tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_read(spark, root, "documents"), path)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once words in repeated 20-word windows are removed."""
    left = substring_dedup.remove_repeated_windows(_read(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: 85 % of their three-word shingles in common."""
    return minhash.duplicate_groups(_read(spark, root, "documents"), shingle=3, percent=85)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats or nearly repeats."""
    return line_dedup.remove_repeated_lines(_read(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how it holds up when half the text is replaced.

    The edited text has its last half replaced by the start of the next document.
    """
    documents = _read(spark, root, "documents")
    band = imatch.frequency_band(documents)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None  # the last row of the batch before, whose successor comes now
        for batch in batches:
            prints = imatch.fingerprints(batch["text"], band)
            rows = list(zip(*(batch[c].to_pylist() for c in ("range", "key", "text", "extra")), strict=True))
            if left:
                rows, prints = [left[0], *rows], np.concatenate([left[1], prints])
            if not rows:
                continue
            left = rows[-1], prints[-1:]
            at = [i for i, row in enumerate(rows[:-1]) if not row[3]]
            edited = [rows[i][2][:len(rows[i][2]) - len(rows[i][2]) // 2]
                      + rows[i + 1][2][:len(rows[i][2]) // 2] for i in at]
            changed = imatch.fingerprints(pa.array(edited, pa.string()), band)
            yield pa.record_batch({
                "doc_id": pa.array([rows[i][1] for i in at], pa.int64()),
                "n_chars": pa.array([len(rows[i][2]) for i in at], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                "fingerprint": pa.array(imatch.to_text(prints[at]), pa.string()),
                "edited_fingerprint": pa.array(imatch.to_text(changed), pa.string()),
                "near_edited": pa.array(imatch.likeness(prints[at], changed), pa.float64()),
                "near_next": pa.array(imatch.likeness(prints[at], prints[[i + 1 for i in at]]), pa.float64())})

    return imatch.with_next(documents).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Half of the corpus, sampled so that sources, languages and topics are more even."""
    mixed = mixture.mix_sources(_read(spark, root, "documents"))
    return mixed.select("doc_id", "source", "lang", F.col("_topic").alias("topic"),
                        F.col("_tokens").alias("n_words"), F.col("_probability").alias("probability"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or as a paraphrase."""
    return decontamination.find_contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of the documents, and whether it notices texts that lost their line feeds.

    The texts of half of the documents, chosen by id, are altered; each document's proof is then
    worked out again from what its text has become.
    """
    documents = _read(spark, root, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = merkle.leaf_digest([found if c == "text" else F.col(c) for c in columns])
    manifest = merkle.build_manifest(documents, columns, carry={"tampered": tampered})
    folded = manifest.withColumn("folded_root", merkle.root_from(F.col("tampered"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias(
        "proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to, for the word-end tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(_read(spark, root, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with how tight its cluster and the whole clustering are."""
    members, centroids = kmeans.cluster_vectors(_read(spark, root, "embeddings"))
    tightness = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid: one window over them all, and a table that is safe to broadcast.
    about = centroids.join(tightness, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
