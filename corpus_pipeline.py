"""Training corpus pipeline: from raw documents to a deduplicated, decontaminated mixture.

Every stage takes the documents the stage before has kept and returns documents with the same
columns.  ``run`` writes each result as Parquet and reads it back, so a lost executor or a failed
stage repeats one stage, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.llm import decontamination, line_dedup, minhash, mixture, toxicity
from touchback.llm.sampling import held_out
from touchback.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the lexicon learned from the labelled rows calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon = toxicity.learn_lexicon(docs, labels, usable=~held_out(F.col("key")))
    return toxicity.remove_toxic(docs, lexicon)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; a document of which nothing is left goes.

    Null texts stay null.  Repeated rows count as one document, so each keeps what the others keep.
    """
    found = line_dedup.remove_repeated_lines(docs).filter("n_removed > 0")
    found = found.select("doc_id", F.col("text").alias("_text")).dropDuplicates(["doc_id"])
    text = F.coalesce("_text", "text")
    emptied = F.col("_text").isNotNull() & ~F.col("_text").rlike(r"\S")
    return (docs.join(found, "doc_id", "left").filter(~emptied)
            .withColumn("n_chars", F.when(F.col("_text").isNull(), F.col("n_chars"))
                        .otherwise(F.char_length("_text")).cast(docs.schema["n_chars"].dataType))
            .withColumn("text", text).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    groups = minhash.duplicate_groups(docs, shingle=5, percent=80)
    return docs.join(groups.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item or a paraphrase of one."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents so that sources, languages and topics are more even."""
    return mixture.mix_sources(docs).select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
