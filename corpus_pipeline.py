"""Cleans a document table for language-model training and tokenises what is left.

STAGES lists (name, function) in order. Each function takes (spark, docs, sf_dir), where docs
is what the stage before has kept, and returns the documents to keep, with all their columns;
the last returns their tokens. Every stage's result is written as Parquet and read again.

Rows may have nulls in any column; a null text counts as empty, and an empty table passes
through. A stage judges rows that repeat a doc_id one by one, but for the near copies,
where all rows of a doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.llm import bpe, decontamination, exact_dedup, near_copies, quality
from starling.llm.staging import read_table, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the label table, rejects."""
    labelled = read_table(spark, sf_dir, "documents")
    labels = quality.training_labels(read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, quality.fit_quality(labelled, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_first_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text they decode to."""
    return bpe.encode_round_trip(docs, bpe.vocabulary_text())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
