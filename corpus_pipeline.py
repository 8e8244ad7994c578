"""From raw documents to packed training sequences, stage by stage.

Each stage takes all that the one before kept and returns the columns of the document table; the last one
returns where every document's tokens go. ``run`` applies them to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.llm import chunks, packing, quality_model, repetition, simhash
from linkfunnel.llm.jobs import corpus_table, vocabulary_file
from linkfunnel.llm.text import stored


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learnt classifier finds poor."""
    return quality_model.good_documents(docs, corpus_table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.documents_within_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out that an earlier document has."""
    changed = F.col(f"{chunks.cut_column(docs)}.words") > 0
    left = chunks.remove_repeats(docs).withColumn(
        "n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return packing.packed_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written before the next stage reads it."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
