"""Jobs over the corpus tables in one folder: each reads its whole table and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkfunnel.llm import (
    alignment, bpe, chunks, html_text, languages, manifest, packing, quality_model, repetition, simhash, toxicity,
    vectors)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.simhash_near_duplicates(corpus_table(spark, folder, "documents"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return packing.packed_documents(
        corpus_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return bpe.token_digests(
        corpus_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(corpus_table(spark, folder, "pages"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality score of every document."""
    return quality_model.document_quality(
        corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def toxicity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.document_toxicity(
        corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    return repetition.quality_rules(corpus_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return chunks.substring_dedup(corpus_table(spark, folder, "documents"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding vector."""
    return vectors.near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by its letter n-grams."""
    return languages.identified_languages(corpus_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document."""
    return manifest.document_manifest(corpus_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of two vocabularies end together, for every document."""
    return alignment.aligned_documents(corpus_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"),
                                       vocabulary_file("piece_bpe_32k.model"))
