"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Number of a document's fold, from its id alone; NULL ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents where ``usable`` holds: doc_id, text (bytes), label.

    They are the first in hash order of doc_id, so the choice depends on neither text nor label. Ids
    with two different labels are left out; of documents with the same id one is taken.
    """
    known = (labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("top")).filter("label = top")
             .filter(usable).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label"))
    texts = docs.select(F.col("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
