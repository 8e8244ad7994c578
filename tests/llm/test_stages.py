"""Operators that filter or change documents keep every other column, whatever its name, and take empty tables."""

import pytest

from linkfunnel.llm import chunks, quality_model, repetition, simhash, toxicity, vectors

EXTRA = ("row", "Score", "rules", "places", "cut", "group", "none", "_row", "text_")
SCHEMA = "doc_id long, text string, " + ", ".join(f"{c} string" for c in EXTRA)
PLAIN = " ".join(f"word{k}" for k in range(60))


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


STAGES = {
    "quality": lambda spark, docs: quality_model.good_documents(docs, labels(spark)),
    "rules": lambda spark, docs: repetition.documents_within_rules(docs),
    "near duplicates": lambda spark, docs: simhash.keep_one_per_group(docs),
    "passages": lambda spark, docs: chunks.remove_repeats(docs).drop(chunks.cut_column(docs)),
}


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_columns_of_any_name(spark, name):
    rows = [(k, f"{PLAIN} {k * 'other '}", *(f"{c}{k}" for c in EXTRA)) for k in range(3)] + [(9, None, *EXTRA)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = STAGES[name](spark, docs)
    assert found.columns == docs.columns
    given = {r[0]: r[2:] for r in rows}
    kept = found.collect()
    assert kept and all(tuple(r)[2:] == given[r.doc_id] for r in kept)
    assert STAGES[name](spark, docs.limit(0)).count() == 0


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_model.document_quality(docs, labels(spark)).count() == 0
    assert toxicity.document_toxicity(docs, labels(spark)).count() == 0
    assert repetition.quality_rules(docs).count() == 0
    assert chunks.substring_dedup(docs).count() == 0
    embeddings = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(embeddings).count() == 0
