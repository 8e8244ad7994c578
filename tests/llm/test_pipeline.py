"""The corpus pipeline on a small corpus: every stage's decisions take effect in what the next one gets."""

import os

import pytest

import corpus_pipeline
from linkfunnel.llm.jobs import corpus_table
from tests.conftest import data_root

FOLDER = os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def results(spark):
    """The documents, and what each stage returns for what the one before kept."""
    docs = corpus_table(spark, FOLDER, "documents").cache()
    found = [docs]
    for _, stage in corpus_pipeline.STAGES:
        found.append(stage(spark, found[-1], FOLDER).cache())
    return found


def test_stages_hand_on_the_columns_of_documents(results):
    assert all(df.columns == results[0].columns for df in results[:-1])
    ids = [{r.doc_id for r in df.select("doc_id").collect()} for df in results]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert len(ids[0]) > len(ids[1]) and len(ids[2]) > len(ids[3]) > 0
    assert ids[3] == ids[4] == ids[5]


def test_poor_documents_go_and_good_ones_stay(spark, results):
    labels = {r.doc_id: r.quality for r in corpus_table(spark, FOLDER, "labels").collect()}
    kept = {r.doc_id for r in results[1].collect()}
    right = [(labels[r.doc_id] == 1) == (r.doc_id in kept) for r in results[0].collect() if labels.get(r.doc_id) is not None]
    assert sum(right) >= 0.95 * len(right)


def test_one_of_equal_texts_stays(results):
    before, after = ([r.text for r in df.collect()] for df in results[2:4])
    assert len(set(after)) == len(after) and len(set(before)) < len(before)


def test_every_text_is_packed_whole(results):
    pieces = results[5].toPandas()
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]] and part.length.sum() <= 4096
    for _, part in pieces.sort_values("piece").groupby("doc_id"):
        assert part.start.tolist() == [0, *part.length.cumsum().tolist()[:-1]]
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 4096) + 1
