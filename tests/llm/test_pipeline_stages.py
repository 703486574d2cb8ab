"""The stages of the corpus pipeline over odd and empty tables."""

import pytest

import corpus_pipeline

from .corpus import frame, odd_texts, sentence


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with a made-up benchmark: one item that stands in a document, and items without words."""
    path = str(tmp_path_factory.mktemp("corpus"))
    items = [(1, sentence(77, 40)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def after(spark, docs, folder, last):
    """What a stage makes of documents, with the columns it returns."""
    return dict(corpus_pipeline.STAGES)[last](spark, docs, folder)


def test_stages_keep_columns_and_rows_of_odd_tables(spark, folder):
    docs = frame(spark, [*odd_texts(), (20, f"{sentence(20)} {sentence(77, 40)}")])
    for name, _ in corpus_pipeline.STAGES[1:-1]:
        left = after(spark, docs, folder, name)
        assert left.columns == docs.columns
        gone = sorted(({*range(1, 13)} | {20}) - {r.doc_id for r in left.collect()})
        assert gone == {"line dedup": [9], "near dedup": [5, 9], "decontamination": [20]}[name]
    encoded = after(spark, docs, folder, "byte BPE").collect()
    texts = sorted((str(r.doc_id), r.text) for r in encoded)
    assert texts == sorted((str(i), t or "") for i, t in [*odd_texts(), (20, f"{sentence(20)} {sentence(77, 40)}")])


def test_quality_stage_drops_texts_without_enough_words(spark, folder):
    left = after(spark, frame(spark, odd_texts()), folder, "quality rules")
    assert {r.doc_id for r in left.collect()} >= {8, 9, 10} and left.where("doc_id < 7").isEmpty()


def test_stages_take_empty_tables(spark, folder):
    nothing = frame(spark, [])
    for name, _ in corpus_pipeline.STAGES:
        left = after(spark, nothing, folder, name)
        assert left.isEmpty() and (name == "byte BPE" or left.columns == nothing.columns)
