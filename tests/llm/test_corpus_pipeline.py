"""Stages of the corpus pipeline on repeated and incomplete rows."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_one_document_of_each_group_stays_also_without_ids(spark):
    rows = [(None, "rows without any id"), (None, "a text that has an id elsewhere"), (4, "a text that has an id elsewhere"), (6, "a text that has an id elsewhere"), (5, "alone")] * 3
    docs = spark.createDataFrame([(i, text, None) for i, text in rows], SCHEMA)
    found = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert len(found) == 3
    assert {(r["doc_id"], r["text"]) for r in found} == {(None, "rows without any id"), (4, "a text that has an id elsewhere"), (5, "alone")}


def test_documents_stay_when_none_names_a_language(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, "été", None), (3, "12 - 34", None), (4, None, None)], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {1, 2}
