"""The whole corpus pipeline on a small folder of documents."""

from __future__ import annotations

import corpus_pipeline
from tripmart.llm.decontaminate import find_passages
from tripmart.llm.jaccard_join import similar_groups
from tripmart.llm.tables import table


def test_pipeline_from_end_to_end(spark, small_dir):
    documents = table(spark, small_dir, "documents")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*documents.columns, "ids"]
    kept = {row.doc_id: row for row in result.collect()}
    before = {row.doc_id: row for row in documents.collect()}
    assert len(kept) == result.count() and set(kept) < set(before)
    for doc_id, row in kept.items():
        assert (row.lang, row.source) == (before[doc_id].lang, before[doc_id].source)
        assert bool(row.ids) == bool(row.text) and len(row.text) <= len(before[doc_id].text or "")
    assert similar_groups(result.select("doc_id", "text"), words=5, percent=80).where("component_id <> doc_id").isEmpty()
    assert find_passages(result, table(spark, small_dir, "benchmark")).isEmpty()


def test_toxic_documents_go_whatever_the_columns_are_called(spark, small_dir):
    documents = table(spark, small_dir, "documents").selectExpr("*", "7 AS _toxicity", "8 AS score")
    kept = corpus_pipeline.drop_toxic(spark, documents, small_dir)
    assert kept.columns == documents.columns
    assert {(row["_toxicity"], row.score) for row in kept.collect()} == {(7, 8)}
