"""Which rows the filtering stages of the corpus pipeline keep, on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    near, other = text.replace("word90", "changed"), text[::-1]
    rows = [
        (1, text, "a"), (2, text, "b"), (2, text, "b"),  # copies, the last row repeated
        (2, near, "a"), (None, near + " more", None),  # near copies with a repeated and a missing id
        (None, other, "a"), (None, other, "a"), (None, "alone", "a"), (7, None, "a"), (8, "", "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert once.columns == docs.columns
    expected = [(2, text), (2, near), (None, near + " more"), (None, other), (None, "alone"), (8, "")]
    assert sorted(map(str, once.select("doc_id", "text").collect())) == sorted(map(str, spark.createDataFrame(expected, "doc_id long, text string").collect()))
    found = corpus_pipeline.drop_near_copies(spark, once, "").collect()
    assert len(found) == 4
    assert {r.text for r in found} > {other, "alone", ""}
    assert sum(r.doc_id == 2 for r in found) == 1


def test_empty_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources, corpus_pipeline.encode_texts):
        assert stage(spark, none, "").count() == 0
