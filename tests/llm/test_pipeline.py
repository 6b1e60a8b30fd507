"""The corpus pipeline: every stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from spikesift.llm.tables import corpus_table
from spikesift.session import staged


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_stages(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = before = corpus_table(spark, folder, "documents")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "test")
        assert docs.columns == before.columns
        left.append(docs.count())
    assert before.count() > left[0] == left[1] > left[2] == left[3]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == left[3]
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_one_of_two_documents_with_four_fifths_in_common_stays(spark):
    text = lambda own, name: " ".join([f"w{i}" for i in range(54 - own)] + [f"{name}{i}" for i in range(own)])
    # Of 50 shingles each, the second text shares 45 with the first (0.82 of all), the third 43 (0.75).
    docs = spark.createDataFrame([(1, text(0, "")), (2, text(5, "b")), (3, text(7, "c"))], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {r.doc_id for r in left.collect()} == {1, 3}
